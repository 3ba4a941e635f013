"""Timelines, threads, trends and post histories against plain-Python readings."""

from __future__ import annotations

import datetime
import os
import re
from collections import defaultdict

import pytest

from feedspark import schemas
from feedspark.operators.feeds import parse_feeds
from feedspark.plans import history, polling, social
from feedspark.sources.tables import read_table

MENTION = re.compile(r"@<[A-Za-z0-9_]+[\t\n\f\r ]([^\t\n\f\r ]+)>")
TAG = re.compile(r"#([A-Za-z0-9_]+)")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def registry(spark, base):
    users = {r["id"]: r for r in read_table(spark, base, "users").collect()}
    return users, [r for r in read_table(spark, base, "tweets").collect() if r["hidden"] == 0]


def by_url(users):
    found = defaultdict(list)
    for i in sorted(users):
        found[users[i]["url"]].append(i)
    return found


def threads(users, posts):
    posts = sorted((p for p in posts if p["user_id"] in users), key=lambda p: (p["dt_ns"], p["id"]))
    urls, own, parent = by_url(users), defaultdict(list), {}
    for p in posts:
        own[p["user_id"]].append((p["dt_ns"], p["id"]))
    for p in posts:
        to = next((u for url in MENTION.findall(p["body"]) for u in urls[url] if u != p["user_id"]), None)
        earlier = [post for post in own[to] if post[0] < p["dt_ns"]] if to is not None else []
        if earlier:
            parent[p["id"]] = max(earlier)[1]
    rows = set()
    for i in {*parent, *parent.values()}:
        root, depth = i, 0
        while root in parent:
            root, depth = parent[root], depth + 1
        rows.add((i, parent.get(i), root, depth))
    return rows


def test_threads_lead_to_the_post_that_opened_them(spark, base, registry):
    got = [tuple(r) for r in social.reply_threads_job(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == threads(*registry)


def test_long_threads_and_ties(spark):
    # Made-up posts: two users answer each other 40 times, months apart; the last has an equal time and a twin.
    users = spark.createDataFrame([(i, f"http://h/{i}.txt", "n", 0, 0) for i in (1, 2)], schemas.USERS)
    month = 40 * social.DAY_NS
    rows = [(k, k % 2 + 1, (k - 20) * month, f"@<n http://h/{(k + 1) % 2 + 1}.txt> hi", True, False, 0) for k in range(40)]
    rows += [(50, rows[-1][1], rows[-1][2], "twin", False, False, 0), (51, rows[-2][1], rows[-1][2], rows[-2][3], True, False, 0),
             (52, rows[-2][1], rows[-1][2] + 1, rows[-2][3], True, False, 0)]
    tweets = spark.createDataFrame(rows, schemas.TWEETS)
    expected = threads({r["id"]: r for r in users.collect()}, tweets.collect())
    assert {tuple(r) for r in social.reply_threads(tweets, users).collect()} == expected
    parents = {r[0]: r[1] for r in expected}
    assert max(r[3] for r in expected) == 39 and parents[51] == 37 and parents[52] == 50


def test_trends_compare_each_week_with_the_one_before(spark, base, registry):
    users, posts = registry
    authors = defaultdict(set)
    for p in posts:
        if p["user_id"] in users:
            day = datetime.date(1970, 1, 1) + datetime.timedelta(days=p["dt_ns"] // social.DAY_NS)
            for tag in TAG.findall(p["body"]):
                authors[day - datetime.timedelta(days=day.weekday()), tag.lower()].add(p["user_id"])
    gains = defaultdict(list)
    for (week, tag), names in authors.items():
        n, before = len(names), len(authors.get((week - datetime.timedelta(days=7), tag), ()))
        if n > before:
            gains[week].append((before - n, -n, tag, before))
    expected = {(week, k, tag, -n, before) for week, rows in gains.items() for k, (_, n, tag, before) in enumerate(sorted(rows)[:20], 1)}
    assert {tuple(r) for r in social.trending_tags_job(spark, base).collect()} == expected


@pytest.mark.parametrize("page, per_page", [(1, 20), (2, 30), (3, 900)])
def test_home_timelines_hold_the_posts_of_those_followed(spark, base, registry, page, per_page):
    users, posts = registry
    urls, own = by_url(users), defaultdict(list)
    for p in posts:
        own[p["user_id"]].append(p)
    profiles = polling.feed_profiles_job(spark, base)
    expected = set()
    for r in profiles.collect():
        authors = {u for f in r["follows"] for u in urls[f["url"]]}
        listed = sorted((p for u in authors for p in own[u]), key=lambda p: (-p["dt_ns"], -p["id"]))
        for k in range((page - 1) * per_page, min(len(listed), page * per_page)):
            p = listed[k]
            expected.add((r["user_id"], k + 1, p["id"], p["user_id"], users[p["user_id"]]["nick"], p["dt_ns"], p["body"]))
    got = social.home_timelines(profiles, read_table(spark, base, "users"), read_table(spark, base, "tweets"), page, per_page)
    assert {tuple(r) for r in got.collect()} == expected


def histories(fetches, posts):
    """``fetches``: (user, time, fetch) of usable ones; ``posts``: fetch to its set of (time, body)."""
    rows, feeds = set(), defaultdict(list)
    for user, at, fetch in sorted(fetches):
        feeds[user].append((at, fetch))
    for user, turns in feeds.items():
        for post in {p for _, f in turns for p in posts[f]}:
            k = 0
            while k < len(turns):
                if post not in posts[turns[k][1]]:
                    k += 1
                    continue
                start = k
                while k < len(turns) and post in posts[turns[k][1]]:
                    k += 1
                gone = turns[k][0] if k < len(turns) else None
                edited = gone is not None and any(p[0] == post[0] for p in posts[turns[k][1]] - posts[turns[k - 1][1]])
                ending = None if gone is None else "edited" if edited else "removed"
                rows.add((user, *post, turns[start][1], turns[start][0], turns[k - 1][0], k - start, gone, ending))
    return rows


def plain_histories(responses):
    posts = defaultdict(set)
    for r in parse_feeds(responses).collect():
        posts[r["fetch_id"]].add((r["dt_ns"], r["body"]))
    usable = {(r["user_id"], r["fetched_ns"], r["fetch_id"]) for r in responses.collect() if r["status"] == 200 and "text/plain" in (r["content_type"] or "")}
    return histories(usable, posts)


def test_post_histories_match_a_walk_through_the_fetches(spark, base):
    got = [tuple(r) for r in history.post_history_job(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_histories(read_table(spark, base, "responses"))


def test_edits_removals_and_returns(spark, scratch):
    # Made-up feeds: a post is edited, comes back, and goes when the feed is empty; errors end nothing.
    line = "2024-01-01T00:00:00Z\t{}".format
    texts = [line("a"), f"{line('a')}\n{line('b')}", line("b"), None, line("a"), "# nothing", line("a")]
    rows = [(k, 7, "http://h/t.txt", 200 if t else 500, "text/plain", t, None, k // 2) for k, t in enumerate(texts)]
    responses = spark.createDataFrame(rows + rows[:2], schemas.RESPONSES)
    got = {tuple(r)[2:] for r in history.post_history(responses, scratch + "/h").collect()}
    assert got == {("a", 0, 0, 0, 2, 1, "removed"), ("b", 1, 0, 1, 2, 2, "edited"), ("a", 4, 2, 2, 1, 2, "removed"), ("a", 6, 3, 3, 1, None, None)}
