"""The posts table by month, merged feeds, and scores of the mention graph, against plain-Python readings."""

from __future__ import annotations

import datetime
import glob
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedspark import schemas
from feedspark.operators.index import build_postings
from feedspark.operators.users import parse_user_json
from feedspark.plans import graph, maintain, reads, upkeep
from feedspark.sources.archive import append_months, read_months
from feedspark.sources.tables import read_table

from conftest import rows

MENTION = re.compile(r"@<([A-Za-z0-9_]+)[\t\n\f\r ]([^\t\n\f\r ]+)>")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def month(ns: int) -> str:
    return (datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=ns // 10**9)).strftime("%Y-%m")


def files_of(folder: str) -> dict[str, set[str]]:
    found = defaultdict(set)
    for path in glob.glob(f"{folder}/tweets.parquet/month=*/*.parquet"):
        found[path.split("month=")[1][:7]].add(path)
    return found


def test_upkeep_rewrites_only_changed_months(spark, base, scratch):
    names = ("responses", "visibility_changes", "registration_requests")
    logs, users, tweets = [read_table(spark, base, n) for n in names], read_table(spark, base, "users"), read_table(spark, base, "tweets")
    append_months(tweets, scratch)
    files, before = files_of(scratch), {r["id"]: r for r in tweets.collect()}
    assert rows(read_table(spark, scratch, "tweets")) == rows(tweets)
    report = {r["month"]: tuple(r)[1:] for r in upkeep.maintain_months(spark, scratch, users, *logs, build_postings(tweets), f"{scratch}/a").collect()}

    after = {r["id"]: r for r in read_table(spark, scratch, "tweets").collect()}
    count = {m: [0] * 5 for m in {month(r["dt_ns"]) for r in [*before.values(), *after.values()]}}
    for i in {*before, *after}:
        old, new = before.get(i), after.get(i)
        numbers = count[month((new or old)["dt_ns"])]
        for k, holds in enumerate((new, new and new["hidden"], new and not old, old and not new, old and new and old["hidden"] != new["hidden"])):
            numbers[k] += bool(holds)
    assert report == {m: tuple(n) for m, n in count.items()}
    for m, paths in files.items():
        if report[m][3:] == (0, 0):
            assert paths <= files_of(scratch)[m]
    gone = {r["user_id"] for r in maintain.removed_users(logs[2], users).collect()}
    assert gone and not gone & {r["user_id"] for r in after.values()}
    assert rows(read_table(spark, f"{scratch}/a", "postings")) == rows(build_postings(read_table(spark, scratch, "tweets")))

    left = read_table(spark, f"{scratch}/a", "users")
    assert {r["id"] for r in left.collect()} == {r["id"] for r in users.collect()} - gone
    second = upkeep.maintain_months(spark, scratch, left, *logs, read_table(spark, f"{scratch}/a", "postings"), f"{scratch}/b")
    assert {tuple(r)[3:] for r in second.collect()} == {(0, 0, 0)}


def test_emptied_months_hold_no_posts(spark, scratch):
    posts = spark.createDataFrame([(1, 1, -1, "a", False, False, 0), (2, 1, 0, "b", False, False, 0), (3, 2, 5, "c", False, False, 1)], schemas.TWEETS)
    append_months(posts, scratch)
    users = spark.createDataFrame([(1, "u", "n", 0, 0), (2, "v", "n", 0, 0)], schemas.USERS)
    nothing = lambda name: spark.createDataFrame([], schemas.TABLES[name])
    requests = spark.createDataFrame([(1, "delete", '[{"URL": "u"}]', 5)], schemas.REGISTRATION_REQUESTS)
    report = upkeep.maintain_months(spark, scratch, users, nothing("responses"), nothing("visibility_changes"), requests, build_postings(posts), f"{scratch}/run")
    assert rows(report) == [("1969-12", 0, 0, 0, 1, 0), ("1970-01", 1, 1, 0, 1, 0)]
    assert rows(read_months(spark, scratch), "id", "month") == [(3, "1970-01")]


def test_merged_feeds_keep_one_of_equal_posts(spark, base, scratch):
    users, tweets = read_table(spark, base, "users"), read_table(spark, base, "tweets")
    keys, kept = defaultdict(list), {}
    for r in reads.feed_url_keys_job(spark, base).collect():
        if r["url_key"] is not None:
            keys[r["url_key"]].append(r["id"])
    for ids in keys.values():
        kept.update((i, min(ids)) for i in ids)
    groups = defaultdict(list)
    for r in tweets.collect():
        owner = kept.get(r["user_id"], r["user_id"])
        groups[owner, r["dt_ns"], r["body"]].append((owner != r["user_id"], r["id"], r))
    expected = sorted((r["id"], owner, *tuple(r)[2:]) for (owner, *_), found in groups.items() for *_, r in [min(found, key=lambda f: f[:2])])
    append_months(tweets, scratch)
    merged = upkeep.merge_duplicate_feeds(spark, scratch, users, build_postings(tweets), f"{scratch}/a")
    assert rows(merged) == expected
    left = read_table(spark, f"{scratch}/a", "users")
    assert left.count() == len({kept.get(r["id"], r["id"]) for r in users.collect()})
    assert rows(read_table(spark, f"{scratch}/a", "postings")) == rows(build_postings(merged))
    assert rows(upkeep.merge_duplicate_feeds(spark, scratch, left, build_postings(merged), f"{scratch}/b")) == expected


def test_merging_prefers_the_users_own_post(spark, scratch):
    users = spark.createDataFrame([(5, "http://a.example/t.txt", "n", 0, 0), (6, "https://www.a.example/t.txt?x", "n", 0, 0)], schemas.USERS)
    posts = spark.createDataFrame([(1, 6, 7, "same", False, False, 1), (2, 5, 7, "same", False, False, 0), (3, 6, 8, "x", False, False, 0), (4, 9, 7, "same", False, False, 0)], schemas.TWEETS)
    append_months(posts, scratch)
    merged = upkeep.merge_duplicate_feeds(spark, scratch, users, build_postings(posts), f"{scratch}/run")
    assert rows(merged, "id", "user_id") == [(2, 5), (3, 5), (4, 9)]


def test_scores_solve_their_equation(spark, base):
    users = {r["id"]: r["url"] for r in read_table(spark, base, "users").collect()}
    links = set()
    for r in read_table(spark, base, "tweets").where("hidden = 0").collect():
        urls = {u for _, u in MENTION.findall(r["body"])}
        links.update((r["user_id"], i) for i, url in users.items() if url in urls and r["user_id"] in users and i != r["user_id"])
    order, into = {i: k for k, i in enumerate(users)}, Counter(b for _, b in links)
    n, out_of = len(users), Counter(a for a, _ in links)
    matrix = np.full((n, n), 1 / n)
    for i in out_of:
        matrix[:, order[i]] = 0
    for a, b in links:
        matrix[order[b], order[a]] = 1 / out_of[a]
    solved = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))
    found = graph.rank_feeds_job(spark, base).collect()
    assert len(found) == n and abs(sum(r["score"] for r in found) - 1) < 1e-9
    for r in found:
        assert r["mentioned_by"] == into[r["user_id"]]
        assert r["score"] == pytest.approx(solved[order[r["user_id"]]], rel=1e-3)


def test_json_keys_ignore_case_and_values_keep_their_type(spark):
    # Request bodies made up for the test, some deliberately malformed.
    cases = {
        '{"URL": "a", "url": null, "Url": "b", "other": [1]}': (True, "b"), '{"id": 5}': (False, None), '{"last_sync": "soon"}': (False, None),
        '{"last_sync": 7}': (False, None), '{"last_sync": "2024-01-01T00:00:00Z", "url": "c"}': (True, "c"), "{}": (True, None), "null": (False, None),
        '{"url": "a"}, {"url": "b"}': (False, None), '{"url": "a"}]': (False, None), "{'url': 'a'}": (False, None)}
    table = spark.createDataFrame([(i, "register", p, 0) for i, p in enumerate(cases)], schemas.REGISTRATION_REQUESTS)
    assert [(r["ok"], r["url"]) for r in parse_user_json(table).orderBy("request_id").collect()] == list(cases.values())
    lists = ['[{"URL": "u"}, {}]', "[null]", '["u"]', '[{"url": "u"}] x', '[{"url": "u"}], [{"url": "v"}]']
    table = spark.createDataFrame([(i, "delete", p, 0) for i, p in enumerate(lists)], schemas.REGISTRATION_REQUESTS)
    assert rows(parse_user_json(table), "request_id", "item", "ok") == [(0, 0, True), (0, 1, True), *((i, 0, False) for i in range(1, 5))]


def test_no_round_of_the_ranking_broadcasts_the_scores(spark):
    links = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a long, b long")
    scores = spark.createDataFrame([(1, 2, 0.5), (2, 1, 0.25), (3, None, 0.25)], "id long, n_out long, score double")
    gained = graph.gained_scores(links, scores)
    assert "Broadcast" not in gained._jdf.queryExecution().sparkPlan().toString()
    assert sorted(map(tuple, gained.collect())) == [(2, 0.25), (3, 0.5)]
