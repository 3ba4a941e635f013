"""Operators on small rows built here, including odd ones, and their laws."""

from __future__ import annotations

import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedspark import schemas
from feedspark.operators.feeds import classify_responses, feed_line_rejects, parse_feeds
from feedspark.operators.index import build_postings, posts_with_all_terms, posts_with_phrase, update_postings
from feedspark.operators.posts import dedup_posts, insert_posts
from feedspark.operators.ranking import newest_first, page_of, rank_rows, top_page
from feedspark.operators.users import parse_user_json, parse_user_list
from feedspark.plans import maintain

from conftest import rows

T0 = 1706745600 * 10**9  # 2024-02-01T00:00:00Z


def responses(spark, items):
    return spark.createDataFrame(items, schemas.RESPONSES)


def test_rank_rows_equals_row_number_with_a_hot_group(spark):
    rnd = random.Random(7)
    data = [(i, "hot" if i % 3 else f"g{i % 7}", rnd.randrange(50)) for i in range(600)]
    df = spark.createDataFrame(data, "id long, g string, t long")
    got = rank_rows(df, [F.col("t").desc(), F.col("id").desc()], group_by=["g"], num_partitions=5)
    w = Window.partitionBy("g").orderBy(F.col("t").desc(), F.col("id").desc())
    want = df.withColumn("rank", F.row_number().over(w))
    assert rows(got, "id", "rank") == rows(want, "id", "rank")
    flat = rank_rows(df, [F.col("t").desc(), F.col("id").desc()], num_partitions=7)
    assert sorted(r["rank"] for r in flat.collect()) == list(range(1, 601))


def test_pages_are_disjoint_and_cover_all_ranks(spark):
    df = spark.createDataFrame([(i, i // 3) for i in range(95)], "id long, dt_ns long")
    seen = []
    for page in range(1, 6):
        part = top_page(df, newest_first(), page, 20)
        seen += [r["id"] for r in part.collect()]
    assert sorted(seen) == list(range(95)) and len(seen) == 95
    ranked = rank_rows(df, newest_first())
    assert rows(page_of(ranked, 2, 20), "id") == rows(top_page(df, newest_first(), 2, 20), "id")
    # Clamping: page below 1 means 1, size raised to 20 and cut to 1,000.
    assert page_of(ranked, -1, 2).count() == 20
    assert page_of(ranked, 0, 2000).count() == 95


def test_parse_feeds_edge_cases(spark):
    content = "\n".join([
        "",
        "# a comment",
        "2024-01-01T00:00:00Z",                 # bare timestamp: empty body
        "2024-01-01T00:00:01Z\ta\tb\r",          # later TABs kept, CR trimmed
        "2024-01-01T00:00:02Z a",               # space instead of TAB: dropped
        "1704067200\tepoch",                    # epoch integer: dropped
        "﻿2024-01-01T00:00:03Z\tbom",      # byte-order mark spoils the line
        "2024-01-01T00:00:01Z\ta\tb",           # repeat
    ])
    rs = responses(spark, [
        (1, 7, "u", 200, "text/plain; charset=utf-8", content, None, T0),
        (1, 7, "u", 200, "text/plain; charset=utf-8", content, None, T0),   # landed twice
        (2, 7, "u", 200, "TEXT/PLAIN", content, None, T0),
        (3, 7, "u", 304, None, None, None, T0),
        (4, 7, "u", None, None, None, "timeout", T0),
        (5, 7, "u", 200, "application/json", "{}", None, T0),
    ])
    posts = parse_feeds(rs).collect()
    assert sorted((r["line_no"], r["dt_ns"], r["body"]) for r in posts) == [
        (2, 1704067200000000000, ""), (3, 1704067201000000000, "a\tb"), (7, 1704067201000000000, "a\tb")]
    rejects = sorted((r["line_no"], r["reason"]) for r in feed_line_rejects(rs).collect())
    assert rejects == [(4, "bad_timestamp"), (5, "bad_timestamp"), (6, "bad_timestamp")]
    outcomes = {r["fetch_id"]: r["outcome"] for r in classify_responses(rs).collect()}
    assert outcomes == {1: "parsed", 2: "error", 3: "unchanged", 4: "error", 5: "error"}
    dedup = dedup_posts(parse_feeds(rs)).collect()
    assert sorted((r["body"], r["first_line_no"], r["copies"]) for r in dedup) == [("", 2, 1), ("a\tb", 3, 2)]


def tweets_df(spark, items):
    return spark.createDataFrame(items, schemas.TWEETS)


def test_insert_is_idempotent_and_keeps_edits_apart(spark):
    stored = tweets_df(spark, [
        (1, 1, T0 - 11 * 86400 * 10**9, "hallo this is dog", False, False, 0),
        (2, 2, T0 - 3 * 86400 * 10**9, "oh hey there", False, False, 0),
        (3, 2, T0 - 2 * 86400 * 10**9, "blah blah spam", False, False, 1),
    ])
    again = stored.select("user_id", "dt_ns", "body")
    assert insert_posts(stored, again).count() == 0
    incoming = spark.createDataFrame([
        (2, T0 - 3 * 86400 * 10**9, "oh hey there, edited"),     # edit: same time, new body
        (2, T0 - 3 * 86400 * 10**9 + 1, "oh hey there"),         # 1 ns apart: another post
        (2, T0, "@<a http://x/t.txt> #go"),
        (2, T0, "@<a http://x/t.txt> #go"),                      # repeat collapses
    ], "user_id long, dt_ns long, body string")
    added = insert_posts(stored, incoming).collect()
    assert len(added) == 3
    assert min(r["id"] for r in added) > 3 and len({r["id"] for r in added}) == 3
    flagged = [r for r in added if r["body"].startswith("@")][0]
    assert flagged["contains_mentions"] and flagged["contains_tags"] and flagged["hidden"] == 0
    assert insert_posts(stored, incoming.where(F.lit(False))).count() == 0


def test_set_visibility_sets_every_body_and_is_idempotent(spark):
    stored = tweets_df(spark, [
        (1, 1, 100, "a", False, False, 0), (2, 1, 100, "b", False, False, 0), (3, 1, 101, "c", False, False, 1),
    ])
    changes = spark.createDataFrame([
        (1, 1, 100, 1, 10), (2, 1, 101, 0, 10), (3, 1, 101, 1, 5), (3, 1, 101, 1, 5), (4, 9, 1, 1, 1),
    ], schemas.VISIBILITY_CHANGES)
    once = maintain.set_visibility(stored, changes)
    assert rows(once, "id", "hidden") == [(1, 1), (2, 1), (3, 0)]
    assert rows(maintain.set_visibility(once, changes), "id", "hidden") == rows(once, "id", "hidden")
    report = rows(maintain.visibility_report(stored, changes))
    assert report == [(1, 100, 1, 2, 2), (1, 101, 0, 1, 1), (9, 1, 1, 0, 0)]


def test_index_and_scan_agree(spark):
    from feedspark.functions.text import tokens

    bodies = ["The cat, of the hat", "of THE  #of", "thé ofx", "", "cat of the"]
    t = tweets_df(spark, [(i, 1, i, b, False, False, 0) for i, b in enumerate(bodies)])
    post = build_postings(t)
    toks = {r["id"]: r["t"] for r in t.select("id", tokens("body").alias("t")).collect()}
    assert {r["tweet_id"] for r in posts_with_all_terms(post, ["the", "of"]).collect()} == {
        i for i, tk in toks.items() if "the" in tk and "of" in tk}
    phrase = {r["tweet_id"] for r in posts_with_phrase(post, ["of", "the"]).collect()}
    assert phrase == {i for i, tk in toks.items() if " of the " in " " + " ".join(tk) + " "}
    anchored = {r["tweet_id"] for r in posts_with_phrase(post, ["of", "the"], anchored=True).collect()}
    assert anchored == {1}
    # Upkeep: removing a post drops its postings; a replay adds nothing.
    fewer = t.where("id != 0")
    updated = update_postings(post, fewer)
    assert rows(updated) == rows(build_postings(fewer))
    assert rows(update_postings(updated, fewer)) == rows(updated)


def test_parse_user_json_cases(spark):
    # Request bodies made up for the test, some deliberately malformed.
    reqs = spark.createDataFrame([
        (1, "register", '{"nickname": "a\\u00e9", "url": "http://x/t.txt", "datetime_added": "2021-04-06T13:58:17Z"}', 5),
        (2, "register", '{"nickname": 5, "url": "http://x/t.txt"}', 5),
        (3, "delete", '[{"url": "a"}, {"url": "b", "extra": 1}]', 5),
        (4, "delete", "[]", 5),
        (5, "delete", '[{"url": ', 5),
        (6, "register", '[{"url": "x"}]', 5),
        (7, "register", '{"url": "x", "datetime_added": "2021"}', 5),
    ], schemas.REGISTRATION_REQUESTS)
    got = rows(parse_user_json(reqs), "request_id", "item", "ok", "nick", "url", "dt_added_ns")
    assert got == [
        (1, 0, True, "aé", "http://x/t.txt", 1617717497000000000), (2, 0, False, None, None, None),
        (3, 0, True, None, "a", None), (3, 1, True, None, "b", None), (4, 0, False, None, None, None),
        (5, 0, False, None, None, None), (6, 0, False, None, None, None), (7, 0, False, None, None, None),
    ]


def test_parse_user_list_skips_short_and_bad_dates(spark):
    lines = spark.createDataFrame([
        (1, 1, 0, "nick", T0), (2, 1, 1, "  ", T0), (3, 1, 2, "a\thttp://x/t.txt", T0),
        (4, 1, 3, "a http://x/t.txt 2024-01-01", T0), (5, 1, 4, "a http://x/t.txt 2024-01-01T00:00:00Z more", T0),
    ], schemas.SIGNUP_LINES)
    got = rows(parse_user_list(lines), "line_id", "dt_added_ns")
    assert got == [(3, T0), (5, 1704067200000000000)]
