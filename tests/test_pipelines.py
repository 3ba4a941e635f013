"""Pipelines: sync, streaming, deletion, registration and fetching."""

from __future__ import annotations

import os
import re

import pandas as pd
from pyspark.sql import functions as F

from feedspark import schemas
from feedspark.operators.index import build_postings
from feedspark.plans import maintain, registration
from feedspark.sources.http import fetch_feeds, plan_fetches
from feedspark.sources.tables import read_table
from feedspark.streaming import stream_jobs

from conftest import rows

KEY = ("user_id", "dt_ns", "body")


def _tables(spark, base):
    return {n: read_table(spark, base, n) for n in ("users", "tweets", "responses", "registration_requests")}


def _split_responses(spark, sf001, folder):
    """Land the responses as three batches, the oldest fetches last."""
    resp = read_table(spark, sf001, "responses")
    cuts = resp.approxQuantile("fetched_ns", [1 / 3, 2 / 3], 0.0)
    bands = [F.col("fetched_ns") > cuts[1],
             (F.col("fetched_ns") > cuts[0]) & (F.col("fetched_ns") <= cuts[1]),
             F.col("fetched_ns") <= cuts[0]]
    for band in bands:
        resp.where(band).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_mention_notices_of_one_post(spark):
    users = spark.createDataFrame([(1, "https://a.org/t.txt"), (2, "https://b.org/t.txt")], "id bigint, url string")
    # Made-up posts: both users named, one twice and by another nick; another spelling; a feed nobody registered.
    posts = spark.createDataFrame([
        (1, 10, "@<a https://a.org/t.txt> @<b https://b.org/t.txt> @<bee https://b.org/t.txt>"),
        (1, 11, "@<b https://B.org/t.txt> @<c https://c.org/t.txt>"), (2, 12, ""), (2, 13, None)], "user_id bigint, dt_ns bigint, body string")
    found = stream_jobs.mention_notices(posts, users).select("recipient_id", "user_id", "dt_ns").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 10), (2, 1, 10)]


def test_delete_users_cascades(spark, sf001, scratch):
    t = _tables(spark, sf001)
    report = maintain.delete_users(spark, t["registration_requests"], t["users"], t["tweets"], scratch,
                                   postings=build_postings(t["tweets"]))
    users = read_table(spark, scratch, "users")
    tweets = read_table(spark, scratch, "tweets")
    postings = read_table(spark, scratch, "postings")
    removed = t["users"].join(users.select("id"), "id", "left_anti")
    assert tweets.join(removed.select(F.col("id").alias("user_id")), "user_id", "left_semi").count() == 0
    assert postings.join(tweets.select(F.col("id").alias("tweet_id")), "tweet_id", "left_anti").count() == 0
    totals = report.agg(F.sum("users_removed"), F.sum("posts_removed")).first()
    assert totals[0] == removed.count()
    assert totals[1] == t["tweets"].count() - tweets.count()
    assert report.where("NOT ok AND (users_removed > 0 OR urls_requested > 0)").count() == 0


def test_register_users_reasons_and_ids(spark):
    users = spark.createDataFrame([(1, "https://myexample.com/twtxt.txt", "foobar", 0, 0)], schemas.USERS)
    tweets = spark.createDataFrame([], schemas.TWEETS)
    resp = spark.createDataFrame([
        (1, 99, "https://new.org/twtxt.txt", 200, "text/plain", "2024-01-01T00:00:00Z\thello", None, 5),
    ], schemas.RESPONSES)
    # Registration bodies made up for the test.
    reqs = spark.createDataFrame([
        (1, "register", '{"nickname": "a", "url": "https://new.org/twtxt.txt"}', 10),
        (2, "register", '{"nickname": "b", "url": "https://new.org/twtxt.txt"}', 11),
        (3, "register", '{"nickname": "c", "url": "http://example.com/twtxt.txt"}', 12),
        (4, "register", '{"nickname": "--", "url": "https://d.org/twtxt.txt"}', 13),
        (5, "register", '{"nickname": "e", "url": "https://e.org/feed.yaml"}', 14),
        (6, "register", '{"nickname": "f", "url": " https://f.org/twtxt.txt"}', 15),
        (7, "register", '{"nickname": "g", "url": "https://g.org/twtxt.txt", "datetime_added": "2020-01-01T00:00:00Z"}', 16),
    ], schemas.REGISTRATION_REQUESTS)
    added, rejected = registration.register_users(spark, reqs, users, tweets, resp)
    # The landed fetch of a deleted feed (user 99) raises the id high-water mark.
    assert rows(added, "request_id", "id", "dt_added_ns", "last_sync_ns") == [
        (1, 100, 10, 0), (7, 101, 1577836800000000000, 0)]
    assert rows(rejected, "request_id", "reason") == [
        (2, "repeated"), (3, "known"), (4, "incomplete"), (5, "not_a_feed"), (6, "invalid")]


def test_fetch_through_an_injected_transport(spark):
    users = spark.createDataFrame([
        (1, "https://a.org/twtxt.txt", "a", 0, 0), (2, "http://localhost/twtxt.txt", "b", 0, 0),
        (3, "https://c.org/twtxt.txt", "c", 0, 1700000000000000000),
    ], schemas.USERS)

    class Canned:
        def fetch(self, request: pd.Series):
            if request["last_sync_ns"]:
                return 304, None, None, None
            return 200, "text/plain", "2024-01-01T00:00:00Z\thi", None

    landed = fetch_feeds(plan_fetches(users), Canned(), fetched_ns_base=1).collect()
    assert sorted((r["user_id"], r["status"]) for r in landed) == [(1, 200), (3, 304)]
    assert len({r["fetch_id"] for r in landed}) == 2


def test_import_appends_users_and_backfills(spark, sf001, scratch):
    t = _tables(spark, sf001)
    lines = read_table(spark, sf001, "signup_lines")
    added, rejected = registration.import_and_backfill(spark, lines, t["users"], t["tweets"], t["responses"], scratch)
    tables = registration.registered_tables(spark, t["users"], t["tweets"], scratch)
    top = max(t["users"].agg(F.max("id")).first()[0], t["tweets"].agg(F.max("user_id")).first()[0],
              t["responses"].agg(F.max("user_id")).first()[0])
    assert added.where(F.col("id") <= top).count() == 0
    assert added.select("url").distinct().count() == added.count()
    assert added.where("last_sync_ns != 0").count() == 0
    assert tables["users"].count() == t["users"].count() + added.count()
    backfilled = tables["tweets"].join(added.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    assert backfilled.count() == read_table(spark, scratch, "added").count()
    # Every line is either added or rejected with a reason, never both.
    parsed = registration.parse_user_list(lines).select("line_id")
    assert parsed.count() == added.count() + rejected.count()


def test_index_upkeep_equals_a_fresh_index(spark, sf001, scratch):
    t = _tables(spark, sf001)
    postings = maintain.search_index_update(spark, t["users"], t["tweets"], t["responses"],
                                            t["registration_requests"], scratch)
    final = read_table(spark, os.path.join(scratch, "delete"), "tweets")
    cols = ("term", "tweet_id", "pos")
    assert rows(postings, *cols) == rows(build_postings(final), *cols)


def test_known_rules_strict_batches_and_delete_by_id(spark):
    import pytest

    users = spark.createDataFrame([(1, "https://myexample.com/twtxt.txt", "foobar", 0, 0)], schemas.USERS)
    lines = spark.createDataFrame([
        (1, 1, 0, "a https://example.com/twtxt.txt", 5), (2, 1, 1, "b http://www.myexample.com/twtxt.txt", 5),
    ], schemas.SIGNUP_LINES)
    cands = registration.parse_user_list(lines)
    assert rows(registration.reject_known_feeds(cands, users), "line_id") == []
    assert rows(registration.reject_known_feeds(cands, users, match="key"), "line_id") == [(1,)]
    tweets = spark.createDataFrame([], schemas.TWEETS)
    resp = spark.createDataFrame([], schemas.RESPONSES)
    with pytest.raises(registration.RejectedCandidates):
        registration.import_and_backfill(spark, lines, users, tweets, resp, strict=True)
    posts = spark.createDataFrame([(1, 1, 1, "x", False, False, 0), (2, 2, 1, "y", False, False, 0)], schemas.TWEETS)
    gone = maintain.delete_users_by_id(users, posts, spark.createDataFrame([(1,)], "user_id long"))
    assert gone["users"].count() == 0 and rows(gone["tweets"], "id") == [(2,)]
    none = maintain.delete_users_by_id(users, posts, spark.createDataFrame([], "user_id long"))
    assert none["users"].count() == 1 and none["tweets"].count() == 2
