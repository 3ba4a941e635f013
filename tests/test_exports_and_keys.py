"""JSON exports, feeds that share a key, and posts of feeds to delete, on small tables made up for the tests."""

from __future__ import annotations

import json

import pytest

from feedspark import schemas
from feedspark.operators.users import duplicate_feeds_by_key
from feedspark.plans import maintain

from conftest import rows

SECOND = 10**9


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame([
        (1, "https://a.org/twtxt.txt", "ann", 0, 1_500_000_000),
        (2, "http://www.a.org/twtxt.txt?x=1", "ann2", SECOND, 0),
        (3, "https://A.org/twtxt.txt", "big", SECOND, 0),
        (4, "https://b.org/twtxt.txt", "bée \"b\"", SECOND, 0),
    ], schemas.USERS)


@pytest.fixture(scope="module")
def tweets(spark):
    return spark.createDataFrame([
        (10, 1, 1_250_000_000, "hi @<bee https://b.org/twtxt.txt> #One #one \t\"<q>\"", True, True, 0),
        (11, 1, 2 * SECOND, "hidden", False, False, 1),
        (12, 4, 3 * SECOND, "", False, False, 0),
        (13, 99, 4 * SECOND, "the author is gone", False, False, 0),
    ], schemas.TWEETS)


def test_spellings_of_one_feed_share_a_key_but_case_keeps_feeds_apart(users):
    assert [(r["ids"], r["n"]) for r in duplicate_feeds_by_key(users).collect()] == [([1, 2], 2)]


def test_posts_of_feeds_on_deletion_lists(spark, tweets, users):
    requests = spark.createDataFrame([
        (1, "delete", '[{"URL": "https://a.org/twtxt.txt"}, {"url": "https://B.org/twtxt.txt"}]', 0),
        (2, "delete", '[{"url": "https://a.org/twtxt.txt"}]', 1),
        (3, "delete", '[{"url": "https://b.org/twtxt.txt"', 2),
        (4, "register", '{"nickname": "bee", "url": "https://b.org/twtxt.txt"}', 3),
    ], schemas.REGISTRATION_REQUESTS)
    assert rows(maintain.tweets_by_feed_urls(requests, users, tweets)) == [(10, 1), (11, 1)]
