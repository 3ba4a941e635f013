"""Text sources, and invariants of the jobs on tables with odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedspark.operators.feeds import parse_feeds
from feedspark.sources.tables import read_feed_files, read_user_list_text


def test_user_list_text_keeps_lone_cr_inside_a_line(spark, scratch):
    path = os.path.join(scratch, "list.txt")
    with open(path, "w", newline="") as fh:
        fh.write("alice https://a.org/twtxt.txt\nbob\rx https://b.org/twtxt.txt\n\ncarol https://c.org/twtxt.txt\n")
    lines = [r["line"] for r in read_user_list_text(spark, path).collect()]
    assert lines == ["alice https://a.org/twtxt.txt", "bob\rx https://b.org/twtxt.txt", "",
                     "carol https://c.org/twtxt.txt"]


def test_feed_files_parse_like_landed_fetches(spark, scratch):
    path = os.path.join(scratch, "twtxt.txt")
    with open(path, "w", newline="") as fh:
        fh.write("# nick = a\r\n2024-01-01T00:00:00Z\thello\r\n\r\n2024-01-01T00:00:00.5+01:00\tworld\n")
    files = read_feed_files(spark, path)
    fetches = files.select(
        F.lit(1).cast("long").alias("fetch_id"), F.lit(9).cast("long").alias("user_id"), "url",
        F.lit(200).alias("status"), F.lit("text/plain").alias("content_type"), "content",
        F.lit(None).cast("string").alias("error"), F.lit(0).cast("long").alias("fetched_ns"),
    )
    got = sorted((r["dt_ns"], r["body"]) for r in parse_feeds(fetches).collect())
    assert got == [(1704063600500000000, "world"), (1704067200000000000, "hello")]
