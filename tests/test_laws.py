"""Laws on generated inputs: feed-key variants and timestamp round trips."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedspark.functions.times import format_json, parse_rfc3339_ns
from feedspark.functions.urls import with_url_key


def test_url_variants_share_a_key(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(60):
        host = f"{''.join(rnd.choice('abcxyz') for _ in range(rnd.randint(1, 8)))}{i}.example.org"
        if rnd.random() < 0.3:
            host += f":{rnd.randint(1, 65535)}"
        path = "/" + "/".join(rnd.choice(["~ann", "feeds", "a%20b", "x+y", "twtxt"]) for _ in range(rnd.randint(0, 3)))
        path = path.rstrip("/") + "/twtxt.txt"
        for scheme in ("http", "https"):
            for www in ("", "www."):
                for tail in ("", "?src=list", "#top", "?a=1#dup2"):
                    rows.append((i, f"{scheme}://{www}{host}{path}{tail}"))
    df = with_url_key(spark.createDataFrame(rows, "g int, url string"))
    per_group = df.groupBy("g").agg(F.count_distinct("url_key").alias("n"), F.count("url_key").alias("k"))
    assert per_group.where("n != 1 OR k != 16").count() == 0


def test_timestamps_round_trip_at_nanosecond_precision(spark):
    rnd = random.Random(5)
    values = [rnd.randrange(-2 * 10**18, 7 * 10**18) for _ in range(300)] + [0, -1, 1, 10**18]
    df = spark.createDataFrame([(v,) for v in values], "ns long")
    back = df.select("ns", parse_rfc3339_ns(format_json("ns")).alias("again"))
    assert back.where("ns != again OR again IS NULL").count() == 0
