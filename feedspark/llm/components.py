"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedspark.llm.tables import stored


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable; nodes without an edge are absent.

    ``edges`` has columns ``a`` and ``b`` of one ordered type; direction,
    repeats and loops do not matter, edges with a null are ignored.

    Rounds of two steps turn every component into a star around its smallest
    node: each node ties its larger neighbours, then its smaller ones, to the
    smallest it knows.  No step gathers a node's neighbours, so a node may
    have any number of them.
    """
    down = lambda df: df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, before = stored(down(edges), "edges"), None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        stars = stored(smaller.unionByName(least.toDF("a", "b")).distinct(), "edges")
