"""The positional inverted index (postings) and its upkeep.

``postings(term, tweet_id, pos)`` holds one row per token occurrence of every
stored post, hidden or not.  Visibility is not part of the index, so hiding a
post never rewrites it.  Upkeep is set-based: postings of added posts are
appended, postings of removed posts are anti-joined away, and any stored post
missing from the index (after a partial run) is re-tokenized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.functions.text import tokens


def build_postings(tweets: DataFrame) -> DataFrame:
    """Token occurrences of every post: ``term, tweet_id, pos``."""
    return tweets.select(
        F.col("id").alias("tweet_id"), F.posexplode(tokens(F.col("body"))).alias("pos", "term")
    ).select("term", "tweet_id", F.col("pos").cast("int").alias("pos"))


def update_postings(postings: DataFrame, tweets: DataFrame) -> DataFrame:
    """Postings brought in step with ``tweets``.

    Postings of posts no longer stored are removed; posts with no postings
    (new, or left out by an interrupted run) are tokenized and added.  Posts
    already indexed are untouched, so a replay adds nothing.  Posts without
    any token have no postings and are re-tokenized each time, which adds
    nothing either.
    """
    ids = tweets.select(F.col("id").alias("tweet_id"))
    kept = postings.join(ids, "tweet_id", "left_semi")
    indexed = postings.select("tweet_id").distinct()
    missing = tweets.join(indexed.withColumnRenamed("tweet_id", "id"), "id", "left_anti")
    return kept.select("term", "tweet_id", "pos").unionByName(build_postings(missing))


#: Folders that a stored index is dealt over by term.
SHELVES = 64


def shelf_of(term: Column) -> Column:
    """The folder that holds a term's postings."""
    return F.pmod(F.crc32(term.cast("binary")), F.lit(SHELVES)).cast("int")


def write_index(postings: DataFrame, path: str) -> None:
    """Store postings by term: a lookup reads its terms' folders, and in them only the row groups of the terms."""
    shelved = postings.withColumn("shelf", shelf_of(F.col("term")))
    ordered = shelved.repartitionByRange("shelf", "term", "tweet_id").sortWithinPartitions("shelf", "term", "tweet_id")
    ordered.write.partitionBy("shelf").parquet(path)


def lookup_all_terms(spark: SparkSession, path: str, text: str) -> DataFrame:
    """``id`` of the posts in a stored index that hold every word of ``text``; no word matches nothing."""
    query = spark.range(1).select(F.explode(F.array_distinct(tokens(F.lit(text)))).alias("term"))
    wanted = [tuple(r) for r in query.select("term", shelf_of(F.col("term"))).collect()]  # the query's own words
    index = spark.read.schema("term string, tweet_id bigint, pos int, shelf int").parquet(path)
    held = index.where(F.col("shelf").isin(sorted({shelf for _, shelf in wanted}) or [-1]))
    return posts_with_all_terms(held, [term for term, _ in wanted]).withColumnRenamed("tweet_id", "id")


def posts_with_all_terms(postings: DataFrame, terms: list[str]) -> DataFrame:
    """Ids of posts holding every term (already tokenized)."""
    wanted = sorted(set(terms))
    if not wanted:
        return postings.select("tweet_id").where(F.lit(False))
    hits = postings.where(F.col("term").isin(wanted)).groupBy("tweet_id").agg(
        F.count_distinct("term").alias("_n")
    )
    return hits.where(F.col("_n") == len(wanted)).select("tweet_id")


def posts_with_phrase(postings: DataFrame, terms: list[str], anchored: bool = False) -> DataFrame:
    """Ids of posts where ``terms`` occur at consecutive positions.

    Each occurrence of the i-th term at position p votes for a phrase start
    at p - i; a start with a vote from every term is a match.
    """
    if not terms:
        return postings.select("tweet_id").where(F.lit(False))
    offsets = postings.sparkSession.createDataFrame(
        [(t, i) for i, t in enumerate(terms)], "term string, _i int"
    )
    votes = postings.where(F.col("term").isin(sorted(set(terms)))).join(F.broadcast(offsets), "term")
    starts = votes.withColumn("_start", F.col("pos") - F.col("_i"))
    if anchored:
        starts = starts.where(F.col("_start") == 0)
    full = starts.groupBy("tweet_id", "_start").agg(F.count_distinct("_i").alias("_n"))
    return full.where(F.col("_n") == len(terms)).select("tweet_id").distinct()
