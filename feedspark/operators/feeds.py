"""Landed feed fetches: classification, line splitting and post parsing.

A fetch lands as one ``responses`` row.  A 200 answer with a ``text/plain``
content type is *usable*; its body is lines of ``timestamp TAB body``, ``#``
comments and blanks.  Rows that landed twice (same ``fetch_id``) are one
fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedspark.functions.binding import let
from feedspark.functions.text import unicode_trim
from feedspark.functions.times import parse_rfc3339_ns

PARSED, UNCHANGED, ERROR = "parsed", "unchanged", "error"


def distinct_fetches(responses: DataFrame) -> DataFrame:
    """One row per ``fetch_id``: whole-row copies collapse."""
    return responses.dropDuplicates(["fetch_id"])


def is_usable(status: Column, content_type: Column) -> Column:
    """Status 200 with a content type containing ``text/plain`` (case-sensitive)."""
    return F.coalesce((status == 200) & content_type.contains("text/plain"), F.lit(False))


def outcome(status: Column, content_type: Column) -> Column:
    """``unchanged`` for 304, ``parsed`` for a usable answer, else ``error``."""
    return (
        F.when(status == 304, F.lit(UNCHANGED))
        .when(is_usable(status, content_type), F.lit(PARSED))
        .otherwise(F.lit(ERROR))
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """``fetch_id, user_id, outcome`` per distinct fetch."""
    return distinct_fetches(
        responses.select("fetch_id", "user_id", "status", "content_type")
    ).select("fetch_id", "user_id", outcome(F.col("status"), F.col("content_type")).alias("outcome"))


def usable_responses(responses: DataFrame) -> DataFrame:
    """Distinct usable fetches.  The filter runs before the de-duplication
    shuffle and is pushed into the Parquet scan."""
    usable = responses.where(is_usable(F.col("status"), F.col("content_type")))
    return distinct_fetches(usable)


def feed_lines(fetches: DataFrame, keep: tuple[str, ...] = ("fetch_id", "user_id")) -> DataFrame:
    """Candidate post lines of feed texts.

    Splits ``content`` on LF (``line_no`` is the 0-based index), trims
    Unicode white space (CR goes; a byte-order mark stays and spoils its
    line) and skips empty and ``#`` lines.  Adds ``line``, ``ts_text`` (before
    the first TAB) and ``body`` (after it, later TABs kept; empty if none).
    """
    exploded = fetches.select(
        *keep, F.posexplode(F.split(F.col("content"), "\n")).alias("line_no", "raw")
    )
    split = exploded.withColumn("_l", let(unicode_trim(F.col("raw")), _split_line)).drop("raw")
    kept = split.where((F.col("_l.line") != "") & ~F.col("_l.line").startswith("#"))
    return kept.select(
        *keep,
        F.col("line_no").cast("int").alias("line_no"),
        F.col("_l.line").alias("line"),
        F.col("_l.ts_text").alias("ts_text"),
        F.col("_l.body").alias("body"),
    )


def _split_line(line: Column) -> Column:
    tab = F.instr(line, "\t")
    return F.struct(
        line.alias("line"),
        F.when(tab > 0, F.substring(line, 1, tab - 1)).otherwise(line).alias("ts_text"),
        F.when(tab > 0, F.substring(line, tab + 1, 1 << 30)).otherwise(F.lit("")).alias("body"),
    )


def parse_feeds(responses: DataFrame, keep: tuple[str, ...] = ("fetch_id", "user_id")) -> DataFrame:
    """Posts of usable fetches: ``fetch_id, user_id, line_no, dt_ns, body``."""
    lines = feed_lines(usable_responses(responses), keep)
    parsed = lines.withColumn("dt_ns", parse_rfc3339_ns(F.col("ts_text")))
    return parsed.where(F.col("dt_ns").isNotNull()).select(*keep, "line_no", "dt_ns", "body")


def feed_line_rejects(responses: DataFrame) -> DataFrame:
    """Post-like lines of usable fetches whose timestamp is not RFC 3339."""
    lines = feed_lines(usable_responses(responses))
    bad = lines.where(parse_rfc3339_ns(F.col("ts_text")).isNull())
    return bad.select("fetch_id", "line_no", "line", F.lit("bad_timestamp").alias("reason"))


def timestamp_texts(responses: DataFrame) -> DataFrame:
    """Distinct timestamp fields of all fetched feed lines, with their parse."""
    with_content = distinct_fetches(responses.where(F.col("content").isNotNull()).select("fetch_id", "content"))
    lines = feed_lines(with_content, keep=("fetch_id",))
    texts = lines.select("ts_text").distinct()
    return texts.select("ts_text", parse_rfc3339_ns(F.col("ts_text")).alias("dt_ns"))


def feed_health(responses: DataFrame) -> DataFrame:
    """Per feed: fetch counts by outcome, parsed posts, and the latest outcome."""
    fetches = distinct_fetches(
        responses.select("fetch_id", "user_id", "status", "content_type", "fetched_ns")
    ).withColumn("outcome", outcome(F.col("status"), F.col("content_type")))
    summary = fetches.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("outcome") == PARSED, 1)).alias("parsed"),
        F.count(F.when(F.col("outcome") == UNCHANGED, 1)).alias("unchanged"),
        F.count(F.when(F.col("outcome") == ERROR, 1)).alias("errors"),
        F.max("fetched_ns").alias("last_fetched_ns"),
        F.max_by(F.col("outcome"), F.struct("fetched_ns", "fetch_id")).alias("last_outcome"),
    )
    posts = parse_feeds(responses).groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"))
    return summary.join(posts, "user_id", "left").select(
        "user_id", "fetches", "parsed", "unchanged", "errors",
        F.coalesce(F.col("posts"), F.lit(0)).cast("bigint").alias("posts"),
        "last_fetched_ns", "last_outcome",
    )
