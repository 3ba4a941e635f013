"""Post maintenance: de-duplication, entity flags, id assignment, inserts.

A post's identity is (user_id, dt_ns, body): the same user and time with
another body is an edit (a new post); the same body at another nanosecond is
another post.  Inserts are idempotent: stored posts keep their id and hidden
status, so replaying a sync adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedspark.functions.text import has_mention, has_tag
from feedspark.operators.ranking import rank_rows

POST_KEY = ["user_id", "dt_ns", "body"]
TWEET_COLUMNS = ["id", "user_id", "dt_ns", "body", "contains_mentions", "contains_tags", "hidden"]


def dedup_posts(parsed: DataFrame) -> DataFrame:
    """One row per post key with its first (fetch_id, line_no) and copy count.

    A hash aggregate with map-side partial aggregation: a feed fetched many
    times collapses on each executor before the shuffle.
    """
    agg = parsed.groupBy(*POST_KEY).agg(
        F.min(F.struct("fetch_id", "line_no")).alias("_first"),
        # Fetches are already distinct, so each (fetch_id, line_no) occurs once.
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select(
        *POST_KEY,
        F.col("_first.fetch_id").alias("first_fetch_id"),
        F.col("_first.line_no").alias("first_line_no"),
        "copies",
    )


def flag_entities(posts: DataFrame, body: str = "body") -> DataFrame:
    """Add ``contains_mentions`` and ``contains_tags`` computed from the body."""
    return posts.withColumn("contains_mentions", has_mention(F.col(body))).withColumn(
        "contains_tags", has_tag(F.col(body))
    )


def max_id(table: DataFrame, id_col: str = "id") -> Column:
    """Scalar subquery: the largest id in ``table`` (0 when empty)."""
    return table.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()


def assign_ids(rows: DataFrame, start_after: Column, order: Sequence[Column],
               id_col: str = "id") -> DataFrame:
    """Dense ids ``start_after + 1 ...`` in ``order`` (a deterministic total order).

    The rows to number are usually the result of parsing and anti-joining
    (costly), so they are kept for the ranking's second pass.
    """
    ranked = rank_rows(rows, order, rank_col="_rank", cache_input=True)
    return ranked.withColumn(id_col, (start_after + F.col("_rank")).cast("bigint")).drop("_rank")


def new_posts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Distinct incoming post keys not present in ``stored``.

    Only stored posts of authors that occur in the batch can match, so the
    stored side is first cut to those authors (a semi-join on the batch's
    distinct author ids, broadcast when small): a micro-batch with a few
    feeds does not shuffle the whole table.
    """
    keys = incoming.select(*POST_KEY).distinct()
    authors = incoming.select("user_id").distinct()
    candidates = stored.select(*POST_KEY).join(authors, "user_id", "left_semi")
    return keys.join(candidates, POST_KEY, "left_anti")


def insert_posts(stored: DataFrame, incoming: DataFrame, id_floor: Column | None = None) -> DataFrame:
    """Rows to append to ``stored``: new posts with ids, flags and hidden 0.

    Ids are greater than every stored id (and than ``id_floor`` when given),
    so they never collide with posts that were stored and later deleted.
    An empty input gives no rows.
    """
    fresh = new_posts(stored, incoming)
    start = max_id(stored)
    if id_floor is not None:
        start = F.greatest(start, id_floor)
    with_ids = assign_ids(fresh, start, [F.col("user_id"), F.col("dt_ns"), F.col("body")])
    flagged = flag_entities(with_ids).withColumn("hidden", F.lit(0))
    return flagged.select(*TWEET_COLUMNS)


def append_posts(stored: DataFrame, added: DataFrame) -> DataFrame:
    """The next snapshot of the tweets table."""
    return stored.select(*TWEET_COLUMNS).unionByName(added.select(*TWEET_COLUMNS))
