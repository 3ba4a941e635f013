"""Distributed ranking and paging.

Every list the registry serves is ordered newest first and cut into pages of
ranks.  A global ``row_number()`` window would pull the whole list into one
task, so ranks are computed the way a distributed sort does it:

1. range-partition on the (group, order) key and sort inside partitions;
2. number rows inside each partition (``monotonically_increasing_id`` keeps
   the partition index in its upper bits and the row index in the lower 33);
3. checkpoint the numbered rows (a reliable checkpoint in the cluster's
   shared ``spark.checkpoint.dir``): the counts and the rows must come from
   one materialization, because two range exchanges may sample different
   bounds; it also cuts the lineage, so a lost executor recomputes nothing
   upstream and gets the same numbers;
4. count rows per (partition, group) -- a table bounded by partitions plus
   groups -- and turn the counts into running offsets;
5. add the offset of the row's (partition, group) to its local index.

A hot group (one query word, one prolific feed) spans many range partitions,
so no task ever holds more than its share of rows.  The order key must be a
total order (end it with a unique id) so that ranks are deterministic and a
recomputed partition after an executor loss gets the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedspark.session import checkpoint_root

# Page-size bounds the registry enforces, and the default page.
MIN_PER_PAGE = 20
MAX_PER_PAGE = 1000

_LOCAL_BITS = 33
# Largest page end served by a single bounded top-k merge.
TOP_K_LIMIT = 100_000


def _partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    group_by: Sequence[str] = (),
    rank_col: str = "rank",
    num_partitions: int | None = None,
    cache_input: bool = False,
) -> DataFrame:
    """Add a 1-based ``rank_col`` by ``order`` within each ``group_by`` group.

    ``order`` must end in a unique column.  Equivalent to
    ``row_number().over(Window.partitionBy(*group_by).orderBy(*order))`` but
    never places a whole group, or the whole table, in one task.

    The range exchange reads its input twice (a sampling pass for the
    bounds, then the shuffle).  With ``cache_input`` the input is kept
    (memory, spilling to disk) for the second read and released once the
    numbered rows are checkpointed: worth it when the input is expensive to
    compute (tokenizing every post), not for a plain scan.
    """
    n = num_partitions or _partitions(df)
    keys = [F.col(g) for g in group_by] + list(order)
    source = df.persist(StorageLevel.MEMORY_AND_DISK) if cache_input else df
    part = source.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    numbered = part.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    checkpoint_root(df.sparkSession)
    numbered = numbered.checkpoint(eager=True)
    if cache_input:
        source.unpersist()
    gcols = [F.col(g) for g in group_by]
    counts = numbered.groupBy("_pid", *group_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    w = Window.partitionBy(*gcols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    if not group_by:
        # At most one row per partition: a proven bound, safe to broadcast.
        offsets = F.broadcast(offsets)
    if group_by:
        renamed = offsets.select("_pid", "_first", "_before", *[F.col(g).alias(f"_g_{g}") for g in group_by])
        cond = numbered["_pid"] == renamed["_pid"]
        for g in group_by:
            cond = cond & numbered[g].eqNullSafe(renamed[f"_g_{g}"])
        joined = numbered.join(renamed, cond, "inner").drop(renamed["_pid"])
        joined = joined.drop(*[f"_g_{g}" for g in group_by])
    else:
        joined = numbered.join(offsets, ["_pid"], "inner")
    ranked = joined.withColumn(
        rank_col, (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("bigint")
    )
    return ranked.drop("_pid", "_local", "_first", "_before")


def newest_first(time_col: str = "dt_ns", id_col: str = "id") -> list[Column]:
    """The registry's list order: time descending, then id descending."""
    return [F.col(time_col).desc(), F.col(id_col).desc()]


def clamp_page(page: Column, per_page: Column) -> tuple[Column, Column]:
    """Page (1 when null or below 1) and size (raised to 20, cut to 1,000)."""
    page_used = F.when(page.isNull() | (page < 1), F.lit(1)).otherwise(page).cast("int")
    per_page_used = (
        F.when(per_page.isNull() | (per_page < MIN_PER_PAGE), F.lit(MIN_PER_PAGE))
        .when(per_page > MAX_PER_PAGE, F.lit(MAX_PER_PAGE))
        .otherwise(per_page)
        .cast("int")
    )
    return page_used, per_page_used


def rank_band(page_used: Column, per_page_used: Column) -> tuple[Column, Column]:
    """First and last rank (1-based, inclusive) of a clamped page."""
    first = (page_used.cast("bigint") - 1) * per_page_used + 1
    last = page_used.cast("bigint") * per_page_used
    return first, last


def page_of(ranked: DataFrame, page: int | None = 1, per_page: int | None = MIN_PER_PAGE,
            rank_col: str = "rank") -> DataFrame:
    """Rows of a ranked list that fall on one page, with clamping applied."""
    p, s = clamp_page(F.lit(page).cast("int"), F.lit(per_page).cast("int"))
    first, last = rank_band(p, s)
    return ranked.where(F.col(rank_col).between(first, last))


def top_page(df: DataFrame, order: Sequence[Column], page: int | None = 1,
             per_page: int | None = MIN_PER_PAGE, rank_col: str = "rank") -> DataFrame:
    """One page of ``df`` in ``order`` as a top-k: no full sort, no full shuffle.

    Each partition keeps only its best ``page * per_page`` rows before the
    merge (``TakeOrderedAndProject``), so the cost is a scan plus a bounded
    merge.  Ranks are numbered over that bounded set only.
    """
    p = 1 if page is None or page < 1 else int(page)
    s = MIN_PER_PAGE if per_page is None or per_page < MIN_PER_PAGE else min(int(per_page), MAX_PER_PAGE)
    k = p * s
    if k > TOP_K_LIMIT:
        # A deep page: number the whole list in parallel instead of merging k rows in one task.
        return page_of(rank_rows(df, order, rank_col=rank_col), p, s, rank_col)
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.where(F.col(rank_col) > (p - 1) * s)
