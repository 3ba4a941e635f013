"""A uniform random shuffle of a table into shards of equal size.

The shuffle follows a communication matrix: how many rows go from each block
of the input to each shard.  In a uniform permutation these counts follow the
multivariate hypergeometric distribution, so they are drawn first, exactly.
Each block then permutes its rows and deals them out by its line of the
matrix, rows move to their shards, and every shard permutes what it got.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from random import Random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.llm.tables import fresh_name, read_corpus

#: Rows that one block holds at most, about.
BLOCK_ROWS = 200_000
#: Half the width of the counts considered in a draw, in standard deviations: what is outside has a chance below 1e-30.
WIDTH = 12


def hypergeometric(random: Random, marked: int, others: int, drawn: int) -> int:
    """How many of ``drawn`` rows are marked, if ``marked`` of all are.

    Inverts the distribution function, whose terms follow from the most
    likely count by their ratios.
    """
    total = marked + others
    low, high = max(0, drawn - others), min(drawn, marked)
    if low == high:
        return low
    mode = min(high, max(low, (drawn + 1) * (marked + 1) // (total + 2)))
    deviation = math.sqrt(drawn * (marked / total) * (others / total) * (total - drawn) / max(1, total - 1))
    reach = int(WIDTH * deviation) + 40
    low, high = max(low, mode - reach), min(high, mode + reach)
    up, down = [1.0], []
    for k in range(mode, high):
        up.append(up[-1] * ((marked - k) * (drawn - k) / ((k + 1) * (others - drawn + k + 1))))
    weight = 1.0
    for k in range(mode, low, -1):
        weight *= k * (others - drawn + k) / ((marked - k + 1) * (drawn - k + 1))
        down.append(weight)
    sums, so_far = [], 0.0
    for weight in [*reversed(down), *up]:
        so_far += weight
        sums.append(so_far)
    return low + min(bisect_left(sums, random.random() * so_far), len(sums) - 1)


def communication_matrix(blocks: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows from each block to each shard, for a uniform shuffle into shards that differ by one row at most."""
    random, total = Random(seed), sum(blocks)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = []
    for rows in blocks:
        line, left, others = [], rows, sum(room)
        for k in range(shards):
            others -= room[k]
            line.append(hypergeometric(random, room[k], others, left))
            left -= line[-1]
            room[k] -= line[-1]
        matrix.append(line)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, id_col: str = "doc_id", seed: int = 0,
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` with its ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Every assignment of rows to slots is equally likely over the seeds, up to
    the quality of a 64-bit hash of the seed and the row.  Shards differ by one row at most.
    ``id_col`` should tell rows apart: rows that share it fall into one block.
    Equal rows are interchangeable and keep their number; null ids are
    treated as a value; an empty table stays empty.  Columns ``shard`` and
    ``slot`` are replaced.
    """
    spark, df = df.sparkSession, df.drop("shard", "slot")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain = [c for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    chance = lambda turn: F.xxhash64(F.lit(f"{seed}:{turn}"), F.col(id_col))
    n_blocks = max(4 * tasks, -(-df.count() // block_rows))
    block, rank, line, part, before = (fresh_name(df, x) for x in ("block", "rank", "line", "part", "before"))

    # One number for each block: what the matrix is drawn from.
    with_block = df.withColumn(block, F.pmod(chance("block"), F.lit(n_blocks)))
    sizes = dict(with_block.groupBy(block).count().toLocalIterator())
    names = sorted(sizes)
    matrix = communication_matrix([sizes[b] for b in names], shards, seed)
    lines = [(b, [sum(counts[:k + 1]) for k in range(shards)]) for b, counts in zip(names, matrix, strict=True)]
    table = spark.createDataFrame(lines, f"{block} bigint, {line} array<bigint>")

    # Equal ids are told apart by the rest of the row, so that a repeated task deals them out alike.
    order = lambda turn: [chance(turn), F.col(id_col), F.xxhash64(*plain)]
    dealt = (with_block.withColumn(rank, F.row_number().over(Window.partitionBy(block).orderBy(*order("deal"))))
             .join(F.broadcast(table), block)
             .withColumn("shard", F.size(F.filter(line, lambda end: end < F.col(rank)))).drop(block, rank, line))

    # A shard is permuted in parts, to which its rows fall at random.
    n_parts = max(1, -(-n_blocks // shards))
    parted = dealt.withColumn(part, F.pmod(chance("part"), F.lit(n_parts)))
    counts = parted.groupBy("shard", part).count()
    earlier = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    inside = F.row_number().over(Window.partitionBy("shard", part).orderBy(*order("slot"))) - 1
    return (parted.withColumn(rank, inside).join(F.broadcast(starts), ["shard", part])
            .withColumn("slot", F.col(before) + F.col(rank)).select(*df.columns, "shard", "slot"))


def sharded_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place after a uniform shuffle of all ``documents`` into 16 shards."""
    docs = read_corpus(spark, base, "documents").select("doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return shuffle_into_shards(docs, 16).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
