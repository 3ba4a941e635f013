"""Vectors as short codes: each part names its nearest codebook entry.

Components become integers, so distances, means and ties are exact.  Which
entry is nearest is looked up by place: space is cut into coarse cells, and
for each cell that holds a part, the entries that can be nearest anywhere in it
are worked out once.  An entry drops out when even its smallest distance to the
cell's box exceeds another one's largest.  Only what is left is compared with
the parts themselves.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm.tables import read_corpus, stored

#: Steps that a component of 1 is cut into.
SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: A cell is this many steps wide, given as a power of two.
CELL_BITS = 5
#: Cells remembered for each part in each task; beyond that the table starts anew.
CELLS = 1 << 16
#: Components are held to this size in steps, so that sums of squares fit 64 bits.
LARGEST = 1 << 26


class NearestEntry:
    """Finds the nearest entry of one part's codebook, and remembers candidates by cell."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.known: dict[bytes, np.ndarray] = {}

    def _candidates(self, cells: np.ndarray) -> list[np.ndarray]:
        """For each cell, ascending, the entries not beaten by another one everywhere in it."""
        low = (cells << CELL_BITS)[:, None, :]
        high = low + (1 << CELL_BITS) - 1
        outside = np.maximum(0, np.maximum(low - self.entries, self.entries - high))
        across = np.maximum(np.abs(self.entries - low), np.abs(self.entries - high))
        nearest, farthest = (np.square(side).sum(axis=2) for side in (outside, across))
        return [np.flatnonzero(row) for row in nearest <= farthest.min(axis=1, keepdims=True)]

    def __call__(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest entry, the lower index in a tie, and the squared distance."""
        cells = np.ascontiguousarray(rows >> CELL_BITS)
        named = cells.view(np.dtype((np.void, cells.itemsize * cells.shape[1]))).ravel()
        _, first, cell = np.unique(named, return_index=True, return_inverse=True)
        keys = [named[i].tobytes() for i in first]
        if len(self.known) > CELLS:
            self.known.clear()
        fresh = [k for k, key in enumerate(keys) if key not in self.known]
        for at in range(0, len(fresh), 4096):
            some = fresh[at:at + 4096]
            self.known.update(zip((keys[k] for k in some), self._candidates(cells[first[some]]), strict=True))
        lists = [self.known[key] for key in keys]
        widths = np.array([len(x) for x in lists])[cell]
        starts = np.concatenate([[0], np.cumsum([len(x) for x in lists])])[cell]
        flat = np.concatenate(lists)
        best, distance = np.zeros(len(rows), np.int64), np.full(len(rows), np.iinfo(np.int64).max)
        for k in range(widths.max()):
            left = np.flatnonzero(widths > k)
            entry = flat[starts[left] + k]
            found = np.square(rows[left] - self.entries[entry]).sum(axis=1)
            closer = found < distance[left]
            best[left[closer]], distance[left[closer]] = entry[closer], found[closer]
        return best, distance


def in_steps(vector: str) -> F.Column:
    """A vector's components as whole steps, rounded down."""
    step = lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * SCALE))).cast("int")
    return F.transform(F.col(vector), step)


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)


def _refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every entry moved to the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = books.shape

    def run(batches):
        nearest = [NearestEntry(book) for book in books]
        sums, counts = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _rows(batch.column(0), parts * width)
            for p in range(parts):
                part = rows[:, p * width:(p + 1) * width]
                best, _ = nearest[p](part)
                counts[p] += np.bincount(best, minlength=entries)
                np.add.at(sums[p], best, part)
        some = np.argwhere(counts)
        columns = [some[:, 0], some[:, 1], counts[counts > 0]]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c) for c in columns), pa.array(list(sums[counts > 0]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    tasks = vectors.select("steps").mapInArrow(run, "part bigint, entry bigint, n bigint, sums array<bigint>")
    total = tasks.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", i)) for i in range(width))).alias("sums"))
    books = books.copy()
    for row in total.collect():  # one row for each used entry
        books[row["part"], row["entry"]] = [s // row["n"] for s in row["sums"]]
    return books


def _coded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    parts, _, width = books.shape

    def run(batches):
        nearest = [NearestEntry(book) for book in books]
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _rows(batch.column(2), parts * width)
            found = [nearest[p](rows[:, p * width:(p + 1) * width]) for p in range(parts)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            error = reduce(np.add, [distance for _, distance in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                ["id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.select("id", "label", "steps").mapInArrow(
        run, f"id {kinds['id']}, label {kinds['label']}, code binary, error bigint")


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the errors summed over equal labels (nulls are equal).

    Frequent labels, fewer than there are partitions, meet their rows by a
    broadcast, so no label gathers its rows in one task.
    """
    sums = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n")), "labels")
    total = sums.agg(F.sum("n")).first()[0] or 0
    partitions = int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    often = F.col("n") > total / partitions
    named = lambda some: some.select(F.col("label").alias("same"), "label_error")
    same = F.col("label").eqNullSafe(F.col("same"))
    frequent, rare = named(sums.where(often)), named(sums.where(~often))
    return coded.join(F.broadcast(frequent), same).drop("same").unionByName(
        coded.join(F.broadcast(frequent), same, "left_anti").join(rare, same).drop("same"))


def compress(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array of (part, entry, component).

    The first column of codes is ``id_col``, then come ``label``, ``code`` (a
    byte for each part), ``error`` (squared distance between the vector and
    what its code stands for, in steps of 1/256) and ``label_error``.  Rows
    whose vector is null, empty or holds a null or non-finite component are
    dropped; other columns are, too.  Repeated rows are coded as often as they
    occur.  Codebooks start from the vectors with the smallest ids; with fewer
    vectors than ``entries`` they are shorter, and an empty table gives no rows.
    Components beyond 2^18 count as that size.  All vectors need one length
    that ``parts`` divides; others raise a ValueError.
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = df.where((F.size(v) > 0) & F.coalesce(finite, F.lit(False)))
    vectors = stored(good.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), in_steps(vector_col).alias("steps")), "steps")
    shortest, longest = vectors.agg(F.min(F.size("steps")), F.max(F.size("steps"))).first()
    if shortest != longest or (shortest or 0) % parts:
        raise ValueError(f"vectors have {shortest} to {longest} components; one number is needed that {parts} divides")
    first = [r["steps"] for r in vectors.orderBy("id", "steps").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2) if first else np.zeros((parts, 0, 1), np.int64)
    for _ in range(rounds if first else 0):
        books = _refined(vectors, books)
    coded = stored(_coded(vectors, books), "codes")
    return with_label_error(coded).withColumnRenamed("id", id_col), books


def compressed_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """Codes and errors of all ``embeddings``, with a digest of the codebooks."""
    coded, books = compress(read_corpus(spark, base, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
