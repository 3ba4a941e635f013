"""Near-duplicate vectors by cosine, compared in tiles.

Vectors are turned so that their principal components come first.  Two tiles
are compared on the leading components alone; what the others can add is
bounded by the norms of the rest, and only pairs that can still reach the
threshold go on to the next components.  Pairs that remain are decided in
double precision.  Tiles follow the first component, and tiles too far apart
on it never meet.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm.components import connected
from feedspark.llm.forest import roots
from feedspark.llm.tables import read_corpus, stored

TILE = 2048
#: Margin for rounding while pairs are compared in single precision.
MARGIN = 1e-4


def usable(vector: str) -> "F.Column":
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(v, lambda x: x != 0)


def units(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of norm 1."""
    rows = np.array(column.to_pylist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of huge or tiny components stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Axes as columns and their shares of the squared norm, the largest first."""
    def run(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = units(batch.column(0))
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["moments"])

    total = np.zeros((size, size))
    for row in vectors.select("vector").mapInArrow(run, "moments binary").toLocalIterator():
        total += np.frombuffer(row["moments"]).reshape(size, size)
    values, axes = np.linalg.eigh(total)
    return axes[:, ::-1], np.maximum(values[::-1], 0) / max(values.sum(), 1e-300)


def steps_of(shares: np.ndarray, threshold: float) -> list[int]:
    """After how many components to stop and look.

    First where unrelated vectors mostly fall short of the threshold: what is
    left, and 3.5 deviations of the product so far, stay below it.
    """
    short = 1 - np.cumsum(shares) + 3.5 * np.sqrt(np.cumsum(shares ** 2)) < threshold
    first = int(short.argmax()) + 1 if short.any() else len(shares)
    return sorted({first, (first + len(shares)) // 2, len(shares)})


def linked(left: np.ndarray, right: np.ndarray, steps: list[int], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` (turned, of norm 1) whose cosine reaches the threshold."""
    first = steps[0]
    rest = lambda x, k: np.sqrt(np.maximum(0, np.einsum("ij,ij->i", x[:, k:], x[:, k:])))
    # One product gives the sum over the leading components and the bound of the rest.
    bound = np.column_stack([left[:, :first], rest(left, first)]).astype(np.float32) @ np.column_stack(
        [right[:, :first], rest(right, first)]).astype(np.float32).T
    near = np.flatnonzero(bound.ravel() >= threshold - MARGIN)
    a, b = near // len(right), near % len(right)
    found = []
    for at in range(0, len(a), 1 << 16):
        i, j = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
        product, done = np.zeros(len(i)), 0
        for step in steps:
            product += np.einsum("ij,ij->i", left[i, done:step], right[j, done:step])
            alive = product + rest(left[i], step) * rest(right[j], step) >= threshold - (1e-12 if step < left.shape[1] else 0)
            i, j, product, done = i[alive], j[alive], product[alive], step
        found.append((i, j))
    return tuple(np.concatenate([np.empty(0, int), *x]) for x in zip(*found, strict=True)) if found else (np.empty(0, int),) * 2


def _tile_links(reps: DataFrame, size: int, threshold: float) -> DataFrame:
    """``rep``, ``links`` (weighted by copies) and ``root``, summed up for each pair of tiles."""
    axes, shares = principal_axes(reps, size)
    steps = steps_of(shares, threshold)
    n_tiles = max(1, math.ceil(reps.count() / TILE))

    def turned(batches):
        for batch in batches:
            if batch.num_rows:
                rows = units(batch.column(2)) @ axes
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(rows[:, 0]), pa.array([r.tobytes() for r in rows], pa.binary())],
                    ["rep", "copies", "place", "row"])

    rows = stored(reps.select("rep", "copies", "vector").mapInArrow(turned, "rep bigint, copies bigint, place double, row binary"), "turned")
    cuts = rows.approxQuantile("place", [k / n_tiles for k in range(1, n_tiles)], 0.1 / n_tiles) if n_tiles > 1 else []
    # Vectors of norm 1 with this cosine are at most so far apart, on every axis.
    reach = math.sqrt(2 - 2 * threshold) + 1e-9
    low = [-math.inf, *cuts]
    high = [*cuts, math.inf]
    partners = [[j for j in range(n_tiles) if low[j] - high[i] <= reach and low[i] - high[j] <= reach] for i in range(n_tiles)]
    # Of two tiles one goes to the other, and each tile about as often as it receives.
    targets = [[j for j in near if j == i or (i + j) % 2 == (i < j)] for i, near in enumerate(partners)]

    def gathered(table: pa.Table) -> pa.Table:
        columns = [np.asarray(table.column(c)).astype("<i8").tobytes() for c in ("rep", "copies")] + [b"".join(table.column("row").to_pylist())]
        return pa.Table.from_arrays([table.column("tile").slice(0, 1), *(pa.array([c], pa.binary()) for c in columns)], ["tile", "ids", "copies", "rows"])

    tile = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut <= F.col("place")))
    tiles = stored(rows.withColumn("tile", tile).groupBy("tile").applyInArrow(gathered, "tile int, ids binary, copies binary, rows binary"), "tiles")
    targeted = tiles.select(F.struct("tile", "ids", "copies", "rows").alias("left"), F.get(F.array(*(F.array(*map(F.lit, t)) for t in targets)), F.col("tile")).alias("targets"))
    # Each task reads the tiles it compares from their table: dealt out by a shuffle, each tile
    # would lie on disk once for every other, which grows with the square of the vectors.
    others = tiles.select(F.struct("tile", "ids", "copies", "rows").alias("right")).hint("shuffle_replicate_nl")
    pairs = targeted.join(others, F.array_contains("targets", F.col("right.tile")))

    def compare(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                left, right = batch.column(0)[k].as_py(), batch.column(1)[k].as_py()
                x, y = (np.frombuffer(s["rows"]).reshape(-1, size) for s in (left, right))
                a, b = linked(x, y, steps, threshold)
                ids, copies = (np.concatenate([np.frombuffer(s[c], dtype="<i8") for s in (left, right)]) for c in ("ids", "copies"))
                if left["tile"] == right["tile"]:
                    a, b = a[a != b], b[a != b]
                    links = np.bincount(a, copies[b], minlength=len(ids))
                else:
                    b = b + len(x)
                    links = np.bincount(a, copies[b], minlength=len(ids)) + np.bincount(b, copies[a], minlength=len(ids))
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(ids[roots(len(ids), a, b)][some])], ["rep", "links", "root"])

    return pairs.select("left", "right").mapInArrow(compare, "rep bigint, links bigint, root bigint")


def near_duplicates(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """For each vector: ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if they have the same number of components and
    their cosine is at least ``threshold``.  ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest id reachable by
    links, and ``kept`` marks the vector with that id.  Vectors that are null,
    all zero, or hold a null or non-finite component link with nothing.  Ids
    are integers that tell vectors apart.  Other columns are dropped.
    """
    all_vectors = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    good = all_vectors.where(usable("vector"))
    # Copies of a vector have one representative, however many there are.
    reps = stored(good.groupBy("vector").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")), "vectors")
    links = None
    for size in sorted(r[0] for r in reps.select(F.size("vector")).distinct().collect()):
        found = _tile_links(reps.where(F.size("vector") == size), size, threshold)
        links = found if links is None else links.unionByName(found)
    if links is None:
        links = reps.select("rep", F.lit(0).cast("bigint").alias("links"), F.col("rep").alias("root"))
    links = stored(links, "links")
    groups = connected(links.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    rated = (reps.join(links.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
             .join(groups, F.col("rep") == F.col("node"), "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")))
    found = all_vectors.join(rated, "vector", "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_duplicate_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of all ``embeddings`` at a cosine of 0.9."""
    return near_duplicates(read_corpus(spark, base, "embeddings"))
