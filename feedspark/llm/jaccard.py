"""Near-duplicate texts by the Jaccard similarity of their word shingles.

The join loses no pair.  It goes from cheap to dear:

1. Shingle hashes of all texts meet by range, which tells in how many texts
   each one occurs.  A text whose shingles are mostly its own has no partner.
2. Of two similar texts, the rarest shingles must have one in common.
   Texts that share one form a group; most groups are small.
3. Inside a group, an inverted index answers a T-occurrence query for each
   text: which texts share the overlap that the threshold requires?  As in
   DivideSkip, short lists are merged and long ones are only probed for the
   texts that the short ones leave.

Equal sets are compared once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedspark.llm.components import connected
from feedspark.llm.tables import fresh_name, read_corpus, stored
from feedspark.llm.tokens import Recent

#: Shingles that are sent together, and that one tile of a large group holds.
CHUNK_SHINGLES, TILE_SHINGLES = 1 << 19, 1 << 21
#: Bytes of text whose shingles make up one range of hashes, which one task counts.
RANGE_BYTES = 1 << 25
#: Up to so many ids are sent to every executor to pick texts; more are joined by a shuffle.
FEW_IDS = 1_000_000


@dataclass(frozen=True)
class Similarity:
    """Words in a shingle, and the least similarity in percent."""

    words: int = 5
    percent: int = 80

    def least_overlap(self, n: int) -> int:
        """Shingles that a set of ``n`` shares with any similar set, at least."""
        return -(-self.percent * n // 100)

    def linked(self, overlap, n, m):
        return 100 * overlap >= self.percent * (n + m - overlap)


#: Words whose hashes a task remembers; hashing anew is cheap.
REMEMBERED_HASHES = 1 << 16
#: What a binary search costs, in list entries read.
PROBE = 16

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class Shingler:
    """Texts to sorted arrays of distinct 64-bit shingle hashes."""

    def __init__(self, words: int):
        self.hashes = Recent(xxhash.xxh3_64_intdigest, REMEMBERED_HASHES)
        self.factors = np.array([xxhash.xxh3_64_intdigest(bytes([k])) | 1 for k in range(words)], dtype=np.uint64)

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
        hashes = np.fromiter(map(self.hashes.__getitem__, words), dtype=np.uint64, count=len(words))
        n = min(len(words), len(self.factors))
        if not n:
            return hashes
        mixed = np.full(len(words) - n + 1, n, dtype=np.uint64)
        for k in range(n):
            mixed += hashes[k:len(words) - n + 1 + k] * self.factors[k]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        return np.unique(mixed ^ (mixed >> np.uint64(29)))


def _batch(schema: list[str], types: list, rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema)


def rare_keys(df: DataFrame, similarity: Similarity, ranges: int) -> DataFrame:
    """``id``, ``n_shingles`` and ``keys`` for each row of ``df`` (id, text).

    ``keys`` are the shared shingles among a text's rarest ones, so similar
    texts have one in common.  They are null where the text can have no partner.
    """
    id_type = df.schema["id"].dataType

    def send(batches):
        """Chunks of texts; each range gets the chunk's hashes in it, with the texts that hold them."""
        shingler, part, chunk = Shingler(similarity.words), TaskContext.get().partitionId() << 32, 0
        ids, sets, held, id_arrow = [], [], 0, pa.int64()

        def rows():
            everything = np.concatenate(sets)
            owner = np.repeat(np.arange(len(sets), dtype=np.uint16), [len(s) for s in sets])
            # The upper half of a hash gives its range, the lower half stands for it there.
            place = ((everything >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            order = np.argsort(place.astype(np.uint32), kind="stable")
            filled, counts = np.unique(place.astype(np.int64), return_counts=True)
            low, owner = everything.astype(np.uint32)[order], owner[order]
            sizes = np.array([len(s) for s in sets], dtype=np.uint32).tobytes()
            # Range 0 also carries the ids, so it comes even without hashes.
            if not len(filled) or filled[0]:
                filled, counts = np.append(0, filled), np.append(0, counts)
            ends = np.cumsum(counts)
            for r, a, b in zip(filled.tolist(), (ends - counts).tolist(), ends.tolist(), strict=True):
                yield r, part + chunk, low[a:b].tobytes(), owner[a:b].tobytes(), ids if not r else None, sizes if not r else None

        names = ["range", "chunk", "hashes", "owners", "ids", "sizes"]
        types = lambda: [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.list_(id_arrow), pa.binary()]
        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for at in range(0, batch.num_rows, 256):
                for key, text in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True):
                    ids.append(key)
                    sets.append(shingler(text))
                    held += len(sets[-1])
                    if held >= CHUNK_SHINGLES or len(ids) == 1 << 16:
                        yield _batch(names, types(), list(rows()))
                        ids, sets, held, chunk = [], [], 0, chunk + 1
        if ids:
            yield _batch(names, types(), list(rows()))

    sent = T.StructType([T.StructField("range", T.IntegerType()), T.StructField("chunk", T.LongType()), T.StructField("hashes", T.BinaryType()),
                         T.StructField("owners", T.BinaryType()), T.StructField("ids", T.ArrayType(id_type)), T.StructField("sizes", T.BinaryType())])

    def count(table: pa.Table) -> pa.Table:
        """In how many texts the hashes of a range occur; each chunk gets back those of two or more."""
        hashes = [np.frombuffer(h.as_py(), dtype="<u4") for h in table.column("hashes")]
        everything = np.concatenate(hashes)
        order = np.argsort(everything, kind="stable")
        ordered = everything[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
        runs = np.diff(np.append(first, len(ordered)))
        texts = np.empty(len(ordered), dtype=np.uint32)
        texts[order] = np.repeat(runs, runs)
        back, at = [], 0
        for h, owners in zip(hashes, table.column("owners"), strict=True):
            shared = texts[at:at + len(h)] > 1
            back.append((h[shared].tobytes(), np.frombuffer(owners.as_py(), dtype="<u2")[shared].tobytes(), texts[at:at + len(h)][shared].tobytes()))
            at += len(h)
        blobs = [pa.array(c, pa.binary()) for c in zip(*back, strict=True)]
        return pa.Table.from_arrays([table.column("range"), table.column("chunk"), *blobs, table.column("ids"), table.column("sizes")], counted.names)

    counted = T.StructType([sent["range"], sent["chunk"], sent["hashes"], sent["owners"], T.StructField("texts", T.BinaryType()), sent["ids"], sent["sizes"]])

    def choose(table: pa.Table) -> pa.Table:
        """For each text of a chunk, the shared ones among its rarest shingles."""
        head = next(i for i, r in enumerate(table.column("range")) if r.as_py() == 0)
        ids, sizes = table.column("ids")[head], np.frombuffer(table.column("sizes")[head].as_py(), dtype="<u4").astype(np.int64)
        blobs = lambda name, kind: [np.frombuffer(x.as_py(), dtype=kind) for x in table.column(name)]
        low, owner, texts = blobs("hashes", "<u4"), np.concatenate(blobs("owners", "<u2")), np.concatenate(blobs("texts", "<u4"))
        keys = np.concatenate([(r.as_py() << 32) + h.astype(np.int64) for r, h in zip(table.column("range"), low, strict=True)])
        shared = np.bincount(owner, minlength=len(sizes))
        partners = (shared >= -(-similarity.percent * sizes // 100)) & (sizes > 0)
        order = np.lexsort((keys, texts, owner))
        keys, ends = keys[order], np.cumsum(shared)
        chosen = []
        for i, n in enumerate(sizes):
            # Shingles that are the text's own come first, and need no key.
            prefix = n - similarity.least_overlap(int(n)) + 1 - (n - shared[i])
            start = ends[i] - shared[i]
            chosen.append(keys[start:start + max(0, prefix)] if partners[i] else None)
        return pa.Table.from_arrays([ids.values, pa.array(sizes), pa.array(chosen, pa.list_(pa.int64()))], ["id", "n_shingles", "keys"])

    found = T.StructType([T.StructField("id", id_type), T.StructField("n_shingles", T.LongType()), T.StructField("keys", T.ArrayType(T.LongType()))])
    return df.mapInArrow(send, sent).groupBy("range").applyInArrow(count, counted).groupBy("chunk").applyInArrow(choose, found)


def divide_skip(sets: list[np.ndarray], similarity: Similarity) -> np.ndarray:
    """Connects sets of hashes: the smallest index in each one's component.

    ``sets`` are distinct.  For each one, lists of the inverted index that are
    longer than most are put aside; merging the others by counting leaves the
    sets that can still reach the required overlap, and these are looked up in
    the long lists by binary search.
    """
    sizes = np.array([len(s) for s in sets])
    by_size = np.argsort(sizes, kind="stable")
    ranked = [sets[i] for i in by_size]
    sizes = sizes[by_size]
    everything = np.concatenate(ranked)
    order = np.argsort(everything, kind="stable")
    everything = everything[order]
    first = np.concatenate([[True], everything[1:] != everything[:-1]])[:len(order)]
    # Numbers of 32 bits, and few of these arrays at a time, keep the index small.
    del everything
    value = np.cumsum(first, dtype=np.int32) - np.int32(1)
    index = np.empty(len(order), dtype=np.int32)
    index[order] = value
    postings = np.repeat(np.arange(len(ranked), dtype=np.int32), sizes)[order]
    del order
    starts, offsets = np.flatnonzero(first), np.append(0, np.cumsum(sizes))
    ends = np.append(starts[1:], len(first))
    places = value.astype(np.int64)
    places *= len(ranked)
    places += postings
    root = np.arange(len(ranked))
    merge = lambda lists, i: np.bincount(np.concatenate([postings[starts[k]:ends[k]] for k in lists]), minlength=len(ranked))[:i]
    for i in range(1, len(ranked)):
        n, smallest = int(sizes[i]), similarity.least_overlap(int(sizes[i]))
        lists = index[offsets[i]:offsets[i + 1]].astype(np.int64)
        lengths = ends[lists] - starts[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        # With L lists aside, a partner is in at least smallest - L of the short ones.
        aside = min(int(smallest / (0.01 * math.log2(max(2, lengths.max())) + 1)), smallest - 1)
        short, long = lists[:n - aside], lists[n - aside:]
        count = merge(short, i)
        partners = np.flatnonzero((count >= smallest - aside) & (sizes[:i] >= smallest))
        if not len(partners):
            continue
        overlap = count[partners]
        if PROBE * len(partners) * len(long) < (ends[long] - starts[long]).sum():
            sought = long[:, None] * len(ranked) + partners
            at = np.minimum(np.searchsorted(places, sought), len(places) - 1)
            overlap = overlap + (places[at] == sought).sum(axis=0)
        elif len(long):
            # With this many sets left, reading the long lists is cheaper than searching them.
            overlap = overlap + merge(long, i)[partners]
        near = partners[similarity.linked(overlap, n, sizes[partners])]
        if len(near):
            root[i] = root[near].min()
            root[np.isin(root, root[near])] = root[i]
    smallest = np.full(len(ranked), len(ranked))
    np.minimum.at(smallest, root, by_size)
    result = np.empty(len(ranked), dtype=np.int64)
    result[by_size] = smallest[root]
    return result


def sized(ids: DataFrame) -> DataFrame:
    """A stored table of ids, to be sent to every executor in a join if it is small."""
    return F.broadcast(ids) if ids.count() <= FEW_IDS else ids


def similar_texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: Similarity = Similarity()) -> DataFrame:
    """For each row of ``df``: ``n_shingles`` and ``component_id``.

    A text's set holds its distinct shingles of five words, A to Z in lower
    case; a shorter text is one shingle.  Texts whose sets have a Jaccard
    similarity of at least 80 percent are linked, and ``component_id`` is the
    smallest id reachable by links.  Null and empty texts have no shingles and
    link with nothing.  Other columns are dropped.  Rows that share an id are
    one node of the graph; a row without an id links with nothing.
    """
    spark = df.sparkSession
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(size // RANGE_BYTES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rated = stored(rare_keys(texts, similarity, ranges), "shingles")

    # Texts that share a rare shingle form a group.
    keyed = rated.where(F.size("keys") > 0).where("id IS NOT NULL").select("id", F.explode("keys").alias("key"))
    firsts = keyed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last").select("key", "first")
    groups = connected(keyed.join(firsts, "key").select(F.col("id").alias("a"), F.col("first").alias("b")))
    groups = stored(groups.select(F.col("node").alias("id"), F.col("component").alias("group")), "groups")

    sets = stored(_hashed(texts.join(sized(groups), "id"), similarity), "sets")
    firsts = sets.groupBy("group", "digest").agg(F.min("id").alias("first"))
    copies = sets.select("id", "group", "digest").join(firsts, ["group", "digest"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    distinct = sets.join(firsts.select(F.col("first").alias("id"), "digest"), ["id", "digest"], "left_semi")
    links = copies.unionByName(_tile_links(distinct, similarity))
    components = connected(links)
    return rated.join(components, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def _hashed(df: DataFrame, similarity: Similarity) -> DataFrame:
    """``id``, ``group``, ``digest``, ``size`` and ``hashes`` of the shingle sets."""
    kind = df.schema["id"].dataType.simpleString()

    def run(batches):
        shingler = Shingler(similarity.words)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = [shingler(t) for t in part.column(2).to_pylist()]
                blobs = [s.tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([xxhash.xxh3_128_digest(b) for b in blobs], pa.binary()),
                     pa.array([len(s) for s in sets], pa.int64()), pa.array(blobs, pa.binary())], ["id", "group", "digest", "size", "hashes"])

    return df.select("id", "group", "text").mapInArrow(run, f"id {kind}, group {kind}, digest binary, size bigint, hashes binary")


def _tile_links(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Edges ``a``, ``b`` that connect similar sets of each group.

    A group too large for one task is cut into tiles, and every two tiles meet in a task.
    """
    kind = sets.schema["id"].dataType.simpleString()
    sizes = sets.groupBy("group").agg(F.count(F.lit(1)).alias("members"), F.sum("size").alias("total")).where("members > 1")
    tiles = F.ceil(F.col("total") / TILE_SHINGLES).cast("int")
    tiled = sets.join(sizes.select("group", tiles.alias("tiles")), "group").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    met = tiled.withColumn("other", other).select(
        "group", F.least("tile", "other").alias("left"), F.greatest("tile", "other").alias("right"), "id", "hashes")

    def link(table: pa.Table) -> pa.Table:
        root = divide_skip([np.frombuffer(h.as_py(), dtype="<u8") for h in table.column("hashes")], similarity)
        some = np.flatnonzero(root != np.arange(len(root)))
        ids = table.column("id")
        return pa.Table.from_arrays([ids.take(pa.array(some)), ids.take(pa.array(root[some]))], ["a", "b"])

    return met.groupBy("group", "left", "right").applyInArrow(link, f"a {kind}, b {kind}")


def similar_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate components of all ``documents``."""
    return similar_texts(read_corpus(spark, base, "documents"))


def distinct_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: that with the smallest id.

    ``docs`` is read several times: pass a table.  Where ids repeat or are
    null, rows are told apart by a number of their own, which takes a copy of
    the table.  A row without an id only stays if its whole component has none.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        larger = similar_texts(docs).where("component_id != doc_id").select("doc_id")
        return docs.join(sized(stored(larger, "duplicates")), "doc_id", "left_anti").select(*docs.columns)
    row = fresh_name(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    linked = similar_texts(numbered, row).where(F.col("component_id") != F.col(row)).select(row, "component_id")
    linked = stored(linked, "linked")
    members = stored(linked.unionByName(linked.select(F.col("component_id").alias(row), "component_id").distinct()), "members")
    ids = numbered.select(row, F.col("doc_id").alias("id")).join(sized(members), row)
    first = ids.groupBy("component_id").agg(F.min(F.struct(F.isnull("id"), "id", row)).alias("first"))
    removed = members.join(first.select(F.col("first")[row].alias(row)), row, "left_anti").select(row)
    return numbered.join(sized(stored(removed, "duplicates")), row, "left_anti").select(*docs.columns)
