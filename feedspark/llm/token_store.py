"""A store of token ids with constant-time access by document key.

The store is a Parquet table of shards, in ascending key order.  A shard
holds the raw ids of some consecutive documents and a minimal perfect hash
over their keys: each key has one slot of its own, and the slot holds a
fingerprint of the key and where its ids lie.  Finding a document in its
shard takes two hashes and one comparison, however many documents there are.
"""

from __future__ import annotations

import functools
import zlib
from collections import Counter
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedspark.llm.tables import read_corpus
from feedspark.llm.tokens import tokenizer_json, word_encoder
from feedspark.session import new_run_dir

#: A shard is closed at so many ids or documents, so that it fits in memory many times.
SHARD_TOKENS, SHARD_DOCUMENTS = 1 << 18, 4096
#: Keys that share a displacement, on average.
KEYS_PER_BUCKET = 4
#: A keyed read asks the Parquet files for so many spans of keys at most.
READ_SPANS = 64


@dataclass
class PerfectHash:
    """Slots 0 to n-1 for n distinct keys: each bucket of keys is shifted to free slots."""

    salt: int
    size: int
    shifts: np.ndarray = field(repr=False)

    @staticmethod
    def hashes(keys: list[bytes], salt: int) -> np.ndarray:
        """Four 32-bit hashes for each key: bucket, slot, step and fingerprint."""
        return np.frombuffer(b"".join(xxhash.xxh3_128_digest(k, seed=salt) for k in keys), dtype="<u4").reshape(-1, 4).astype(np.int64)

    @classmethod
    def build(cls, keys: list[bytes]) -> PerfectHash:
        return next(made for salt in count() if (made := cls._attempt(keys, salt)))

    @classmethod
    def _attempt(cls, keys: list[bytes], salt: int) -> PerfectHash | None:
        n = len(keys)
        h, shifts = cls.hashes(keys, salt), np.zeros(n // KEYS_PER_BUCKET + 1, dtype=np.uint32)
        bucket, free, every = h[:, 0] % len(shifts), np.ones(n, dtype=bool), np.arange(n)
        members = np.split(np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=len(shifts)))[:-1])
        for b in sorted(range(len(shifts)), key=lambda b: -len(members[b])):
            if not len(members[b]):
                break
            start, step = h[members[b], 1], h[members[b], 2]
            for turn in range(16):
                base = (start + turn * step) % n
                if len(np.unique(base)) < len(base):
                    continue
                fits = free[(base[:, None] + every) % n].all(axis=0)
                if fits.any():
                    shift = int(fits.argmax())
                    free[(base + shift) % n] = False
                    shifts[b] = turn * n + shift
                    break
            else:
                return None
        return cls(salt, n, shifts)

    def find(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each key, and the fingerprint that it holds if the key is there."""
        h = self.hashes(keys, self.salt)
        shift = self.shifts[h[:, 0] % len(self.shifts)].astype(np.int64)
        return (h[:, 1] + shift // self.size * h[:, 2] + shift % self.size) % self.size, h[:, 3]


def named(keys: list) -> list[bytes]:
    """Distinct names for keys: the key's text and how often it came before."""
    seen: dict = {}
    names = []
    for key in keys:
        names.append(f"{seen.get(key, 0)}:{key!r}".encode())
        seen[key] = seen.get(key, 0) + 1
    return names


def _shard_schema(key: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("part", T.LongType()), T.StructField("number", T.LongType()), T.StructField("first_key", key),
        T.StructField("last_key", key), T.StructField("n_tokens", T.LongType()), T.StructField("keys", T.ArrayType(key)),
        T.StructField("salt", T.LongType()), T.StructField("shifts", T.BinaryType()),
        T.StructField("fingerprints", T.BinaryType()), T.StructField("ends", T.BinaryType()),
        T.StructField("id_bytes", T.IntegerType()), T.StructField("ids", T.BinaryType()),
    ])


def write_store(df: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id",
                text_col: str = "text", parts: int | None = None) -> None:
    """Encode the texts of ``df`` and write them to a new store at ``path``.

    Documents lie in ascending order of ``id_col``, nulls first.  ``end_id``
    closes each one, so a null or empty text is that id alone.  A repeated key
    is stored as often as it occurs.  Other columns are dropped.  Ids take two
    bytes where the vocabulary allows it, else four.
    """
    spark = df.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = _shard_schema(df.schema[id_col].dataType)

    def shards(batches):
        encoder = word_encoder(definition)
        width = 2 if encoder.full.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        end, part, number = np.array([end_id], dtype="<u4").tobytes(), TaskContext.get().partitionId(), count()
        keys, texts, tokens, key_type = [], [], 0, None

        def shard():
            names = named(keys)
            index = PerfectHash.build(names)
            slots, prints = index.find(names)
            fingerprints, ends = np.zeros(len(keys), dtype="<u4"), np.zeros((len(keys), 2), dtype="<u8")
            stops = np.cumsum([len(t) // 4 for t in texts])
            fingerprints[slots] = prints
            ends[slots, 0], ends[slots, 1] = np.concatenate([[0], stops[:-1]]), stops
            ids = np.frombuffer(b"".join(texts), dtype="<u4").astype(f"<u{width}").tobytes()
            row = [part, next(number), keys[0], keys[-1], tokens, keys, index.salt, index.shifts.astype("<u4").tobytes(),
                   fingerprints.tobytes(), ends.tobytes(), width, ids]
            types = [pa.int64(), pa.int64(), key_type, key_type, pa.int64(), pa.list_(key_type), pa.int64(),
                     pa.binary(), pa.binary(), pa.binary(), pa.int32(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], schema.names)

        for batch in batches:
            key_type = batch.schema.field(0).type
            for at in range(0, batch.num_rows, 512):
                for key, text in zip(*(c.to_pylist() for c in batch.slice(at, 512).columns), strict=True):
                    keys.append(key)
                    texts.append(encoder.encode(text) + end)
                    tokens += len(texts[-1]) // 4
                    if tokens >= SHARD_TOKENS or len(keys) >= SHARD_DOCUMENTS:
                        yield shard()
                        keys, texts, tokens = [], [], 0
        if keys:
            yield shard()

    ordered = (df.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
               .repartitionByRange(parts, "key").sortWithinPartitions("key"))
    ordered.mapInArrow(shards, schema).write.option("compression", "zstd").parquet(path)


@functools.lru_cache(maxsize=1)
def _index(salt: int, size: int, shifts: bytes) -> PerfectHash:
    return PerfectHash(salt, size, np.frombuffer(shifts, dtype="<u4"))


def look_up(shard: dict, names: list[bytes]) -> list[bytes | None]:
    """The ids (little-endian unsigned 32-bit) under each name; null where the shard lacks it."""
    slots, prints = _index(shard["salt"], len(shard["keys"]), shard["shifts"]).find(names)
    there = np.frombuffer(shard["fingerprints"], dtype="<u4")[slots] == prints
    ends = np.frombuffer(shard["ends"], dtype="<u8").reshape(-1, 2)[slots]
    ids = np.frombuffer(shard["ids"], dtype=f"<u{shard['id_bytes']}")
    return [ids[a:b].astype("<u4").tobytes() if ok else None for ok, (a, b) in zip(there, ends.astype(int), strict=True)]


def _read(store: DataFrame, value: T.DataType, arrow: pa.DataType, wanted: list | None, convert) -> DataFrame:
    schema = T.StructType([
        T.StructField("part", T.LongType()), T.StructField("number", T.LongType()),
        T.StructField("place", T.LongType()), T.StructField("key", store.schema["first_key"].dataType),
        T.StructField("n_tokens", T.LongType()), T.StructField("value", value),
    ])

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                shard = batch.slice(row, 1).to_pylist()[0]
                keys = shard["keys"]
                if wanted is not None:
                    held = Counter(keys)
                    keys = [k for k in wanted for _ in range(held[k])]
                found = [(i, k, v) for i, (k, v) in enumerate(zip(keys, look_up(shard, named(keys)), strict=True)) if v is not None]
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard["part"]] * len(found), pa.int64()), pa.array([shard["number"]] * len(found), pa.int64()),
                    pa.array([i for i, _, _ in found], pa.int64()), pa.array([k for _, k, _ in found], batch.schema.field("first_key").type),
                    pa.array([len(v) // 4 for *_, v in found], pa.int64()), pa.array([convert(v) for *_, v in found], arrow),
                ], schema.names)

    return store.mapInArrow(run, schema)


def fetch(spark: SparkSession, path: str, keys: list) -> DataFrame:
    """``key``, ``n_tokens`` and ``ids`` of the documents under ``keys``; unknown and null keys give no row.

    Parquet skips files and row groups outside the wanted keys' spans; of the
    rest, only shards whose key range holds a wanted key are opened.  Of a
    repeated key, every document comes.
    """
    store, keys = spark.read.parquet(path), sorted({k for k in keys if k is not None})
    # Null keys come first, so a shard that begins with one has no lower end.
    inside = lambda k: (F.isnull("first_key") | (k >= F.col("first_key"))) & (k <= F.col("last_key"))
    near = F.exists(F.array(*map(F.lit, keys)), inside) if keys else F.lit(False)
    # Plain comparisons reach the files, which the exact test does not.
    width = -(-len(keys) // READ_SPANS) or 1
    spans = [(keys[i], keys[min(i + width, len(keys)) - 1]) for i in range(0, len(keys), width)]
    reach = [(F.col("last_key") >= low) & (F.isnull("first_key") | (F.col("first_key") <= high)) for low, high in spans]
    near = functools.reduce(Column.__or__, reach, F.lit(False)) & near
    found = _read(store.where(near), T.BinaryType(), pa.binary(), keys, lambda ids: ids)
    return found.select("key", "n_tokens", F.col("value").alias("ids"))


def contents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``key``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    Each document is looked up in its shard's index by its key.
    """
    store = spark.read.parquet(path)
    documents = _read(store, T.LongType(), pa.int64(), None, zlib.crc32)
    # Ids before each shard: sums over the parts, then inside each part; then inside each shard.
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = store.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    shards = store.select("part", "number", before(Window.partitionBy("part").orderBy("number")).alias("shard_start"))
    starts = shards.join(parts, "part").select("part", "number", (F.col("part_start") + F.col("shard_start")).alias("shard_start"))
    inside = before(Window.partitionBy("part", "number").orderBy("place"))
    return documents.withColumn("inside", inside).join(starts, ["part", "number"]).select(
        "key", (F.col("shard_start") + F.col("inside")).alias("start"), "n_tokens", F.col("value").alias("ids_crc32"))


def stored_tokens_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the ids of all ``documents`` to a store, and read every document back from it."""
    path = f"{new_run_dir(spark, 'token-store')}.parquet"
    write_store(read_corpus(spark, base, "documents"), path, tokenizer_json("word_bpe_49k.json"), end_id=1)
    return contents(spark, path).withColumnRenamed("key", "doc_id")
