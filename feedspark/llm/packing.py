"""Packing tokenised documents into training sequences.

Every example takes up tokens, a segment and loss-bearing tokens of the
sequence that holds it, and a sequence is limited in all three.  This is
vector bin packing: an open sequence takes, among the waiting examples that
still fit, the one whose demand has the largest dot product with what the
sequence has left.  When nothing fits, an example is cut so that the
sequence ends full.

Packing is local to a task, so no text or token leaves the task that read it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedspark.llm.tables import read_corpus
from feedspark.llm.tokens import tokenizer_json, word_encoder

ID_BYTES = 4


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold, and how examples wait and are cut."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048
    #: Examples that wait for a sequence at the same time in one task.
    waiting: int = 512
    #: Smaller gaps at a sequence's end are padded, not filled by cutting.
    least_cut: int = 16


class Packer:
    """Packs the examples of one task; finished pieces gather in ``done``."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence = limits, first_sequence
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.float64)
        self.demand = np.zeros((limits.waiting + 1, 3))
        self.waiting: list[tuple] = []  # (key, start, ids, tokens of the document, tokens without loss)
        self.done: list[tuple] = []
        self.done_bytes = 0

    def add(self, key, ids: bytes, context: int = 0) -> None:
        """One example; its first ``context`` tokens bear no loss."""
        total, start = len(ids) // ID_BYTES, 0
        whole = min(self.limits.tokens, self.limits.loss_tokens)
        while total - start >= whole:
            self._place([(key, start, ids[start * ID_BYTES:(start + whole) * ID_BYTES], total, 0)])
            start += whole
        if start < total:
            self._wait((key, start, ids[start * ID_BYTES:], total, max(0, context - start)))
            while len(self.waiting) >= self.limits.waiting:
                self._fill()

    def close(self) -> None:
        while self.waiting:
            self._fill()

    def _wait(self, example: tuple) -> None:
        length = len(example[2]) // ID_BYTES
        self.demand[len(self.waiting)] = length, 1, max(0, length - example[4])
        self.waiting.append(example)

    def _take(self, k: int) -> tuple:
        example, last = self.waiting[k], self.waiting.pop()
        if k < len(self.waiting):
            self.waiting[k] = last
            self.demand[k] = self.demand[len(self.waiting)]
        return example

    def _fill(self) -> None:
        """Build one sequence from the waiting examples."""
        left, chosen = self.capacity.copy(), []
        while self.waiting and left.min() >= 1:
            demand = self.demand[:len(self.waiting)]
            value = demand @ (left / self.capacity ** 2)
            value[(demand > left).any(axis=1)] = -1
            best = int(value.argmax())
            if value[best] >= 0:
                left -= demand[best]
                chosen.append(self._take(best))
                continue
            gap = int(min(left[0], left[2]))
            if gap >= self.limits.least_cut:
                key, start, ids, total, context = self._take(int(demand[:, 0].argmax()))
                if len(ids) > gap * ID_BYTES:
                    chosen.append((key, start, ids[:gap * ID_BYTES], total, context))
                    ids, start, context = ids[gap * ID_BYTES:], start + gap, max(0, context - gap)
                self._wait((key, start, ids, total, context))
            break
        self._place(chosen)

    def _place(self, examples: list[tuple]) -> None:
        offset = 0
        for key, start, ids, total, _ in examples:
            length = len(ids) // ID_BYTES
            self.done.append((key, start, length, ids, total, self.sequence, offset))
            self.done_bytes += len(ids)
            offset += length
        self.sequence += 1


def pack(df: DataFrame, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
         context_col: str | None = None, limits: Limits = Limits()) -> DataFrame:
    """Pack the texts of ``df`` into sequences; one row for each piece of a document.

    ``definition`` is the text of a tokenizer file; ``end_id`` closes every
    document, so a null or empty text is the end id alone.  ``context_col``
    names a column with the number of leading tokens that bear no loss, as a
    prompt does (null or absent: 0).

    Returns ``id_col``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Other columns are
    dropped; repeated rows are packed as often as they occur; null keys stay
    null; an empty table gives no rows.
    """
    key_type = df.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("key", key_type), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])
    end = int(end_id).to_bytes(ID_BYTES, "little")

    def run(batches):
        encoder = word_encoder(definition)
        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        arrow = None

        def finished():
            columns = list(zip(*packer.done, strict=True)) or [()] * 7
            packer.done, packer.done_bytes = [], 0
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow, strict=True)], schema.names)

        for batch in batches:
            arrow = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            for key, text, context in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                packer.add(key, encoder.encode(text) + end, max(0, context or 0))
                if packer.done_bytes > 4 << 20:
                    yield finished()
        packer.close()
        if packer.done:
            yield finished()

    context = F.col(context_col).cast("bigint") if context_col else F.lit(0).cast("bigint")
    packed = df.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"), context.alias("context"))
    return packed.mapInArrow(run, schema).withColumnRenamed("key", id_col)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    packed = pack(docs, tokenizer_json("word_bpe_49k.json"), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def packed_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 2,048 tokens."""
    return packed_pieces(read_corpus(spark, base, "documents"))
