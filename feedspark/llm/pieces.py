"""SentencePiece ids of texts, each distinct word segmented once.

SentencePiece marks every space with a character of its own, and a text's
start with one more.  Where no piece of the vocabulary runs from a word into
the mark behind it, a text's pieces are those of its marked words, one after
the other.  Each task keeps a table from marked words to ids, asks the library
only for words that are not in it, and joins the ids back by position.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from feedspark.llm.tables import read_corpus
from feedspark.llm.tokens import Recent

#: What stands for a space in pieces.
MARK = "▁"
#: A word with the marks before it.
WORD = re.compile(f"{MARK}+[^{MARK}]*")
#: Text with white space, ligatures and marks that a normalising model would change.
PROBE = " a  b\tﬁ ½\n　é́ "
#: Rows converted at a time, as texts can be long.
ROWS = 512


def marked(text: str) -> str:
    """``text`` as the pieces spell it."""
    return MARK + text.replace(" ", MARK)


class PieceEncoder:
    """Text to ids and back with a SentencePiece model."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        pieces = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        #: Whether words can be segmented apart: no piece crosses a mark, and the model leaves texts as they are.
        self.apart = not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces) and self.library.normalize(PROBE) == marked(PROBE)
        self.words = Recent(self._segment)
        self.begin, self.end = (array("I", [i]).tobytes() for i in (self.library.bos_id(), self.library.eos_id()))

    def _segment(self, word: str) -> bytes:
        # The library adds the first mark itself, but none to an empty text.
        ids = self.library.encode(word[1:]) if len(word) > 1 else [self.library.piece_to_id(word)]
        return array("I", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` between begin and end id, as little-endian unsigned 32-bit integers."""
        if not text:
            return self.begin + self.end
        if not self.apart:
            return self.begin + array("I", self.library.encode(text)).tobytes() + self.end
        return self.begin + b"".join(map(self.words.__getitem__, WORD.findall(marked(text)))) + self.end

    def decode(self, ids: bytes | None) -> str:
        """What the ids spell; begin and end ids spell nothing."""
        return self.library.decode(array("I", ids).tolist()) if ids else ""


@functools.lru_cache(maxsize=1)
def encoder_of(model: bytes) -> PieceEncoder:
    """The encoder of a model, kept for the next task of a worker."""
    return PieceEncoder(model)


def model_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """A model file's content; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_and_decode(df: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` and ``decoded`` for each row of ``df``.

    ``ids`` are the whole text's ids between begin and end id, as
    little-endian unsigned 32-bit integers, and ``decoded`` is the text made
    from them.  A null or empty text has begin and end id alone and decodes to
    an empty one.  Other columns are dropped, repeated rows and null keys stay
    as they are, and an empty table gives no rows.
    """
    schema = T.StructType([T.StructField("key", df.schema[id_col].dataType), T.StructField("ids", T.BinaryType()),
                           T.StructField("decoded", T.StringType())])

    def run(batches):
        encoder = encoder_of(model)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = [encoder.encode(text) for text in part.column(1).to_pylist()]
                texts = [encoder.decode(known) for known in ids]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(texts, pa.string())], schema.names)

    narrow = df.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(run, schema).toDF(id_col, "ids", "decoded")


def segmented_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    both = encode_and_decode(read_corpus(spark, base, "documents"), model_file())
    return both.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
