"""Byte-level BPE as a streaming transducer, and its way back to text.

Which tokens a piece of text becomes depends on a bounded number of the bytes
that follow.  :func:`sufficient_lookahead` computes that bound from the merge
list.  The encoder reads a piece in blocks, and emits a token as soon as the
lookahead behind it is known, so memory stays constant however long a piece
without white space is.  The decoder turns ids into bytes and bytes into text
block by block, holding back an incomplete character.
"""

from __future__ import annotations

import codecs
import functools
import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from feedspark.llm.tables import read_corpus
from feedspark.llm.tokens import ALPHABET, Recent, WordEncoder, latin_pattern, spelled, tokenizer_json

#: How byte-level vocabularies cut text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes read at a time from a long piece, and ids decoded at a time.
BLOCK = 4096


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """How many bytes behind a token can at most decide whether it is formed.

    Going through the merges by rank, ``formed[t]`` is the lookahead that
    settles whether ``t`` is formed, and ``taken[t]`` the one that settles
    whether a merge so far joins ``t`` with what follows.  A merge of a and b
    has to wait until both are settled; only earlier merges can interfere, so
    each value is final when it is used.
    """
    formed: dict[str, int] = defaultdict(int)
    taken: dict[str, int] = defaultdict(int)
    for a, b in merges:
        wait = max(formed[b], taken[b], formed[a] - len(b), taken[a] - len(b))
        formed[a + b] = max(formed[a + b], wait)
        taken[a] = max(taken[a], len(b) + wait)
    return max([0, *formed.values(), *taken.values()])


class ByteEncoder:
    """Text to ids with a byte-level tokenizer."""

    def __init__(self, definition: str, block: int = BLOCK):
        self.full = Tokenizer.from_str(definition)
        settings = json.loads(definition)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in settings["model"]["merges"]]
        self.lookahead, self.block = sufficient_lookahead(merges), block
        self.pattern = latin_pattern(PIECES)
        self.no_apostrophe = latin_pattern("|".join(p for p in PIECES.split("|") if not p.startswith("'")))
        self.marks = [t["content"] for t in settings["added_tokens"]]
        self.special = re.compile(f"({'|'.join(map(re.escape, self.marks))})")
        self.pieces = Recent(lambda piece: self._ids(spelled(piece)))

    def stable_tokens(self, piece: str) -> Iterator[int]:
        """The ids of one piece in byte spelling, each once nothing that follows can change it."""
        at, model = 0, self.full.model
        while len(piece) - at > self.block + self.lookahead:
            settled = at + self.block
            for token in model.tokenize(piece[at:settled + self.lookahead]):
                if at + len(token.value) > settled:
                    break
                at += len(token.value)
                yield token.id
        for token in model.tokenize(piece[at:]):
            yield token.id

    def _ids(self, piece: str) -> bytes:
        return array("I", self.stable_tokens(piece)).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` (null: empty) as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if any(mark in text for mark in self.marks):
            return b"".join(
                array("I", [self.full.token_to_id(part)]).tobytes() if part in self.marks else self._plain(part)
                for part in self.special.split(text)
            )
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if WordEncoder.LATIN.fullmatch(text):
            pattern = self.pattern if "'" in text else self.no_apostrophe
            return b"".join(map(self.pieces.__getitem__, pattern.findall(text)))
        return b"".join(self._ids(piece) for piece, _ in self.full.pre_tokenizer.pre_tokenize_str(text))


class ByteDecoder:
    """Ids to text, a block at a time; bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        byte = {c: bytes([b]) for b, c in ALPHABET.items()}
        self.bytes_of = {i: b"".join(byte[c] for c in token) for token, i in settings["model"]["vocab"].items()}
        self.bytes_of |= {t["id"]: t["content"].encode() for t in settings["added_tokens"]}

    def stream(self, ids: bytes) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")(errors="replace")
        known = array("I", ids)
        for at in range(0, len(known), BLOCK):
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, known[at:at + BLOCK])))
        yield state.decode(b"", final=True)

    def decode(self, ids: bytes | None) -> str:
        return "".join(self.stream(ids or b""))


@functools.lru_cache(maxsize=1)
def encoder_of(definition: str) -> ByteEncoder:
    """The encoder of a tokenizer definition, kept for the next task of a worker."""
    return ByteEncoder(definition)


@functools.lru_cache(maxsize=1)
def decoder_of(definition: str) -> ByteDecoder:
    """As :func:`encoder_of`."""
    return ByteDecoder(definition)


def _mapped(df: DataFrame, id_col: str, value_col: str, name: str, kind: T.DataType, arrow: pa.DataType, make) -> DataFrame:
    schema = T.StructType([T.StructField("key", df.schema[id_col].dataType), T.StructField("value", kind)])

    def run(batches):
        convert = make()
        for batch in batches:
            # A few rows at a time: texts can be long.
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                values = pa.array([convert(v) for v in part.column(1).to_pylist()], arrow)
                yield pa.RecordBatch.from_arrays([part.column(0), values], ["key", "value"])

    narrow = df.select(F.col(id_col).alias("key"), F.col(value_col).alias("value"))
    return narrow.mapInArrow(run, schema).toDF(id_col, name)


def encode_texts(df: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``: each whole text's ids as little-endian unsigned 32-bit integers.

    A null or empty text has no ids.  Other columns are dropped; repeated
    rows and null keys stay as they are.
    """
    return _mapped(df, id_col, text_col, "ids", T.BinaryType(), pa.binary(), lambda: encoder_of(definition).encode)


def decode_ids(df: DataFrame, definition: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col`` and ``text``: what the ids spell, special tokens included (null: empty)."""
    return _mapped(df, id_col, ids_col, "text", T.StringType(), pa.string(), lambda: decoder_of(definition).decode)


def round_trip(df: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` and ``decoded``: each text encoded, and decoded again from its ids."""
    encoded = encode_texts(df, definition, id_col, text_col)
    both = encoded.select(F.struct(id_col, "ids").alias("encoded"), "ids")
    decoded = decode_ids(both, definition, "encoded", "ids")
    return decoded.select(f"encoded.{id_col}", "encoded.ids", F.col("text").alias("decoded"))


def encoded_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    both = round_trip(read_corpus(spark, base, "documents"), tokenizer_json("byte_bpe_50k.json"))
    return both.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
