"""Token ids from a tokenizer file, with repeated words encoded once.

The tokenizers library spends most of its time on words it has just seen.
White space ends every word for tokenizers that drop it, so a text's ids are
its words' ids in order, and each task remembers the ids of recent words.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from array import array

from tokenizers import Tokenizer

#: Words remembered in each of two generations; the older one goes when the younger is full.
REMEMBERED_WORDS = 300_000


class Recent(dict):
    """Results of ``compute`` for recently asked keys, in bounded memory."""

    def __init__(self, compute, limit: int = REMEMBERED_WORDS):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


ALPHABET = byte_alphabet()


def spelled(piece: str) -> str:
    """A piece of text as byte-level vocabularies spell it."""
    return piece if piece.isascii() and piece.isalnum() else piece.encode().decode("latin-1").translate(ALPHABET)


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, to be sent to the executors.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def latin_pattern(pattern: str) -> re.Pattern:
    """``pattern`` for Latin-1 texts, its Unicode classes spelled out for Python's faster engine."""
    for letter in "LN":
        members = "".join(re.escape(chr(i)) for i in range(256) if unicodedata.category(chr(i))[0] == letter)
        pattern = pattern.replace(rf"\p{{{letter}}}", members)
    return re.compile(pattern)


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases, splits at white space and drops it."""

    #: Latin-1 without control characters and no-break spaces, on which Unicode versions and engines agree.
    LATIN = re.compile(r"[\t\n\r -~¡-ÿ]*")

    def __init__(self, definition: str):
        self.full = Tokenizer.from_str(definition)
        self.full.no_truncation()
        self.full.no_padding()
        settings = json.loads(definition)
        steps = settings["pre_tokenizer"]["pretokenizers"]
        pattern = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")
        self.pattern = latin_pattern(pattern)
        self.no_apostrophe = latin_pattern("|".join(p for p in pattern.split("|") if not p.startswith("'")))
        self.marks = [t["content"] for t in settings["added_tokens"]]
        self.special = re.compile(f"({'|'.join(map(re.escape, self.marks))})")
        self.pieces = Recent(self._piece)
        self.words = Recent(self._word, REMEMBERED_WORDS // 4)

    def _piece(self, piece: str) -> bytes:
        return array("I", [t.id for t in self.full.model.tokenize(spelled(piece))]).tobytes()

    def _word(self, word: str) -> bytes:
        return array("I", self.full.encode(word, add_special_tokens=False).ids).tobytes()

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
        if self.LATIN.fullmatch(text):
            pattern = self.pattern if "'" in text else self.no_apostrophe
            return b"".join(map(self.pieces.__getitem__, pattern.findall(text.lower())))
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer definition, kept for the next task of a worker."""
    return WordEncoder(definition)
