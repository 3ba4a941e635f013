"""Search expressions: phrases, prefixes and proximity groups with AND, OR and NOT.

    "new release" OR patch*        a phrase, or a word with this start
    ^hello                         at the start of the body
    NEAR("of the" feed, 5)         at most 5 words between the first and the last
    a b NOT c                      a and b, but not c

NOT binds tighter than AND, AND tighter than OR, and operands side by side are
joined most tightly of all.  Operators are upper-case; ``and`` is a word.

An expression becomes one condition on a body's tokens, so that these are made
once, however many operands there are.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedspark.functions.binding import let
from feedspark.operators.search import on_tokens, query_tokens

#: A condition on a body's tokens and on their text, padded with blanks.
Condition = Callable[[Column, Column], Column]

_SYMBOL = re.compile(r'\s*(?:"((?:[^"]|"")*)"|([()^*,])|([^\s"()^*,]+))')
_DEFAULT_DISTANCE = 10


def phrase_at(text: str, first: bool = False, open_end: bool = False) -> Condition:
    """The words of ``text`` in a row; from the start of the body, or with a longer last word, if asked."""
    words = query_tokens(text)
    needle = F.concat(F.lit(" "), F.array_join(words, " "), F.lit("" if open_end else " "))
    return lambda _, body: (F.size(words) > 0) & (body.startswith(needle) if first else body.contains(needle))


def near(texts: list[str], distance: int) -> Condition:
    """All phrases occur without overlap, with at most ``distance`` tokens between the first's end and the last's start.

    For every first phrase, the earliest end is worked out for each set of
    phrases that may follow it, a set being the bits of a number.
    """
    phrases, n = F.array(*map(query_tokens, texts)), len(texts)
    if n == 1:
        return phrase_at(texts[0])
    numbers, full = F.array(*map(F.lit, range(n))), 2**n - 1
    bit = lambda j: F.element_at(F.array(*(F.lit(2**k) for k in range(n))), j + 1)

    def condition(tokens: Column, body: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(tokens) - 1, F.lit(0)))
        starts = F.transform(phrases, lambda p: F.filter(places, lambda i: (F.size(p) > 0) & (F.slice(tokens, i + 1, F.size(p)) == p)))
        length = lambda j: F.size(F.get(phrases, j))

        def matches(found: Column) -> Column:
            following = lambda j, end: F.array_min(F.filter(F.get(found, j), lambda start: start >= end))

            def last_start(first: Column, start: Column) -> Column:
                def earliest_end(ends: Column, chosen: Column) -> Column:
                    last = F.filter(numbers, lambda j: (chosen.bitwiseAND(bit(j)) != 0) & (chosen != bit(j)))
                    end = F.array_min(F.transform(last, lambda j: following(j, F.get(ends, chosen - bit(j))) + length(j)))
                    return F.concat(ends, F.array(F.when(chosen == bit(first), start + length(first)).otherwise(end)))

                ends = F.aggregate(F.sequence(F.lit(1), F.lit(full)), F.array(F.lit(None).cast("int")), earliest_end)
                others = F.filter(numbers, lambda j: j != first)
                return let(ends, lambda ends: F.array_min(F.transform(others, lambda j: following(j, F.get(ends, F.lit(full) - bit(j))))))

            within = lambda first, start: F.coalesce(last_start(first, start) - start - length(first) <= distance, F.lit(False))
            return F.exists(numbers, lambda first: F.exists(F.get(found, first), lambda start: within(first, start)))

        # Most bodies lack one of the phrases, which their text tells at once.
        present = reduce(lambda a, b: a & b, [phrase_at(text)(tokens, body) for text in texts])
        return F.when(present, let(starts, matches)).otherwise(F.lit(False))

    return condition


class _Reader:
    """Reads an expression from left to right; each method takes one level of it."""

    def __init__(self, text: str):
        self.symbols, at, end = [], 0, len(text.rstrip())
        while at < end:
            found = _SYMBOL.match(text, at)
            if not found:
                raise ValueError(f"unfinished quotation in {text!r}")
            quoted, sign, word = found.groups()
            self.symbols.append(("phrase", quoted.replace('""', '"')) if quoted is not None else ("sign", sign) if sign else ("word", word))
            at = found.end()
        self.symbols.append(("end", ""))

    def take(self, *symbol: str) -> bool:
        if self.symbols[0] == symbol:
            del self.symbols[0]
            return True
        return False

    def expect(self, sign: str) -> None:
        if not self.take("sign", sign):
            raise ValueError(f"{sign!r} expected before {self.symbols[0][1]!r}")

    def joined(self, operator: str, operand: Callable[[], Condition], join: Callable[[Column, Column], Column]) -> Condition:
        parts = [operand()]
        while self.take("word", operator):
            parts.append(operand())
        return lambda tokens, body: reduce(join, [part(tokens, body) for part in parts])

    def either(self) -> Condition:
        return self.joined("OR", self.both, lambda a, b: a | b)

    def both(self) -> Condition:
        return self.joined("AND", self.without, lambda a, b: a & b)

    def without(self) -> Condition:
        return self.joined("NOT", self.row, lambda a, b: a & ~b)

    def row(self) -> Condition:
        parts = [self.operand()]
        while self.symbols[0] not in (("end", ""), ("sign", ")"), ("word", "AND"), ("word", "OR"), ("word", "NOT")):
            parts.append(self.operand())
        return lambda tokens, body: reduce(lambda a, b: a & b, [part(tokens, body) for part in parts])

    def operand(self) -> Condition:
        if self.take("sign", "("):
            inner = self.either()
            self.expect(")")
            return inner
        if self.symbols[0] == ("word", "NEAR") and self.symbols[1] == ("sign", "("):
            del self.symbols[:2]
            return self.group()
        first = self.take("sign", "^")
        return phrase_at(self.text(), first, open_end=self.take("sign", "*"))

    def group(self) -> Condition:
        texts, distance = [self.text()], _DEFAULT_DISTANCE
        while self.symbols[0][0] in ("word", "phrase"):
            texts.append(self.text())
        if self.take("sign", ","):
            distance = int(self.text())
        self.expect(")")
        return near(texts, distance)

    def text(self) -> str:
        kind, text = self.symbols[0]
        if kind not in ("word", "phrase") or (kind == "word" and text in ("AND", "OR", "NOT")):
            raise ValueError(f"a word or phrase expected before {text!r}")
        del self.symbols[0]
        return text


def matches_expression(text: str) -> Column:
    """Whether a tokenized body matches; a malformed expression raises a ValueError."""
    reader = _Reader(text)
    condition = reader.either()
    if reader.symbols[0][0] != "end":
        raise ValueError(f"unexpected {reader.symbols[0][1]!r}")
    return on_tokens(condition)
