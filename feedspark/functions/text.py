"""Column expressions over post bodies: tokens, mentions, tags and LIKE terms.

Everything here returns a :class:`pyspark.sql.Column` built from native Spark
functions, so it runs in the executors' JVMs without Python.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII word characters, as in Go's regexp \w.
WORD = "A-Za-z0-9_"
# White space as Go's regexp \s sees it: TAB, LF, FF, CR and space.
SPACE = r"\t\n\f\r "

# A mention is `@<nick url>`: ASCII word characters, exactly one white-space
# character, then the longest run of non-white-space characters followed by `>`.
MENTION_PATTERN = rf"@<([{WORD}]+)[{SPACE}]([^{SPACE}]+)>"
# A tag is `#` followed by ASCII word characters, with no left boundary.
TAG_PATTERN = rf"#([{WORD}]+)"
# A search token is a maximal run of letters, digits or private-use characters.
TOKEN_PATTERN = r"[\p{L}\p{N}\p{Co}]+"
# Unicode white space (Go's unicode.IsSpace); U+FEFF is not in it.
_SPACE_CHARS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
UNICODE_SPACE = f"[{_SPACE_CHARS}]"

MENTION_TYPE = "array<struct<nickname:string,url:string>>"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


@lru_cache(maxsize=1)
def diacritic_map() -> tuple[str, str]:
    """Return (from, to) strings for ``translate`` that strip diacritics.

    Every letter whose canonical decomposition is one base letter followed only
    by combining marks maps to the lower-cased base letter (é to e, Ä to a);
    letters that do not decompose this way (ø, ł, ß) are untouched.  Free
    standing non-spacing marks, which lower-casing can produce (İ becomes i plus
    a combining dot), are deleted: they come last in ``from`` with no partner.
    The table is generated from the Unicode database, not written out.
    """
    src: list[str] = []
    dst: list[str] = []
    marks: list[str] = []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        cat = unicodedata.category(ch)
        if cat == "Mn":
            marks.append(ch)
            continue
        if not cat.startswith("L"):
            continue
        dec = unicodedata.normalize("NFD", ch)
        if len(dec) < 2:
            continue
        base, rest = dec[0], dec[1:]
        if not unicodedata.category(base).startswith("L"):
            continue
        if not all(unicodedata.category(m).startswith("M") for m in rest):
            continue
        low = base.lower()
        if len(low) != 1:
            continue
        src.append(ch)
        dst.append(low)
    return "".join(src) + "".join(marks), "".join(dst)


def fold_for_search(col: Column | str) -> Column:
    """Lower-case text and strip Latin (and other) diacritics.

    Pure-ASCII text (most posts) has nothing to strip, so the per-character
    table lookup runs only on text holding a non-ASCII character.
    """
    src, dst = diacritic_map()
    text = _c(col)
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(F.lower(text), src, dst)).otherwise(F.lower(text))


def tokens(col: Column | str) -> Column:
    """Search tokens of a text, in order: folded runs of letters and digits.

    For pure-ASCII text the letters and digits are exactly ``[a-z0-9]`` after
    lower-casing, so a plain character class replaces the Unicode one.
    """
    src, dst = diacritic_map()
    text = _c(col)
    return F.when(
        text.rlike(r"[^\x00-\x7F]"),
        F.regexp_extract_all(F.translate(F.lower(text), src, dst), F.lit(TOKEN_PATTERN), 0),
    ).otherwise(F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), 0))


def has_mention(col: Column | str) -> Column:
    """True when the body holds at least one well-formed mention."""
    return _c(col).rlike(MENTION_PATTERN)


def has_tag(col: Column | str) -> Column:
    """True when the body holds `#` followed by an ASCII word character."""
    return _c(col).rlike(TAG_PATTERN)


def mentions(col: Column | str) -> Column:
    """Array of (nickname, url) structs, in order of appearance, repeats kept."""
    body = _c(col)
    nicks = F.regexp_extract_all(body, F.lit(MENTION_PATTERN), 1)
    urls = F.regexp_extract_all(body, F.lit(MENTION_PATTERN), 2)
    return F.coalesce(
        F.zip_with(nicks, urls, lambda n, u: F.struct(n.alias("nickname"), u.alias("url"))),
        F.array().cast(MENTION_TYPE),
    )


def tags(col: Column | str) -> Column:
    """Array of tags (text after `#`), in order, case and repeats kept."""
    return F.coalesce(F.regexp_extract_all(_c(col), F.lit(TAG_PATTERN), 1), F.array().cast("array<string>"))


def unicode_trim(col: Column | str) -> Column:
    """Trim Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(_c(col), rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+\z", "")


def unicode_fields(col: Column | str) -> Column:
    """Maximal runs of non-white-space characters, like Go's strings.Fields."""
    return F.regexp_extract_all(_c(col), F.lit(f"[^{_SPACE_CHARS}]+"), 0)


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col: Column | str) -> Column:
    """Lower-case ASCII letters only; other letters keep their case."""
    return F.translate(_c(col), _UPPER, _LOWER)


def contains_like_pattern(term: Column | str) -> Column:
    """LIKE pattern testing that a text contains ``term``.

    ``%`` and ``_`` in the term stay wildcards; a backslash is a plain
    character, so it is doubled for Spark's default escape character.  ASCII
    letters are lower-cased: compare against :func:`ascii_lower` of the text.
    """
    escaped = F.regexp_replace(ascii_lower(term), r"\\", r"\\\\")
    return F.concat(F.lit("%"), escaped, F.lit("%"))
