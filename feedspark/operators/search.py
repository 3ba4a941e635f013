"""Full-text search over post bodies.

Match forms (all case- and diacritic-insensitive through the shared
tokenizer): all words, phrase, phrase anchored at the start, prefix,
AND/OR/NOT of two words, proximity, and the tag and mention searches.
Results are ordered by time, never by relevance.

Each predicate works on the token array of the body (a scan that stays in
the JVM).  :mod:`feedspark.operators.index` answers the same questions from
the positional postings table; tests check both give the same posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collections.abc import Callable

from feedspark.functions.binding import let
from feedspark.functions.text import has_mention, has_tag, mentions, tags, tokens

TOKENS = "_tokens"


def with_tokens(posts: DataFrame, body: str = "body") -> DataFrame:
    """Add the body's token array for the predicates."""
    return posts.withColumn(TOKENS, tokens(F.col(body)))


def on_tokens(fn: Callable[[Column, Column], Column]) -> Column:
    """Evaluate ``fn(tokens, padded_text)`` with the tokens computed once.

    The padded text is the tokens joined by single spaces with a space at
    both ends; tokens never hold a space, so a phrase occurs at consecutive
    positions exactly when its padded join is a substring of it.
    """
    return let(
        F.col(TOKENS),
        lambda toks: let(
            F.concat(F.lit(" "), F.array_join(toks, " "), F.lit(" ")), lambda ptext: fn(toks, ptext)
        ),
    )


def query_tokens(text: str | None) -> Column:
    """Tokens of a query text, computed by the same tokenizer as bodies."""
    return tokens(F.lit(text).cast("string"))


def _joined(text: str | None) -> Column:
    return F.array_join(query_tokens(text), " ")


def all_words(text: str | None) -> Column:
    """Every query token occurs among the body tokens; no token matches nothing."""
    q = query_tokens(text)
    return (F.size(q) > 0) & on_tokens(lambda toks, _: F.forall(q, lambda t: F.array_contains(toks, t)))


def holds_word(word: str | None) -> Column:
    """The word's single token occurs among the body tokens."""
    q = query_tokens(word)
    return (F.size(q) == 1) & on_tokens(lambda toks, _: F.array_contains(toks, F.get(q, 0)))


def phrase(text: str | None) -> Column:
    """The query tokens occur at consecutive positions, in order."""
    q = query_tokens(text)
    needle = F.concat(F.lit(" "), _joined(text), F.lit(" "))
    return (F.size(q) > 0) & on_tokens(lambda _, ptext: ptext.contains(needle))


def anchored_phrase(text: str | None) -> Column:
    """The query tokens occupy the first positions of the body."""
    q = query_tokens(text)
    needle = F.concat(F.lit(" "), _joined(text), F.lit(" "))
    return (F.size(q) > 0) & on_tokens(lambda _, ptext: ptext.startswith(needle))


def prefix(text: str | None) -> Column:
    """Consecutive tokens equal to all but the last query token, then a token
    starting with the last one (a single token: any token with that prefix)."""
    q = query_tokens(text)
    needle = F.concat(F.lit(" "), _joined(text))
    return (F.size(q) > 0) & on_tokens(lambda _, ptext: ptext.contains(needle))


def boolean(a: str, op: str, b: str) -> Column:
    """``a AND b``, ``a OR b`` or ``a NOT b`` (binary: b alone never matches)."""
    qa, qb = query_tokens(a), query_tokens(b)
    return on_tokens(lambda toks, _: _boolean(toks, qa, op, qb))


def _boolean(toks: Column, qa: Column, op: str, qb: Column) -> Column:
    ha = (F.size(qa) == 1) & F.array_contains(toks, F.get(qa, 0))
    hb = (F.size(qb) == 1) & F.array_contains(toks, F.get(qb, 0))
    op = op.upper()
    if op == "AND":
        return ha & hb
    if op == "OR":
        return ha | hb
    if op == "NOT":
        return ha & ~hb
    raise ValueError(f"unknown boolean operator {op!r}")


def near(a: str, b: str, n: int = 10) -> Column:
    """Some occurrence of a and of b that do not overlap, with at most ``n``
    tokens between them, in either order.  Several words are a phrase."""
    ta, tb = query_tokens(a), query_tokens(b)
    return on_tokens(lambda toks, _: _near(toks, ta, tb, n))


def _near(toks: Column, ta: Column, tb: Column, n: int) -> Column:
    idx = F.sequence(F.lit(0), F.greatest(F.size(toks) - 1, F.lit(0)))
    starts = lambda phrase: F.filter(idx, lambda i: F.slice(toks, i + 1, F.size(phrase)) == phrase)
    pos_a, pos_b = starts(ta), starts(tb)
    follows = lambda i, phrase, j: (j - i - F.size(phrase)).between(0, n)
    return (
        (F.size(toks) > 0) & (F.size(ta) > 0) & (F.size(tb) > 0)
        & F.exists(pos_a, lambda i: F.exists(pos_b, lambda j: follows(i, ta, j) | follows(j, tb, i)))
    )


def tag_phrase(tag: str) -> Column:
    """Tag search: the body has some tag and holds the tag's tokens as a phrase."""
    return has_tag(F.col("body")) & phrase(tag)


def exact_tag(tag: str) -> Column:
    """The body carries exactly this tag (case-sensitive)."""
    return F.array_contains(tags(F.col("body")), F.lit(tag))


def mention_phrase(url: str) -> Column:
    """Mention search: the body mentions someone and holds the URL's tokens as a phrase."""
    return has_mention(F.col("body")) & phrase(url)


def exact_mention(url: str) -> Column:
    """One of the body's mentions has exactly this URL."""
    return F.exists(mentions(F.col("body")), lambda m: m["url"] == F.lit(url))


def visible_with_author(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Search candidates: visible posts whose author is a stored user.

    A semi-join on the author id; Spark broadcasts ``users`` when its size
    is under the broadcast threshold, else shuffles both sides.
    """
    visible = tweets.where(F.col("hidden") == 0)
    return visible.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
