"""Search expressions, and searches in a stored index."""

from __future__ import annotations

from itertools import permutations, product

import pytest

from feedspark.operators.expressions import matches_expression
from feedspark.operators.index import build_postings, write_index
from feedspark.operators.search import with_tokens
from feedspark.plans import reads
from feedspark.sources.tables import read_table

from conftest import rows
from test_search_reference import joined, posts, toks

BODIES = ["a b c", "c b a", "a", "b", "c", "a x b", "and", "New release, of the feed", "patches of the big old red new blue wide feed", "Été à b", "a b x x b c", ""]


def found(spark, expression: str) -> list[str]:
    table = with_tokens(spark.createDataFrame([(b,) for b in BODIES], "body string"))
    return [r["body"] for r in table.where(matches_expression(expression)).collect()]


@pytest.mark.parametrize(("expression", "holds"), [
    ("a b", lambda t: "a" in t and "b" in t),
    ("a OR b AND c", lambda t: "a" in t or ("b" in t and "c" in t)),
    ("a AND b NOT c", lambda t: "a" in t and "b" in t and "c" not in t),
    ("a OR b NOT a c", lambda t: "a" in t or ("b" in t and not ("a" in t and "c" in t))),
    ("(a OR b) NOT c", lambda t: ("a" in t or "b" in t) and "c" not in t),
    ('"a b"', lambda t: " a b " in joined(t)),
    ("^a", lambda t: t[:1] == ["a"]),
    ('^"a b" *', lambda t: joined(t).startswith(" a b")),
    ("pat*", lambda t: any(w.startswith("pat") for w in t)),
    ("and", lambda t: "and" in t),
    ('"!" OR a', lambda t: "a" in t),
    ("ETE", lambda t: "ete" in t),
])
def test_precedence_and_operands(spark, expression, holds):
    assert found(spark, expression) == [b for b in BODIES if holds(toks(b))]


def near(tokens: list[str], phrases: list[list[str]], distance: int) -> bool:
    """Every choice of places, in every order."""
    places = [[i for i in range(len(tokens)) if tokens[i:i + len(p)] == p] for p in phrases]
    for order in permutations(range(len(phrases))):
        for at in product(*(places[k] for k in order)):
            ends = [i + len(phrases[k]) for i, k in zip(at, order, strict=True)]
            if all(e <= i for e, i in zip(ends, at[1:])) and at[-1] - ends[0] <= distance:
                return True
    return False


@pytest.mark.parametrize(("words", "distance"), [(["a b", "b c"], 0), (["a b", "b c"], 2), (["a", "b", "c"], 1), (["c", "a", "b"], 3), (["b", "b"], 2), (["of the", "feed"], 5)])
def test_groups_are_near_in_any_order(spark, words, distance):
    group = " ".join(f'"{w}"' for w in words)
    assert found(spark, f"NEAR({group}, {distance})") == [b for b in BODIES if near(toks(b), [toks(w) for w in words], distance)]


@pytest.mark.parametrize("expression", ["", "a AND", "(a", "a)", '"a', "NOT a", "NEAR(a"])
def test_malformed_expressions_are_refused(expression):
    with pytest.raises(ValueError):
        matches_expression(expression)


def test_default_expression_matches_scan(spark, sf001, posts):
    match = lambda t: (" new release " in joined(t) or any(w.startswith("patch") for w in t)) and not near(t, [["of", "the"], ["feed"]], 5)
    want = [(rank, i) for rank, i in enumerate((i for i, *_, t in posts if match(t)), 1)]
    assert rows(reads.search_expression_job(spark, sf001), "rank", "id") == want


def test_one_stored_index_answers_as_a_scan_does(spark, sf001, scratch):
    tweets, users, path = read_table(spark, sf001, "tweets"), read_table(spark, sf001, "users"), f"{scratch}/postings.parquet"
    write_index(build_postings(tweets), path)
    for q in ("New release", "the the OF", "é", "", "nosuchword the"):
        assert rows(reads.search_tweets_indexed(spark, path, tweets, users, q)) == rows(reads.search_tweets(tweets, users, q))


def test_a_proximity_group_looks_for_its_phrases_once():
    from feedspark.operators.expressions import matches_expression

    assert str(matches_expression('NEAR("a b" c d, 5)')).count("slice(") == 1
