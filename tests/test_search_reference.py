"""Every single-query search job against a plain-Python scan of the posts."""

from __future__ import annotations

import re

import duckdb
import pytest

from feedspark.plans import reads
from test_tokenizer_property import reference_tokens as toks

TAG = re.compile(r"#([A-Za-z0-9_]+)")
MENTION = re.compile(r"@<([A-Za-z0-9_]+)[\t\n\f\r ]([^\t\n\f\r ]+)>")


def joined(tokens):
    return " " + " ".join(tokens) + " "


def near(t, a, b, n):
    pa = [i for i, x in enumerate(t) if x == a]
    pb = [j for j, x in enumerate(t) if x == b]
    return any(i != j and abs(i - j) - 1 <= n for i in pa for j in pb)


CASES = {
    "search_tweets": lambda b, t: all(q in t for q in toks(reads.DEFAULT_WORDS)),
    "search_phrase": lambda b, t: joined(toks(reads.DEFAULT_PHRASE)) in joined(t),
    "search_phrase_anchored": lambda b, t: joined(t).startswith(joined(toks("the"))),
    "search_prefix": lambda b, t: (" " + " ".join(toks(reads.DEFAULT_PREFIX))) in joined(t),
    "search_boolean": lambda b, t: "the" in t and "of" not in t,
    "search_near": lambda b, t: near(t, "the", "of", 2),
    "search_tag": lambda b, t: bool(TAG.search(b)) and joined(toks(reads.DEFAULT_TAG)) in joined(t),
    "search_tag_exact": lambda b, t: reads.DEFAULT_TAG in TAG.findall(b),
    "search_mention": lambda b, t: bool(MENTION.search(b)) and joined(toks(reads.DEFAULT_URL)) in joined(t),
    "search_mention_exact": lambda b, t: any(u == reads.DEFAULT_URL for _, u in MENTION.findall(b)),
}


@pytest.fixture(scope="module")
def posts(sf001):
    con = duckdb.connect()
    rows = con.sql(f"""SELECT id, user_id, dt_ns, body FROM '{sf001}/tweets.parquet'
                       WHERE hidden = 0 AND user_id IN (SELECT id FROM '{sf001}/users.parquet')
                       ORDER BY dt_ns DESC, id DESC""").fetchall()
    return [(i, u, d, b, toks(b)) for i, u, d, b in rows]


@pytest.mark.parametrize("name", sorted(CASES))
def test_search_job_matches_scan(spark, sf001, posts, name):
    match = CASES[name]
    want = [(rank, i) for rank, i in enumerate((i for i, _, _, b, t in posts if match(b, t)), 1)]
    job = getattr(reads, f"{name}_job")
    got = sorted((r["rank"], r["id"]) for r in job(spark, sf001).collect())
    assert got == want
