"""Column expressions: timestamps, tokens, mentions, tags and URLs."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedspark.functions import text, times, urls


def one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_rfc3339(spark):
    good = one(spark, ["2024-01-01T02:00:00+02:00", "2024-01-01T00:00:00.123456789Z",
                       "2024-01-01T00:00:00.123Z", "1969-12-31T23:59:59.5Z"], times.parse_rfc3339_ns)
    assert good == [1704067200000000000, 1704067200123456789, 1704067200123000000, -500000000]
    bad = ["2024-01-01", "2024-01-01T00:00:00", "2024-02-30T00:00:00Z", "1704067200",
           "2024-01-01T25:00:00Z", "2024-01-01 00:00:00Z", "2024-01-01t00:00:00z",
           "2024-01-01T00:00:00+18:30", "2024-01-01T00:00:00.1234567890Z", "words", "",
           "﻿2024-01-01T00:00:00Z", "2300-01-01T00:00:00Z"]
    assert one(spark, bad, times.parse_rfc3339_ns) == [None] * len(bad)


def test_format_timestamps(spark):
    df = spark.createDataFrame([(1704067200123450000,), (0,), (-500000000,)], "v bigint")
    got = df.select(times.format_plain("v"), times.format_json("v")).collect()
    assert [tuple(r) for r in got] == [
        ("2024-01-01T00:00:00Z", "2024-01-01T00:00:00.12345Z"),
        ("1970-01-01T00:00:00Z", "1970-01-01T00:00:00Z"),
        ("1969-12-31T23:59:59Z", "1969-12-31T23:59:59.5Z"),
    ]


def test_tokens_fold_case_and_diacritics(spark):
    got = one(spark, ["Café foo_bar It's #Go", "İstanbul ÄÖ ø ł ß", "🙂 日記 x", ""], text.tokens)
    assert got == [["cafe", "foo", "bar", "it", "s", "go"], ["istanbul", "ao", "ø", "ł", "ß"],
                   ["日記", "x"], []]


def test_tags_and_mentions(spark):
    assert one(spark, ["#café #a #a x.org/p#top", "# x", ""], text.tags) == [["caf", "a", "a", "top"], [], []]
    got = one(spark, ["@<a u1>,@<b u2>", "@<a u1>>", "@<a-b u1> @<u1>", "@<a\tu> @<b  u>"], text.mentions)
    assert [[(m["nickname"], m["url"]) for m in ms] for ms in got] == [
        [("a", "u1"), ("b", "u2")], [("a", "u1>")], [], [("a", "u")]]
    assert one(spark, ["@<a u1>", "@<u1>", "x#y", "#", ""], text.has_mention) == [True, False, False, False, False]
    assert one(spark, ["x#y", "#", "#é", ""], text.has_tag) == [True, False, False, False]


def test_unicode_trim_and_fields(spark):
    assert one(spark, ["　 a b\r", "﻿x "], text.unicode_trim) == ["a b", "﻿x"]
    assert one(spark, ["a\t b  c", "  ", ""], text.unicode_fields) == [["a", "b", "c"], [], []]


def test_url_keys_fetchability_and_validation(spark):
    cases = {
        "https://www.a.org:8080/a%20b/t.txt?x=1#f": ("a.org:8080/a b/t.txt", True, "not_a_feed"),
        "http://127.0.0.1:8080/t.txt": ("127.0.0.1:8080/t.txt", False, None),
        "http://localhost/twtxt.txt": ("localhost/twtxt.txt", False, None),
        "http://[::1]/twtxt": ("[::1]/twtxt", False, None),
        "gopher://x.org/twtxt.txt": ("x.org/twtxt.txt", False, None),
        "http://x.org/%zz.txt": (None, False, "incomplete"),
        "a.org/twtxt.txt": ("a.org/twtxt.txt", False, "incomplete"),
        "/twtxt.txt": ("/twtxt.txt", False, "incomplete"),
        " https://x.test/twtxt ": (None, False, "incomplete"),
        "HTTPS://EXAMPLE.COM/twtxt.txt": ("EXAMPLE.COM/twtxt.txt", True, None),
        "http://x.org/a+b.yaml": ("x.org/a+b.yaml", True, "not_a_feed"),
        "http://x.org:abc/t.txt": (None, False, "incomplete"),
    }
    df = spark.createDataFrame([(u, "nick") for u in cases], "url string, nick string")
    out = urls.with_reject_reason(urls.with_fetchable(urls.with_url_key(df)))
    got = {r["url"]: (r["url_key"], r["fetchable"], r["reject_reason"]) for r in out.collect()}
    assert got == cases


def test_nick_needs_word_character(spark):
    df = spark.createDataFrame([("--", "https://x.org/twtxt.txt"), ("é", "https://x.org/twtxt.txt"),
                                ("a-", "https://x.org/twtxt.txt")], "nick string, url string")
    got = [r["reject_reason"] for r in urls.with_reject_reason(df).collect()]
    assert got == ["incomplete", "incomplete", None]
