"""parse_feeds against a plain-Python reading of the landed feeds."""

from __future__ import annotations

import calendar
import os
import re

import duckdb

from feedspark.operators.feeds import parse_feeds
from feedspark.sources.tables import read_table

# Unicode white space as the feed format trims it (not Python's isspace set,
# which also holds the ASCII separator controls).
SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
STAMP = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|([+-])(\d{2}):(\d{2}))")


def to_ns(text: str):
    m = STAMP.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    if not 1 <= mo <= 12 or not 1 <= d <= calendar.monthrange(y, mo)[1]:
        return None
    if h > 23 or mi > 59 or s > 59:
        return None
    off = 0
    if m.group(8) != "Z":
        oh, om = int(m.group(10)), int(m.group(11))
        if om > 59 or oh * 60 + om > 18 * 60:
            return None
        off = (oh * 3600 + om * 60) * (-1 if m.group(9) == "-" else 1)
    if y < 1:
        return None
    secs = calendar.timegm((y, mo, d, h, mi, s)) - off
    ns = secs * 10**9 + int((m.group(7) or "").ljust(9, "0") or 0)
    return ns if -(2**63) <= ns < 2**63 else None


def expected(base):
    con = duckdb.connect()
    rows = con.sql(f"""
        SELECT DISTINCT ON (fetch_id) fetch_id, user_id, content FROM '{base}/responses.parquet'
        WHERE status = 200 AND content_type LIKE '%text/plain%'""").fetchall()
    out = set()
    for fetch_id, user_id, content in rows:
        if content is None:
            continue
        for line_no, raw in enumerate(content.split("\n")):
            line = raw.strip(SPACE)
            if not line or line.startswith("#"):
                continue
            stamp, _, body = line.partition("\t")
            ns = to_ns(stamp)
            if ns is not None:
                out.add((fetch_id, user_id, line_no, ns, body))
    return out


def test_parse_feeds_matches_plain_reading(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root, folder)
        got = {tuple(r) for r in parse_feeds(read_table(spark, base, "responses")).collect()}
        assert got == expected(base)


def test_feed_health_matches_plain_reading(spark, sf001):
    from feedspark.plans import reads

    con = duckdb.connect()
    fetches = con.sql(f"SELECT DISTINCT ON (fetch_id) fetch_id, user_id, status, content_type, fetched_ns "
                      f"FROM '{sf001}/responses.parquet'").fetchall()
    per_user = {}
    for fetch_id, user_id, status, ctype, fetched_ns in fetches:
        if status == 304:
            outcome = "unchanged"
        elif status == 200 and ctype is not None and "text/plain" in ctype:
            outcome = "parsed"
        else:
            outcome = "error"
        per_user.setdefault(user_id, []).append((fetched_ns, fetch_id, outcome))
    posts = {}
    for _, user_id, *_ in expected(sf001):
        posts[user_id] = posts.get(user_id, 0) + 1
    want = {}
    for uid, items in per_user.items():
        outcomes = [o for *_, o in items]
        last = max(items)
        want[uid] = (len(items), outcomes.count("parsed"), outcomes.count("unchanged"), outcomes.count("error"),
                     posts.get(uid, 0), last[0], last[2])
    got = {r["user_id"]: tuple(r)[1:] for r in reads.feed_health_job(spark, sf001).collect()}
    assert got == want


def _lines(base, usable_only):
    con = duckdb.connect()
    where = "WHERE status = 200 AND content_type LIKE '%text/plain%'" if usable_only else "WHERE content IS NOT NULL"
    rows = con.sql(f"SELECT DISTINCT ON (fetch_id) fetch_id, content FROM '{base}/responses.parquet' {where}").fetchall()
    for fetch_id, content in rows:
        for line_no, raw in enumerate((content or "").split("\n")):
            line = raw.strip(SPACE)
            if line and not line.startswith("#"):
                yield fetch_id, line_no, line
