"""The deletion report against a plain-Python application of the requests."""

from __future__ import annotations

import json

import duckdb

from feedspark.plans import maintain
from test_feed_parsing_reference import to_ns


def _record_ok(rec) -> bool:
    if not isinstance(rec, dict):
        return False
    for key in ("nickname", "url", "datetime_added"):
        if key in rec and rec[key] is not None and not isinstance(rec[key], str):
            return False
    dt = rec.get("datetime_added")
    return dt is None or to_ns(dt) is not None


def test_deletion_report_matches_plain_reading(spark, sf001, scratch):
    con = duckdb.connect()
    reqs = con.sql(f"SELECT request_id, payload, received_ns FROM '{sf001}/registration_requests.parquet' "
                   "WHERE kind = 'delete' ORDER BY received_ns, request_id").fetchall()
    users = con.sql(f"SELECT id, url FROM '{sf001}/users.parquet'").fetchall()
    posts = dict(con.sql(f"SELECT user_id, count(*) FROM '{sf001}/tweets.parquet' GROUP BY user_id").fetchall())
    by_url = {}
    for uid, url in users:
        by_url.setdefault(url, set()).add(uid)
    removed, want = set(), {}
    for request_id, payload, _ in reqs:
        try:
            items = json.loads(payload)
        except ValueError:
            items = None
        ok = isinstance(items, list) and len(items) > 0 and all(_record_ok(r) for r in items)
        gone = set()
        if ok:
            for rec in items:
                gone |= by_url.get(rec.get("url"), set()) - removed
        removed |= gone
        want[request_id] = (ok, len(items) if ok else 0, len(gone), sum(posts.get(u, 0) for u in gone))
    report = maintain.delete_users(spark, spark.read.parquet(f"{sf001}/registration_requests.parquet"),
                                   spark.read.parquet(f"{sf001}/users.parquet"),
                                   spark.read.parquet(f"{sf001}/tweets.parquet"), scratch)
    got = {r["request_id"]: (r["ok"], r["urls_requested"], r["users_removed"], r["posts_removed"])
           for r in report.collect()}
    assert got == want
