"""Crawling, polling and what feeds tell, against a plain-Python walk of the recorded crawl."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from urllib.parse import unquote, urljoin, urlsplit

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedspark import schemas
from feedspark.functions.urls import resolve_url
from feedspark.plans import polling, reads
from feedspark.sources import crawl
from feedspark.sources.tables import read_table

from test_feed_parsing_reference import SPACE, to_ns

MENTION = re.compile(r"@<([A-Za-z0-9_]+)[\t\n\f\r ]([^\t\n\f\r ]+)>")


def fetchable(url: str) -> bool:
    parts = urlsplit(url)
    return parts.scheme in ("http", "https") and bool(parts.hostname) and parts.hostname != "localhost" and not parts.hostname.startswith("127.") and parts.hostname != "::1"


def walk(answers: dict, url: str, cursor: int | None):
    """What a feed finally answers: outcome, text, address, and whether it moved for good."""
    address, permanent = url, True
    for step in range(1, 11):
        a = answers.get(address)
        if a is None:
            return "error", None, address, False
        if a["status"] in (301, 302, 303, 307, 308) and a["location"]:
            target = urljoin(address, a["location"])
            if step == 10 or not fetchable(target):
                return "error", None, address, False
            address, permanent = target, permanent and a["status"] in (301, 308)
            continue
        if a["status"] == 200 and cursor is not None and a["modified_ns"] is not None and a["modified_ns"] // 10**9 <= cursor // 10**9:
            return "unchanged", None, address, False
        good = a["status"] == 200 and "text/plain" in (a["content_type"] or "")
        return ("parsed" if good else "unchanged" if a["status"] == 304 else "error"), a["content"] if good else None, address, step > 1 and permanent


def lines_of(text: str) -> list[str]:
    return [line.strip(SPACE) for line in (text or "").split("\n")]


def posts_of(text: str) -> set[tuple]:
    found = set()
    for line in lines_of(text):
        stamp, _, body = line.partition("\t")
        if line and not line.startswith("#") and to_ns(stamp) is not None:
            found.add((to_ns(stamp), body))
    return found


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    users = {r["id"]: r.asDict() for r in read_table(spark, base, "users").collect()}
    answers = {r["url"]: r.asDict() for r in read_table(spark, base, "crawl_answers").orderBy("answer_id").collect()}
    asked = {r["id"] for r in reads.filter_fetchable_job(spark, base).collect()}
    return base, users, answers, asked


def test_poll_reports_every_feed_and_adds_nothing_twice(spark, tables, scratch):
    base, users, answers, asked = tables
    stored = defaultdict(set)
    for r in read_table(spark, base, "tweets").collect():
        stored[r["user_id"]].add((r["dt_ns"], r["body"]))
    expected = set()
    for i in asked:
        outcome, text, _, _ = walk(answers, users[i]["url"], users[i]["last_sync_ns"])
        posts = posts_of(text)
        expected.add((i, outcome, len(posts), len(posts - stored[i]), polling.POLL_NS if posts else users[i]["last_sync_ns"]))
    ask = crawl.recorded(read_table(spark, base, "crawl_answers"))
    report, after = polling.poll_feeds(spark, read_table(spark, base, "users"), read_table(spark, base, "tweets"), ask, polling.POLL_NS, f"{scratch}/a", 700)
    assert {tuple(r) for r in report.collect()} == expected
    landed = spark.read.parquet(f"{scratch}/a/answers.parquet").where("leads_on = 'false'")
    assert sorted(r["fetch_id"] for r in landed.collect()) == list(range(701, 701 + len(asked)))
    again, _ = polling.poll_feeds(spark, after["users"], after["tweets"], ask, polling.POLL_NS, f"{scratch}/b", 700 + len(asked))
    assert again.agg(F.sum("added")).first()[0] == 0


def test_profiles_and_discoveries_match_a_plain_reading(spark, tables):
    base, users, answers, asked = tables
    profiles, followers, mentioners = {}, defaultdict(set), defaultdict(set)
    for i in asked:
        outcome, text, address, moved = walk(answers, users[i]["url"], None)
        if outcome != "parsed":
            continue
        told = defaultdict(list)
        for line in lines_of(text):
            if line.startswith("#") and "=" in line:
                key, _, value = line[1:].partition("=")
                if value.strip(SPACE):
                    told[key.strip(SPACE)].append(value.strip(SPACE))
        fields = [re.findall(f"[^{SPACE}]+", v) for v in told["follow"]]
        follows = [tuple(f) for f in fields if len(f) == 2]
        profiles[i] = (address, moved, *((told[k] or [None])[0] for k in ("nick", "url", "description")), follows)
        for _, url in follows:
            followers[url].add(i)
        for _, body in posts_of(text):
            for _, url in MENTION.findall(body):
                mentioners[url].add(i)
    found = {r["user_id"]: (*tuple(r)[1:6], [tuple(f) for f in r["follows"]]) for r in polling.feed_profiles_job(spark, base).collect()}
    assert found == profiles

    fold = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text)
    held = [fold(t) for u in users.values() for t in (u["url"], u["nick"])]

    def unknown(url: str) -> bool:
        key = re.sub(r"^www\.", "", urlsplit(url).netloc) + unquote(urlsplit(url).path)
        pattern = re.compile(".*".join(".".join(map(re.escape, part.split("_"))) for part in fold(key).split("%")), re.S)
        return not any(pattern.search(text) for text in held)

    urls = [u for u in {*followers, *mentioners} if fetchable(u) and re.search(r"(/twtxt|\.txt)\Z", u) and unknown(u)]
    rated = sorted(urls, key=lambda u: (-len(followers[u] | mentioners[u]), u.encode()))
    expected = [(u, len(followers[u]), len(mentioners[u]), len(followers[u] | mentioners[u]), k) for k, u in enumerate(rated, 1)]
    assert [tuple(r) for r in polling.discover_feeds_job(spark, base).orderBy("rank").collect()] == expected


def test_network_redirects_are_followed_but_not_to_local_hosts(spark, scratch):
    class Canned:
        """Made-up answers: a redirect to a feed, and one to the asking machine."""

        def fetch(self, request: pd.Series):
            if request["address"].endswith("/old.txt"):
                return 301, None, None, None, "/new.txt"
            if request["address"].endswith("/trap.txt"):
                return 302, None, None, None, "http://127.0.0.1:8080/secret.txt"
            return 200, "text/plain", "2024-01-01T00:00:00Z\thello", None

    users = spark.createDataFrame([(i, f"http://h{i}.example/{name}.txt", "n", 0, 0) for i, name in enumerate(("old", "trap", "here"))], schemas.USERS)
    landed = crawl.crawl_feeds(crawl.feed_requests(users, 0), crawl.over_http(Canned()), 5, scratch)
    assert {(r["user_id"], r["status"], r["address"], r["moved"], r["content"] is None) for r in landed.collect()} == {
        (0, 200, "http://h0.example/new.txt", True, False), (1, 302, "http://h1.example/trap.txt", False, True),
        (2, 200, "http://h2.example/here.txt", False, False)}


def test_locations_resolve_as_in_a_browser(spark):
    bases = ["http://a.example:80/b/c/d.txt?x=1#y", "https://a.example", "http://a.example/"]
    given = ["http://z.example/t.txt", "//z.example/t.txt", "/t.txt", "t.txt", "../t.txt", "./e/../t.txt?q=/../r", "/a/./b/../c/", "?q=2", "../../../t.txt"]
    rows = spark.createDataFrame([(b, g) for b in bases for g in given], "base string, location string")
    for r in rows.withColumn("target", resolve_url(F.col("base"), F.col("location"))).collect():
        assert r["target"] == urljoin(r["base"], r["location"]), r
