"""Conditional download of feeds into ``responses`` rows.

The only step that needs Python on the executors: each task sends HTTP
requests for its share of the feeds through a *transport* and lands one
row per answer.  Requests are spread by host and a small salt
(``repartition`` on both): a host gets at most ``per_host`` tasks talking to
it at once, and a host that holds a large share of all feeds is still split
over that many tasks instead of one.  A failed request lands as a row with
a null status and an error text; it never fails the job.

Spark may run a task more than once, so the fetched rows must be written to
a table before anything parses them.
"""

from __future__ import annotations

import email.utils
import urllib.error
import urllib.request
from collections.abc import Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedspark import schemas
from feedspark.functions.urls import hostname, with_fetchable, with_url_parts

USER_AGENT = "feedspark/0.1 (feed registry)"
TIMEOUT_SECONDS = 5.0

RESPONSE_COLUMNS = [f.name for f in schemas.RESPONSES.fields]


class Transport(Protocol):
    """Asks one address; returns (status, content_type, content, error) and, for a redirect, its location."""

    def fetch(self, request: pd.Series) -> tuple: ...


def http_date(ns: int) -> str | None:
    """``If-Modified-Since`` value (GMT) for a cursor; None when never synced."""
    if not ns:
        return None
    return email.utils.formatdate(ns / 1e9, usegmt=True)


class _StayHere(urllib.request.HTTPRedirectHandler):
    """Leaves redirects to the crawl, which checks where they lead."""

    def redirect_request(self, *_):
        return None


class HttpTransport:
    """Plain HTTP(S) with a conditional GET, a User-Agent and a timeout.

    A redirect is an answer like others, its location being the fifth value.
    """

    def __init__(self, timeout: float = TIMEOUT_SECONDS):
        self.timeout = timeout

    def fetch(self, request: pd.Series):
        headers = {"User-Agent": USER_AGENT}
        cursor = request["last_sync_ns"]
        since = None if pd.isna(cursor) else http_date(int(cursor))
        if since:
            headers["If-Modified-Since"] = since
        req = urllib.request.Request(request.get("address", request["url"]), headers=headers)
        try:
            with urllib.request.build_opener(_StayHere).open(req, timeout=self.timeout) as resp:
                return resp.status, resp.headers.get("Content-Type"), resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as err:
            header = lambda name: err.headers.get(name) if err.headers else None
            return err.code, header("Content-Type"), None, None, header("Location")
        except Exception as err:
            return None, None, None, f"{type(err).__name__}: {err}"


def plan_fetches(users: DataFrame) -> DataFrame:
    """One request per fetchable user: ``user_id, url, last_sync_ns, host``."""
    fetchable = with_fetchable(users, "url", "_ok").where("_ok")
    parts = with_url_parts(fetchable, "url", "_p")
    return parts.select(
        F.col("id").alias("user_id"), "url", "last_sync_ns", F.lower(hostname(F.col("_p_host"))).alias("host")
    )


def fetch_feeds(requests: DataFrame, transport: Transport, fetched_ns_base: int,
                partitions: int | None = None, per_host: int = 4, first_id: int = 0) -> DataFrame:
    """Run every request through ``transport`` on the executors.

    ``requests`` comes from :func:`plan_fetches`; extra columns are passed
    to the transport untouched.  ``fetch_id`` is unique per landed row,
    counted from ``first_id``: pass one above every id landed before.
        ``fetched_ns`` is ``fetched_ns_base`` plus the task's elapsed time.
    """
    n = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    salted = requests.withColumn("_salt", F.pmod(F.xxhash64("url"), F.lit(per_host)))
    spread = salted.repartition(n, "host", "_salt").drop("_salt").withColumn(
        "fetch_id", F.monotonically_increasing_id() + F.lit(first_id)
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import time

        start = time.monotonic_ns()
        for batch in batches:
            for _, req in batch.iterrows():
                status, ctype, content, error, *_ = transport.fetch(req)
                # One answer at a time: feeds can be large.
                row = {
                    "fetch_id": int(req["fetch_id"]), "user_id": int(req["user_id"]), "url": req["url"],
                    "status": status, "content_type": ctype, "content": content, "error": error,
                    "fetched_ns": fetched_ns_base + (time.monotonic_ns() - start),
                }
                yield pd.DataFrame([row], columns=RESPONSE_COLUMNS).astype({"status": "Int32"})

    return spread.mapInPandas(run, schemas.RESPONSES)
