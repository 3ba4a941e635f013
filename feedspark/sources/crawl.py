"""Asking feeds' addresses and following their redirects.

A crawl goes in steps.  Each step asks one address for every feed still
underway and lands all answers before anything looks at them, since asking has
side effects and Spark may repeat a task.  Feeds whose answer leads on take
part in the next step, unless it leads to an address that may not be fetched.

Who answers is up to an *ask* function from requests to answers: the network
(:func:`over_http`) or a recorded crawl (:func:`recorded`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedspark import schemas
from feedspark.functions.urls import hostname, resolve_url, with_fetchable, with_url_parts
from feedspark.operators.posts import assign_ids
from feedspark.sources.http import Transport

REDIRECTS = (301, 302, 303, 307, 308)
PERMANENT = (301, 308)
#: This redirect of a chain is an error.
LAST_REDIRECT = 10

REQUEST = "fetch_id bigint, user_id bigint, url string, address string, permanent boolean, last_sync_ns bigint"
ANSWER = "status int, location string, content_type string, content string, error string"
REQUEST_COLUMNS, ANSWER_COLUMNS = ([field.split()[0] for field in kinds.split(", ")] for kinds in (REQUEST, ANSWER))

Ask = Callable[[DataFrame], DataFrame]


def feed_requests(users: DataFrame, last_id: int, conditional: bool = True) -> DataFrame:
    """One request for each feed that may be fetched, with ids above ``last_id``.

    Unconditional requests have no cursor, so no answer counts as unchanged.
    """
    fetchable = with_fetchable(users, "url", "_ok").where("_ok")
    cursor = F.col("last_sync_ns") if conditional else F.lit(None).cast("bigint")
    rows = fetchable.select(F.col("id").alias("user_id"), "url", F.col("url").alias("address"), F.lit(True).alias("permanent"),
                            cursor.alias("last_sync_ns"))
    return assign_ids(rows, F.lit(last_id), [F.col("user_id")], "fetch_id").select(*REQUEST_COLUMNS)


def recorded(crawl: DataFrame) -> Ask:
    """Answers from a recorded crawl, a table with the answer of each ``url``.

    The row of exactly the address answers, the latest if there are several;
    without one the connection fails.  A feed that did not change after its
    cursor, in whole seconds, answers 304.
    """
    latest = crawl.groupBy(F.col("url").alias("address")).agg(F.max("answer_id").alias("answer_id"))
    answers = crawl.drop("url")

    def ask(requests: DataFrame) -> DataFrame:
        # The narrow table finds the answers, so each text moves at most once.
        found = requests.join(latest, "address", "left").join(answers, "answer_id", "left")
        second = lambda ns: F.floor((F.col(ns) - F.pmod(F.col(ns), F.lit(10**9))) / 10**9)
        same = F.coalesce((F.col("status") == 200) & (second("modified_ns") <= second("last_sync_ns")), F.lit(False))
        return found.select(
            *REQUEST_COLUMNS, F.when(same, 304).otherwise(F.col("status")).alias("status"), "location", "content_type",
            F.when(~same, F.col("content")).alias("content"),
            F.when(F.col("answer_id").isNull(), F.lit("no answer")).otherwise(F.col("error")).alias("error"))

    return ask


def over_http(transport: Transport, per_host: int = 4) -> Ask:
    """Answers from the network, one request at a time in each task.

    Requests are spread by host and a small salt, so a host has at most
    ``per_host`` tasks talking to it.  A failed request gives a row with a null
    status and an error text.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, request in batch.iterrows():
                answer = transport.fetch(request)
                row = dict(zip(("status", "content_type", "content", "error", "location"), (*answer, None), strict=False))
                # One answer at a time: feeds can be large.
                found = pd.DataFrame([{**request[REQUEST_COLUMNS].to_dict(), **row}], columns=REQUEST_COLUMNS + ANSWER_COLUMNS)
                yield found.astype({"status": "Int32", "last_sync_ns": "Int64"})

    def ask(requests: DataFrame) -> DataFrame:
        placed = with_url_parts(requests, "address", "_p").withColumn("_host", F.lower(hostname(F.col("_p_host"))))
        n = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        spread = placed.repartition(n, "_host", F.pmod(F.xxhash64("address"), F.lit(per_host)))
        return spread.select(*REQUEST_COLUMNS).mapInPandas(run, f"{REQUEST}, {ANSWER}")

    return ask


def crawl_feeds(requests: DataFrame, ask: Ask, fetched_ns: int, out_dir: str) -> DataFrame:
    """Ask all feeds, follow redirects, and land every answer under ``out_dir``.

    Returns the last answer for each request: the columns of ``responses``,
    ``address`` (what gave it) and ``moved`` (redirects led there, and all of
    them were permanent).  A redirect to an address that may not be fetched,
    and the tenth one of a chain, end it with an error; one without a location
    is an answer like others.
    """
    spark, path = requests.sparkSession, f"{out_dir}/answers.parquet"
    waiting = requests
    for step in range(1, LAST_REDIRECT + 1):
        answers = ask(waiting).withColumn("target", F.when(
            F.col("status").isin(*REDIRECTS) & (F.col("location") != ""), resolve_url(F.col("address"), F.col("location"))))
        checked = with_fetchable(answers, "target", "_ok")
        refused = F.when(~F.col("_ok"), F.lit("redirect to an address that may not be fetched"))
        if step == LAST_REDIRECT:
            refused = F.lit("too many redirects")
        landed = checked.withColumns({
            "error": F.when(F.col("target").isNotNull(), refused).otherwise(F.col("error")),
            "leads_on": F.col("target").isNotNull() & F.col("_ok") & F.lit(step < LAST_REDIRECT),
            "fetched_ns": F.lit(fetched_ns).cast("bigint"), "moved": F.lit(step > 1) & F.col("permanent"),
        }).drop("_ok")
        landed.write.partitionBy("leads_on").parquet(f"{path}/step={step}")
        underway = spark.read.parquet(f"{path}/step={step}").where("leads_on = 'true'")
        if underway.isEmpty():
            break
        waiting = underway.withColumns({
            "address": F.col("target"), "permanent": F.col("permanent") & F.col("status").isin(*PERMANENT)}).select(*REQUEST_COLUMNS)
    return spark.read.parquet(path).where("leads_on = 'false'").select(*schemas.RESPONSES.names, "address", "moved")
