"""When posts stood in their feeds, told from all landed fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.operators.feeds import parse_feeds, usable_responses
from feedspark.operators.posts import POST_KEY
from feedspark.operators.ranking import rank_rows
from feedspark.session import new_run_dir
from feedspark.sources.tables import read_table, spread


def numbered_fetches(responses: DataFrame) -> DataFrame:
    """Usable fetches numbered ``turn`` 1, 2, ... for each user, with the time of the next one."""
    fetches = usable_responses(responses.select("fetch_id", "user_id", "fetched_ns", "status", "content_type"))
    turns = rank_rows(fetches.select("fetch_id", "user_id", "fetched_ns"), [F.col("fetched_ns"), F.col("fetch_id")], ["user_id"], "turn")
    following = turns.select("user_id", (F.col("turn") - 1).alias("turn"), F.col("fetched_ns").alias("next_ns"))
    return turns.join(following, ["user_id", "turn"], "left")


def post_history(responses: DataFrame, out_dir: str) -> DataFrame:
    """One row for each post and unbroken run of its feed's fetches that hold it.

    ``gone_ns`` is the time of the first fetch without the post.  The run ends
    as ``edited`` if another post of the same time begins a run in that fetch,
    else as ``removed``.  Runs are written under ``out_dir`` before they are
    compared.
    """
    spark = responses.sparkSession
    held = parse_feeds(responses).select("fetch_id", *POST_KEY).distinct()
    seen = held.join(numbered_fetches(responses).drop("user_id"), "fetch_id")
    # In a run, turns and places among the post's own fetches rise together.
    run = F.col("turn") - F.row_number().over(Window.partitionBy(*POST_KEY).orderBy("turn"))
    first, last = F.min(F.struct("turn", "fetch_id", "fetched_ns")), F.max(F.struct("turn", "fetched_ns", "next_ns"))
    runs = seen.withColumn("run", run).groupBy(*POST_KEY, "run").agg(first.alias("first"), last.alias("last"), F.count(F.lit(1)).alias("fetches"))
    runs.write.parquet(f"{out_dir}/runs.parquet")
    runs = spark.read.parquet(f"{out_dir}/runs.parquet")
    begun = runs.select("user_id", "dt_ns", (F.col("first.turn") - 1).alias("turn"), F.lit("edited").alias("ending")).distinct()
    ended = runs.withColumn("turn", F.col("last.turn")).join(begun, ["user_id", "dt_ns", "turn"], "left")
    return ended.select(
        *POST_KEY, F.col("first.fetch_id").alias("first_fetch_id"), F.col("first.fetched_ns").alias("first_seen_ns"),
        F.col("last.fetched_ns").alias("last_seen_ns"), "fetches", F.col("last.next_ns").alias("gone_ns"),
        F.when(F.col("last.next_ns").isNotNull(), F.coalesce("ending", F.lit("removed"))).alias("ending"))


def post_history_job(spark: SparkSession, base: str) -> DataFrame:
    return post_history(spread(read_table(spark, base, "responses")), new_run_dir(spark, "history"))
