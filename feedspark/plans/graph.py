"""Scores from the graph of who mentions whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.functions.text import mentions
from feedspark.operators.search import visible_with_author
from feedspark.session import checkpoint_root, new_run_dir
from feedspark.sources.tables import read_table, spread

#: The share of a score that comes through mentions; the rest is dealt out evenly.
DAMPING = 0.85
#: Rounds end when no score changes by more than this share of itself.  What later
#: rounds could still change is at most about 1 / (1 - DAMPING) times as much.
TOLERANCE = 1e-4


def mention_links(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """``a, b``: user a mentions another user b, by exact url, in a visible post; each pair once."""
    posts = visible_with_author(tweets.where("contains_mentions").select("user_id", "body", "hidden"), users)
    named = posts.select(F.col("user_id").alias("a"), F.explode(F.array_distinct(mentions("body")["url"])).alias("url")).distinct()
    return named.join(users.select("url", F.col("id").alias("b")), "url").where("a != b").select("a", "b").distinct()


def gained_scores(links: DataFrame, scores: DataFrame) -> DataFrame:
    """``id, gained``: what each user gets from those who mention it, when they deal out their scores."""
    parts = scores.where("n_out > 0").select(F.col("id").alias("a"), (F.col("score") / F.col("n_out")).alias("part"))
    return links.join(parts.hint("merge"), "a").groupBy(F.col("b").alias("id")).agg(F.sum("part").alias("gained"))


def rank_feeds(tweets: DataFrame, users: DataFrame, out_dir: str, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``user_id, mentioned_by, score`` for every user; scores sum to 1.

    A user's score is dealt out evenly to those whom the user mentions, that of
    users who mention nobody to all.  Each round reads the scores of the one
    before from a checkpoint, and merges them with the links: a broadcast would
    send all scores through the driver in every round.
    """
    spark = users.sparkSession
    mention_links(tweets, users).write.parquet(f"{out_dir}/links.parquet")
    links = spark.read.parquet(f"{out_dir}/links.parquet")
    out_of, into = links.groupBy("a").agg(F.count(F.lit(1)).alias("n_out")), links.groupBy("b").agg(F.count(F.lit(1)).alias("n_in"))
    nodes = users.select("id").join(out_of, F.col("id") == F.col("a"), "left").join(into, F.col("id") == F.col("b"), "left")
    n = users.count()
    checkpoint_root(spark)
    scores = nodes.select("id", "n_out", F.coalesce("n_in", F.lit(0)).alias("n_in"), F.lit(1 / max(n, 1)).alias("score")).checkpoint()
    changed = 1.0 if n else 0.0
    while changed > tolerance:
        idle = scores.where("n_out is null").agg(F.sum("score")).first()[0] or 0.0
        score = (1 - damping) / n + damping * (F.coalesce("gained", F.lit(0.0)) + idle / n)
        moved = scores.withColumnRenamed("score", "before").join(gained_scores(links, scores).hint("merge"), "id", "left").withColumn("score", score).drop("gained").checkpoint()
        changed = moved.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0]
        scores = moved.drop("before")
    return scores.select(F.col("id").alias("user_id"), F.col("n_in").alias("mentioned_by"), "score")


def rank_feeds_job(spark: SparkSession, base: str) -> DataFrame:
    return rank_feeds(spread(read_table(spark, base, "tweets")), read_table(spark, base, "users"), new_run_dir(spark, "rank"))
