"""Upkeep of the posts table that is laid out by month.

Each job first writes which posts it changes, then rewrites the months that
hold one.  Posts are stored before postings and users, so a job that stops
half-way is finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.operators.index import build_postings
from feedspark.operators.posts import insert_posts
from feedspark.operators.users import USER_COLUMNS, feed_url_keys, update_sync_times
from feedspark.plans.maintain import TARGET, removed_users, visibility_decisions
from feedspark.plans.sync import incoming_posts, sync_cursors
from feedspark.session import new_run_dir
from feedspark.sources.archive import append_months, change_posts, month_of, read_months
from feedspark.sources.tables import read_table, write_table


def _stored(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    path = f"{out_dir}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _without(users: DataFrame, gone: DataFrame) -> DataFrame:
    return users.join(gone.select(F.col("user_id").alias("id")), "id", "left_anti").select(*USER_COLUMNS)


def maintain_months(spark: SparkSession, archive: str, users: DataFrame, responses: DataFrame, decisions: DataFrame,
                    requests: DataFrame, postings: DataFrame, out_dir: str) -> DataFrame:
    """Add landed posts, moderate, and delete feeds, in this order; report on every month.

    ``archive`` is the folder of the ``tweets`` table.  New postings and users
    are written under ``out_dir``.  Months without a changed post stay as they
    are on disk.  The report has ``posts`` and ``hidden`` ones afterwards, and
    how many were ``added``, ``removed`` and ``changed`` (hidden or shown).
    """
    posts = read_months(spark, archive)
    parsed = _stored(incoming_posts(responses, users), out_dir, "parsed")
    gone = _stored(removed_users(requests, users), out_dir, "removed_users").select("user_id")
    decided = visibility_decisions(decisions)

    def judged(rows: DataFrame) -> DataFrame:
        """Rows with their last decision, and whether their author goes."""
        return rows.join(decided, TARGET, "left").join(gone.withColumn("dropped", F.lit(True)), "user_id", "left").withColumn(
            "dropped", F.coalesce("dropped", F.lit(False)))

    added = judged(insert_posts(posts.drop("month"), parsed)).where("not dropped").withColumn("hidden", F.coalesce("decision", "hidden"))
    added = _stored(added.drop("decision", "dropped"), out_dir, "added")
    touched = judged(posts.select("id", *TARGET, "hidden", "month")).where(F.col("dropped") | (F.col("decision") != F.col("hidden")))
    touched = _stored(touched.select("id", "month", "dropped", F.lit(None).cast("bigint").alias("new_user"),
                                     F.col("decision").alias("new_hidden"), "hidden"), out_dir, "changes")
    count = lambda when: F.sum(F.when(when, 1).otherwise(0)).cast("bigint")
    before = posts.groupBy("month").agg(F.count(F.lit(1)).alias("posts"), F.sum("hidden").alias("hidden"), *(F.lit(0).alias(c) for c in ("added", "removed", "changed")))
    removals = touched.groupBy("month").agg(
        -count(F.col("dropped")), F.sum(F.when(F.col("dropped"), -F.col("hidden")).otherwise(F.col("new_hidden") - F.col("hidden"))),
        F.lit(0), count(F.col("dropped")), count(~F.col("dropped")))
    additions = added.groupBy(month_of(F.col("dt_ns"))).agg(F.count(F.lit(1)), F.sum("hidden"), F.count(F.lit(1)), F.lit(0), F.lit(0))
    report = before.union(removals).union(additions).groupBy("month").agg(
        *(F.sum(c).cast("bigint").alias(c) for c in ("posts", "hidden", "added", "removed", "changed")))
    report = _stored(report, out_dir, "report")

    change_posts(spark, touched.drop("hidden"), archive, out_dir)
    append_months(added, archive)
    dropped = touched.where("dropped").select(F.col("id").alias("tweet_id"))
    write_table(postings.join(dropped, "tweet_id", "left_anti").select("term", "tweet_id", "pos").unionByName(build_postings(added)), out_dir, "postings")
    write_table(_without(update_sync_times(users, sync_cursors(parsed)), gone), out_dir, "users")
    return report


def merge_duplicate_feeds(spark: SparkSession, archive: str, users: DataFrame, postings: DataFrame, out_dir: str) -> DataFrame:
    """Merge users whose URLs are spellings of one feed; returns the new posts table.

    The user with the smallest id stays and takes over the others' posts.  Of
    posts that then agree in user, time and body, one stays: the first that had
    this user before, or the first of all.
    """
    keys = feed_url_keys(users).where("url_key is not null")
    first = keys.groupBy("url_key").agg(F.min("id").alias("new_user"))
    merged = _stored(keys.join(first, "url_key").where("id != new_user").select(F.col("id").alias("user_id"), "new_user"), out_dir, "merged_users")

    posts = read_months(spark, archive).join(merged, "user_id", "left")
    owned = posts.select("id", "month", "dt_ns", "body", "new_user", F.coalesce("new_user", "user_id").alias("owner"))
    # Bodies are compared only where an owner has several posts at one time.
    crowded = owned.groupBy("owner", "dt_ns").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    alike = owned.join(crowded, ["owner", "dt_ns"], "left_semi").select("id", "owner", "dt_ns", "body", F.col("new_user").isNotNull().alias("moved"))
    stays = alike.groupBy("owner", "dt_ns", "body").agg(F.min(F.struct("moved", "id")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    dropped = alike.join(stays, ["owner", "dt_ns", "body"]).where(F.col("id") != F.col("first.id")).select("id", F.lit(True).alias("dropped"))
    changes = owned.join(dropped, "id", "left").where(F.col("new_user").isNotNull() | F.col("dropped"))
    changes = _stored(changes.select("id", "month", F.coalesce("dropped", F.lit(False)).alias("dropped"), "new_user",
                                     F.lit(None).cast("int").alias("new_hidden")), out_dir, "changes")

    change_posts(spark, changes, archive, out_dir)
    gone = changes.where("dropped").select(F.col("id").alias("tweet_id"))
    write_table(postings.join(gone, "tweet_id", "left_anti").select("term", "tweet_id", "pos"), out_dir, "postings")
    write_table(_without(users, merged), out_dir, "users")
    return read_table(spark, archive, "tweets")


# ---------------------------------------------------------------- table jobs

def maintain_months_job(spark: SparkSession, base: str) -> DataFrame:
    """Lay the posts out by month, then run the nightly upkeep on that table."""
    out, tweets = new_run_dir(spark, "months"), read_table(spark, base, "tweets")
    append_months(tweets, out)
    names = ("users", "responses", "visibility_changes", "registration_requests")
    return maintain_months(spark, out, *(read_table(spark, base, n) for n in names), build_postings(tweets), f"{out}/run")


def merge_duplicate_feeds_job(spark: SparkSession, base: str) -> DataFrame:
    """Lay the posts out by month, then merge duplicate feeds in that table."""
    out, tweets = new_run_dir(spark, "merge"), read_table(spark, base, "tweets")
    append_months(tweets, out)
    return merge_duplicate_feeds(spark, out, read_table(spark, base, "users"), build_postings(tweets), f"{out}/run")
