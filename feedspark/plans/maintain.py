"""Moderation, deletion and integrity jobs over the stored tables.

Parquet snapshots are not updated in place: each job returns (and, when
asked, writes) the next snapshot.  Deletion writes posts before users, so a
job that stops half-way is finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.functions.text import has_mention, has_tag
from feedspark.operators.index import build_postings
from feedspark.operators.posts import POST_KEY, TWEET_COLUMNS
from feedspark.operators.users import USER_COLUMNS, parse_user_json
from feedspark.session import new_run_dir
from feedspark.sources.tables import read_table, write_table

TARGET = ["user_id", "dt_ns"]


# ---------------------------------------------------------------- moderation

def visibility_decisions(changes: DataFrame) -> DataFrame:
    """Per (user_id, dt_ns) target, the hidden value of its latest change.

    Latest means largest ``changed_ns``, then largest ``change_id``; whole-row
    repeats change nothing.  ``max_by`` aggregates partially on each executor.
    """
    return changes.groupBy(*TARGET).agg(
        F.max_by(F.col("hidden"), F.struct("changed_ns", "change_id")).cast("int").alias("decision")
    )


def set_visibility(tweets: DataFrame, changes: DataFrame) -> DataFrame:
    """The tweets table with every targeted post's hidden set to its decision.

    The decision applies to all posts of that user at exactly that time,
    whatever the body; targets with no post change nothing.  Setting, not
    flipping, so applying the log twice equals once.
    """
    decisions = visibility_decisions(changes)
    joined = tweets.join(decisions, TARGET, "left")
    return joined.withColumn("hidden", F.coalesce(F.col("decision"), F.col("hidden"))).select(*TWEET_COLUMNS)


def visibility_report(tweets: DataFrame, changes: DataFrame) -> DataFrame:
    """Per target: the decision, posts matched and posts whose status changes."""
    decisions = visibility_decisions(changes)
    matched = decisions.join(tweets.select(*TARGET, F.col("hidden").alias("_old")), TARGET, "left")
    return matched.groupBy(*TARGET).agg(
        F.first("decision").alias("hidden"),
        F.count("_old").alias("posts_matched"),
        F.count(F.when(F.col("_old") != F.col("decision"), 1)).alias("posts_changed"),
    )


def apply_visibility_changes(spark: SparkSession, tweets: DataFrame, changes: DataFrame,
                             out_dir: str) -> DataFrame:
    """Write the moderated tweets table under ``out_dir``; return the report.

    The postings are not touched: visibility is not part of the index.
    """
    report = visibility_report(tweets, changes)
    write_table(set_visibility(tweets, changes), out_dir, "tweets")
    return report


# ---------------------------------------------------------------- deletion

def deletion_items(requests: DataFrame) -> DataFrame:
    """Decoded deletion requests: one row per list element (or one ``ok``
    false row), with the request's arrival time."""
    return parse_user_json(requests.where(F.col("kind") == "delete"))


def removed_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Stored users removed by deletion requests, each credited to the first
    request, in (received_ns, request_id) order, that lists its exact URL."""
    items = deletion_items(requests).where("ok")
    hits = items.join(users.select(F.col("url"), F.col("id").alias("user_id")), "url", "inner")
    return hits.groupBy("user_id").agg(
        F.min(F.struct("received_ns", "request_id")).alias("_first")
    ).select("user_id", F.col("_first.request_id").alias("request_id"))


def delete_users_by_id(users: DataFrame, tweets: DataFrame, ids: DataFrame,
                       postings: DataFrame | None = None) -> dict[str, DataFrame]:
    """Snapshots without the users in ``ids(user_id)``, their posts and postings.

    An empty id list removes nothing and is not an error.
    """
    gone = ids.select("user_id").distinct()
    kept_tweets = tweets.join(gone, "user_id", "left_anti").select(*TWEET_COLUMNS)
    out = {
        "tweets": kept_tweets,
        "users": users.join(gone.withColumnRenamed("user_id", "id"), "id", "left_anti").select(*USER_COLUMNS),
        "posts_removed": tweets.join(gone, "user_id", "left_semi").groupBy("user_id").agg(
            F.count(F.lit(1)).alias("posts_removed")),
    }
    if postings is not None:
        removed_posts = tweets.join(gone, "user_id", "left_semi").select(F.col("id").alias("tweet_id"))
        out["postings"] = postings.join(removed_posts, "tweet_id", "left_anti")
    return out


def tweets_by_feed_urls(requests: DataFrame, users: DataFrame, tweets: DataFrame) -> DataFrame:
    """Stored posts whose author's exact URL appears in any deletion list."""
    urls = deletion_items(requests).where("ok").select("url").distinct()
    ids = users.join(urls, "url", "left_semi").select(F.col("id").alias("user_id"))
    return tweets.join(ids, "user_id", "left_semi").select("id", "user_id")


def deletion_report(requests: DataFrame, users: DataFrame, tweets: DataFrame) -> DataFrame:
    """Per deletion request: ok, URLs requested, users and posts it removed."""
    items = deletion_items(requests)
    per_request = items.groupBy("request_id").agg(
        F.first("ok").alias("ok"),
        F.when(F.first("ok"), F.count(F.lit(1))).otherwise(F.lit(0)).cast("int").alias("urls_requested"),
    )
    removed = removed_users(requests, users)
    post_counts = tweets.groupBy("user_id").agg(F.count(F.lit(1)).alias("_posts"))
    credited = removed.join(post_counts, "user_id", "left").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("users_removed"),
        F.coalesce(F.sum("_posts"), F.lit(0)).cast("bigint").alias("posts_removed"),
    )
    return per_request.join(credited, "request_id", "left").select(
        "request_id", "ok", "urls_requested",
        F.coalesce("users_removed", F.lit(0)).cast("bigint").alias("users_removed"),
        F.coalesce("posts_removed", F.lit(0)).cast("bigint").alias("posts_removed"),
    )


def delete_users(spark: SparkSession, requests: DataFrame, users: DataFrame, tweets: DataFrame,
                 out_dir: str, postings: DataFrame | None = None) -> DataFrame:
    """Apply all deletion requests and write tweets, postings, then users.

    The removed set is written first and read back, so every later step
    removes exactly the same users.  The ids of removed posts are written
    too; with ``postings`` given, the new index is it minus those posts.
    Returns the per-request report.
    """
    removed = removed_users(requests, users)
    removed.write.mode("overwrite").parquet(f"{out_dir}/removed_users.parquet")
    gone = spark.read.parquet(f"{out_dir}/removed_users.parquet").select("user_id")
    report = deletion_report(requests, users, tweets)
    report.write.mode("overwrite").parquet(f"{out_dir}/deletion_report.parquet")
    removed_posts = tweets.join(gone, "user_id", "left_semi").select(F.col("id").alias("tweet_id"))
    removed_posts.write.mode("overwrite").parquet(f"{out_dir}/removed_posts.parquet")
    kept_tweets = tweets.join(gone, "user_id", "left_anti").select(*TWEET_COLUMNS)
    write_table(kept_tweets, out_dir, "tweets")
    if postings is not None:
        # Postings of removed posts go; all others are untouched.  Without an
        # index at hand the removed post ids are the index's update.
        dropped = spark.read.parquet(f"{out_dir}/removed_posts.parquet")
        write_table(postings.join(dropped, "tweet_id", "left_anti"), out_dir, "postings")
    kept_users = users.join(gone.withColumnRenamed("user_id", "id"), "id", "left_anti").select(*USER_COLUMNS)
    write_table(kept_users, out_dir, "users")
    return spark.read.parquet(f"{out_dir}/deletion_report.parquet")


# ---------------------------------------------------------------- integrity

def _excess(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows beyond the first per repeated value of ``cols`` (one-row frame)."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations"))


def integrity_check(users: DataFrame, tweets: DataFrame) -> DataFrame:
    """Count violations of each registry invariant; all seven checks present."""
    checks = [
        ("duplicate_user_id", _excess(users, ["id"])),
        ("duplicate_user_url", _excess(users, ["url"])),
        ("duplicate_tweet_id", _excess(tweets, ["id"])),
        ("duplicate_tweet_key", _excess(tweets, POST_KEY)),
        ("orphan_tweets", tweets.join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
         .agg(F.count(F.lit(1)).cast("bigint").alias("violations"))),
    ]
    row_checks = tweets.agg(
        F.count(F.when(~F.coalesce(F.col("hidden").isin(0, 1), F.lit(False)), 1)).alias("bad_hidden"),
        F.count(F.when(
            ~F.coalesce(
                (F.col("contains_mentions") == has_mention(F.col("body")))
                & (F.col("contains_tags") == has_tag(F.col("body"))),
                F.lit(False),
            ), 1)).alias("flag_mismatch"),
    )
    out = None
    for name, frame in checks:
        part = frame.select(F.lit(name).alias("check"), F.col("violations").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    for name in ("bad_hidden", "flag_mismatch"):
        out = out.unionByName(row_checks.select(F.lit(name).alias("check"), F.col(name).cast("bigint").alias("violations")))
    return out


# ---------------------------------------------------------------- table jobs

def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def set_visibility_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the moderated tweets table (postings are not touched)."""
    out = new_run_dir(spark, "visibility")
    write_table(set_visibility(_t(spark, base, "tweets"), _t(spark, base, "visibility_changes")), out, "tweets")
    return read_table(spark, out, "tweets").select("id", "hidden")


def apply_visibility_changes_job(spark: SparkSession, base: str) -> DataFrame:
    return apply_visibility_changes(
        spark, _t(spark, base, "tweets"), _t(spark, base, "visibility_changes"), new_run_dir(spark, "moderation")
    )


def tweets_by_feed_urls_job(spark: SparkSession, base: str) -> DataFrame:
    return tweets_by_feed_urls(
        _t(spark, base, "registration_requests"), _t(spark, base, "users"), _t(spark, base, "tweets")
    )


def delete_users_job(spark: SparkSession, base: str) -> DataFrame:
    """Apply the deletion requests to the tables and to the index of their posts."""
    out_dir, tweets = new_run_dir(spark, "deletion"), _t(spark, base, "tweets")
    write_table(build_postings(tweets), f"{out_dir}/before", "postings")
    return delete_users(
        spark, _t(spark, base, "registration_requests"), _t(spark, base, "users"), tweets,
        out_dir, postings=read_table(spark, f"{out_dir}/before", "postings"),
    )


def registry_integrity_check_job(spark: SparkSession, base: str) -> DataFrame:
    return integrity_check(_t(spark, base, "users"), _t(spark, base, "tweets"))


def search_index_update(spark: SparkSession, users: DataFrame, tweets: DataFrame, responses: DataFrame,
                        requests: DataFrame, out_dir: str) -> DataFrame:
    """Postings kept in step through a sync and a deletion run, never rebuilt.

    The starting index is built once; the sync appends postings of added
    posts and the deletion anti-joins away postings of removed posts.
    """
    from feedspark.plans.sync import run_sync_cycle

    base = f"{out_dir}/start"
    write_table(build_postings(tweets), base, "postings")
    synced = run_sync_cycle(spark, users, tweets, responses, f"{out_dir}/sync",
                            postings=read_table(spark, base, "postings"), repair=True)
    delete_users(spark, requests, synced["users"], synced["tweets"], f"{out_dir}/delete",
                 postings=synced["postings"])
    return read_table(spark, f"{out_dir}/delete", "postings")


def search_index_update_job(spark: SparkSession, base: str) -> DataFrame:
    return search_index_update(
        spark, _t(spark, base, "users"), _t(spark, base, "tweets"), _t(spark, base, "responses"),
        _t(spark, base, "registration_requests"), new_run_dir(spark, "index-update"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names.

_DECISIONS = """
  SELECT user_id, dt_ns, arg_max(hidden, (changed_ns, change_id)) AS decision
  FROM visibility_changes GROUP BY user_id, dt_ns
"""

SET_VISIBILITY_SQL = f"""
SELECT t.id, COALESCE(d.decision, t.hidden) AS hidden
FROM tweets t LEFT JOIN ({_DECISIONS}) d ON d.user_id = t.user_id AND d.dt_ns = t.dt_ns
"""

VISIBILITY_REPORT_SQL = f"""
SELECT d.user_id, d.dt_ns, d.decision AS hidden, count(t.id) AS posts_matched,
       count(t.id) FILTER (WHERE t.hidden <> d.decision) AS posts_changed
FROM ({_DECISIONS}) d LEFT JOIN tweets t ON t.user_id = d.user_id AND t.dt_ns = d.dt_ns
GROUP BY d.user_id, d.dt_ns, d.decision
"""

INTEGRITY_CHECK_SQL = r"""
SELECT 'duplicate_user_id' AS "check", (SELECT count(*) - count(DISTINCT id) FROM users) AS violations
UNION ALL SELECT 'duplicate_user_url', (SELECT count(*) - count(DISTINCT url) FROM users)
UNION ALL SELECT 'duplicate_tweet_id', (SELECT count(*) - count(DISTINCT id) FROM tweets)
UNION ALL SELECT 'duplicate_tweet_key',
  (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, dt_ns, body FROM tweets)) FROM tweets)
UNION ALL SELECT 'orphan_tweets', (SELECT count(*) FROM tweets WHERE user_id NOT IN (SELECT id FROM users))
UNION ALL SELECT 'bad_hidden', (SELECT count(*) FROM tweets WHERE hidden NOT IN (0, 1))
UNION ALL SELECT 'flag_mismatch', (SELECT count(*) FROM tweets
  WHERE contains_mentions <> regexp_matches(body, '@<[A-Za-z0-9_]+[\t\n\f\r ][^\t\n\f\r ]+>')
     OR contains_tags <> regexp_matches(body, '#[A-Za-z0-9_]'))
"""
