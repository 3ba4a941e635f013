"""Continuous ingestion of landed fetches with Structured Streaming.

Three jobs read ``responses`` as a file stream:

* :func:`stream_sync` runs a full sync per micro-batch inside
  ``foreachBatch``.  Every batch writes its outputs into folders keyed by
  the batch id (added posts, their postings, cursor moves) and derives them
  only from its input and the outputs of *earlier* batches.  A batch that is
  replayed after a crash overwrites its own folders with the same rows, so a
  restart from the checkpoint neither loses nor repeats anything.  There is
  no watermark: a post dated years back is stored like any other.
* :func:`stream_dedup` emits each new post once, using streaming
  de-duplication on the post key with no watermark (the emitted keys live
  in the checkpointed state store) after anti-joining the stored posts.
* :func:`stream_mention_notices` tells registered users which of these new
  posts mention them.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedspark import schemas
from feedspark.operators.feeds import feed_lines, is_usable
from feedspark.operators.index import build_postings
from feedspark.operators.posts import POST_KEY, TWEET_COLUMNS, insert_posts
from feedspark.functions.text import mentions
from feedspark.functions.times import parse_rfc3339_ns
from feedspark.operators.users import USER_COLUMNS, update_sync_times
from feedspark.plans.sync import incoming_posts, sync_cursors
from feedspark.session import is_folder, new_run_dir, path_exists
from feedspark.sources.tables import read_table, table_path

# The example poll interval of a registry: one sync per hour.
POLL_INTERVAL = "1 hour"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CURSOR_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("last_sync_ns", T.LongType()),
])


def read_response_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``responses`` as a file stream: a folder of Parquet files, or a single
    Parquet file (then its folder is watched with a name filter)."""
    reader = spark.readStream.schema(schemas.RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _read_batches(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    df = spark.read.schema(with_batch).parquet(path)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df.drop("batch_id")


def _batch_dir(root: str, table: str, batch_id: int) -> str:
    return os.path.join(root, table, f"batch_id={batch_id}")


def stored_posts(spark: SparkSession, tweets: DataFrame, out_dir: str, before: int | None = None) -> DataFrame:
    """The initial posts plus those added by batches before ``before``."""
    added = _read_batches(spark, os.path.join(out_dir, "added"), schemas.TWEETS, before)
    base = tweets.select(*TWEET_COLUMNS)
    return base if added is None else base.unionByName(added.select(*TWEET_COLUMNS))


def sync_batch(spark: SparkSession, batch: DataFrame, batch_id: int, users: DataFrame,
               tweets: DataFrame, out_dir: str) -> None:
    """One micro-batch: store posts, then postings, then cursor moves."""
    stored = stored_posts(spark, tweets, out_dir, before=batch_id)
    # Parsed once for both the insert and the cursors; released at the end.
    posts = incoming_posts(batch, users).persist(StorageLevel.MEMORY_AND_DISK)
    added = insert_posts(stored, posts)
    added_dir = _batch_dir(out_dir, "added", batch_id)
    added.write.mode("overwrite").parquet(added_dir)
    written = spark.read.schema(schemas.TWEETS).parquet(added_dir)
    build_postings(written).write.mode("overwrite").parquet(_batch_dir(out_dir, "postings_added", batch_id))
    sync_cursors(posts).write.mode("overwrite").parquet(_batch_dir(out_dir, "cursors", batch_id))
    posts.unpersist()


def stream_sync(spark: SparkSession, responses_path: str, users: DataFrame, tweets: DataFrame,
                out_dir: str, checkpoint: str, available_now: bool = True,
                max_files_per_trigger: int | None = None):
    """Start the streaming sync; returns the ``StreamingQuery``.

    ``available_now`` processes everything landed so far and stops (for
    scheduled runs); otherwise the query polls every :data:`POLL_INTERVAL`.
    """
    stream = read_response_stream(spark, responses_path, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: sync_batch(spark, df, bid, users, tweets, out_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=POLL_INTERVAL)
    return writer.start()


def stream_tables(spark: SparkSession, users: DataFrame, tweets: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Current tweets, postings and users of a streaming sync."""
    all_tweets = stored_posts(spark, tweets, out_dir)
    added_postings = _read_batches(spark, os.path.join(out_dir, "postings_added"), schemas.POSTINGS)
    postings = build_postings(tweets)
    if added_postings is not None:
        postings = postings.unionByName(added_postings)
    cursors = _read_batches(spark, os.path.join(out_dir, "cursors"), CURSOR_SCHEMA)
    next_users = users.select(*USER_COLUMNS)
    if cursors is not None:
        moved = cursors.groupBy("user_id").agg(F.max("last_sync_ns").alias("last_sync_ns"))
        next_users = update_sync_times(next_users, moved)
    return {"tweets": all_tweets, "postings": postings, "users": next_users}


def new_posts_stream(stream: DataFrame, users: DataFrame, tweets: DataFrame) -> DataFrame:
    """Streaming plan: new, distinct post keys of usable fetches of stored users."""
    usable = stream.where(is_usable(F.col("status"), F.col("content_type")))
    lines = feed_lines(usable, keep=("user_id",))
    posts = lines.withColumn("dt_ns", parse_rfc3339_ns(F.col("ts_text"))).where(F.col("dt_ns").isNotNull())
    posts = posts.select(*POST_KEY)
    known_users = posts.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    fresh = known_users.join(tweets.select(*POST_KEY), POST_KEY, "left_anti")
    # The state keeps a digest of each body for good, so it must not hold whole texts.
    return fresh.withColumn("digest", F.unhex(F.sha2("body", 256))).dropDuplicates(["user_id", "dt_ns", "digest"]).drop("digest")


def mention_notices(posts: DataFrame, users: DataFrame) -> DataFrame:
    """``recipient_id`` and the post, for each post and each user whose exact url it mentions.

    Several mentions of one user in a post give one notice, and authors who
    mention themselves get one too.  ``posts`` may be a stream.
    """
    named = posts.select(*POST_KEY, F.explode(F.array_distinct(mentions("body")["url"])).alias("url"))
    return named.join(users.select("url", F.col("id").alias("recipient_id")), "url").select("recipient_id", *POST_KEY)


def _append_new(spark: SparkSession, rows: DataFrame, out_path: str, checkpoint: str, available_now: bool):
    """Start writing a stream of new posts to a Parquet sink; returns the query.

    The keys emitted so far lie in RocksDB on the executors' disks, not in their memory.
    """
    writer = (
        rows.writeStream.format("parquet")
        .option("path", out_path).option("checkpointLocation", checkpoint).outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=POLL_INTERVAL)
    # A query takes the settings that hold when it starts; the session gets its own back.
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def stream_dedup(spark: SparkSession, responses_path: str, users: DataFrame, tweets: DataFrame,
                 out_path: str, checkpoint: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None):
    """Start the stream that emits each new post once; returns the query."""
    stream = read_response_stream(spark, responses_path, max_files_per_trigger)
    return _append_new(spark, new_posts_stream(stream, users, tweets), out_path, checkpoint, available_now)


def stream_mention_notices(spark: SparkSession, responses_path: str, users: DataFrame, tweets: DataFrame,
                           out_path: str, checkpoint: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None):
    """Start the stream that tells users of new posts that mention them; returns the query.

    Each notice is emitted once, however often or late its post is fetched.
    An edited post is a new one and notifies again.
    """
    stream = read_response_stream(spark, responses_path, max_files_per_trigger)
    notices = mention_notices(new_posts_stream(stream, users, tweets), users)
    return _append_new(spark, notices, out_path, checkpoint, available_now)


# ---------------------------------------------------------------- table jobs

def stream_sync_job(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "stream-sync")
    users, tweets = read_table(spark, base, "users"), read_table(spark, base, "tweets")
    query = stream_sync(spark, table_path(base, "responses"), users, tweets,
                        os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    query.awaitTermination()
    return stream_tables(spark, users, tweets, os.path.join(run, "out"))["tweets"]


def stream_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "stream-dedup")
    users, tweets = read_table(spark, base, "users"), read_table(spark, base, "tweets")
    out = os.path.join(run, "posts")
    query = stream_dedup(spark, table_path(base, "responses"), users, tweets, out, os.path.join(run, "checkpoint"))
    query.awaitTermination()
    return spark.read.schema("user_id bigint, dt_ns bigint, body string").parquet(out)


def stream_mention_notices_job(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "mention-notices")
    users, tweets = read_table(spark, base, "users"), read_table(spark, base, "tweets")
    out = os.path.join(run, "notices")
    query = stream_mention_notices(spark, table_path(base, "responses"), users, tweets, out, os.path.join(run, "checkpoint"))
    query.awaitTermination()
    return spark.read.schema("recipient_id bigint, user_id bigint, dt_ns bigint, body string").parquet(out)
