"""The posts table laid out by month.

``<table>/month=YYYY-MM/`` holds the posts of a calendar month (UTC).  New
posts are appended to their months.  Moderation, deletion and merging replace
the months that they change and leave all others as they are on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark import schemas
from feedspark.operators.posts import TWEET_COLUMNS
from feedspark.sources.tables import table_path, write_table

DAY_NS = 86_400 * 10**9


def month_of(ns: Column) -> Column:
    """The calendar month of a time in UTC, as ``YYYY-MM``."""
    # Whole days are exact as doubles: they are multiples of a high power of two.
    day = ((ns - F.pmod(ns, F.lit(DAY_NS))) / DAY_NS).cast("int")
    return F.date_format(F.date_from_unix_date(day), "yyyy-MM")


def _by_month(posts: DataFrame) -> DataFrame:
    """Posts with their month, placed so that a large month is written by several tasks."""
    return posts.select(*TWEET_COLUMNS, month_of(F.col("dt_ns")).alias("month")).repartitionByRange("month", "id")


def append_months(posts: DataFrame, base: str, name: str = "tweets") -> None:
    """Add posts to their months, and create the table if there is none."""
    _by_month(posts).write.mode("append").partitionBy("month").parquet(table_path(base, name))


def read_months(spark: SparkSession, base: str, name: str = "tweets") -> DataFrame:
    """The table with its column ``month``; filters on it prune folders."""
    schema = schemas.T.StructType([*schemas.TWEETS.fields, schemas.T.StructField("month", schemas.T.StringType())])
    return spark.read.schema(schema).parquet(table_path(base, name))


def replace_months(posts: DataFrame, months: list[str], base: str, out_dir: str, name: str = "tweets") -> None:
    """Make ``posts`` the whole content of ``months``; other months stay untouched.

    The posts may come from the table itself: they are written under
    ``out_dir`` first, so a job that stops there has changed nothing.
    """
    spark, path = posts.sparkSession, table_path(base, name)
    write_table(posts, out_dir, "replaced")
    staged = spark.read.schema(schemas.TWEETS).parquet(table_path(out_dir, "replaced"))
    _by_month(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    filled = {r[0] for r in staged.select(month_of(F.col("dt_ns"))).distinct().collect()}
    for month in sorted(set(months) - filled):
        spark.createDataFrame([], schemas.TWEETS).write.mode("overwrite").parquet(f"{path}/month={month}")
    spark.catalog.refreshByPath(path)


def change_posts(spark: SparkSession, changes: DataFrame, base: str, out_dir: str, name: str = "tweets") -> None:
    """Apply ``changes`` to stored posts, rewriting only the months that hold one.

    A row of ``changes`` names a post by ``id`` and ``month``; ``dropped``
    removes it, ``new_user`` and ``new_hidden`` replace its values unless null.
    """
    months = [r[0] for r in changes.select("month").distinct().collect()]  # at most one for each month of history
    if not months:
        return
    posts = read_months(spark, base, name).where(F.col("month").isin(months)).drop("month").join(changes.drop("month"), "id", "left")
    kept = posts.where(~F.coalesce("dropped", F.lit(False))).withColumns({
        "user_id": F.coalesce("new_user", "user_id"), "hidden": F.coalesce("new_hidden", "hidden")})
    replace_months(kept.select(*TWEET_COLUMNS), months, base, out_dir, name)
