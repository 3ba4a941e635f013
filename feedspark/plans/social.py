"""What readers see: home timelines, conversations and trending tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.functions.text import ascii_lower, mentions, tags
from feedspark.operators.ranking import MAX_PER_PAGE, MIN_PER_PAGE, clamp_page, newest_first, rank_band, rank_rows
from feedspark.operators.search import visible_with_author
from feedspark.plans.polling import feed_profiles_job
from feedspark.session import checkpoint_root
from feedspark.sources.tables import read_table, spread

DAY_NS = 86_400 * 10**9
#: Posts of one user are searched for the latest before a time in spans of so many days.
SPAN_DAYS = 30


def _newest(posts: DataFrame, group: str, last: int) -> DataFrame:
    """The ``last`` newest posts of each group, with their ``rank``.

    Spark cuts groups to short lists before it shuffles them.  Long lists are
    ranked over many tasks instead.
    """
    if last > MAX_PER_PAGE:
        ranked = rank_rows(posts, newest_first(), [group])
    else:
        ranked = posts.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*newest_first())))
    return ranked.where(F.col("rank") <= last)


def home_timelines(profiles: DataFrame, users: DataFrame, tweets: DataFrame, page: int | None = 1, per_page: int | None = MIN_PER_PAGE) -> DataFrame:
    """For every feed in ``profiles``, one page of the posts of those it follows, newest first.

    Feeds are followed by exact url.  Only an author's newest posts, up to the
    end of the page, can be on it, so no more of them are sent to followers.
    """
    bounds = rank_band(*clamp_page(F.lit(page).cast("int"), F.lit(per_page).cast("int")))
    first, last = users.sparkSession.range(1).select(*bounds).first()
    followed = profiles.select(F.col("user_id").alias("reader_id"), F.explode(F.array_distinct("follows.url")).alias("url"))
    authors = followed.join(users.select("url", F.col("id").alias("user_id")), "url").select("reader_id", "user_id")
    posts = _newest(tweets.where("hidden = 0").select("id", "user_id", "dt_ns"), "user_id", last).drop("rank")
    shown = _newest(authors.join(posts, "user_id"), "reader_id", last).where(F.col("rank") >= first)
    named = shown.join(users.select(F.col("id").alias("user_id"), "nick"), "user_id")
    return named.join(tweets.select("id", "body"), "id").select(
        "reader_id", F.col("rank").cast("bigint").alias("rank"), "id", "user_id", "nick", "dt_ns", "body")


def addressed_users(posts: DataFrame, users: DataFrame) -> DataFrame:
    """``id, dt_ns, to_user``: whom a post speaks to, the first other user among its mentions."""
    named = posts.select("id", "user_id", "dt_ns", F.posexplode(mentions("body")["url"]).alias("place", "url"))
    known = named.join(users.select("url", F.col("id").alias("to_user")), "url").where("to_user != user_id")
    return known.groupBy("id", "dt_ns").agg(F.min(F.struct("place", "to_user"))["to_user"].alias("to_user"))


def answered_posts(posts: DataFrame, asks: DataFrame) -> DataFrame:
    """``id, parent_id``: for each row of ``asks``, the latest earlier post of ``to_user``.

    A prolific user's posts are cut into spans of time.  The answer lies in the
    ask's own span, or else it is the last post of the spans before.
    """
    stamp = F.struct("dt_ns", "id")
    events = posts.select("user_id", "dt_ns", stamp.alias("post"), F.lit(None).cast("bigint").alias("ask")).unionByName(
        asks.select(F.col("to_user").alias("user_id"), "dt_ns", F.lit(None).alias("post"), F.col("id").alias("ask")))
    events = events.withColumn("span", F.expr(f"dt_ns div {SPAN_DAYS * DAY_NS}"))
    lasts = events.groupBy("user_id", "span").agg(F.max("post").alias("post"))
    before = F.max("post").over(Window.partitionBy("user_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
    inside = F.max("post").over(Window.partitionBy("user_id", "span").orderBy("dt_ns").rangeBetween(Window.unboundedPreceding, -1))
    found = events.withColumn("inside", inside).where("ask IS NOT NULL").join(lasts.select("user_id", "span", before.alias("before")), ["user_id", "span"])
    return found.select(F.col("ask").alias("id"), F.coalesce("inside", "before")["id"].alias("parent_id")).where("parent_id IS NOT NULL")


def reply_threads(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """``id, parent_id, root_id, depth`` of every post that answers another or is answered.

    A post that mentions another user answers that user's latest earlier post.
    Each round doubles the distance that every post has looked up its thread,
    so long threads take few rounds.
    """
    posts = visible_with_author(tweets.select("id", "user_id", "dt_ns", "body", "hidden"), users)
    checkpoint_root(tweets.sparkSession)
    answers = answered_posts(posts, addressed_users(posts, users)).checkpoint()
    paths = answers.select("id", F.col("parent_id").alias("root_id"), F.lit(1).alias("depth"))
    climbing = True
    while climbing:
        above = paths.select(F.col("id").alias("root_id"), F.col("root_id").alias("higher"), F.col("depth").alias("more"))
        climbed = paths.join(above, "root_id", "left").select(
            "id", F.coalesce("higher", "root_id").alias("root_id"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("higher").isNotNull().alias("climbed")).checkpoint()
        climbing = not climbed.where("climbed").isEmpty()
        paths = climbed.drop("climbed")
    openers = paths.select(F.col("root_id").alias("id")).distinct().select(
        "id", F.lit(None).cast("bigint").alias("parent_id"), F.col("id").alias("root_id"), F.lit(0).alias("depth"))
    return answers.join(paths, "id").select("id", "parent_id", "root_id", "depth").unionByName(openers)


def monday(dt_ns: Column) -> Column:
    """The Monday, in UTC, of the week that a time in nanoseconds lies in."""
    day = F.call_function("div", dt_ns - F.pmod(dt_ns, F.lit(DAY_NS)), F.lit(DAY_NS))
    # Day 0, 1970-01-01, was a Thursday.
    return F.date_add(F.lit("1970-01-01").cast("date"), (day - F.pmod(day + 3, F.lit(7))).cast("int"))


def trending_tags(tweets: DataFrame, users: DataFrame, top: int = 20) -> DataFrame:
    """The tags of each week that gained the most authors over the week before, case ignored."""
    posts = visible_with_author(tweets.select("user_id", "dt_ns", "body", "hidden"), users)
    used = posts.select("user_id", monday(F.col("dt_ns")).alias("week"), F.explode(F.array_distinct(tags(ascii_lower("body")))).alias("tag")).distinct()
    weekly = used.groupBy("week", "tag").agg(F.count(F.lit(1)).alias("n"))
    # Each count serves its own week and the next one.
    both = F.explode(F.array(F.struct("week", F.col("n").alias("authors"), F.lit(0).cast("bigint").alias("authors_before")),
                             F.struct(F.date_add("week", 7).alias("week"), F.lit(0).cast("bigint").alias("authors"), F.col("n").alias("authors_before"))))
    compared = weekly.select("tag", both.alias("c")).groupBy("c.week", "tag").agg(
        F.sum("c.authors").alias("authors"), F.sum("c.authors_before").alias("authors_before")).where("authors > authors_before")
    order = Window.partitionBy("week").orderBy(F.desc(F.col("authors") - F.col("authors_before")), F.desc("authors"), "tag")
    return compared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("week", "rank", "tag", "authors", "authors_before")


# ---------------------------------------------------------------- table jobs

def home_timelines_job(spark: SparkSession, base: str) -> DataFrame:
    return home_timelines(feed_profiles_job(spark, base), read_table(spark, base, "users"), read_table(spark, base, "tweets"))


def reply_threads_job(spark: SparkSession, base: str) -> DataFrame:
    return reply_threads(spread(read_table(spark, base, "tweets")), read_table(spark, base, "users"))


def trending_tags_job(spark: SparkSession, base: str) -> DataFrame:
    return trending_tags(spread(read_table(spark, base, "tweets")), read_table(spark, base, "users"))
