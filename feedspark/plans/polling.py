"""Polling feeds: ask all of them, land the answers, store what is new.

Also what can be told from the texts themselves: how feeds describe
themselves, and which feeds they point to that nobody has registered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.functions.text import mentions, unicode_fields, unicode_trim
from feedspark.functions.urls import FEED_FILE_PATTERN, with_fetchable, with_url_key
from feedspark.operators.feeds import PARSED, outcome, parse_feeds
from feedspark.operators.matching import contained_terms
from feedspark.operators.posts import POST_KEY
from feedspark.operators.ranking import rank_rows
from feedspark.plans.sync import run_sync_cycle
from feedspark.session import checkpoint_root, new_run_dir
from feedspark.sources.archive import append_months
from feedspark.sources.crawl import Ask, crawl_feeds, feed_requests, recorded
from feedspark.sources.tables import read_table

#: When the recorded crawl was made: 2025-01-01 in UTC.
POLL_NS = 1_735_689_600 * 10**9

FOLLOWS = "array<struct<nick:string,url:string>>"


def poll_feeds(spark: SparkSession, users: DataFrame, tweets: DataFrame, ask: Ask, now_ns: int, out_dir: str,
               last_fetch_id: int = 0, postings: DataFrame | None = None, archive: str | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """One pass over all feeds; returns a report and the new tables.

    Every answer is landed under ``out_dir`` before any is parsed, with fetch
    ids above ``last_fetch_id``.  Then posts, postings and cursors are stored,
    in this order, as in a sync.  The report has a row for each feed asked:
    ``outcome``, ``posts`` in its text, those ``added``, and its cursor.  A feed
    that fails or did not change gives no posts and keeps its cursor.
    """
    landed = crawl_feeds(feed_requests(users, last_fetch_id), ask, now_ns, out_dir)
    tables = run_sync_cycle(spark, users, tweets, landed, f"{out_dir}/sync", postings=postings, archive=archive)
    count = lambda posts, name: posts.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))
    parsed = spark.read.parquet(f"{out_dir}/sync/parsed.parquet").select(*POST_KEY).distinct()
    asked = landed.select("user_id", outcome(F.col("status"), F.col("content_type")).alias("outcome"))
    report = asked.join(count(parsed, "posts"), "user_id", "left").join(count(tables["added"], "added"), "user_id", "left").join(
        tables["users"].select(F.col("id").alias("user_id"), "last_sync_ns"), "user_id")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return report.select("user_id", "outcome", number("posts"), number("added"), "last_sync_ns"), tables


def feed_texts(users: DataFrame, ask: Ask, out_dir: str) -> DataFrame:
    """The present text of every feed that gives one: ``user_id``, ``address``, ``moved``, ``content`` and the response's columns."""
    landed = crawl_feeds(feed_requests(users, 0, conditional=False), ask, POLL_NS, out_dir)
    return landed.where(outcome(F.col("status"), F.col("content_type")) == PARSED)


def feed_profiles(texts: DataFrame) -> DataFrame:
    """What feeds say about themselves in lines like ``# nick = alice``, and where they live.

    The first value that is not empty counts; ``follow`` may recur, and its
    values must be a nick and an address.
    """
    lines = F.filter(F.transform(F.split("content", "\n"), unicode_trim), lambda line: line.startswith("#") & line.contains("="))
    pair = lambda line: F.struct(
        unicode_trim(F.regexp_extract(line, r"(?s)^#([^=]*)=", 1)).alias("key"), unicode_trim(F.regexp_extract(line, r"(?s)^[^=]*=(.*)", 1)).alias("value"))
    told = texts.select("user_id", "address", "moved", F.filter(F.transform(lines, pair), lambda p: p["value"] != "").alias("told"))
    values = lambda key: F.transform(F.filter("told", lambda p: p["key"] == key), lambda p: p["value"])
    fields = F.filter(F.transform(values("follow"), unicode_fields), lambda f: F.size(f) == 2)
    follows = F.transform(fields, lambda f: F.struct(F.get(f, 0).alias("nick"), F.get(f, 1).alias("url")))
    return told.select("user_id", F.col("address").alias("final_url"), "moved", F.get(values("nick"), 0).alias("nick"),
                       F.get(values("url"), 0).alias("declared_url"), F.get(values("description"), 0).alias("description"),
                       F.coalesce(follows, F.array()).cast(FOLLOWS).alias("follows"))


def discover_feeds(texts: DataFrame, users: DataFrame) -> DataFrame:
    """Feeds that registered ones follow or mention but the registry lacks, the most referenced first.

    Addresses must be fetchable, name a feed file and not be known by the rule
    that registration applies.  Each referring feed counts once.
    """
    followed = feed_profiles(texts).select("user_id", F.explode("follows.url").alias("url"), F.lit(1).alias("follows"), F.lit(0).alias("mentions"))
    mentioned = parse_feeds(texts).select("user_id", F.explode(mentions("body")["url"]).alias("url"), F.lit(0).alias("follows"), F.lit(1).alias("mentions"))
    pairs = followed.unionByName(mentioned).groupBy("url", "user_id").agg(F.max("follows").alias("follows"), F.max("mentions").alias("mentions"))
    referred = pairs.groupBy("url").agg(F.sum("follows").alias("followers"), F.sum("mentions").alias("mentioners"), F.count(F.lit(1)).alias("referrers"))
    usable = with_fetchable(referred.where(F.col("url").rlike(FEED_FILE_PATTERN)), "url", "_ok").where("_ok").drop("_ok")
    checkpoint_root(users.sparkSession)
    keyed = with_url_key(usable, "url", "_key").checkpoint()  # the matching reads it several times
    known = contained_terms(keyed, "url", "_key", users, ["url", "nick"])
    return rank_rows(keyed.drop("_key").join(known, "url", "left_anti"), [F.col("referrers").desc(), F.col("url")])


# ---------------------------------------------------------------- table jobs

def _recorded(spark: SparkSession, base: str) -> Ask:
    return recorded(read_table(spark, base, "crawl_answers"))


def _last_fetch_id(spark: SparkSession, base: str) -> int:
    return read_table(spark, base, "responses").agg(F.max("fetch_id")).first()[0] or 0


def fetch_feeds_job(spark: SparkSession, base: str) -> DataFrame:
    """Ask every feed from its cursor, and return the landed answers."""
    requests = feed_requests(read_table(spark, base, "users"), _last_fetch_id(spark, base))
    landed = crawl_feeds(requests, _recorded(spark, base), POLL_NS, new_run_dir(spark, "fetch"))
    return landed.drop("address", "moved")


def poll_feeds_job(spark: SparkSession, base: str) -> DataFrame:
    """Poll all feeds into the posts table, laid out by month, and report."""
    out, tweets = new_run_dir(spark, "poll"), read_table(spark, base, "tweets")
    append_months(tweets, out)
    report, _ = poll_feeds(spark, read_table(spark, base, "users"), tweets, _recorded(spark, base), POLL_NS, f"{out}/run",
                           _last_fetch_id(spark, base), archive=out)
    return report


def feed_profiles_job(spark: SparkSession, base: str) -> DataFrame:
    return feed_profiles(feed_texts(read_table(spark, base, "users"), _recorded(spark, base), new_run_dir(spark, "profiles")))


def discover_feeds_job(spark: SparkSession, base: str) -> DataFrame:
    users = read_table(spark, base, "users")
    found = discover_feeds(feed_texts(users, _recorded(spark, base), new_run_dir(spark, "discover")), users)
    return found.select("url", "followers", "mentioners", "referrers", "rank")
