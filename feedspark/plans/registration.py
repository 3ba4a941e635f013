"""Registration jobs: user lists and JSON requests to new users and posts.

Candidates are parsed, checked and de-duplicated per row: a bad line or
request is rejected with a reason and never fails the batch.  New users get
ids above every stored id; their landed feed history is then parsed and
inserted under the new ids (backfill), and the new posts are indexed.
Cursors of new users stay 0: backfill does not count as a sync.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.functions.urls import with_url_key
from feedspark.operators.feeds import parse_feeds
from feedspark.operators.index import build_postings
from feedspark.operators.matching import contained_terms
from feedspark.operators.posts import append_posts, assign_ids, insert_posts, max_id
from feedspark.operators.users import USER_COLUMNS, parse_user_json, parse_user_list, validate_candidates
from feedspark.session import checkpoint_root, new_run_dir
from feedspark.sources.tables import read_table, spread, write_table


def with_known_flag(candidates: DataFrame, users: DataFrame, id_col: str,
                    match: str = "substring") -> DataFrame:
    """Add ``url_key`` and ``known``.  Null key: the URL does not parse.

    ``match="substring"``: the key occurs inside a stored user's URL or nick
    (LIKE wildcards, ASCII case folded), the registry's duplicate rule.
    ``match="key"``: some stored user has the same feed key -- an equi-join
    that only catches real duplicates (``example.com`` is not blocked by
    ``myexample.com``).
    """
    checkpoint_root(users.sparkSession)
    keyed = with_url_key(candidates, "url", "url_key").checkpoint()  # parsed once; the matching reads it several times
    probe = keyed.where(F.col("url_key").isNotNull())
    if match == "substring":
        hits = contained_terms(probe, id_col, "url_key", users, ["url", "nick"])
    elif match == "key":
        stored = with_url_key(users.select("url"), "url", "url_key").select("url_key").distinct()
        hits = probe.join(stored, "url_key", "left_semi").select(id_col)
    else:
        raise ValueError(f"unknown match rule {match!r}")
    hits = hits.distinct().withColumn("known", F.lit(True))
    return keyed.join(hits, id_col, "left").withColumn("known", F.coalesce("known", F.lit(False)))


def reject_known_feeds(candidates: DataFrame, users: DataFrame, match: str = "substring") -> DataFrame:
    """Candidates whose URL parses and whose key no stored user already holds."""
    flagged = with_known_flag(candidates, users, "line_id", match)
    return flagged.where(F.col("url_key").isNotNull() & ~F.col("known")).drop("url_key", "known")


def _reasons(flagged: DataFrame, order: list[str], id_col: str) -> DataFrame:
    """Add ``reason``: invalid, known, incomplete, not_a_feed, repeated or null."""
    checked = validate_candidates(flagged)
    missing = F.col("nick").isNull() | F.col("url").isNull() | (F.col("nick") == "") | (F.col("url") == "")
    first_pass = checked.withColumn(
        "reason",
        F.when(missing, F.lit("incomplete"))
        .when(F.col("url_key").isNull(), F.lit("invalid"))
        .when(F.col("known"), F.lit("known"))
        .when(F.col("reject_reason").isNotNull(), F.col("reject_reason")),
    )
    # One accepted row per exact URL: the first in order.  A grouped minimum
    # (partial aggregation) rather than a window, so a URL repeated many
    # times never lands in one task whole.
    firsts = first_pass.where(F.col("reason").isNull()).groupBy("url").agg(
        F.min(F.struct(*order, id_col)).alias("_first")
    ).select("url", F.col(f"_first.{id_col}").alias("_first_id"))
    marked = first_pass.join(firsts, "url", "left")
    return marked.withColumn(
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col(id_col) != F.col("_first_id"), F.lit("repeated")),
    ).drop("_first_id", "reject_reason")


def _backfill(responses: DataFrame, added: DataFrame, tweets: DataFrame) -> DataFrame:
    """Posts of usable landed fetches of the added URLs, under the new ids."""
    fetches = responses.join(added.select("url", F.col("id").alias("_new_id")), "url", "inner")
    fetches = fetches.withColumn("user_id", F.col("_new_id")).drop("_new_id")
    return insert_posts(tweets, parse_feeds(fetches))


class RejectedCandidates(ValueError):
    """Raised by a strict registration when any candidate is rejected."""


def register_candidates(spark: SparkSession, candidates: DataFrame, users: DataFrame, tweets: DataFrame,
                        responses: DataFrame, order: list[str], id_col: str,
                        out_dir: str | None, match: str = "substring",
                        strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Shared pipeline: (accepted rows with new ids, rejected rows with reasons).

    Rejections are per row; with ``strict`` any rejection fails the whole
    batch before anything is written.
    """
    flagged = with_known_flag(candidates, users, id_col, match)
    reasoned = _reasons(flagged, order, id_col)
    if out_dir is not None:
        # Checked once: accepted and rejected rows both come from this table.
        reasoned.write.mode("overwrite").parquet(f"{out_dir}/candidates.parquet")
        reasoned = spark.read.parquet(f"{out_dir}/candidates.parquet")
    accepted = reasoned.where(F.col("reason").isNull())
    rejected = reasoned.where(F.col("reason").isNotNull()).select(id_col, "nick", "url", "reason")
    if strict and not rejected.isEmpty():
        raise RejectedCandidates(f"{rejected.count()} candidates rejected; nothing registered")
    # Ids are never reused: the high-water mark covers ids of deleted feeds
    # still referenced by stored posts or landed fetches, so a new user never
    # inherits another feed's posts.
    floor = F.greatest(max_id(users), max_id(tweets, "user_id"), max_id(responses, "user_id"))
    with_ids = assign_ids(accepted, floor, [F.col(c) for c in order] + [F.col(id_col)])
    added = with_ids.select(id_col, "id", "nick", "url", "dt_added_ns", F.lit(0).cast("bigint").alias("last_sync_ns"))
    if out_dir is None:
        return added, rejected
    added.write.mode("overwrite").parquet(f"{out_dir}/added_users.parquet")
    added = spark.read.parquet(f"{out_dir}/added_users.parquet")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected.parquet")
    # Appended parts only: the users and tweets tables grow by these files
    # (the stored table plus its parts), so a registration costs what it adds.
    posts = _backfill(responses, added, tweets)
    write_table(posts, out_dir, "added")
    posts = read_table(spark, out_dir, "added")
    build_postings(posts).write.mode("overwrite").parquet(f"{out_dir}/added_postings.parquet")
    return added, spark.read.parquet(f"{out_dir}/rejected.parquet")


def registered_tables(spark: SparkSession, users: DataFrame, tweets: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """The users and tweets tables after a registration run written to ``out_dir``."""
    added_users = spark.read.parquet(f"{out_dir}/added_users.parquet")
    return {
        "users": users.select(*USER_COLUMNS).unionByName(added_users.select(*USER_COLUMNS)),
        "tweets": append_posts(tweets, read_table(spark, out_dir, "added")),
    }


def import_and_backfill(spark: SparkSession, lines: DataFrame, users: DataFrame, tweets: DataFrame,
                        responses: DataFrame, out_dir: str | None = None, match: str = "substring",
                        strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Bulk registration from uploaded user lists, then backfill."""
    cands = parse_user_list(lines).join(lines.select("line_id", "received_ns"), "line_id", "inner")
    return register_candidates(
        spark, cands, users, tweets, responses, ["received_ns", "list_id", "line_no"], "line_id", out_dir,
        match, strict,
    )


def register_users(spark: SparkSession, requests: DataFrame, users: DataFrame, tweets: DataFrame,
                   responses: DataFrame, out_dir: str | None = None, match: str = "substring",
                   strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Registration from JSON requests (taken in arrival order), then backfill."""
    decoded = parse_user_json(requests.where(F.col("kind") == "register")).where("ok")
    cands = decoded.select(
        "request_id", "nick", "url", "received_ns",
        F.coalesce(F.col("dt_added_ns"), F.col("received_ns")).alias("dt_added_ns"),
    )
    return register_candidates(
        spark, cands, users, tweets, responses, ["received_ns"], "request_id", out_dir, match, strict
    )


# ---------------------------------------------------------------- table jobs

def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def parse_user_list_job(spark: SparkSession, base: str) -> DataFrame:
    return parse_user_list(_t(spark, base, "signup_lines"))


def parse_user_json_job(spark: SparkSession, base: str) -> DataFrame:
    return parse_user_json(_t(spark, base, "registration_requests")).drop("received_ns")


def validate_users_job(spark: SparkSession, base: str) -> DataFrame:
    cands = parse_user_list(_t(spark, base, "signup_lines"))
    return validate_candidates(cands).select("line_id", "nick", "url", "reject_reason")


def reject_known_feeds_job(spark: SparkSession, base: str) -> DataFrame:
    cands = parse_user_list(spread(_t(spark, base, "signup_lines")))
    return reject_known_feeds(cands, _t(spark, base, "users")).select("line_id", "nick", "url")


def import_and_backfill_job(spark: SparkSession, base: str) -> DataFrame:
    added, _ = import_and_backfill(
        spark, spread(_t(spark, base, "signup_lines")), _t(spark, base, "users"), _t(spark, base, "tweets"),
        _t(spark, base, "responses"), new_run_dir(spark, "import"),
    )
    return added.select("line_id", "id", "nick", "url", "dt_added_ns", "last_sync_ns")


def register_users_job(spark: SparkSession, base: str) -> DataFrame:
    added, _ = register_users(
        spark, spread(_t(spark, base, "registration_requests")), _t(spark, base, "users"), _t(spark, base, "tweets"),
        _t(spark, base, "responses"), new_run_dir(spark, "register"),
    )
    return added.select("request_id", "id", "nick", "url", "dt_added_ns", "last_sync_ns")
