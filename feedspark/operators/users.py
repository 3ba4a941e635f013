"""Registered feeds: user lists, JSON requests, validation, keys and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedspark.functions.binding import let
from feedspark.functions.text import unicode_fields, unicode_trim
from feedspark.functions.times import parse_rfc3339_ns
from feedspark.functions.urls import with_fetchable, with_reject_reason, with_url_key

USER_COLUMNS = ["id", "url", "nick", "dt_added_ns", "last_sync_ns"]


def parse_user_list(lines: DataFrame) -> DataFrame:
    """``nick url [date] [more]`` lines to candidate users.

    Fields are runs of non-white-space.  Under two fields skips the line; a
    third field must be RFC 3339 (else the line is skipped) and otherwise the
    list's arrival time is the added time; later fields are ignored.
    """
    fields = lines.withColumn("_f", unicode_fields(F.col("line")))
    third = F.get(F.col("_f"), 2)
    parsed = fields.withColumn(
        "_dt", F.when(third.isNull(), F.col("received_ns")).otherwise(parse_rfc3339_ns(third))
    )
    kept = parsed.where((F.size("_f") >= 2) & F.col("_dt").isNotNull())
    return kept.select(
        "line_id", "list_id", "line_no",
        F.get(F.col("_f"), 0).alias("nick"),
        F.get(F.col("_f"), 1).alias("url"),
        F.col("_dt").alias("dt_added_ns"),
    )


END_OF_PAYLOAD = "end of payload"
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _values(record: Column, key: str) -> Column:
    """The values of ``key`` in a JSON object, in order; key case is ignored and nulls are left out."""
    named = F.filter(F.map_entries(record), lambda e: (F.lower(e["key"]) == key) & ~F.is_variant_null(e["value"]))
    return F.transform(named, lambda e: e["value"])


def _record(record: Column) -> Column:
    text = lambda value: F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    strings = lambda key: F.forall(_values(record, key), lambda v: text(v).isNotNull())
    times = lambda key: F.forall(_values(record, key), lambda v: parse_rfc3339_ns(text(v)).isNotNull())
    ok = record.isNotNull() & strings("id") & strings("nickname") & strings("url") & times("datetime_added") & times("last_sync")
    last = lambda key: text(F.get(_values(record, key), F.size(_values(record, key)) - 1))
    return F.struct(F.coalesce(ok, F.lit(False)).alias("ok"), last("nickname").alias("nick"), last("url").alias("url"),
                    parse_rfc3339_ns(last("datetime_added")).alias("dt_added_ns"))


def parse_user_json(requests: DataFrame) -> DataFrame:
    """Registration (one object) and deletion (array of objects) bodies to records.

    One row per record: ``request_id, item, kind, ok, nick, url, dt_added_ns``.
    Key case is ignored, a null counts as absent, and of a repeated key the
    last other value counts.  Ids, nicknames and URLs must be strings,
    ``datetime_added`` and ``last_sync`` RFC 3339 times; other keys may hold
    anything.  Malformed JSON, the wrong top-level kind, a wrong value or an
    empty deletion list give a single ``ok = false`` row with item 0.
    """
    # The parser stops behind the first value, so a mark behind the payload tells whether that was all.
    # A map keeps repeated keys, which an object of JSON's own type would refuse.
    mark = lambda opening, closing: F.concat(F.lit("["), "payload", F.lit(f',{opening}{{"{END_OF_PAYLOAD}":1}}{closing}]'))
    one = F.from_json(mark("", ""), "array<map<string,variant>>", JSON_OPTIONS)
    many = F.from_json(mark("[", "]"), "array<array<map<string,variant>>>", JSON_OPTIONS)
    ends = lambda record: F.map_contains_key(record, END_OF_PAYLOAD)
    records = F.when(
        F.col("kind") == "register", let(one, lambda v: F.when((F.size(v) == 2) & ends(F.get(v, 1)), F.slice(v, 1, 1)))
    ).otherwise(let(many, lambda v: F.when((F.size(v) == 2) & ends(F.get(F.get(v, 1), 0)), F.get(v, 0))))
    decoded = requests.select("request_id", "kind", "received_ns", F.transform(records, _record).alias("_records"))
    ok = F.coalesce((F.size("_records") > 0) & F.forall("_records", lambda r: r["ok"]), F.lit(False))
    failed = F.array(F.struct(F.lit(False).alias("ok"), F.lit(None).cast("string").alias("nick"),
                              F.lit(None).cast("string").alias("url"), F.lit(None).cast("bigint").alias("dt_added_ns")))
    exploded = decoded.select("request_id", "kind", "received_ns", F.posexplode(F.when(ok, F.col("_records")).otherwise(failed)).alias("item", "_r"))
    return exploded.select("request_id", F.col("item").cast("int").alias("item"), "kind", "_r.ok", "_r.nick", "_r.url",
                           "_r.dt_added_ns", "received_ns")


def validate_candidates(candidates: DataFrame) -> DataFrame:
    """Add ``reject_reason``: ``incomplete``, ``not_a_feed`` or null (valid)."""
    return with_reject_reason(candidates, "nick", "url", "reject_reason")


def feed_url_keys(users: DataFrame) -> DataFrame:
    """``id, url_key`` for every user (null key when the URL does not parse)."""
    return with_url_key(users.select("id", "url"), "url", "url_key").select("id", "url_key")


def duplicate_feeds_by_key(users: DataFrame) -> DataFrame:
    """Keys shared by two or more users, with their ids ascending."""
    keys = feed_url_keys(users).where(F.col("url_key").isNotNull())
    grouped = keys.groupBy("url_key").agg(
        F.sort_array(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("n")
    )
    return grouped.where(F.col("n") >= 2)


def fetchable_users(users: DataFrame) -> DataFrame:
    """Users whose URL may be fetched: http(s), non-local host."""
    return with_fetchable(users, "url", "_fetchable").where("_fetchable").drop("_fetchable")


def lookup_urls(urls: DataFrame, users: DataFrame, url_col: str = "url") -> DataFrame:
    """Resolve URLs to stored users by exact match on the trimmed URL.

    An equi-join on the URL: Spark picks a broadcast of whichever side is
    small at run time, or a sort-merge join.  A blank URL is never found.
    """
    probe = urls.select(url_col).distinct().withColumn("_key", unicode_trim(F.col(url_col)))
    stored = users.select(F.col("url").alias("_key"), F.col("id"), F.col("nick"))
    joined = probe.join(stored, "_key", "left")
    return joined.select(
        F.col(url_col).alias("url"),
        (F.col("id").isNotNull() & (F.col("_key") != "")).alias("found"),
        F.when(F.col("_key") != "", F.col("id")).alias("id"),
        F.when(F.col("_key") != "", F.col("nick")).alias("nick"),
    )


def update_sync_times(users: DataFrame, cursors: DataFrame) -> DataFrame:
    """Overwrite the cursor of users in ``cursors(user_id, last_sync_ns)``."""
    upd = cursors.select(F.col("user_id").alias("id"), F.col("last_sync_ns").alias("_new"))
    joined = users.join(upd, "id", "left")
    return joined.select(
        "id", "url", "nick", "dt_added_ns",
        F.coalesce(F.col("_new"), F.col("last_sync_ns")).alias("last_sync_ns"),
    )
