"""Read jobs: listings, timelines, searches, extraction and lookups.

Each job is a function from DataFrames to a DataFrame.  The ``*_job``
functions read the tables from a folder and call them.

Visible-post searches share one shape: filter (pushed into the scan), a
semi-join to stored authors, a predicate on the token array, then a
distributed ranking newest first.  Entities (mentions, tags) are extracted
after the page is cut, so only page rows pay for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.functions.text import ascii_lower, contains_like_pattern, mentions, tags
from feedspark.functions.times import format_json, format_plain
from feedspark.operators import search as S
from feedspark.operators.expressions import matches_expression
from feedspark.operators.feeds import classify_responses, feed_health
from feedspark.operators.index import build_postings, lookup_all_terms, write_index
from feedspark.operators.ranking import MIN_PER_PAGE, newest_first, rank_rows, top_page
from feedspark.operators.users import (
    USER_COLUMNS, duplicate_feeds_by_key, feed_url_keys, fetchable_users, lookup_urls,
)
from feedspark.session import new_run_dir
from feedspark.sources.tables import read_table, spread

RANKED_POST_COLUMNS = ["rank", "id", "user_id", "dt_ns"]


def scan_users(users: DataFrame) -> DataFrame:
    """All users with their stored fields, unordered."""
    return users.select(*USER_COLUMNS)


def registry_counts(users: DataFrame, tweets: DataFrame) -> DataFrame:
    """One row: total users and total posts (hidden and orphaned included)."""
    n_tweets = tweets.agg(F.count(F.lit(1))).scalar()
    return users.agg(F.count(F.lit(1)).alias("users")).select("users", n_tweets.alias("tweets"))


def filter_visibility(tweets: DataFrame, status: int = 0) -> DataFrame:
    """Posts whose hidden status equals ``status`` (0 visible, 1 hidden)."""
    return tweets.where(F.col("hidden") == status).select("id", "user_id", "dt_ns", "hidden")


def tweets_with_authors(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Posts joined to their author's nick and url; orphans left out."""
    authors = users.select(F.col("id").alias("user_id"), "nick", "url")
    return tweets.join(authors, "user_id", "inner").select(
        "id", "user_id", "nick", "url", "dt_ns", "body", "hidden"
    )


def timeline_ranks(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Every visible post ranked newest first, orphans included and flagged."""
    visible = tweets.where(F.col("hidden") == 0).select("id", "user_id", "dt_ns")
    authors = users.select(F.col("id").alias("user_id"), F.lit(True).alias("has_author"))
    flagged = visible.join(authors, "user_id", "left").withColumn(
        "has_author", F.coalesce("has_author", F.lit(False))
    )
    return rank_rows(flagged, newest_first()).select("id", "rank", "has_author")


def with_entities(posts: DataFrame) -> DataFrame:
    """Add ``mentions`` and ``tags`` arrays extracted from the body."""
    return posts.withColumn("mentions", mentions(F.col("body"))).withColumn("tags", tags(F.col("body")))


def latest_tweets(tweets: DataFrame, users: DataFrame, page: int | None = 1,
                  per_page: int | None = MIN_PER_PAGE) -> DataFrame:
    """One newest-first page of the visible timeline, with author and entities.

    Orphaned posts take ranks and then drop out, so a page may be short.
    The page is a bounded top-k; the author join and entity extraction touch
    only the page's rows.
    """
    visible = tweets.where(F.col("hidden") == 0).select("id", "user_id", "dt_ns", "body", "hidden")
    page_rows = top_page(visible, newest_first(), page, per_page)
    authors = users.select(F.col("id").alias("user_id"), "nick", "url")
    with_author = page_rows.join(authors, "user_id", "inner")
    return with_entities(with_author).select(
        "rank", "id", "user_id", "nick", "url", "dt_ns", "body", "hidden", "mentions", "tags"
    )


def latest_users(users: DataFrame, page: int | None = 1, per_page: int | None = MIN_PER_PAGE) -> DataFrame:
    """One page of users, most recently added first (ties by id)."""
    page_rows = top_page(users.select(*USER_COLUMNS), newest_first("dt_added_ns"), page, per_page)
    return page_rows.select("rank", *USER_COLUMNS)


def ranked_matches(candidates: DataFrame, predicate: Column | None, costly: bool = False) -> DataFrame:
    """Rank the candidates satisfying ``predicate`` newest first.

    ``costly`` marks a predicate worth computing once (token matching): the
    matches are kept for the ranking's second pass instead of re-matched.
    """
    matched = candidates if predicate is None else candidates.where(predicate)
    # Bodies and tokens stay behind: the ranking moves three numbers a post.
    return rank_rows(matched.select("id", "user_id", "dt_ns"), newest_first(), cache_input=costly)


def with_author_and_body(ranked: DataFrame, tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Ranked posts with their author's nick and url and their body."""
    authors = users.select(F.col("id").alias("user_id"), "nick", "url")
    return ranked.join(authors, "user_id").join(tweets.select("id", "body"), "id").select(
        "rank", "id", "user_id", "nick", "url", "dt_ns", "body"
    )


def _visible(tweets: DataFrame, users: DataFrame, tokenized: bool) -> DataFrame:
    cands = S.visible_with_author(tweets.select("id", "user_id", "dt_ns", "body", "hidden"), users)
    return S.with_tokens(cands) if tokenized else cands


def tagged_tweets(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Visible posts with a stored author and at least one tag, ranked."""
    from feedspark.functions.text import has_tag

    return ranked_matches(_visible(tweets, users, False), has_tag(F.col("body"))).select(*RANKED_POST_COLUMNS)


def mentioning_tweets(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Visible posts with a stored author and at least one mention, ranked."""
    from feedspark.functions.text import has_mention

    return ranked_matches(_visible(tweets, users, False), has_mention(F.col("body"))).select(*RANKED_POST_COLUMNS)


def search_tweets(tweets: DataFrame, users: DataFrame, q: str) -> DataFrame:
    """Posts holding every word of ``q``, with author, ranked newest first."""
    return with_author_and_body(ranked_matches(_visible(tweets, users, True), S.all_words(q), costly=True), tweets, users)


def search_tweets_indexed(spark: SparkSession, index_path: str, tweets: DataFrame, users: DataFrame, q: str) -> DataFrame:
    """The rows of :func:`search_tweets`, found in a stored index instead of the bodies."""
    hits = lookup_all_terms(spark, index_path, q)
    found = S.visible_with_author(tweets.select("id", "user_id", "dt_ns", "hidden").join(hits, "id", "left_semi"), users)
    return with_author_and_body(ranked_matches(found, None), tweets, users)


def search_expression(tweets: DataFrame, users: DataFrame, q: str) -> DataFrame:
    """Visible posts that match a search expression, ranked newest first."""
    return _search(tweets, users, matches_expression(q))


def _search(tweets: DataFrame, users: DataFrame, predicate: Column, tokenized: bool = True) -> DataFrame:
    ranked = ranked_matches(_visible(tweets, users, tokenized), predicate, costly=tokenized)
    return ranked.select(*RANKED_POST_COLUMNS)


def search_phrase(tweets: DataFrame, users: DataFrame, phrase: str) -> DataFrame:
    return _search(tweets, users, S.phrase(phrase))


def search_phrase_anchored(tweets: DataFrame, users: DataFrame, phrase: str) -> DataFrame:
    return _search(tweets, users, S.anchored_phrase(phrase))


def search_prefix(tweets: DataFrame, users: DataFrame, q: str) -> DataFrame:
    return _search(tweets, users, S.prefix(q))


def search_boolean(tweets: DataFrame, users: DataFrame, a: str, op: str, b: str) -> DataFrame:
    return _search(tweets, users, S.boolean(a, op, b))


def search_near(tweets: DataFrame, users: DataFrame, a: str, b: str, n: int = 10) -> DataFrame:
    return _search(tweets, users, S.near(a, b, n))


def search_tag(tweets: DataFrame, users: DataFrame, tag: str, exact: bool = False) -> DataFrame:
    """Tag search: by default any tagged post holding the tag's words as a
    phrase (the ``#`` plays no part); ``exact`` requires the very tag."""
    if exact:
        return _search(tweets, users, S.exact_tag(tag), tokenized=False)
    return _search(tweets, users, S.tag_phrase(tag))


def search_mention(tweets: DataFrame, users: DataFrame, url: str, exact: bool = False) -> DataFrame:
    """Mention search: by default any post mentioning someone and holding the
    URL's words as a phrase; ``exact`` requires a mention of that URL."""
    if exact:
        return _search(tweets, users, S.exact_mention(url), tokenized=False)
    return _search(tweets, users, S.mention_phrase(url))


def user_matches(users: DataFrame, term: str) -> Column:
    """Nick or URL contains ``term`` (``%``, ``_`` wildcards; ASCII case folded)."""
    pattern = contains_like_pattern(F.lit(term))
    return F.like(ascii_lower(F.col("nick")), pattern) | F.like(ascii_lower(F.col("url")), pattern)


def search_users(users: DataFrame, term: str) -> DataFrame:
    """Users whose nick or URL contains ``term``, newest registration first."""
    matched = users.where(user_matches(users, term))
    return rank_rows(matched, newest_first("dt_added_ns")).select("rank", "id", "nick", "url", "dt_added_ns")


def extract_mentions(tweets: DataFrame) -> DataFrame:
    """Every mention of every post, in order: ``tweet_id, pos, nickname, url``."""
    return tweets.select(
        F.col("id").alias("tweet_id"), F.posexplode(mentions(F.col("body"))).alias("pos", "m")
    ).select("tweet_id", F.col("pos").cast("int").alias("pos"), "m.nickname", "m.url")


def extract_tags(tweets: DataFrame) -> DataFrame:
    """Every tag of every post, in order: ``tweet_id, pos, tag``."""
    return tweets.select(
        F.col("id").alias("tweet_id"), F.posexplode(tags(F.col("body"))).alias("pos", "tag")
    ).select("tweet_id", F.col("pos").cast("int").alias("pos"), "tag")


def format_timestamps(tweets: DataFrame) -> DataFrame:
    """Each post's time as plain and JSON RFC 3339 text in UTC."""
    return tweets.select("id", format_plain(F.col("dt_ns")).alias("plain"), format_json(F.col("dt_ns")).alias("json"))


def mention_edges(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Who mentions whom: per (author, mentioned URL) counts and the resolved user.

    Two partial aggregations (per post, then per pair) instead of a distinct
    count, so a prolific author is combined map-side before each shuffle.
    """
    src = _visible(tweets, users, False)
    edges = src.select(
        F.col("id").alias("tweet_id"), F.col("user_id").alias("src_user_id"),
        F.explode(mentions(F.col("body"))).alias("m"),
    ).select("tweet_id", "src_user_id", F.col("m.url").alias("dst_url"))
    per_post = edges.groupBy("src_user_id", "dst_url", "tweet_id").agg(F.count(F.lit(1)).alias("_n"))
    pairs = per_post.groupBy("src_user_id", "dst_url").agg(
        F.sum("_n").cast("bigint").alias("mentions"), F.count(F.lit(1)).alias("posts")
    )
    dst = users.select(F.col("url").alias("dst_url"), F.col("id").alias("dst_user_id"))
    return pairs.join(dst, "dst_url", "left").select(
        "src_user_id", "dst_url", "dst_user_id", "mentions", "posts"
    )


# ---------------------------------------------------------------- table jobs

def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def scan_users_job(spark: SparkSession, base: str) -> DataFrame:
    return scan_users(_t(spark, base, "users"))


def registry_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return registry_counts(_t(spark, base, "users"), _t(spark, base, "tweets"))


def filter_visibility_job(spark: SparkSession, base: str) -> DataFrame:
    return filter_visibility(_t(spark, base, "tweets"), 0)


def tweets_with_authors_job(spark: SparkSession, base: str) -> DataFrame:
    return tweets_with_authors(_t(spark, base, "tweets"), _t(spark, base, "users"))


def timeline_ranks_job(spark: SparkSession, base: str) -> DataFrame:
    return timeline_ranks(_t(spark, base, "tweets"), _t(spark, base, "users"))


def latest_tweets_job(spark: SparkSession, base: str) -> DataFrame:
    return latest_tweets(_t(spark, base, "tweets"), _t(spark, base, "users"))


def latest_users_job(spark: SparkSession, base: str) -> DataFrame:
    return latest_users(_t(spark, base, "users"))


def tagged_tweets_job(spark: SparkSession, base: str) -> DataFrame:
    return tagged_tweets(_t(spark, base, "tweets"), _t(spark, base, "users"))


def mentioning_tweets_job(spark: SparkSession, base: str) -> DataFrame:
    return mentioning_tweets(_t(spark, base, "tweets"), _t(spark, base, "users"))


# Default parameters of the single-query search jobs: common words of the
# posts, a frequent tag and a registered feed URL.
DEFAULT_WORDS = "the of"
DEFAULT_PHRASE = "of the"
DEFAULT_PREFIX = "sign"
DEFAULT_EXPRESSION = '("new release" OR patch*) NOT NEAR("of the" feed, 5)'
DEFAULT_TAG = "rust"
DEFAULT_URL = "http://tilde.sandfen.example/~tamsin_fen/twtxt.txt"
DEFAULT_USER_TERM = "_o"


def search_tweets_job(spark: SparkSession, base: str) -> DataFrame:
    return search_tweets(_t(spark, base, "tweets"), _t(spark, base, "users"), DEFAULT_WORDS)


def search_tweets_indexed_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the index of all posts, then search in it."""
    tweets, path = _t(spark, base, "tweets"), f"{new_run_dir(spark, 'index')}/postings.parquet"
    write_index(build_postings(spread(tweets)), path)
    return search_tweets_indexed(spark, path, tweets, _t(spark, base, "users"), "New release")


def search_expression_job(spark: SparkSession, base: str) -> DataFrame:
    return search_expression(_t(spark, base, "tweets"), _t(spark, base, "users"), DEFAULT_EXPRESSION)


def search_phrase_job(spark: SparkSession, base: str) -> DataFrame:
    return search_phrase(_t(spark, base, "tweets"), _t(spark, base, "users"), DEFAULT_PHRASE)


def search_phrase_anchored_job(spark: SparkSession, base: str) -> DataFrame:
    return search_phrase_anchored(_t(spark, base, "tweets"), _t(spark, base, "users"), "the")


def search_prefix_job(spark: SparkSession, base: str) -> DataFrame:
    return search_prefix(_t(spark, base, "tweets"), _t(spark, base, "users"), DEFAULT_PREFIX)


def search_boolean_job(spark: SparkSession, base: str) -> DataFrame:
    return search_boolean(_t(spark, base, "tweets"), _t(spark, base, "users"), "the", "NOT", "of")


def search_near_job(spark: SparkSession, base: str) -> DataFrame:
    return search_near(_t(spark, base, "tweets"), _t(spark, base, "users"), "the", "of", 2)


def search_tag_job(spark: SparkSession, base: str) -> DataFrame:
    return search_tag(_t(spark, base, "tweets"), _t(spark, base, "users"), DEFAULT_TAG)


def search_tag_exact_job(spark: SparkSession, base: str) -> DataFrame:
    return search_tag(_t(spark, base, "tweets"), _t(spark, base, "users"), DEFAULT_TAG, exact=True)


def search_mention_job(spark: SparkSession, base: str) -> DataFrame:
    return search_mention(_t(spark, base, "tweets"), _t(spark, base, "users"), DEFAULT_URL)


def search_mention_exact_job(spark: SparkSession, base: str) -> DataFrame:
    return search_mention(_t(spark, base, "tweets"), _t(spark, base, "users"), DEFAULT_URL, exact=True)


def search_users_job(spark: SparkSession, base: str) -> DataFrame:
    return search_users(_t(spark, base, "users"), DEFAULT_USER_TERM)


def extract_mentions_job(spark: SparkSession, base: str) -> DataFrame:
    return extract_mentions(_t(spark, base, "tweets"))


def extract_tags_job(spark: SparkSession, base: str) -> DataFrame:
    return extract_tags(_t(spark, base, "tweets"))


def format_timestamps_job(spark: SparkSession, base: str) -> DataFrame:
    return format_timestamps(_t(spark, base, "tweets"))


def mention_edges_job(spark: SparkSession, base: str) -> DataFrame:
    return mention_edges(_t(spark, base, "tweets"), _t(spark, base, "users"))


def lookup_user_job(spark: SparkSession, base: str) -> DataFrame:
    return lookup_urls(_t(spark, base, "responses"), _t(spark, base, "users"))


def classify_responses_job(spark: SparkSession, base: str) -> DataFrame:
    return classify_responses(_t(spark, base, "responses"))


def feed_health_job(spark: SparkSession, base: str) -> DataFrame:
    return feed_health(_t(spark, base, "responses"))


def filter_fetchable_job(spark: SparkSession, base: str) -> DataFrame:
    return fetchable_users(_t(spark, base, "users")).select("id", "url")


def feed_url_keys_job(spark: SparkSession, base: str) -> DataFrame:
    return feed_url_keys(_t(spark, base, "users"))


def duplicate_feeds_by_key_job(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_feeds_by_key(_t(spark, base, "users"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names;
# the tests compare each job with its statement.

_MENTION_RE = r"@<([A-Za-z0-9_]+)[\t\n\f\r ]([^\t\n\f\r ]+)>"
_TAG_RE = r"#([A-Za-z0-9_]+)"

SCAN_USERS_SQL = "SELECT id, url, nick, dt_added_ns, last_sync_ns FROM users"

REGISTRY_COUNTS_SQL = "SELECT (SELECT count(*) FROM users) AS users, (SELECT count(*) FROM tweets) AS tweets"

VISIBLE_POSTS_SQL = "SELECT id, user_id, dt_ns, hidden FROM tweets WHERE hidden = 0"

TWEETS_WITH_AUTHORS_SQL = """
SELECT t.id, t.user_id, u.nick, u.url, t.dt_ns, t.body, t.hidden
FROM tweets t JOIN users u ON u.id = t.user_id
"""

TIMELINE_RANKS_SQL = """
SELECT id, row_number() OVER (ORDER BY dt_ns DESC, id DESC) AS rank,
       user_id IN (SELECT id FROM users) AS has_author
FROM tweets WHERE hidden = 0
"""

LATEST_USERS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY dt_added_ns DESC, id DESC) AS rank,
         id, url, nick, dt_added_ns, last_sync_ns FROM users)
WHERE rank BETWEEN 1 AND 20
"""

LATEST_TWEETS_SQL = f"""
WITH ranked AS (
  SELECT row_number() OVER (ORDER BY dt_ns DESC, id DESC) AS rank, *
  FROM tweets WHERE hidden = 0
), page AS (SELECT * FROM ranked WHERE rank BETWEEN 1 AND 20)
SELECT p.rank, p.id, p.user_id, u.nick, u.url, p.dt_ns, p.body, p.hidden,
       list_transform(
         range(len(regexp_extract_all(p.body, '{_MENTION_RE}', 1))),
         lambda i: {{'nickname': regexp_extract_all(p.body, '{_MENTION_RE}', 1)[i + 1],
                'url': regexp_extract_all(p.body, '{_MENTION_RE}', 2)[i + 1]}}) AS mentions,
       regexp_extract_all(p.body, '{_TAG_RE}', 1) AS tags
FROM page p JOIN users u ON u.id = p.user_id
"""

TAGGED_TWEETS_SQL = f"""
SELECT row_number() OVER (ORDER BY dt_ns DESC, id DESC) AS rank, id, user_id, dt_ns
FROM tweets WHERE hidden = 0 AND user_id IN (SELECT id FROM users)
  AND regexp_matches(body, '{_TAG_RE}')
"""

MENTIONING_TWEETS_SQL = f"""
SELECT row_number() OVER (ORDER BY dt_ns DESC, id DESC) AS rank, id, user_id, dt_ns
FROM tweets WHERE hidden = 0 AND user_id IN (SELECT id FROM users)
  AND regexp_matches(body, '{_MENTION_RE}')
"""

EXTRACT_TAGS_SQL = f"""
SELECT id AS tweet_id, CAST(i - 1 AS INTEGER) AS pos, tags[i] AS tag
FROM (SELECT id, regexp_extract_all(body, '{_TAG_RE}', 1) AS tags FROM tweets),
     LATERAL (SELECT unnest(range(1, len(tags) + 1)) AS i)
"""

EXTRACT_MENTIONS_SQL = f"""
SELECT id AS tweet_id, CAST(i - 1 AS INTEGER) AS pos, n[i] AS nickname, u[i] AS url
FROM (SELECT id, regexp_extract_all(body, '{_MENTION_RE}', 1) AS n,
             regexp_extract_all(body, '{_MENTION_RE}', 2) AS u FROM tweets),
     LATERAL (SELECT unnest(range(1, len(n) + 1)) AS i)
"""

MENTION_EDGES_SQL = f"""
WITH m AS (
  SELECT t.id, t.user_id, unnest(regexp_extract_all(t.body, '{_MENTION_RE}', 2)) AS dst_url
  FROM tweets t WHERE t.hidden = 0 AND t.user_id IN (SELECT id FROM users)
)
SELECT m.user_id AS src_user_id, m.dst_url, u.id AS dst_user_id,
       count(*) AS mentions, count(DISTINCT m.id) AS posts
FROM m LEFT JOIN users u ON u.url = m.dst_url
GROUP BY m.user_id, m.dst_url, u.id
"""

CLASSIFY_RESPONSES_SQL = """
SELECT DISTINCT fetch_id, user_id,
  CASE WHEN status = 304 THEN 'unchanged'
       WHEN status = 200 AND content_type LIKE '%text/plain%' THEN 'parsed'
       ELSE 'error' END AS outcome
FROM responses
"""

FORMAT_TIMESTAMPS_SQL = """
WITH s AS (
  SELECT id, (dt_ns - ((dt_ns % 1000000000) + 1000000000) % 1000000000) // 1000000000 AS secs,
         ((dt_ns % 1000000000) + 1000000000) % 1000000000 AS frac
  FROM tweets
)
SELECT id, strftime(make_timestamp(secs * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS plain,
       CASE WHEN frac = 0 THEN strftime(make_timestamp(secs * 1000000), '%Y-%m-%dT%H:%M:%SZ')
            ELSE strftime(make_timestamp(secs * 1000000), '%Y-%m-%dT%H:%M:%S') || '.'
                 || rtrim(lpad(CAST(frac AS VARCHAR), 9, '0'), '0') || 'Z' END AS json
FROM s
"""

SEARCH_USERS_SQL = f"""
SELECT row_number() OVER (ORDER BY dt_added_ns DESC, id DESC) AS rank, id, nick, url, dt_added_ns
FROM users
WHERE translate(nick, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        LIKE '%{DEFAULT_USER_TERM}%' ESCAPE '\\'
   OR translate(url, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        LIKE '%{DEFAULT_USER_TERM}%' ESCAPE '\\'
"""
