"""Explicit schemas of the registry's tables; readers never infer."""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("nick", T.StringType()),
    T.StructField("dt_added_ns", T.LongType()),
    T.StructField("last_sync_ns", T.LongType()),
])

TWEETS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("dt_ns", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("contains_mentions", T.BooleanType()),
    T.StructField("contains_tags", T.BooleanType()),
    T.StructField("hidden", T.IntegerType()),
])

RESPONSES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_ns", T.LongType()),
])

SIGNUP_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("list_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_ns", T.LongType()),
])

REGISTRATION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("received_ns", T.LongType()),
])

VISIBILITY_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("dt_ns", T.LongType()),
    T.StructField("hidden", T.IntegerType()),
    T.StructField("changed_ns", T.LongType()),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("q", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("format", T.StringType()),
    T.StructField("received_ns", T.LongType()),
])

CRAWL_ANSWERS = T.StructType([
    T.StructField("answer_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("modified_ns", T.LongType()),
])

POSTINGS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("tweet_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
])

TABLES = {
    "users": USERS,
    "tweets": TWEETS,
    "responses": RESPONSES,
    "signup_lines": SIGNUP_LINES,
    "registration_requests": REGISTRATION_REQUESTS,
    "visibility_changes": VISIBILITY_CHANGES,
    "api_requests": API_REQUESTS,
    "crawl_answers": CRAWL_ANSWERS,
    "postings": POSTINGS,
    # Rows a job appended to a table, written before the table itself.
    "added": TWEETS,
    "added_users": USERS,
}
