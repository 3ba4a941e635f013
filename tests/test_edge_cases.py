"""Text behind JSON payloads, phrases in proximity search, and streams under a URI."""

from __future__ import annotations

import os

from feedspark.functions.text import tokens
from feedspark.operators.search import TOKENS, near
from feedspark.operators.users import parse_user_json


def test_text_behind_a_payload_is_rejected(spark):
    good = '[{"url":"https://a.example/twtxt.txt"}]'
    bodies = [good, good + " trailing", good + "," + good, good + "  ", ""]
    rows = [(i, "delete", b, 1) for i, b in enumerate(bodies)]
    table = spark.createDataFrame(rows, "request_id bigint, kind string, payload string, received_ns bigint")
    assert {r["request_id"]: r["ok"] for r in parse_user_json(table).collect()} == {0: True, 1: False, 2: False, 3: True, 4: False}


def test_near_takes_phrases(spark):
    bodies = ["new york has a big park", "new jersey york park", "park in new york", "york new park"]
    table = spark.createDataFrame([(b,) for b in bodies], "body string")
    found = [r["body"] for r in table.withColumn(TOKENS, tokens("body")).where(near("new york", "park", 3)).collect()]
    assert found == [bodies[0], bodies[2]]
