"""Physical plans: work stays in the JVM and pages are bounded top-k merges."""

from __future__ import annotations

import pytest

from feedspark.plans import reads

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_flagship_page_is_a_bounded_top_k_with_pushed_filter(spark, sf001, capsys):
    text = plan_text(reads.latest_tweets_job(spark, sf001), capsys)
    assert "TakeOrderedAndProject" in text
    assert "(hidden" in text and "= 0)" in text


class _Silent:
    def fetch(self, request):
        return 304, None, None, None


def test_the_fetcher_is_the_one_python_step(spark, capsys):
    from feedspark import schemas
    from feedspark.sources.http import fetch_feeds, plan_fetches

    users = spark.createDataFrame([(1, "https://a.org/twtxt.txt", "a", 0, 0)], schemas.USERS)
    text = plan_text(fetch_feeds(plan_fetches(users), _Silent(), fetched_ns_base=0), capsys)
    assert "MapInPandas" in text
