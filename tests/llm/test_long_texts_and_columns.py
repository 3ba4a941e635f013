"""Very long texts, and tables whose columns are named like an operator's own."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedspark.llm import licenses, quality, secret_scan, toxicity


def test_licence_texts_are_known_without_their_names():
    line = lambda text: b" " + b" ".join(licenses.words_of(text)) + b" "
    labels = lambda text: [d.label for d in licenses.detect(line(text), licenses.signatures())]
    assert labels("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\")") == ["mit"]
    assert labels("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:") == ["bsd"]
    assert labels("Neither the name of the author nor the names of its contributors may be used to endorse or promote products derived from this software") == ["bsd-3-clause"]


def seconds(run, *given) -> float:
    """The best of three, as other work may slow one down."""
    taken = []
    for _ in range(3):
        start = time.perf_counter()
        run(*given)
        taken.append(time.perf_counter() - start)
    return min(taken)


def test_licence_time_grows_with_the_text():
    rules = licenses.signatures()

    def scan(n: int) -> None:
        line = b" " + b"mit license x " * n
        licenses.base_places(line)
        licenses.detect(line, rules)

    scan(10)
    assert seconds(scan, 40_000) < 3 * seconds(scan, 20_000)


def test_secret_time_grows_with_the_text(spark):
    def scan(n: int) -> None:
        text = spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("eyJ"), n).alias("text"))
        assert secret_scan.find_secrets(text).select(F.size("secrets")).first()[0] == 0

    scan(10)
    assert seconds(scan, 40_000) < 4 * seconds(scan, 10_000) + 1


@pytest.mark.parametrize("stage", [toxicity.harmless_documents, quality.good_documents, secret_scan.without_secrets])
def test_stages_keep_columns_named_like_their_own(spark, data_root, stage):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(50)
    named = docs.withColumns({"Toxicity": F.col("doc_id"), "quality": F.lit("own"), "secrets": F.lit(7)})
    kept = stage(spark, named, base)
    assert kept.columns == named.columns
    rows = kept.collect()
    assert rows and all(r["Toxicity"] == r["doc_id"] and r["quality"] == "own" and r["secrets"] == 7 for r in rows)


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_runs_with_clashing_columns_and_on_an_empty_table(spark, data_root, scratch, empty):
    base = os.path.join(data_root, "sf0.001")
    shutil.copy(f"{base}/labels.parquet", f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{base}/documents.parquet").withColumns({n: F.lit(1) for n in ("toxicity", "quality", "secrets", "row")})
    docs.limit(0 if empty else 10**6).write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch)
    found = {r[0] for r in pieces.select("doc_id").distinct().collect()}
    assert not found if empty else 0 < len(found) < docs.count()
