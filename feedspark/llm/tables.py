"""Corpus tables: reading, writing between steps, and column names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.session import new_run_dir


def read_corpus(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One corpus table, ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh table in the cluster's shared folder and read back.

    Later steps read the files, so they neither recompute the input nor depend
    on the executors that made it.
    """
    path = f"{new_run_dir(df.sparkSession, label)}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def beside(df: DataFrame, name: str, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``df`` in the rows of ``stage(df)``, where ``stage`` adds a column ``name`` of its own.

    A column of ``df`` with that name is renamed meanwhile, so it comes back unchanged.
    """
    aside = {c: fresh_name(df, c) if c.lower() == name.lower() else c for c in df.columns}
    return stage(df.withColumnsRenamed(aside)).select(*(F.col(f"`{there}`").alias(c) for c, there in aside.items()))
