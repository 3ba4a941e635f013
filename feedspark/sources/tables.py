"""Readers and writers for the registry's Parquet tables.

A table lives at ``<base>/<name>.parquet`` (a file or a folder of part
files).  Reads always pass the explicit schema, so a scan prunes columns and
pushes filters into Parquet without a schema-inference pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedspark import schemas


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one registry table with its declared columns, also where folders partition it."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base, name)).select(*schema.names)


def spread(df: DataFrame) -> DataFrame:
    """Give heavy per-row work at least one partition per core.

    A Parquet file splits only at row-group boundaries, so a table written
    in a few row groups would run expensive per-row work (exploding every
    body into tokens) on a few cores.  Such input is spread round-robin to
    the default parallelism; a large table already has more splits than
    cores and is left alone.  Apply it to a table scan (it asks the scan
    for its split count), before generators, which Catalyst does not push
    below the repartition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table_as(spark: SparkSession, base: str, name: str, kind: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with the schema of table ``kind``."""
    return spark.read.schema(schemas.TABLES[kind]).parquet(table_path(base, name))


def write_table(df: DataFrame, base: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write a table snapshot to ``<base>/<name>.parquet`` and return the path.

    Snapshots are never updated in place: each job writes a new location, so
    a failed job leaves the previous snapshot whole.
    """
    path = table_path(base, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_user_list_text(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded user lists as text: one row per LF-terminated line.

    ``lineSep`` is fixed to LF so a lone CR does not split a line.  Columns:
    ``list_path`` (the file), ``line`` (the raw line).
    """
    from pyspark.sql import functions as F

    return (
        spark.read.text(path, lineSep="\n")
        .withColumnRenamed("value", "line")
        .withColumn("list_path", F.input_file_name())
    )


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole feed files (one row per file): ``url`` (the file path), ``content``."""
    from pyspark.sql import functions as F

    return (
        spark.read.text(path, wholetext=True)
        .withColumnRenamed("value", "content")
        .withColumn("url", F.input_file_name())
    )
