"""Session settings and the shared scratch area for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC for any display conversion, adaptive query
# execution for runtime re-planning (coalescing, skew splits, broadcast
# switching behind a size check).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Remove checkpoint files of rankings once their DataFrames are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "feedspark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the setting is absent and Spark runs in local mode, a fresh folder is
    created and kept for the session; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        # Spark takes the setting only at its start; the context remembers the folder instead.
        root = spark.sparkContext.getCheckpointDir() or tempfile.mkdtemp(prefix="feedspark-ckpt-")
    current = spark.sparkContext.getCheckpointDir()
    if not current or not current.replace("file:", "").startswith(root.replace("file:", "")):
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    path = os.path.join(checkpoint_root(spark), "feedspark-runs", f"{label}-{uuid.uuid4().hex}")
    return path


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as it names it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any storage that Spark reads."""
    files, found = _file_system(spark, path)
    return files.exists(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any storage that Spark reads."""
    files, found = _file_system(spark, path)
    return files.exists(found) and files.getFileStatus(found).isDirectory()
