"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC rendering, adaptive execution with runtime
# broadcast conversion (size-checked by Spark from real shuffle sizes), skew
# splitting for hot contracts, partition coalescing for small stages, and joins that
# reuse a partitioning on a subset of their keys (payload rows are partitioned by
# block, logs and transactions by hash; joins on block and hash then need no shuffle).
RECOMMENDED_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerloom", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    The Spark UI is kept off; extra ``conf`` entries override the defaults.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {"spark.ui.enabled": "false", **RECOMMENDED_CONF, **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-written tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session that names none (a
    local run or a test) gets a fresh local folder, created and registered; elsewhere a
    machine-local folder would not be shared by the executors, so the setting is
    required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        root = tempfile.mkdtemp(prefix="ledgerloom-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one job run's tables."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
