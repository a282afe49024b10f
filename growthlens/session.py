"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings that matter at cluster scale.  Adaptive execution re-plans joins
# and coalesces partitions from runtime statistics, and splits skewed join
# partitions (a single inbox or visitor can own a large share of the rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Broadcast only the small dimension tables; 32 MB is a proven upper bound
    # for the market list and for per-day calendars.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "growthlens") -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and is used as is.  Only
    when it is unset (a local session, as in tests) is a fresh scratch folder
    created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="growthlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A lasting path for written tables and load progress, the same in every application.

    The root is the setting ``spark.growthlens.output.dir``, else the folder
    that ``spark.checkpoint.dir`` names (not the random one that Spark makes in
    it for each application's checkpoints).
    """
    root = spark.conf.get("spark.growthlens.output.dir", None)
    root = root or spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_dir(spark)
    return os.path.join(root, "growthlens", *parts)


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder below ``output_dir`` for one run's table, so that no run changes what another still reads."""
    return output_dir(spark, *parts, f"run-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:12]}")


def dataset_tag(base_dir: str) -> str:
    """A short stable tag for a source folder, to keep outputs of different folders apart."""
    import hashlib

    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
