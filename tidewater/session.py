"""Session helpers: where jobs may write their intermediate and exported data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write exports, stream checkpoints and lineage cuts below it, so it
    must be visible to every executor (HDFS, object store, shared mount).
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the work root for one run of a job."""
    return f"{work_root(spark)}/tidewater/{name}/{uuid.uuid4().hex}"


# Settings for large inputs: AQE sizes shuffle partitions from measured map
# output, splits skewed join partitions (one station can hold a third of the
# rows), and rebalances skewed partitions before partitioned writes.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def configure_for_scale(spark: SparkSession) -> None:
    """Apply :data:`SCALE_SETTINGS` to a running session (runtime SQL settings only)."""
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)
