"""Spark session settings for warehouse jobs and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime settings every warehouse job relies on.  Adaptive execution re-plans
# joins from real shuffle sizes, splits skewed partitions (a single customer or
# stock item may own a large share of all lines) and coalesces small partitions.
# Partition sizes are those of compressed rows.  Rows being sorted or grouped take
# up to 25 times as much memory, so a task reads 16 MB, and shuffles start with
# enough partitions to keep to that as tables grow.  The rows of a hot key cannot be
# dealt over partitions, so joins split what is larger than 24 MB.
# A task that reads files keeps all its rows until it has sorted them for the shuffle,
# so it gets 32 MB of them.  A small file counts as 1 MB, which puts many in one task.
WAREHOUSE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "24MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "600",
    "spark.sql.files.maxPartitionBytes": "32MB",
    "spark.sql.files.openCostInBytes": "1MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    # Warehouse tables have one folder per day; list them with a bounded number
    # of tasks instead of one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
}


def apply_warehouse_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime options of WAREHOUSE_CONF on an existing session."""
    for key, value in WAREHOUSE_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "lakestar",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for warehouse jobs.

    On a cluster leave ``master`` unset and let the launcher decide; size
    ``shuffle_partitions`` to about three times the total executor cores.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder.config("spark.ui.enabled", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    for key, value in WAREHOUSE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the one that the cluster names in ``spark.checkpoint.dir``.  Where that is unset, a
    folder below ``spark.sql.warehouse.dir`` serves, which driver and executors share too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
