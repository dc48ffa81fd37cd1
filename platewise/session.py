"""Spark session settings and the shared working folder.

Jobs write their tables under a shared folder: ``platewise.lake.dir`` when
set, otherwise a ``platewise`` folder inside ``spark.checkpoint.dir``, the
cluster's shared checkpoint location.  Only a local session with neither
setting gets a fresh temporary folder (as in tests); on a cluster that is an
error, because a machine-local folder would not be seen by other executors.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

LAKE_CONF = "platewise.lake.dir"

# Settings for large runs: adaptive execution re-plans joins from runtime
# sizes (broadcasting a side only when it is measured small), splits skewed
# join partitions and coalesces small shuffle partitions.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.showConsoleProgress": "false",
}


# Suggested settings for a large cluster (tens of TB per run).  Shuffles start
# with many partitions and adaptive execution coalesces them to ~256 MB each,
# scans split files into 256 MB tasks, and a partition five times the median
# (and over 512 MB) counts as skewed and is split.  Pass them as ``extra``.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str | None = None, app_name: str = "platewise",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the package's settings; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in SCALE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up locally when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="platewise-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def lake_dir(spark: SparkSession) -> str:
    """Root folder of the layered tables this package writes."""
    configured = spark.conf.get(LAKE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/platewise"
