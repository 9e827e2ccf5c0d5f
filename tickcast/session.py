"""SparkSession setup and performance tuning. None of these settings affects query results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Allow adaptive query execution (AQE) to resize the partitions of cached micro-batches too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Disable the file listing cache so rows appended by other sessions are visible without REFRESH TABLE.
    "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
    # Jobs compile more plans than the default 100-entry codegen cache holds, and reuse them in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression can cost more than running a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``master``, defaulting to the master set by ``spark-submit``.

    In local mode, the number of shuffle partitions defaults to the core count unless explicitly configured.
    """
    builder = SparkSession.builder.appName("tickcast").config(
        map={**DEFAULT_SPARK_CONF, **(overrides or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    CPU-bound stages with small inputs repartition to this count explicitly, which prevents AQE from
    coalescing them into a single task.
    """
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks share the driver's file system and JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"
