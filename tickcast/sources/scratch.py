"""Helpers for caching and materializing reused intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickcast.session import is_local_mode
from tickcast.sources.files import generate_folder_name


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickcast-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path inside the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/tickcast/{purpose}-{generate_folder_name()}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    The result survives executor loss and gives Spark accurate size statistics.
    """
    spark = rows.sparkSession
    path = generate_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` until the outermost ``with`` block exits. Lost partitions are recomputed from their lineage.

    ``eager`` populates the cache up front, so that two stages of a later query do not both compute it.
    """
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()
