"""Read and write JSON Lines documents for consumers outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast.sources.files import generate_folder_name


def write_documents(
    documents_df: DataFrame,
    output_dir: str,
    keep_nulls: bool = True,
    split_by: str | None = None,
) -> str:
    """Write one JSON document per row to a new timestamped subdirectory of ``output_dir`` and return its path."""
    path = f"{output_dir}/{generate_folder_name()}"
    writer = (
        documents_df.write.partitionBy(split_by) if split_by else documents_df.write
    )
    writer.json(path, ignoreNullFields=not keep_nulls)
    return path


def read_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Recursively read the JSON documents under ``path``, failing on any that do not match ``schema``."""
    return spark.read.schema(schema).json(
        path, mode="FAILFAST", recursiveFileLookup=True
    )
