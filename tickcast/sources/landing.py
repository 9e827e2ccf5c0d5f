"""Read and write the landing directory, where a collector stores raw frames received from the exchange.

Each line is a JSON object with ``frame_id``, ``received_at`` and the raw ``payload`` as a string, which preserves
payloads that contain line breaks or are not valid JSON. Malformed non-blank lines are read with a null ID and
timestamp and the raw line as the payload, so that ingestion can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from tickcast import schemas
from tickcast.operators.columns import with_costly_columns

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_frames(frames_df: DataFrame, landing_dir: str) -> None:
    """Append frames to the landing directory as new JSON Lines files."""
    frames_df.select("frame_id", "received_at", "payload").write.option(
        "timestampNTZFormat", TIME_FORMAT
    ).json(landing_dir, mode="append")


def _parse_frames(lines_df: DataFrame) -> DataFrame:
    frame = from_json(
        "value",
        f"{schemas.FRAMES_SCHEMA}, corrupt string",
        {"columnNameOfCorruptRecord": "corrupt"},
    )
    is_valid = "frame.corrupt IS NULL AND frame.frame_id IS NOT NULL AND frame.received_at IS NOT NULL"
    return with_costly_columns(
        lines_df.filter("trim(value) != ''"), frame.alias("frame")
    ).selectExpr(
        f"IF({is_valid}, frame.frame_id, NULL) AS frame_id",
        f"IF({is_valid}, frame.received_at, NULL) AS received_at",
        f"IF({is_valid}, frame.payload, value) AS payload",
    )


def read_frames(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all frames currently in the landing directory as a batch."""
    return _parse_frames(spark.read.text(landing_dir))


def stream_frames(
    spark: SparkSession, landing_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream frames from the landing directory, oldest file first.

    Set ``max_files_per_batch`` to spread a backlog across multiple micro-batches.
    """
    reader = spark.readStream
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _parse_frames(reader.text(landing_dir))
