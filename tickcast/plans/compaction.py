"""Compact the small files created by frequent appends, and merge the changes accumulated by streaming writes."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DoubleType

from tickcast.sources.tables import Table

PARTITIONS_PER_BATCH = 64

# Spark part file names contain the task number followed by the UUID of the write.
_PART_FILE_PATTERN = re.compile(
    r"=(?P<partition>[^/=]*)/part-\d+-(?P<write>[0-9a-f-]{36})[^/]*$"
)


class CompactionError(RuntimeError):
    """Raised when the compacted rows do not match the originals. The table still uses the original files."""


def _get_write_ids_by_partition(df: DataFrame) -> dict[str, set[str]]:
    write_ids = defaultdict(set)
    for match in filter(None, map(_PART_FILE_PATTERN.search, df.inputFiles())):
        write_ids[match["partition"]].add(match["write"])
    return write_ids


def find_fragmented_partitions(table: Table, max_writes: int = 1) -> list[str]:
    """Return the partitions whose files come from more than ``max_writes`` writes."""
    return sorted(
        partition
        for partition, write_ids in _get_write_ids_by_partition(
            table.relation()
        ).items()
        if len(write_ids) > max_writes
    )


def _compute_signed_row_hashes(table: Table, df: DataFrame, sign: int) -> DataFrame:
    # Exclude aggregated doubles, because floating-point rounding depends on summation order.
    inexact_cols = {
        name
        for name in table.spec.aggregates or ()
        if table.schema[name].dataType == DoubleType()
    }
    # xxhash64 skips nulls, so add null flags to distinguish (x, NULL) from (NULL, x).
    hash_args_sql = ", ".join(
        f"{name}, {name} IS NULL"
        for name in table.schema.names
        if name not in inexact_cols
    )
    return df.select(
        table.spec.partition().alias("partition"),
        lit(sign).alias("rows"),
        expr(f"CAST(xxhash64({hash_args_sql}) AS DECIMAL(20,0)) * {sign} AS digest"),
    )


def _find_mismatched_partitions(
    table: Table, old_df: DataFrame, new_df: DataFrame
) -> list[str]:
    """Return the partitions whose row counts or checksums differ between ``old_df`` and ``new_df``."""
    signed_hashes = _compute_signed_row_hashes(table, old_df, 1).unionByName(
        _compute_signed_row_hashes(table, new_df, -1)
    )
    comparison_df = signed_hashes.groupBy("partition").agg(
        expr("sum(rows) != 0 OR sum(digest) != 0 AS differs")
    )
    return sorted(row.partition for row in comparison_df.filter("differs").collect())


def _rewrite_partitions(table: Table, partitions: Sequence[str]) -> list[str]:
    def read_partitions() -> DataFrame:
        return table.relation().filter(table.among(partitions))

    write_ids_before = _get_write_ids_by_partition(read_partitions())
    staging_path = table.stage(read_partitions())
    mismatched_partitions = _find_mismatched_partitions(
        table,
        read_partitions(),
        table.spark.read.schema(table.schema).parquet(staging_path),
    )
    write_ids_after = _get_write_ids_by_partition(read_partitions())
    if write_ids_after != write_ids_before:
        unchanged_partitions = [
            partition
            for partition in partitions
            if write_ids_after[partition] == write_ids_before[partition]
        ]
        return (
            _rewrite_partitions(table, unchanged_partitions)
            if unchanged_partitions
            else []
        )
    if mismatched_partitions:
        raise CompactionError(
            f"{table.name}: rewritten rows differ in {mismatched_partitions}"
        )
    table.adopt(staging_path)
    return list(partitions)


def compact(
    table: Table,
    max_writes: int = 1,
    partitions_per_step: int = PARTITIONS_PER_BATCH,
    before_day: str | None = None,
) -> list[str]:
    """Rewrite each fragmented partition in a single write, and return the compacted partitions.

    Each batch is verified and committed independently, so an interrupted run loses no data and the next run resumes
    with the remaining fragmented partitions. Use ``before_day`` to exclude days that are still being written.
    Partitions modified by a concurrent write are skipped until the next run.
    """
    pending_partitions = [
        name
        for name in find_fragmented_partitions(table, max_writes)
        if before_day is None or name < before_day
    ]
    batches = (
        pending_partitions[offset : offset + partitions_per_step]
        for offset in range(0, len(pending_partitions), partitions_per_step)
    )
    return [
        partition
        for batch in batches
        for partition in _rewrite_partitions(table, batch)
    ]
