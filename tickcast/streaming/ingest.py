"""Ingest the live feed into the tick table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickcast.plans.ingest import ingest_frames
from tickcast.sources.keyed import insert_new
from tickcast.sources.tables import Table
from tickcast.streaming.batches import (
    FLUSH_INTERVAL,
    WRITE_ATTEMPTS,
    start_batches,
    with_retries,
)


def start_ingest(
    frames: DataFrame,
    symbols: DataFrame,
    ticks: Table,
    rejects: Table,
    checkpoint: str,
    interval: timedelta | None = FLUSH_INTERVAL,
    attempts: int = WRITE_ATTEMPTS,
) -> StreamingQuery:
    """Append new ticks from each micro-batch of ``frames`` and record rejected tickers.

    Ticks are deduplicated against the target table rather than a state store. New keys are therefore kept however
    late they arrive, memory does not grow with history, and replaying a batch is idempotent.
    """
    ticks.create()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest_frames(batch_df, symbols, ticks, rejects, insert_new)

    return start_batches(
        frames, with_retries(process_batch, attempts), checkpoint, interval
    )
