"""Ingest ticks from feed frames."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

from tickcast.operators import feed
from tickcast.sources.keyed import insert_and_list, insert_new
from tickcast.sources.landing import read_frames
from tickcast.sources.scratch import cached
from tickcast.sources.tables import Table

Result = TypeVar("Result")


def ingest_frames(
    frames: DataFrame,
    symbols: DataFrame,
    ticks: Table,
    rejects: Table,
    insert_fn: Callable[[Table, DataFrame], Result] = insert_and_list,
) -> Result:
    """Quarantine the invalid records in ``frames`` and insert the deduplicated ticks with ``insert_fn``.

    Returns the result of ``insert_fn``, which by default is the newly inserted ticks.
    """
    with cached(feed.validate_tickers(frames, symbols)) as validated_df:
        rejected_df = feed.get_rejected_tickers(validated_df).unionByName(
            feed.get_malformed_lines(frames), allowMissingColumns=True
        )
        insert_new(rejects, rejected_df)
        return insert_fn(ticks, feed.deduplicate_ticks(validated_df))


def backfill(
    landing_folder: str, symbols: DataFrame, ticks: Table, rejects: Table
) -> DataFrame:
    """Ingest all frames in ``landing_folder`` in one run, and return the newly inserted ticks."""
    return ingest_frames(
        read_frames(ticks.spark, landing_folder), symbols, ticks, rejects
    )


def quarantine(frames: DataFrame, symbols: DataFrame, rejects: Table) -> DataFrame:
    """Quarantine the invalid tickers in ``frames`` without inserting any ticks, and return the new rejects."""
    return insert_and_list(
        rejects, feed.get_rejected_tickers(feed.validate_tickers(frames, symbols))
    )
