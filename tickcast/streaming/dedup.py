"""Deduplicate the feed with bounded state, for consumers that can tolerate dropping very late ticks.

Unlike ingest, this job reads its output tables only to check the first batch after a restart.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, struct, when
from pyspark.sql.streaming import StreamingQuery

from tickcast.functions.times import MINUTE, SECOND, as_zoned, shift_time
from tickcast.operators import feed
from tickcast.schemas import PRICE_TYPE, TIMESTAMP_TYPE
from tickcast.sources.scratch import cached
from tickcast.sources.tables import Table, TableSpec
from tickcast.streaming.batches import FLUSH_INTERVAL, exactly_once, start_batches

ON_TIME_TICKS = TableSpec.daily(
    f"symbol string, event_time {TIMESTAMP_TYPE}, price {PRICE_TYPE}, frame_id bigint",
    feed.TICK_KEY,
    "event_time",
)
DROPPED_COUNTS = TableSpec.daily(
    f"frame_id bigint, received_at {TIMESTAMP_TYPE}, tickers bigint",
    ("frame_id",),
    "received_at",
)

TOLERANCE = 10 * MINUTE


def _deduplicate_tickers(tickers: DataFrame, tolerance: timedelta) -> DataFrame:
    """Emit the first ticker for each key, in the batch where the key first occurs.

    This uses an aggregation because ``dropDuplicates`` keeps an arbitrary row within a batch. On-time tickers are
    keyed by symbol and event time. Out-of-tolerance (``stray``) tickers are keyed by feed position and use their
    arrival time, so they are counted once and cannot skew the watermark. With frames in arrival order, no on-time
    ticker lags the latest by more than twice the tolerance, and older keys are evicted from state.
    """
    is_on_time = col("event_time").between(
        shift_time("received_at", -tolerance), shift_time("received_at", tolerance)
    )
    return (
        tickers.withColumn("stray", when(~is_on_time, struct(*feed.ARRIVAL_ORDER)))
        .withColumn("clock", as_zoned("IF(stray IS NULL, event_time, received_at)"))
        .withColumn("batch_time", current_timestamp())
        .withWatermark("clock", f"{2 * tolerance // SECOND + 1} seconds")
        .groupBy("symbol", "clock", "stray")
        .agg(
            expr(
                "min(struct(received_at, frame_id, element_index, event_time, price)) AS first"
            ),
            expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        .filter("is_new")
        .selectExpr("symbol", "stray IS NULL AS timely", "first.*")
    )


def start_bounded_dedup(
    frames: DataFrame,
    symbols: DataFrame,
    ticks: Table,
    dropped_counts: Table,
    checkpoint: str,
    interval: timedelta | None = FLUSH_INTERVAL,
    tolerance: timedelta = TOLERANCE,
) -> StreamingQuery:
    """Append deduplicated ticks received within ``tolerance`` of their event time; count dropped tickers per frame."""
    append_ticks = exactly_once(ticks)
    append_counts = exactly_once(dropped_counts)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # State is committed only if the whole batch is evaluated, even when both tables already contain it.
            if batch_df.count():
                dropped_by_frame = batch_df.filter("NOT timely").groupBy(
                    "frame_id", "received_at"
                )
                append_ticks(batch_df.filter("timely"), batch_id)
                append_counts(
                    dropped_by_frame.agg(expr("count(*) AS tickers")), batch_id
                )

    tickers = feed.get_valid_tickers(feed.validate_tickers(frames, symbols))
    return start_batches(
        _deduplicate_tickers(tickers, tolerance),
        process_batch,
        checkpoint,
        interval,
        "update",
    )
