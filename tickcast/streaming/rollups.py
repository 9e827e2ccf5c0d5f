"""Incrementally updated rollups that accept arbitrarily late ticks.

Time buckets cannot be finalized without dropping late ticks, so those rollups are stateless: each batch appends its
changes, which are merged on read. The market snapshot has one row per symbol and uses Spark's state store.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tickcast.analytics.market import get_next_forecasts
from tickcast.functions.labels import sentiment
from tickcast.functions.prices import mean_from_totals, price_totals
from tickcast.functions.times import MINUTE, bucket_start
from tickcast.operators import feed
from tickcast.operators.resample import hourly_stats
from tickcast.operators.spans import time_spans
from tickcast.schemas import PERCENT_TYPE, PRICE_TYPE, TIMESTAMP_TYPE
from tickcast.sources.keyed import insert_new
from tickcast.sources.scratch import cached
from tickcast.sources.tables import Table, TableSpec
from tickcast.streaming.batches import (
    FLUSH_INTERVAL,
    exactly_once,
    record_changes,
    start_batches,
)

# Merge an hour's partial aggregates: sum their squared deviations, plus a term for each partial mean's deviation
# from the pooled mean.
_POOLED_MEAN_SQL = "sum(avg_price * tick_count) / sum(tick_count)"
_POOLED_SUM_OF_SQUARES_SQL = f"""IF(min(min_price) = max(max_price), 0, aggregate(
    collect_list(struct(tick_count, avg_price)), sum(coalesce(pow(price_volatility, 2) * (tick_count - 1), 0)),
    (total, part) -> total + part.tick_count * pow(part.avg_price - {_POOLED_MEAN_SQL}, 2)))"""

HOURLY_STATS = TableSpec.daily(
    f"symbol string, hour {TIMESTAMP_TYPE}, tick_count bigint, min_price {PRICE_TYPE}, max_price {PRICE_TYPE}, avg_price double, "
    "price_volatility double",
    ("symbol", "hour"),
    "hour",
).folded(
    tick_count="sum(tick_count)",
    min_price="min(min_price)",
    max_price="max(max_price)",
    avg_price=_POOLED_MEAN_SQL,
    price_volatility=f"sqrt(try_divide({_POOLED_SUM_OF_SQUARES_SQL}, sum(tick_count) - 1))",
)

MINUTE_SERIES = TableSpec.daily(
    f"symbol string, ds {TIMESTAMP_TYPE}, tick_count bigint, y double",
    ("symbol", "ds"),
    "ds",
).folded(latest_by="tick_count")

MARKET_SNAPSHOT = TableSpec(
    f"symbol string, ticks_seen bigint, event_time {TIMESTAMP_TYPE}, current_price {PRICE_TYPE}, current_change_percent {PERCENT_TYPE}, "
    f"next_forecast {PRICE_TYPE}, forecast_sentiment string",
    ("symbol",),
).folded()


def start_hourly_stats(
    ticks: DataFrame,
    stats: Table,
    checkpoint: str,
    interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Maintain price statistics per symbol and hour, updating past hours when late ticks arrive."""
    append_stats = exactly_once(stats)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_stats(hourly_stats(batch_df), batch_id)

    return start_batches(
        ticks.select("symbol", "event_time", "price"),
        process_batch,
        checkpoint,
        interval,
    )


def start_minute_series(
    frames: DataFrame,
    symbols: DataFrame,
    ticks: Table,
    series: Table,
    checkpoint: str,
    interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Deduplicate the raw feed and maintain the mean price per symbol and minute.

    New ticks are inserted into ``ticks``, and every minute present in a batch is recomputed from that table.
    """

    def bucket_by_minute(df: DataFrame) -> DataFrame:
        return df.select(
            "symbol", "price", bucket_start("event_time", MINUTE).alias("ds")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            feed.deduplicate_ticks(feed.validate_tickers(batch_df, symbols))
        ) as batch_ticks:
            insert_new(ticks, batch_ticks)
            stored_ticks = ticks.read(
                ticks.near(time_spans(batch_ticks, "event_time"), MINUTE)
            )
            affected_ticks = bucket_by_minute(stored_ticks).join(
                bucket_by_minute(batch_ticks), ["symbol", "ds"], "left_semi"
            )
            minute_means = (
                affected_ticks.groupBy("symbol", "ds")
                .agg(*price_totals())
                .withColumn("y", mean_from_totals())
            )
            record_changes(series, minute_means, batch_id)

    return start_batches(frames, process_batch, checkpoint, interval)


def start_market_snapshot(
    ticks: DataFrame,
    read_forecasts: Callable[[], DataFrame],
    clock: Callable[[], datetime],
    snapshot: Table,
    checkpoint: str,
    interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Maintain each symbol's latest price and sentiment. Forecasts and the clock are re-read for every batch."""
    latest_prices = ticks.groupBy("symbol").agg(
        expr("count(*) AS ticks_seen"),
        expr("max(event_time) AS event_time"),
        expr("max_by(price, event_time) AS current_price"),
        expr("max_by(price_change_percent, event_time) AS current_change_percent"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        next_forecasts = get_next_forecasts(read_forecasts(), clock()).selectExpr(
            "symbol", "predicted_price AS next_forecast"
        )
        joined_df = batch_df.join(next_forecasts, "symbol", "left")
        updates = joined_df.withColumn(
            "forecast_sentiment", sentiment("next_forecast", "current_price")
        )
        record_changes(snapshot, updates, batch_id)

    return start_batches(latest_prices, process_batch, checkpoint, interval, "update")
