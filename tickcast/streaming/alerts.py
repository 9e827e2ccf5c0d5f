"""Alerts for prices outside the forecast interval."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lead, least
from pyspark.sql.streaming import StreamingQuery

from tickcast.functions.times import HOUR, bucket_start, literal_sql, shift_time
from tickcast.operators.spans import time_span_filter, time_spans
from tickcast.schemas import PRICE_TYPE, TIMESTAMP_TYPE
from tickcast.sources.tables import Table, TableSpec
from tickcast.streaming.batches import FLUSH_INTERVAL, exactly_once, start_batches

ALERTS = TableSpec.daily(
    f"symbol string, event_time {TIMESTAMP_TYPE}, price {PRICE_TYPE}, forecast_time {TIMESTAMP_TYPE}, direction string, crossed_bound {PRICE_TYPE}",
    ("symbol", "event_time"),
    "event_time",
)

# A forecast is valid from its target time until the next forecast's, or until this duration elapses (exclusive).
FORECAST_VALIDITY = HOUR


def _explode_validity_buckets(forecasts: DataFrame) -> DataFrame:
    """Explode each forecast into one row per time bucket in which it is valid, with its ``expires`` timestamp."""
    next_forecast_time = lead("forecast_time").over(
        Window.partitionBy("symbol", "cell").orderBy("forecast_time")
    )
    return (
        forecasts.select("symbol", "forecast_time", "lower_bound", "upper_bound")
        .withColumn("cell", bucket_start("forecast_time", FORECAST_VALIDITY))
        .withColumn(
            "cell",
            expr(f"explode(array(cell, cell + {literal_sql(FORECAST_VALIDITY)}))"),
        )
        .withColumn(
            "expires",
            least(next_forecast_time, shift_time("forecast_time", FORECAST_VALIDITY)),
        )
        .filter("expires > cell")
    )


def detect_price_alerts(ticks: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the ticks strictly outside the bounds of the active forecast. A null bound never triggers an alert."""
    return (
        ticks.withColumn("cell", bucket_start("event_time", FORECAST_VALIDITY))
        .join(_explode_validity_buckets(forecasts), ["symbol", "cell"])
        .filter(
            "event_time >= forecast_time AND event_time < expires AND (price > upper_bound OR price < lower_bound)"
        )
        .selectExpr(
            "symbol",
            "event_time",
            "price",
            "forecast_time",
            "IF(price > upper_bound, 'above', 'below') AS direction",
            "IF(price > upper_bound, upper_bound, lower_bound) AS crossed_bound",
        )
    )


def start_price_alerts(
    ticks: DataFrame,
    read_forecasts: Callable[[], DataFrame],
    alerts: Table,
    checkpoint: str,
    interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Append each alert exactly once. Each micro-batch reads the forecasts for the time spans it covers."""
    append_alerts = exactly_once(alerts)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        forecasts = read_forecasts().filter(
            time_span_filter(
                "forecast_time", time_spans(batch_df, "event_time"), FORECAST_VALIDITY
            )
        )
        append_alerts(detect_price_alerts(batch_df, forecasts), batch_id)

    return start_batches(
        ticks.select("symbol", "event_time", "price"),
        process_batch,
        checkpoint,
        interval,
    )
