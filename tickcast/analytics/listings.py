"""Listing and count queries over stored ticks and forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from tickcast.functions.times import DAY, HOUR, in_range

TIMELINE_COLUMNS = (
    "symbol",
    "time",
    "actual_price",
    "predicted_price",
    "lower_bound",
    "upper_bound",
    "data_type",
    "timestamp",
)

# Placeholder values for the latest-forecasts panel. These columns are unknown until the forecast time has passed.
PLACEHOLDERS = {
    "actual_price": "actual_price_placeholder",
    "error_percent": "error_placeholder",
    "rank": "performance_rank",
}


def build_timeline(ticks: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union actual prices and forecasts into one unsorted timeline. ``timestamp`` is each row's write time."""
    actual = ticks.selectExpr(
        "symbol",
        "event_time AS time",
        "price AS actual_price",
        "'actual' AS data_type",
        "ingest_ts AS timestamp",
    )
    predicted = forecasts.selectExpr(
        "symbol",
        "forecast_time AS time",
        "predicted_price",
        "lower_bound",
        "upper_bound",
        "'forecast' AS data_type",
        "created_at AS timestamp",
    )
    return actual.unionByName(predicted, allowMissingColumns=True).select(
        *TIMELINE_COLUMNS
    )


def get_history(
    ticks: DataFrame, forecasts: DataFrame, symbols: Sequence[str], start: datetime
) -> DataFrame:
    """Return the timeline for a small list of symbols from ``start`` onwards, sorted by symbol and time."""
    return (
        build_timeline(ticks, forecasts)
        .filter(col("symbol").isin(list(symbols)))
        .filter(in_range("time", start))
        .drop("timestamp")
        .orderBy("symbol", "time", "data_type")
    )


def get_furthest_forecasts(
    forecasts: DataFrame, symbol: str, limit: int = 24
) -> DataFrame:
    """Return up to ``limit`` forecasts for ``symbol``, latest ``forecast_time`` first."""
    return (
        forecasts.filter(col("symbol") == symbol)
        .orderBy(desc("forecast_time"))
        .limit(limit)
    )


def get_recent_forecasts(
    forecasts: DataFrame, now: datetime, max_age: timedelta = HOUR
) -> DataFrame:
    """Return forecasts created at or after ``now - max_age``, newest first."""
    return (
        forecasts.filter(in_range("created_at", now - max_age))
        .select("symbol", "forecast_time", "predicted_price", "created_at")
        .orderBy(desc("created_at"), "symbol", "forecast_time")
    )


def get_latest_forecasts(
    forecasts: DataFrame, now: datetime, max_age: timedelta = DAY, limit: int = 100
) -> DataFrame:
    """Return the first ``limit`` rows of :func:`get_recent_forecasts`, with placeholders for accuracy metrics."""
    placeholders = {name: lit(text) for name, text in PLACEHOLDERS.items()}
    return (
        get_recent_forecasts(forecasts, now, max_age)
        .limit(limit)
        .drop("created_at")
        .withColumns(placeholders)
    )


def forecast_counts(forecasts: DataFrame) -> DataFrame:
    """Return a single row with the forecast count and the exact distinct symbol count."""
    return forecasts.selectExpr(
        "count(*) AS forecasts", "count(DISTINCT symbol) AS symbols"
    )


def tick_count(ticks: DataFrame) -> DataFrame:
    """Return a single row with the tick count."""
    return ticks.selectExpr("count(*) AS ticks")


def summarize_by_day(df: DataFrame, time_col: str) -> DataFrame:
    """Compute the row count, distinct symbol count and min and max of ``time_col`` per UTC day."""
    return df.groupBy(expr(f"CAST({time_col} AS DATE)").alias("day")).agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT symbol) AS symbols"),
        expr(f"min({time_col}) AS first_time"),
        expr(f"max({time_col}) AS last_time"),
    )


def daily_control_totals(ticks: DataFrame) -> DataFrame:
    """Compute count, time range and exact price sum per symbol and UTC day, to reconcile two copies of the ticks."""
    return ticks.groupBy("symbol", expr("CAST(event_time AS DATE)").alias("day")).agg(
        expr("count(*) AS ticks"),
        expr("min(event_time) AS first_time"),
        expr("max(event_time) AS last_time"),
        expr("try_sum(price) AS price_sum"),
    )
