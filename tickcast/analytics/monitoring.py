"""Data quality metrics for stored data: freshness, gaps, ingest latency and coverage."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    lit,
    xxhash64,
)

from tickcast.functions.statistics import approx_quantiles
from tickcast.functions.times import (
    HOUR,
    MINUTE,
    bucket_start,
    in_range,
    literal_sql,
    seconds_between,
    shift_time,
    units_between,
)

# HyperLogLog distinct counts use 2**15 registers, giving a standard error of 0.6% at 32 KB per sketch.
SKETCH_BITS = 15


def _event_day() -> Column:
    return expr("CAST(event_time AS DATE)").alias("day")


def _with_ingest_delay(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("delay", seconds_between("event_time", "ingest_ts"))


def measure_freshness(
    ticks: DataFrame, forecasts: DataFrame, symbols: DataFrame, now: datetime
) -> DataFrame:
    """Report the latest tick age, ingest delays and forecast status for each tracked symbol."""
    tick_stats = (
        _with_ingest_delay(ticks)
        .groupBy("symbol")
        .agg(
            expr("max(event_time) AS last_event_time"),
            expr("avg(delay) AS avg_delay_seconds"),
            expr("max(delay) AS max_delay_seconds"),
        )
    )
    forecast_stats = forecasts.groupBy("symbol").agg(
        expr("max(created_at) AS last_created_at"),
        count_if(in_range("forecast_time", now)).alias("upcoming"),
    )
    return (
        symbols.join(tick_stats, "symbol", "left")
        .join(forecast_stats, "symbol", "left")
        .select(
            "symbol",
            "last_event_time",
            seconds_between("last_event_time", literal_sql(now)).alias(
                "tick_age_seconds"
            ),
            "avg_delay_seconds",
            "max_delay_seconds",
            "last_created_at",
            expr("coalesce(upcoming, 0) AS upcoming_forecasts"),
        )
    )


def find_gaps(ticks: DataFrame, threshold: timedelta = HOUR) -> DataFrame:
    """Find gaps longer than ``threshold`` between consecutive ticks of a symbol.

    Such a gap cannot fit inside a bucket of that width, so only each bucket's first and last time is shuffled.
    """
    return (
        ticks.groupBy("symbol", bucket_start("event_time", threshold).alias("bucket"))
        .agg(expr("min(event_time) AS gap_end"), expr("max(event_time) AS last_time"))
        .withColumn(
            "gap_start",
            lag("last_time").over(Window.partitionBy("symbol").orderBy("bucket")),
        )
        .filter(col("gap_end") > shift_time("gap_start", threshold))
        .withColumn("first_hour", bucket_start("gap_start", HOUR))
        .withColumn("last_hour", bucket_start("gap_end", HOUR))
        .select(
            "symbol",
            "gap_start",
            "gap_end",
            seconds_between("gap_start", "gap_end").alias("gap_seconds"),
            greatest(units_between("first_hour", "last_hour", HOUR) - 1, lit(0)).alias(
                "empty_hours"
            ),
        )
    )


def delay_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute the maximum and approximate p50, p95 and p99 exchange-to-storage latency per UTC day, in seconds."""
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return (
        _with_ingest_delay(ticks.filter("ingest_ts IS NOT NULL"))
        .groupBy(_event_day())
        .agg(
            expr("count(*) AS ticks"),
            expr("max(delay) AS max_seconds"),
            *approx_quantiles("delay", quantiles),
        )
    )


def daily_coverage(ticks: DataFrame) -> DataFrame:
    """Count ticks per UTC day, with HyperLogLog estimates of distinct symbols and symbol-minutes."""

    def approx_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), SKETCH_BITS))

    return (
        ticks.withColumn("minute", bucket_start("event_time", MINUTE))
        .groupBy(_event_day())
        .agg(
            expr("count(*) AS ticks"),
            approx_distinct("symbol").alias("symbols"),
            approx_distinct("symbol", "minute").alias("symbol_minutes"),
        )
    )
