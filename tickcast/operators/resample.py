"""Resample irregular ticks to one row per symbol and time bucket.

Ticks are always aggregated into buckets before any grouping by symbol alone. The rows a task holds for a
symbol are therefore bounded by the time range, regardless of how often the symbol trades.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, expr, lead

from tickcast.functions import prices
from tickcast.functions.times import (
    HOUR,
    MINUTE,
    bucket_start,
    in_range,
    literal_sql,
    nearest_minute,
    units_between,
)
from tickcast.rules import MIN_POINTS


def bucket_totals(
    ticks: DataFrame, interval: timedelta, *extra_keys: str | Column
) -> DataFrame:
    """Aggregate ticks into mergeable price totals per symbol and clock-aligned bucket ``ds``."""
    bucket = bucket_start("event_time", interval).alias("ds")
    return ticks.groupBy("symbol", bucket, *extra_keys).agg(*prices.price_totals())


def hourly_totals(ticks: DataFrame, *extra_keys: str | Column) -> DataFrame:
    """Compute :func:`bucket_totals` with hourly buckets."""
    return bucket_totals(ticks, HOUR, *extra_keys)


def minute_totals(ticks: DataFrame, *extra_keys: str | Column) -> DataFrame:
    """Compute :func:`bucket_totals` by both floored and ``nearest`` minute, so either can be used as the bucket."""
    return bucket_totals(
        ticks, MINUTE, nearest_minute("event_time").alias("nearest"), *extra_keys
    )


def to_series(totals: DataFrame) -> DataFrame:
    """Replace the price totals with the mean price, ``y``."""
    return totals.withColumn("y", prices.mean_from_totals()).drop(
        "tick_count", "exact_sum", "rough_sum"
    )


def regroup_short_series(totals: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Aggregate :func:`minute_totals` into series by floored minute, or by nearest minute if a series is too short.

    Rounding can split one minute across two buckets, which may give a short series enough points to fit a model.
    """
    ordered_window = Window.partitionBy(*key_cols).orderBy("ds")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        totals.withColumn("minutes", dense_rank().over(ordered_window))
        .withColumn("regrouped", F.max("minutes").over(unbounded_window) < MIN_POINTS)
        .groupBy(*key_cols, expr("IF(regrouped, nearest, ds)").alias("ds"), "regrouped")
        .agg(*prices.merged_totals())
        .transform(to_series)
        .select(*key_cols, "ds", "y", "regrouped")
    )


def hourly_series(
    ticks: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return the mean price per non-empty hour as ``symbol, ds, y``, using ticks in ``[start, end)``."""
    return to_series(hourly_totals(ticks.filter(in_range("event_time", start, end))))


def minute_series(ticks: DataFrame, start: datetime) -> DataFrame:
    """Return the mean price per non-empty minute as ``symbol, ds, y, regrouped``, using ticks since ``start``."""
    return regroup_short_series(
        minute_totals(ticks.filter(in_range("event_time", start))), ["symbol"]
    )


def fill_gaps(series: DataFrame, interval: timedelta) -> DataFrame:
    """Forward-fill ``y`` into the empty buckets between each symbol's points, flagging new rows as ``filled``."""
    next_ds = lead("ds").over(Window.partitionBy("symbol").orderBy("ds"))
    return (
        series.withColumn("following", next_ds)
        .withColumn("steps", units_between("ds", "following", interval))
        .selectExpr(
            "symbol", "ds", "y", "explode(sequence(0, coalesce(steps, 1) - 1)) AS step"
        )
        .selectExpr(
            "symbol",
            f"ds + {literal_sql(interval)} * step AS ds",
            "y",
            "step > 0 AS filled",
        )
    )


def filled_minute_series(ticks: DataFrame, start: datetime) -> DataFrame:
    """Return a forward-filled minute series from each symbol's first tick since ``start`` to its last tick."""
    observed_series = to_series(
        bucket_totals(ticks.filter(in_range("event_time", start)), MINUTE)
    )
    return fill_gaps(observed_series, MINUTE)


def hourly_stats(ticks: DataFrame) -> DataFrame:
    """Compute the tick count and the min, max, mean and sample standard deviation of price per symbol and ``hour``."""
    return ticks.groupBy("symbol", bucket_start("event_time", HOUR).alias("hour")).agg(
        expr("count(*) AS tick_count"),
        expr("min(price) AS min_price"),
        expr("max(price) AS max_price"),
        prices.mean_price("price").alias("avg_price"),
        prices.price_stddev("price").alias("price_volatility"),
    )


def hourly_candles(ticks: DataFrame) -> DataFrame:
    """Compute open, high, low and close (OHLC) prices per symbol and ``hour``.

    Tick volume is a rolling 24-hour total, so each candle uses the latest non-null value instead of a sum.
    """
    return ticks.groupBy("symbol", bucket_start("event_time", HOUR).alias("hour")).agg(
        expr("min_by(price, event_time) AS open_price"),
        expr("max(price) AS high_price"),
        expr("min(price) AS low_price"),
        expr("max_by(price, event_time) AS close_price"),
        expr("count(*) AS tick_count"),
        expr("max_by(volume, IF(volume IS NULL, NULL, event_time)) AS volume_24h"),
    )
