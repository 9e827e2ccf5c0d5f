"""Datasets for the dashboard's line charts, averaged per symbol and time bucket. Gaps are not filled."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tickcast.functions.prices import mean_price
from tickcast.functions.times import DAY, HOUR, MINUTE, bucket_start, in_range
from tickcast.operators.resample import bucket_totals, to_series

# Default lookback windows for the price chart and the comparison chart.
PRICES_LOOKBACK = DAY
COMPARISON_LOOKBACK = 7 * DAY

BAND_METRICS = ("predicted_price", "lower_bound", "upper_bound")


def _aggregate_bands(forecasts: DataFrame, grain: timedelta) -> DataFrame:
    bucket = bucket_start("forecast_time", grain).alias("bucket")
    return forecasts.groupBy("symbol", bucket).agg(
        *(mean_price(metric).alias(metric) for metric in BAND_METRICS)
    )


def mean_prices(
    ticks: DataFrame,
    now: datetime,
    grain: timedelta = MINUTE,
    lookback: timedelta = PRICES_LOOKBACK,
) -> DataFrame:
    """Return the mean price per symbol and time bucket over the ``lookback`` window before ``now``."""
    recent_ticks = ticks.filter(in_range("event_time", now - lookback, now))
    return to_series(bucket_totals(recent_ticks, grain)).selectExpr(
        "symbol", "ds AS bucket", "y AS price"
    )


def actual_vs_forecast(
    ticks: DataFrame,
    forecasts: DataFrame,
    now: datetime,
    grain: timedelta = HOUR,
    lookback: timedelta = COMPARISON_LOOKBACK,
) -> DataFrame:
    """Return actual and predicted prices over the ``lookback`` window before ``now``, labeled by ``data_type``."""
    actual = mean_prices(ticks, now, grain, lookback)
    predicted = _aggregate_bands(
        forecasts.filter(in_range("forecast_time", now - lookback, now)), grain
    )
    return actual.selectExpr(
        "symbol", "'actual' AS data_type", "bucket", "price AS actual_price"
    ).unionByName(
        predicted.selectExpr(
            "symbol", "'forecast' AS data_type", "bucket", "predicted_price"
        ),
        allowMissingColumns=True,
    )


def recent_forecast_bands(
    forecasts: DataFrame,
    now: datetime,
    grain: timedelta = HOUR,
    max_age: timedelta = 2 * HOUR,
) -> DataFrame:
    """Aggregate predictions and bounds created since ``now - max_age``, regardless of ``forecast_time``."""
    return _aggregate_bands(
        forecasts.filter(in_range("created_at", now - max_age)), grain
    )


def upcoming_forecast_bands(
    forecasts: DataFrame,
    now: datetime,
    grain: timedelta = HOUR,
    horizon: timedelta = DAY,
) -> DataFrame:
    """Aggregate predictions and bounds from ``now`` to ``now + horizon``, regardless of ``created_at``."""
    return _aggregate_bands(
        forecasts.filter(in_range("forecast_time", now, now + horizon)), grain
    )


def build_dashboard(
    ticks: DataFrame, forecasts: DataFrame, now: datetime, grain: timedelta = HOUR
) -> DataFrame:
    """Return the three dashboard charts for ``now`` in long format: ``chart, symbol, metric, bucket, value``."""
    charts = {
        "prices": mean_prices(ticks, now, grain),
        "actual_vs_forecast": actual_vs_forecast(ticks, forecasts, now, grain).drop(
            "data_type"
        ),
        "confidence_bands": upcoming_forecast_bands(forecasts, now, grain),
    }
    unpivoted_dfs = (
        chart.unpivot(["symbol", "bucket"], None, "metric", "value").withColumn(
            "chart", lit(name)
        )
        for name, chart in charts.items()
    )
    combined_df = reduce(lambda left, right: left.unionByName(right), unpivoted_dfs)
    return combined_df.filter("value IS NOT NULL").select(
        "chart", "symbol", "metric", "bucket", "value"
    )
