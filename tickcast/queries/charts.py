"""Chart queries and the dashboard refresh job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast.analytics import charts
from tickcast.plans.dashboard import refresh_dashboard
from tickcast.queries.defaults import NOW, create_scratch_store
from tickcast.queries.listings import PRICE_TIMELINE_SQL
from tickcast.queries.sql_parts import NOW_SQL
from tickcast.sources.snapshot import Snapshot


def chart_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per symbol and minute over the last day."""
    return charts.mean_prices(Snapshot(spark, data_dir).ticks, NOW)


CHART_PRICES_SQL = f"""
SELECT symbol, date_trunc('minute', event_time) AS bucket, avg(price) AS price
FROM coin_ticks WHERE event_time >= {NOW_SQL} - INTERVAL 1 DAY AND event_time < {NOW_SQL} GROUP BY ALL
"""


def chart_actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean actual and predicted price per symbol and hour over the last week."""
    data = Snapshot(spark, data_dir)
    return charts.actual_vs_forecast(data.ticks, data.forecasts, NOW)


CHART_ACTUAL_VS_FORECAST_SQL = f"""
SELECT symbol, data_type, date_trunc('hour', time) AS bucket, avg(actual_price) AS actual_price,
       avg(predicted_price) AS predicted_price
FROM ({PRICE_TIMELINE_SQL}) WHERE time >= {NOW_SQL} - INTERVAL 7 DAY AND time < {NOW_SQL} GROUP BY ALL
"""


def chart_confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean prediction and bounds per symbol and hour for forecasts created in the last two hours."""
    return charts.recent_forecast_bands(Snapshot(spark, data_dir).forecasts, NOW)


CHART_CONFIDENCE_BANDS_SQL = f"""
SELECT symbol, date_trunc('hour', forecast_time) AS bucket, avg(predicted_price) AS predicted_price,
       avg(lower_bound) AS lower_bound, avg(upper_bound) AS upper_bound
FROM coin_forecasts WHERE created_at >= {NOW_SQL} - INTERVAL 2 HOUR GROUP BY ALL
"""


def chart_upcoming_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean prediction and bounds per symbol and hour for the next day, regardless of creation time."""
    return charts.upcoming_forecast_bands(Snapshot(spark, data_dir).forecasts, NOW)


CHART_UPCOMING_BANDS_SQL = f"""
SELECT symbol, date_trunc('hour', forecast_time) AS bucket, avg(predicted_price) AS predicted_price,
       avg(lower_bound) AS lower_bound, avg(upper_bound) AS upper_bound
FROM coin_forecasts WHERE forecast_time >= {NOW_SQL} AND forecast_time < {NOW_SQL} + INTERVAL 1 DAY GROUP BY ALL
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's three charts as of the same timestamp, and return the published rows."""
    data = Snapshot(spark, data_dir)
    return refresh_dashboard(
        data.ticks, data.forecasts, create_scratch_store(spark, "dashboard").charts, NOW
    )


DASHBOARD_REFRESH_SQL = f"""
WITH lines(chart, metric, source, first_day, last_day) AS (VALUES
    ('prices', 'price', 'actual_price', -1, 0),
    ('actual_vs_forecast', 'actual_price', 'actual_price', -7, 0),
    ('actual_vs_forecast', 'predicted_price', 'predicted_price', -7, 0),
    ('confidence_bands', 'predicted_price', 'predicted_price', 0, 1),
    ('confidence_bands', 'lower_bound', 'lower_bound', 0, 1),
    ('confidence_bands', 'upper_bound', 'upper_bound', 0, 1)),
readings AS (
    UNPIVOT ({PRICE_TIMELINE_SQL}) ON actual_price, predicted_price, lower_bound, upper_bound
    INTO NAME source VALUE reading)
SELECT chart, symbol, metric, date_trunc('hour', time) AS bucket, avg(reading) AS value
FROM readings JOIN lines USING (source)
WHERE time >= {NOW_SQL} + to_days(first_day) AND time < {NOW_SQL} + to_days(last_day) GROUP BY ALL
"""
