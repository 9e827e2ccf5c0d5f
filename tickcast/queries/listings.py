"""Queries that list and count stored ticks and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast.analytics import listings
from tickcast.functions.times import DAY, HOUR
from tickcast.queries.defaults import FEATURED_SYMBOLS, LEADING_SYMBOL, NOW
from tickcast.queries.sql_parts import NOW_SQL
from tickcast.sources.snapshot import Snapshot


def price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all actual prices and forecasts into one timeline, ordered by symbol and time."""
    data = Snapshot(spark, data_dir)
    return listings.build_timeline(data.ticks, data.forecasts).orderBy(
        "symbol", "time", "data_type"
    )


PRICE_TIMELINE_SQL = """
SELECT symbol, time, actual_price, predicted_price, lower_bound, upper_bound, data_type, "timestamp"
FROM (SELECT symbol, event_time AS time, price AS actual_price, 'actual' AS data_type, ingest_ts AS "timestamp"
      FROM coin_ticks
      UNION ALL BY NAME
      SELECT *, forecast_time AS time, 'forecast' AS data_type, created_at AS "timestamp" FROM coin_forecasts)
"""


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual prices and forecasts for ``LEADING_SYMBOL``, starting seven days ago."""
    data = Snapshot(spark, data_dir)
    return listings.get_history(
        data.ticks, data.forecasts, [LEADING_SYMBOL], NOW - 7 * DAY
    )


ACTUAL_VS_FORECAST_SQL = f"""
SELECT * EXCLUDE ("timestamp") FROM ({PRICE_TIMELINE_SQL})
WHERE symbol = '{LEADING_SYMBOL}' AND time >= {NOW_SQL} - INTERVAL 7 DAY
"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual prices and forecasts for ``FEATURED_SYMBOLS``, starting six hours ago."""
    data = Snapshot(spark, data_dir)
    return listings.get_history(
        data.ticks, data.forecasts, FEATURED_SYMBOLS, NOW - 6 * HOUR
    )


PRICE_HISTORY_SQL = f"""
SELECT * EXCLUDE ("timestamp") FROM ({PRICE_TIMELINE_SQL})
WHERE symbol IN {FEATURED_SYMBOLS} AND time >= {NOW_SQL} - INTERVAL 6 HOUR
"""


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24 forecasts with the latest ``forecast_time`` for ``LEADING_SYMBOL``."""
    return listings.get_furthest_forecasts(
        Snapshot(spark, data_dir).forecasts, LEADING_SYMBOL
    )


LATEST_FORECASTS_SQL = f"""
SELECT * FROM coin_forecasts WHERE symbol = '{LEADING_SYMBOL}' ORDER BY forecast_time DESC LIMIT 24
"""


def recent_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all forecasts created in the last hour, newest first."""
    return listings.get_recent_forecasts(Snapshot(spark, data_dir).forecasts, NOW)


RECENT_FORECASTS_SQL = f"""
SELECT symbol, forecast_time, predicted_price, created_at
FROM coin_forecasts WHERE created_at >= {NOW_SQL} - INTERVAL 1 HOUR
"""


def recent_forecasts_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently created forecasts from the last day."""
    return listings.get_latest_forecasts(Snapshot(spark, data_dir).forecasts, NOW)


RECENT_FORECASTS_TOP_SQL = f"""
SELECT symbol, forecast_time, predicted_price, 'actual_price_placeholder' AS actual_price,
       'error_placeholder' AS error_percent, 'performance_rank' AS rank
FROM coin_forecasts WHERE created_at >= {NOW_SQL} - INTERVAL 1 DAY
ORDER BY created_at DESC, symbol, forecast_time LIMIT 100
"""


def forecast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored forecasts and their distinct symbols."""
    return listings.forecast_counts(Snapshot(spark, data_dir).forecasts)


FORECAST_COUNTS_SQL = "SELECT count(*) AS forecasts, count(DISTINCT symbol) AS symbols FROM coin_forecasts"


def tick_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored ticks."""
    return listings.tick_count(Snapshot(spark, data_dir).ticks)


TICK_COUNT_SQL = "SELECT count(*) AS ticks FROM coin_ticks"
