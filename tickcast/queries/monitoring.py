"""Data quality monitoring queries for stored ticks and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast.analytics import monitoring
from tickcast.queries.defaults import NOW
from tickcast.queries.sql_parts import NOW_SQL, seconds
from tickcast.sources.snapshot import Snapshot


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure tick and forecast freshness for each tracked symbol."""
    data = Snapshot(spark, data_dir)
    return monitoring.measure_freshness(data.ticks, data.forecasts, data.symbols, NOW)


DATA_FRESHNESS_SQL = f"""
SELECT symbol, t.*, f.*
FROM tracked_symbols s,
LATERAL (SELECT max(event_time) AS last_event_time, {seconds("last_event_time", NOW_SQL)} AS tick_age_seconds,
                avg({seconds("event_time", "ingest_ts")}) AS avg_delay_seconds,
                max({seconds("event_time", "ingest_ts")}) AS max_delay_seconds
         FROM coin_ticks WHERE symbol = s.symbol) t,
LATERAL (SELECT max(created_at) AS last_created_at, count(*) FILTER (forecast_time >= {NOW_SQL}) AS upcoming_forecasts
         FROM coin_forecasts WHERE symbol = s.symbol) f
"""


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than one hour in each symbol's tick history."""
    return monitoring.find_gaps(Snapshot(spark, data_dir).ticks)


FEED_GAPS_SQL = f"""
SELECT *, {seconds("gap_start", "gap_end")} AS gap_seconds, date_diff('hour', gap_start, gap_end) - 1 AS empty_hours
FROM (SELECT symbol, lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS gap_start, event_time AS gap_end
      FROM coin_ticks)
WHERE gap_seconds > 3600
"""


def ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of ingestion latency from exchange to storage."""
    return monitoring.delay_quantiles(Snapshot(spark, data_dir).ticks)


def daily_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of symbols and symbol-minutes in the feed per day."""
    return monitoring.daily_coverage(Snapshot(spark, data_dir).ticks)
