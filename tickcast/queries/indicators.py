"""Hourly OHLC candles and technical indicators computed from their close prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast.analytics import indicators
from tickcast.operators import resample
from tickcast.operators.symbols import get_priority_symbols
from tickcast.queries.defaults import NOW
from tickcast.queries.sql_parts import NOW_SQL, to_scaled_integer
from tickcast.sources.snapshot import Snapshot


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full tick history into hourly OHLC candles per symbol."""
    return resample.hourly_candles(Snapshot(spark, data_dir).ticks)


HOURLY_CANDLES_SQL = """
SELECT symbol, date_trunc('hour', event_time) AS hour, first(price ORDER BY event_time) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY event_time) AS close_price,
       count(*) AS tick_count, last(volume ORDER BY event_time) FILTER (volume IS NOT NULL) AS volume_24h
FROM coin_ticks GROUP BY ALL
"""

_CLOSES = f"""(
    SELECT symbol, hour, close_price, {to_scaled_integer("close_price")}::DOUBLE AS units,
           row_number() OVER (PARTITION BY symbol ORDER BY hour) AS n
    FROM ({HOURLY_CANDLES_SQL}))"""


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-period Bollinger Bands from each symbol's hourly closes."""
    return indicators.bollinger_bands(Snapshot(spark, data_dir).ticks)


BOLLINGER_BANDS_SQL = f"""
SELECT symbol, hour, close_price, avg(close_price) OVER recent AS middle_band,
       middle_band + 2 * stddev_pop(units) OVER recent / 1e8 AS upper_band,
       middle_band - 2 * stddev_pop(units) OVER recent / 1e8 AS lower_band
FROM {_CLOSES} WINDOW recent AS (PARTITION BY symbol ORDER BY hour ROWS 19 PRECEDING) QUALIFY n >= 20
"""


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index (RSI) from each symbol's hourly closes."""
    return indicators.relative_strength(Snapshot(spark, data_dir).ticks)


RELATIVE_STRENGTH_SQL = f"""
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT *, units - lag(units) OVER (PARTITION BY symbol ORDER BY hour) AS move FROM {_CLOSES}),
smoothed AS (
    SELECT symbol, max(hour) AS hour, max(n) AS n, avg(greatest(move, 0)) AS up, avg(greatest(-move, 0)) AS down
    FROM moves WHERE n BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT m.symbol, m.hour, m.n, (13 * up + greatest(move, 0)) / 14, (13 * down + greatest(-move, 0)) / 14
    FROM smoothed s JOIN moves m ON m.symbol = s.symbol AND m.n = s.n + 1)
SELECT symbol, hour, 100 * up / nullif(up + down, 0) AS rsi FROM smoothed
"""


def macd_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD and its signal line from each symbol's hourly closes."""
    return indicators.macd(Snapshot(spark, data_dir).ticks)


MACD_INDICATOR_SQL = f"""
WITH RECURSIVE closes AS MATERIALIZED {_CLOSES},
smoothed AS (
    SELECT symbol, hour, n, units AS fast, units AS slow, 0::DOUBLE AS signal FROM closes WHERE n = 1
    UNION ALL
    SELECT c.symbol, c.hour, c.n, fast + (units - fast) * 2 / 13 AS next_fast,
           slow + (units - slow) * 2 / 27 AS next_slow, signal + (next_fast - next_slow - signal) * 2 / 10
    FROM smoothed s JOIN closes c ON c.symbol = s.symbol AND c.n = s.n + 1)
SELECT symbol, hour, fast / 1e8 AS fast_average, slow / 1e8 AS slow_average, (fast - slow) / 1e8 AS macd,
       signal / 1e8 AS signal_line
FROM smoothed
"""


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of hourly returns between each symbol and each priority symbol."""
    data = Snapshot(spark, data_dir)
    return indicators.return_correlation(
        data.ticks, get_priority_symbols(data.symbols), NOW
    )


RETURN_CORRELATION_SQL = f"""
WITH closes AS (SELECT * FROM {_CLOSES} WHERE hour >= {NOW_SQL} - INTERVAL 30 DAY),
growth AS (
    SELECT c.symbol, c.hour, c.units / p.units - 1 AS rate
    FROM closes c JOIN closes p ON c.symbol = p.symbol AND c.hour = p.hour + INTERVAL 1 HOUR AND p.units != 0)
SELECT a.symbol, b.symbol AS leader, count(*) AS shared_hours,
       CASE WHEN min(a.rate) < max(a.rate) AND min(b.rate) < max(b.rate) THEN corr(a.rate, b.rate) END AS correlation
FROM growth a JOIN growth b ON a.hour = b.hour AND a.symbol != b.symbol
WHERE b.symbol IN (SELECT symbol FROM tracked_symbols WHERE is_priority) GROUP BY 1, 2 HAVING count(*) >= 3
"""
