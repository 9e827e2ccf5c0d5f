"""Queries for training series, model features and forecast run previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast.functions.times import HOUR
from tickcast.model import features, tasks
from tickcast.operators import requests, resample
from tickcast.queries.defaults import NOW
from tickcast.queries.sql_parts import (
    NOW_SQL,
    HOURLY_POINTS,
    NEAREST_MINUTE,
    try_cast_integer,
    seconds,
)
from tickcast.rules import DEFAULT_HOURS, HOURLY_LOOKBACK
from tickcast.sources.snapshot import Snapshot

_MINUTE_START = NOW - DEFAULT_HOURS * HOUR


def _minute_series_sql(hours: int) -> str:
    return f"""
SELECT symbol, IF(regrouped, {NEAREST_MINUTE}, date_trunc('minute', event_time)) AS ds, avg(price) AS y, regrouped
FROM (SELECT *, count(DISTINCT date_trunc('minute', event_time)) OVER (PARTITION BY symbol) < 10 AS regrouped
      FROM coin_ticks WHERE event_time >= {NOW_SQL} - INTERVAL {hours} HOUR)
GROUP BY ALL
"""


def _fourier_terms_sql(period_days: int, order: int) -> str:
    angle = f"2 * pi() * i * (epoch(ds) % (86400 * {period_days})) / (86400 * {period_days})"
    return f"flatten([[round(sin({angle}), 8), round(cos({angle}), 8)] FOR i IN range(1, {order} + 1)])"


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean price per hour over the last 30 days."""
    return resample.hourly_series(
        Snapshot(spark, data_dir).ticks, NOW - HOURLY_LOOKBACK
    )


HOURLY_SERIES_SQL = f"SELECT * FROM {HOURLY_POINTS}"


def minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean price per minute over the last six hours.

    Timestamps are rounded to the nearest minute when truncating them yields too few points.
    """
    return resample.minute_series(Snapshot(spark, data_dir).ticks, _MINUTE_START)


MINUTE_SERIES_SQL = _minute_series_sql(6)


def minute_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled minute series per symbol over the last six hours."""
    return resample.filled_minute_series(Snapshot(spark, data_dir).ticks, _MINUTE_START)


MINUTE_SERIES_FILLED_SQL = f"""
WITH known AS (
    SELECT symbol, date_trunc('minute', event_time) AS ds, avg(price) AS y
    FROM coin_ticks WHERE event_time >= {NOW_SQL} - INTERVAL 6 HOUR GROUP BY ALL),
grid AS (SELECT symbol, unnest(generate_series(min(ds), max(ds), INTERVAL 1 MINUTE)) AS ds FROM known GROUP BY symbol)
SELECT g.symbol, g.ds, y, g.ds != k.ds AS filled FROM grid g ASOF JOIN known k ON g.symbol = k.symbol AND g.ds >= k.ds
"""


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly, daily and custom Fourier terms for each hourly training point."""
    return features.seasonal_features(hourly_series(spark, data_dir))


SEASONAL_FEATURES_SQL = f"""
SELECT symbol, ds, {_fourier_terms_sql(7, 3)} AS weekly, {_fourier_terms_sql(1, 4)} AS daily, {_fourier_terms_sql(1, 8)} AS custom
FROM {HOURLY_POINTS}
"""


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each hourly series and compute its trend changepoint features."""
    return features.trend_features(hourly_series(spark, data_dir))


TREND_FEATURES_SQL = f"""
WITH scaled AS (
    SELECT symbol, ds, epoch(ds - min(ds) OVER whole) / epoch(max(ds) OVER whole - min(ds) OVER whole) AS t,
           y / coalesce(nullif(max(abs(y)) OVER whole, 0), 1) AS y_scaled
    FROM {HOURLY_POINTS} WINDOW whole AS (PARTITION BY symbol) QUALIFY count(*) OVER whole >= 10),
layout AS (
    SELECT symbol, list(t ORDER BY ds) AS times, 4 * count(*) // 5 - 1 AS reach, least(25, reach) AS bends
    FROM scaled GROUP BY symbol),
changepoints AS (
    SELECT symbol, [times[round(j * reach / bends)::INT + 1] FOR j IN range(1, bends + 1)] AS places FROM layout)
SELECT symbol, ds, t, y_scaled, [greatest(t - place, 0) FOR place IN places] AS basis
FROM scaled JOIN changepoints USING (symbol)
"""


def request_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw forecast requests into typed parameters, apply defaults and flag unsupported symbols."""
    data = Snapshot(spark, data_dir)
    return requests.resolve_requests(data.requests, data.symbols)


REQUEST_RESOLUTION_SQL = f"""
SELECT request_id, symbol, symbol IN (SELECT symbol FROM tracked_symbols) AS supported,
       IF(granularity = 'minute', 'minute', 'hour') AS period_unit, coalesce({try_cast_integer("days", "INT")}, 30) AS days,
       coalesce({try_cast_integer("periods", "INT")}, 24) AS periods, coalesce(nullif({try_cast_integer("hours", "INT")}, 0), 6) AS hours
FROM forecast_requests
"""


def request_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each supported request has enough history, without fitting a model."""
    data = Snapshot(spark, data_dir)
    return requests.check_history_sufficiency(
        data.requests, data.ticks, data.symbols, NOW
    )


REQUEST_SUFFICIENCY_SQL = f"""
SELECT request_id, r.symbol, IF(period_unit = 'hour', 24, 10) AS required_points,
       IF(period_unit = 'hour' OR count(DISTINCT date_trunc('minute', event_time)) >= 10,
          count(DISTINCT date_trunc(period_unit, event_time)), count(DISTINCT {NEAREST_MINUTE})) AS available_points,
       available_points >= 10 AS sufficient
FROM ({REQUEST_RESOLUTION_SQL}) r LEFT JOIN coin_ticks t ON r.symbol = t.symbol
 AND {seconds("event_time", NOW_SQL)} <= IF(period_unit = 'hour', days * 86400::BIGINT, hours * 3600::BIGINT)
WHERE supported GROUP BY request_id, r.symbol, period_unit
"""


def granularity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each symbol's granularity, history length and forecast horizon for an all-symbol run."""
    data = Snapshot(spark, data_dir)
    return tasks.granularity_plan(data.ticks, data.symbols, NOW)


GRANULARITY_PLAN_SQL = f"""
SELECT symbol, coalesce(h.points, 0) AS hourly_points, coalesce(m.points, 0) AS minute_points,
       CASE WHEN hourly_points >= 24 THEN 'hour' WHEN minute_points >= 10 THEN 'minute' END AS period_unit,
       CASE period_unit WHEN 'hour' THEN 24 WHEN 'minute' THEN 60 ELSE 0 END AS periods,
       CASE period_unit WHEN 'hour' THEN h.ds + INTERVAL 1 HOUR WHEN 'minute' THEN m.ds + INTERVAL 1 MINUTE END
           AS first_time,
       CASE period_unit WHEN 'hour' THEN h.ds + INTERVAL 24 HOUR WHEN 'minute' THEN m.ds + INTERVAL 60 MINUTE END
           AS last_time
FROM tracked_symbols
LEFT JOIN (SELECT symbol, count(*) AS points, max(ds) AS ds FROM {HOURLY_POINTS} GROUP BY symbol) h USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS points, max(ds) AS ds FROM ({_minute_series_sql(1)}) GROUP BY symbol) m
    USING (symbol)
"""
