"""Accuracy queries that evaluate stored forecasts against stored ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast.analytics import accuracy
from tickcast.queries.defaults import NOW
from tickcast.queries.sql_parts import (
    NOW_SQL,
    join_forecasts_to_ticks,
    round_half_up,
    seconds,
    sentiment_label,
    to_scaled_integer,
)
from tickcast.sources.snapshot import Snapshot

_MATURED = f"forecast_time < {NOW_SQL} - INTERVAL 1 HOUR"

_NEAREST = f"""(
    SELECT * FROM {join_forecasts_to_ticks(1800)} WHERE {_MATURED}
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY abs({seconds("event_time", "forecast_time")}), event_time) = 1)"""

_CALLS = f"""(
    SELECT n.*, t.price AS base
    FROM (SELECT * FROM {_NEAREST} WHERE created_at < forecast_time) n
    ASOF JOIN coin_ticks t ON n.symbol = t.symbol AND n.created_at >= t.event_time)"""


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean error, error standard deviation and interval coverage of each symbol's past forecasts."""
    data = Snapshot(spark, data_dir)
    return accuracy.summary(data.ticks, data.forecasts, NOW)


FORECAST_ACCURACY_SQL = f"""
SELECT symbol, count(*) AS total_forecasts, {round_half_up("avg(error)")} AS avg_error_percent,
       {round_half_up("stddev_samp(error)")} AS error_std_dev,
       {round_half_up("count_if(inside) * 100 / count(*)")} AS accuracy_within_bounds_percent
FROM {join_forecasts_to_ticks(1800)} WHERE {_MATURED} GROUP BY symbol
"""


def forecast_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by the mean absolute percentage error of their past forecasts."""
    data = Snapshot(spark, data_dir)
    return accuracy.mean_percentage_error(data.ticks, data.forecasts, NOW)


FORECAST_MAPE_SQL = (
    f"SELECT symbol, total_forecasts, avg_error_percent FROM ({FORECAST_ACCURACY_SQL})"
)


def accuracy_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate the accuracy of each symbol's most recently matured forecasts."""
    data = Snapshot(spark, data_dir)
    return accuracy.tracker(data.ticks, data.forecasts, NOW)


ACCURACY_TRACKER_SQL = f"""
SELECT symbol, predictions_tested, {round_half_up("mean")} AS avg_error_percent, {round_half_up("best")} AS best_accuracy,
       {round_half_up("worst")} AS worst_accuracy,
       CASE WHEN mean < 1 THEN '🎯 Excellent' WHEN mean < 3 THEN '✅ Good' WHEN mean < 5 THEN '⚠️ Fair'
            ELSE '❌ Poor' END AS accuracy_rating
FROM (SELECT symbol, count(*) AS predictions_tested, round(avg(error), 11) AS mean, min(error) AS best,
             max(error) AS worst
      FROM {join_forecasts_to_ticks(300)} WHERE {seconds("forecast_time", NOW_SQL)} BETWEEN 1800 AND 7200 GROUP BY symbol)
"""


def forecast_tick_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored forecast to the ticks less than five minutes from its target time, and compute the errors."""
    data = Snapshot(spark, data_dir)
    return accuracy.pair_listing(data.ticks, data.forecasts)


FORECAST_TICK_PAIRS_SQL = f"""
SELECT symbol, forecast_time, event_time, {seconds("event_time", "forecast_time")} AS gap_seconds,
       abs(predicted_price - price) AS absolute_error, error AS percentage_error, inside AS within_bounds
FROM {join_forecasts_to_ticks(300)}
"""


def forecast_nearest_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each matured forecast to the actual price closest to its target time."""
    data = Snapshot(spark, data_dir)
    return accuracy.nearest_actuals(data.ticks, data.forecasts, NOW)


FORECAST_NEAREST_TICK_SQL = f"""
SELECT symbol, forecast_time, predicted_price, event_time, price AS actual_price, error AS error_percent
FROM coin_forecasts LEFT JOIN (SELECT id, event_time, price, error FROM {_NEAREST}) USING (id) WHERE {_MATURED}
"""


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean absolute error, root mean squared error and R squared per symbol."""
    data = Snapshot(spark, data_dir)
    return accuracy.error_metrics(data.ticks, data.forecasts, NOW)


FORECAST_ERROR_METRICS_SQL = f"""
SELECT symbol, count(*) AS pairs, avg(abs(miss)) / 1e8 AS mae, sqrt(avg(miss * miss)) / 1e8 AS rmse,
       CASE WHEN min(price) < max(price) THEN 1 - avg(miss * miss) / var_pop({to_scaled_integer("price")}) END AS r_squared
FROM (SELECT *, {to_scaled_integer("predicted_price - price")}::DOUBLE AS miss FROM {join_forecasts_to_ticks(1800)} WHERE {_MATURED})
GROUP BY symbol
"""


def forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of forecast error per symbol."""
    data = Snapshot(spark, data_dir)
    return accuracy.error_quantiles(data.ticks, data.forecasts, NOW)


def best_worst_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 best and 100 worst forecasts of the last day, ranked by observed error."""
    data = Snapshot(spark, data_dir)
    return accuracy.best_and_worst(data.ticks, data.forecasts, NOW)


BEST_WORST_FORECASTS_SQL = f"""
SELECT side,
       row_number() OVER (PARTITION BY side
           ORDER BY IF(side = 'best', error_percent, -error_percent), symbol, forecast_time)::INT AS place,
       symbol, forecast_time, ticks, error_percent
FROM (SELECT unnest(['best', 'worst']) AS side, symbol, forecast_time, count(*) AS ticks,
             {round_half_up("avg(error)", 6)} AS error_percent
      FROM {join_forecasts_to_ticks(1800)} WHERE {_MATURED} AND price != 0 AND created_at >= {NOW_SQL} - INTERVAL 1 DAY
      GROUP BY symbol, forecast_time)
QUALIFY place <= 100
"""


def forecast_skill_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast error with a naive last-price baseline, by lead time."""
    data = Snapshot(spark, data_dir)
    return accuracy.skill_by_lead(data.ticks, data.forecasts, NOW)


FORECAST_SKILL_BY_LEAD_SQL = f"""
SELECT ceil({seconds("created_at", "forecast_time")} / 3600)::BIGINT AS lead_hours, count(*) AS forecasts,
       avg(error) AS model_error_percent, avg(abs(base - price)::DOUBLE / price::DOUBLE * 100) AS naive_error_percent,
       count_if(abs(predicted_price - price) < abs(base - price))::BIGINT AS wins
FROM {_CALLS} WHERE price != 0 GROUP BY ALL
"""


def signal_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often past bullish, bearish and neutral signals matched the actual price direction."""
    data = Snapshot(spark, data_dir)
    return accuracy.signal_hit_rate(data.ticks, data.forecasts, NOW)


SIGNAL_HIT_RATE_SQL = f"""
SELECT symbol, {sentiment_label("predicted_price", "base")} AS sentiment, count(*) AS calls,
       count_if(sign(predicted_price - base) = sign(price - base))::BIGINT AS hits, hits / calls * 100 AS hit_percent
FROM {_CALLS} GROUP BY 1, 2
"""


def accuracy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily accuracy rating, with an alert flag when it drops."""
    data = Snapshot(spark, data_dir)
    return accuracy.daily_alerts(data.ticks, data.forecasts, NOW)


ACCURACY_ALERTS_SQL = f"""
SELECT symbol, day, avg_error_percent, ['Excellent', 'Good', 'Fair', 'Poor'][level + 1] AS rating,
       lag(rating) OVER days AS previous_rating, coalesce(level > lag(level) OVER days, false) AS alert
FROM (SELECT symbol, forecast_time::DATE AS day, avg(error) AS avg_error_percent, round(avg_error_percent, 11) AS mean,
             (mean >= 1)::INT + (mean >= 3)::INT + (mean >= 5)::INT AS level
      FROM {join_forecasts_to_ticks(1800)} WHERE {_MATURED} AND price != 0 GROUP BY 1, 2)
WINDOW days AS (PARTITION BY symbol ORDER BY day)
"""
