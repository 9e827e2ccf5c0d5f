"""Dashboard queries for latest prices, forecasts and volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast.analytics import market
from tickcast.queries.defaults import NOW
from tickcast.queries.sql_parts import (
    NOW_SQL,
    OUTLOOK,
    change_percent,
    sentiment_label,
    to_scaled_integer,
)
from tickcast.sources.snapshot import Snapshot


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest price with its next forecast, prediction interval and sentiment."""
    data = Snapshot(spark, data_dir)
    return market.snapshot(data.ticks, data.forecasts, NOW)


MARKET_SNAPSHOT_SQL = f"""
SELECT symbol, event_time, price AS current_price, price_change_percent AS current_change_percent,
       predicted_price AS next_hour_forecast, lower_bound AS forecast_lower, upper_bound AS forecast_upper,
       {sentiment_label("predicted_price", "price")} AS forecast_sentiment
FROM {OUTLOOK}
"""


def market_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price, 24-hour change and sentiment per symbol."""
    data = Snapshot(spark, data_dir)
    return market.status(data.ticks, data.forecasts, NOW)


MARKET_STATUS_SQL = f"""
SELECT symbol, event_time, price AS current_price, price_change_percent, predicted_price AS next_hour_forecast,
       {sentiment_label("predicted_price", "price")} AS forecast_sentiment
FROM {OUTLOOK}
"""


def sentiment_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols by the percent change from their latest price to their next forecast."""
    data = Snapshot(spark, data_dir)
    return market.sentiment_board(data.ticks, data.forecasts, NOW)


SENTIMENT_BOARD_SQL = f"""
SELECT symbol, price AS current_price, price_change_percent AS current_change, predicted_price AS next_forecast,
       lower_bound, upper_bound,
       {sentiment_label("predicted_price", "price", "BULLISH 📈", "BEARISH 📉", "NEUTRAL ➡️")} AS forecast_sentiment,
       {change_percent("predicted_price", "price")} AS predicted_change_percent
FROM {OUTLOOK}
"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a five-level trading signal to each symbol that has a forecast."""
    data = Snapshot(spark, data_dir)
    return market.top_movers(data.ticks, data.forecasts, NOW)


TOP_MOVERS_SQL = f"""
SELECT symbol, price AS current_price, predicted_price, price_change_percent AS current_24h_change,
       move AS predicted_change_percent,
       CASE WHEN move > 2 THEN '🚀 Strong Bull' WHEN move > 0 THEN '📈 Bullish'
            WHEN move < -2 THEN '💥 Strong Bear' WHEN move < 0 THEN '📉 Bearish' ELSE '➡️ Neutral' END AS signal
FROM (SELECT *, {change_percent("predicted_price", "price")} AS move FROM {OUTLOOK} WHERE forecast_time IS NOT NULL)
"""


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct price from the last hour to its symbol's next 24 recently created forecasts."""
    data = Snapshot(spark, data_dir)
    return market.horizon(data.ticks, data.forecasts, NOW)


FORECAST_HORIZON_SQL = f"""
SELECT symbol, event_time AS latest_time, price AS latest_price, forecast_time, predicted_price, lower_bound,
       upper_bound, {change_percent("predicted_price", "price")} AS predicted_change_percent
FROM coin_ticks JOIN coin_forecasts USING (symbol)
WHERE event_time >= {NOW_SQL} - INTERVAL 1 HOUR AND forecast_time > {NOW_SQL} AND created_at >= {NOW_SQL} - INTERVAL 2 HOUR
QUALIFY dense_rank() OVER (PARTITION BY symbol ORDER BY forecast_time) <= 24
    AND event_time = max(event_time) OVER (PARTITION BY symbol, price)
"""


def forecast_horizon_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each symbol's latest price to its next 24 recently created forecasts."""
    data = Snapshot(spark, data_dir)
    return market.horizon(data.ticks, data.forecasts, NOW, latest_only=True)


FORECAST_HORIZON_LATEST_SQL = f"""
SELECT * FROM ({FORECAST_HORIZON_SQL}) QUALIFY latest_time = max(latest_time) OVER (PARTITION BY symbol)
"""


def hourly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's hourly price range and standard deviation over the last week."""
    return market.hourly_volatility(Snapshot(spark, data_dir).ticks, NOW)


HOURLY_VOLATILITY_SQL = f"""
SELECT symbol, date_trunc('hour', event_time) AS hour, count(*) AS tick_count, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS avg_price, stddev_samp({to_scaled_integer("price")}) / 1e8 AS price_volatility,
       (max_price - min_price)::DOUBLE / nullif(avg_price, 0) * 100 AS hourly_volatility_percent
FROM coin_ticks WHERE event_time >= {NOW_SQL} - INTERVAL 7 DAY GROUP BY 1, 2
"""
