"""Per-symbol market reports on current prices, forecasts and volatility."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, row_number

from tickcast.functions import labels, prices
from tickcast.functions.times import DAY, HOUR, in_range, instant
from tickcast.operators.keys import latest_per_key, salted_join
from tickcast.operators.resample import hourly_stats

PREDICTION_COLUMNS = ("forecast_time", "predicted_price", "lower_bound", "upper_bound")


def get_latest_ticks(ticks: DataFrame) -> DataFrame:
    """Return the latest tick for each symbol."""
    return latest_per_key(ticks, ["symbol"], "event_time")


def get_next_forecasts(forecasts: DataFrame, now: datetime) -> DataFrame:
    """Return each symbol's earliest forecast at or after ``now``, regardless of lead time."""
    agg_exprs = [
        expr(f"min_by({name}, forecast_time) AS {name}") for name in PREDICTION_COLUMNS
    ]
    return (
        forecasts.filter(in_range("forecast_time", now))
        .groupBy("symbol")
        .agg(*agg_exprs)
    )


def build_outlook(
    ticks: DataFrame, forecasts: DataFrame, now: datetime, how: str = "left"
) -> DataFrame:
    """Join each symbol's latest tick to its next forecast. ``how="inner"`` drops symbols that have no forecast."""
    latest_ticks = get_latest_ticks(
        ticks.select("symbol", "event_time", "price", "price_change_percent")
    )
    return latest_ticks.join(get_next_forecasts(forecasts, now), "symbol", how)


def snapshot(ticks: DataFrame, forecasts: DataFrame, now: datetime) -> DataFrame:
    """Return the latest price, next forecast with its bounds, and sentiment, sorted by symbol."""
    return (
        build_outlook(ticks, forecasts, now)
        .selectExpr(
            "symbol",
            "event_time",
            "price AS current_price",
            "price_change_percent AS current_change_percent",
            "predicted_price AS next_hour_forecast",
            "lower_bound AS forecast_lower",
            "upper_bound AS forecast_upper",
        )
        .withColumn(
            "forecast_sentiment",
            labels.sentiment("next_hour_forecast", "current_price"),
        )
        .orderBy("symbol")
    )


def status(ticks: DataFrame, forecasts: DataFrame, now: datetime) -> DataFrame:
    """Return each symbol's latest price, 24-hour change, next forecast and sentiment, unsorted."""
    return (
        build_outlook(ticks, forecasts, now)
        .selectExpr(
            "symbol",
            "event_time",
            "price AS current_price",
            "price_change_percent",
            "predicted_price AS next_hour_forecast",
        )
        .withColumn(
            "forecast_sentiment",
            labels.sentiment("next_hour_forecast", "current_price"),
        )
    )


def sentiment_board(ticks: DataFrame, forecasts: DataFrame, now: datetime) -> DataFrame:
    """Rank all symbols by their next forecast's predicted change, descending. Symbols without one sort last."""
    return (
        build_outlook(ticks, forecasts, now)
        .selectExpr(
            "symbol",
            "price AS current_price",
            "price_change_percent AS current_change",
            "predicted_price AS next_forecast",
            "lower_bound",
            "upper_bound",
        )
        .withColumn(
            "forecast_sentiment",
            labels.sentiment("next_forecast", "current_price", labels.BOARD_SENTIMENTS),
        )
        .withColumn(
            "predicted_change_percent",
            prices.change_percent("next_forecast", "current_price"),
        )
        .orderBy(desc_nulls_last("predicted_change_percent"), "symbol")
    )


def top_movers(ticks: DataFrame, forecasts: DataFrame, now: datetime) -> DataFrame:
    """Return a trading signal for each symbol with a forecast, sorted by predicted change, descending."""
    return (
        build_outlook(ticks, forecasts, now, how="inner")
        .selectExpr(
            "symbol",
            "price AS current_price",
            "predicted_price",
            "price_change_percent AS current_24h_change",
        )
        .withColumn(
            "predicted_change_percent",
            prices.change_percent("predicted_price", "current_price"),
        )
        .withColumn("signal", labels.trading_signal("predicted_change_percent"))
        .orderBy(desc_nulls_last("predicted_change_percent"), "symbol")
    )


def horizon(
    ticks: DataFrame,
    forecasts: DataFrame,
    now: datetime,
    latest_only: bool = False,
    steps: int = 24,
    price_age: timedelta = HOUR,
    forecast_age: timedelta = 2 * HOUR,
) -> DataFrame:
    """Compare each symbol's recent prices with its next ``steps`` forecasts created within ``forecast_age``.

    Uses every distinct price seen within ``price_age``, or only the latest if ``latest_only`` is set.
    """
    recent_prices = ticks.filter(in_range("event_time", now - price_age)).selectExpr(
        "symbol", "event_time AS latest_time", "price AS latest_price"
    )
    upcoming_forecasts = (
        forecasts.filter(in_range("created_at", now - forecast_age))
        .filter(col("forecast_time") > instant(now))
        .withColumn(
            "step",
            row_number().over(Window.partitionBy("symbol").orderBy("forecast_time")),
        )
        .filter(col("step") <= steps)
        .select("symbol", *PREDICTION_COLUMNS)
    )
    if latest_only:
        joined = latest_per_key(recent_prices, ["symbol"], "latest_time").join(
            upcoming_forecasts, "symbol"
        )
    else:
        distinct_prices = latest_per_key(
            recent_prices, ["symbol", "latest_price"], "latest_time"
        )
        joined = salted_join(
            distinct_prices, upcoming_forecasts, ["symbol"], spread_by="latest_price"
        )
    predicted_change = prices.change_percent("predicted_price", "latest_price").alias(
        "predicted_change_percent"
    )
    # The last sort key lets range partitioning split the rows of one symbol and forecast across partitions.
    return joined.orderBy("symbol", "forecast_time", "latest_time").select(
        "symbol", "latest_time", "latest_price", *PREDICTION_COLUMNS, predicted_change
    )


def hourly_volatility(
    ticks: DataFrame, now: datetime, lookback: timedelta = 7 * DAY
) -> DataFrame:
    """Compute price range and dispersion per symbol and hour, sorted by symbol with the latest hour first."""
    return (
        hourly_stats(ticks.filter(in_range("event_time", now - lookback)))
        .withColumn(
            "hourly_volatility_percent",
            prices.range_percent("max_price", "min_price", "avg_price"),
        )
        .orderBy("symbol", desc("hour"))
    )
