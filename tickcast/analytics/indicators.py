"""Technical indicators on hourly closes. Hours without ticks are skipped, and no row depends on later ticks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lag, row_number, stddev_pop

from tickcast.functions import prices
from tickcast.functions.statistics import dispersion_sql
from tickcast.functions.times import DAY, in_range
from tickcast.operators.resample import hourly_candles
from tickcast.operators.smoothing import EmaSpec, exponential_averages
from tickcast.operators.symbols import filter_by_symbols


def _hourly_closes(ticks: DataFrame) -> DataFrame:
    return hourly_candles(ticks).select(
        "symbol", "hour", "close_price", prices.to_units("close_price").alias("units")
    )


def _symbol_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("hour")


def bollinger_bands(
    ticks: DataFrame, periods: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute the mean of the last ``periods`` closes, with bands at ``num_stddevs`` population standard deviations."""
    rolling_window = _symbol_window().rowsBetween(1 - periods, 0)
    return (
        _hourly_closes(ticks)
        .withColumns(
            {
                "position": row_number().over(_symbol_window()),
                "middle_band": avg("units").over(rolling_window)
                / prices.UNITS_PER_PRICE,
                "reach": stddev_pop("units").over(rolling_window)
                * num_stddevs
                / prices.UNITS_PER_PRICE,
            }
        )
        .filter(col("position") >= periods)
        .selectExpr(
            "symbol",
            "hour",
            "close_price",
            "middle_band",
            "middle_band + reach AS upper_band",
            "middle_band - reach AS lower_band",
        )
    )


def relative_strength(ticks: DataFrame, periods: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (RSI), from 0 to 100; null until the price first changes.

    Smoothed gains and losses are seeded with their simple averages over the first ``periods`` price changes.
    """
    cumulative_window = _symbol_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    price_changes = (
        _hourly_closes(ticks)
        .withColumn("move", col("units") - lag("units").over(_symbol_window()))
        .filter("move IS NOT NULL")
        .selectExpr(
            "symbol", "hour", "greatest(move, 0) AS gain", "greatest(-move, 0) AS loss"
        )
        .withColumns(
            {
                "moves": row_number().over(cumulative_window),
                "gains": F.sum("gain").over(cumulative_window),
                "losses": F.sum("loss").over(cumulative_window),
            }
        )
        .filter(col("moves") >= periods)
        .selectExpr(
            "symbol",
            "hour",
            f"IF(moves = {periods}, gains / moves, gain) AS gain",
            f"IF(moves = {periods}, losses / moves, loss) AS loss",
        )
    )
    ema_specs = [
        EmaSpec("up", "gain", 1 / periods),
        EmaSpec("down", "loss", 1 / periods),
    ]
    return exponential_averages(price_changes, "symbol", "hour", ema_specs).selectExpr(
        "symbol", "hour", "100 * try_divide(up, up + down) AS rsi"
    )


def macd(
    ticks: DataFrame, fast_span: int = 12, slow_span: int = 26, signal_span: int = 9
) -> DataFrame:
    """Compute moving average convergence/divergence (MACD) and its signal line."""
    closes = _hourly_closes(ticks).selectExpr(
        "symbol", "hour", "CAST(close_price AS DOUBLE) AS close"
    )
    ema_specs = [
        EmaSpec("fast_average", "close", 2 / (fast_span + 1)),
        EmaSpec("slow_average", "close", 2 / (slow_span + 1)),
        EmaSpec("signal_line", "fast_average - slow_average", 2 / (signal_span + 1)),
    ]
    return exponential_averages(closes, "symbol", "hour", ema_specs).selectExpr(
        "symbol",
        "hour",
        "fast_average",
        "slow_average",
        "fast_average - slow_average AS macd",
        "signal_line",
    )


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """Compute returns as ``symbol, hour, growth``, skipping rows whose previous hour's close is missing or zero."""
    return (
        _hourly_closes(ticks)
        .withColumns(
            {
                f"previous_{name}": lag(name).over(_symbol_window())
                for name in ("hour", "units")
            }
        )
        .filter("hour = previous_hour + INTERVAL 1 HOUR AND previous_units != 0")
        .selectExpr(
            "symbol", "hour", "(units - previous_units) / previous_units AS growth"
        )
    )


def return_correlation(
    ticks: DataFrame,
    benchmarks: DataFrame,
    now: datetime,
    lookback: timedelta = 30 * DAY,
    min_hours: int = 3,
) -> DataFrame:
    """Correlate each symbol's hourly returns with those of each benchmark (``leader``) over their shared hours.

    The correlation is null if either series is constant over those hours. Cost scales with symbols times
    benchmarks rather than symbols squared.
    """
    recent_ticks = ticks.filter(in_range("event_time", now - lookback))
    benchmark_df = hourly_returns(filter_by_symbols(recent_ticks, benchmarks)).toDF(
        "leader", "hour", "leader_growth"
    )
    stddev_product_sql = " * ".join(
        dispersion_sql("stddev_pop", name) for name in ("growth", "leader_growth")
    )
    correlation_sql = (
        f"try_divide(covar_pop(growth, leader_growth), {stddev_product_sql})"
    )
    return (
        hourly_returns(recent_ticks)
        .join(benchmark_df, "hour")
        .filter("symbol != leader")
        .groupBy("symbol", "leader")
        .agg(
            expr("count(*) AS shared_hours"), expr(f"{correlation_sql} AS correlation")
        )
        .filter(col("shared_hours") >= min_hours)
        .withColumn(
            "correlation",
            expr("IF(abs(correlation) > 1, sign(correlation), correlation)"),
        )
    )
