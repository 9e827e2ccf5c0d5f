"""Build and run a forecast task for each symbol.

A *task* is a row with ``symbol, period_unit, periods, points`` and an ``error`` if it cannot be run. Its
*outcome* replaces the points with a ``forecast`` array, which is empty whenever there is an error.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, format_string, lit, size, when

from tickcast.functions.prices import any_invalid_price_sql
from tickcast.functions.times import instant
from tickcast.model.features import aggregate_series, collect_points_sql
from tickcast.model.fitting import fit
from tickcast.model.prediction import with_forecast
from tickcast.model.settings import DEFAULT_SETTINGS, ModelSettings
from tickcast.operators.model_output import as_forecast_rows
from tickcast.operators.resample import hourly_series, minute_series
from tickcast.operators.symbols import filter_by_symbols, get_priority_symbols
from tickcast.rules import (
    DEFAULT_PERIODS,
    FALLBACK_LOOKBACK,
    FALLBACK_PERIODS,
    FIT_FAILED,
    HOURLY_LOOKBACK,
    MIN_POINTS,
    PREDICTION_FAILED,
    PREFERRED_HOURLY_POINTS,
    INSUFFICIENT_DATA,
    INSUFFICIENT_DATA_IN_BATCH,
)

STEP_SECONDS_SQL = "IF(period_unit = 'minute', 60, 3600)"
UNUSABLE_SQL = f"exists(forecast, point -> {any_invalid_price_sql('point.yhat_lower', 'point.yhat_upper')})"


def error_if(condition: str, template: str, *format_args: str | Column) -> Column:
    """Return ``template`` formatted with the symbol and ``format_args`` where ``condition`` is true, else null."""
    return when(expr(condition), format_string(template, "symbol", *format_args))


def _select_granularity(
    hourly: DataFrame, minutely: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Collect the ``hourly`` and ``minutely`` series for each key in ``keys_df`` and select which to train on.

    The keys are unioned with the series before the shuffle, which retains symbols without ticks and avoids a join.
    """
    key_columns = keys_df.columns
    minute_rows = minutely.selectExpr(*key_columns, "ds", "y", "'minute' AS kind")
    series = hourly.selectExpr("*", "'hour' AS kind").unionByName(minute_rows)
    aggregated = aggregate_series(
        series.unionByName(
            keys_df.selectExpr("*", "'listed' AS kind"), allowMissingColumns=True
        ),
        key_columns,
        hourly=collect_points_sql("kind = 'hour'"),
        minutely=collect_points_sql("kind = 'minute'"),
        listed="bool_or(kind = 'listed')",
    )
    period_unit = f"""
        CASE WHEN size(hourly) >= {PREFERRED_HOURLY_POINTS} THEN 'hour'
             WHEN size(minutely) >= {MIN_POINTS} THEN 'minute' END"""
    periods = f"CASE period_unit WHEN 'hour' THEN {DEFAULT_PERIODS} WHEN 'minute' THEN {FALLBACK_PERIODS} ELSE 0 END"
    points = "CASE period_unit WHEN 'hour' THEN hourly WHEN 'minute' THEN minutely END"
    return (
        aggregated.filter("listed")
        .withColumn("period_unit", expr(period_unit))
        .withColumns({"periods": expr(periods), "points": expr(points)})
    )


def _prepare_batch_inputs(
    ticks: DataFrame, symbols: DataFrame, now: datetime
) -> tuple[DataFrame, DataFrame, DataFrame]:
    hourly = hourly_series(ticks, now - HOURLY_LOOKBACK)
    minutely = minute_series(ticks, now - FALLBACK_LOOKBACK)
    return hourly, minutely, symbols.select("symbol")


def granularity_plan(ticks: DataFrame, symbols: DataFrame, now: datetime) -> DataFrame:
    """Preview the batch run: return each symbol's point counts, granularity and forecast time range."""
    step = f"INTERVAL 1 SECOND * {STEP_SECONDS_SQL}"
    return _select_granularity(*_prepare_batch_inputs(ticks, symbols, now)).selectExpr(
        "symbol",
        "CAST(size(hourly) AS BIGINT) AS hourly_points",
        "CAST(size(minutely) AS BIGINT) AS minute_points",
        "period_unit",
        "periods",
        f"array_max(points.ds) + {step} AS first_time",
        f"array_max(points.ds) + {step} * periods AS last_time",
    )


def build_fallback_tasks(
    hourly: DataFrame, minutely: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Build one task per key: day-ahead by hour given enough hourly history, otherwise hour-ahead by minute."""
    error = error_if(
        "period_unit IS NULL", INSUFFICIENT_DATA_IN_BATCH, size("minutely")
    ).alias("error")
    return _select_granularity(hourly, minutely, keys_df).select(
        *keys_df.columns, "period_unit", "periods", "points", error
    )


def build_batch_tasks(ticks: DataFrame, symbols: DataFrame, now: datetime) -> DataFrame:
    """Build tasks for ``symbols`` as of ``now`` using :func:`build_fallback_tasks`."""
    return build_fallback_tasks(*_prepare_batch_inputs(ticks, symbols, now))


def build_day_ahead_tasks(aggregated: DataFrame) -> DataFrame:
    """Build a task with the on-demand defaults for each aggregated hourly series."""
    error = error_if(f"size(points) < {MIN_POINTS}", INSUFFICIENT_DATA)
    defaults = {
        "period_unit": lit("hour"),
        "periods": lit(DEFAULT_PERIODS),
        "error": error,
    }
    return aggregated.withColumns(defaults)


def build_hourly_tasks(hourly: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Build one task per key with the on-demand defaults: at least ten hourly points and no minute fallback."""
    combined = hourly.unionByName(keys_df, allowMissingColumns=True)
    aggregated = aggregate_series(
        combined,
        keys_df.columns,
        points=collect_points_sql("ds IS NOT NULL"),
        listed="bool_or(ds IS NULL)",
    )
    return build_day_ahead_tasks(aggregated.filter("listed").drop("listed"))


def build_default_tasks(
    ticks: DataFrame, symbols: DataFrame, now: datetime
) -> DataFrame:
    """Build tasks for ``symbols`` as of ``now`` using :func:`build_hourly_tasks`."""
    return build_hourly_tasks(
        hourly_series(ticks, now - HOURLY_LOOKBACK), symbols.select("symbol")
    )


def build_priority_tasks(
    ticks: DataFrame, symbols: DataFrame, now: datetime
) -> DataFrame:
    """Build the default task for each priority symbol, reading only those symbols' ticks."""
    priority_symbols = get_priority_symbols(symbols)
    return build_default_tasks(
        filter_by_symbols(ticks, priority_symbols), priority_symbols, now
    )


def run_tasks(
    tasks: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run each task and return its outcome with ``training_points``. A failure affects only its own row."""
    return (
        fit(
            tasks.withColumn("points", expr("IF(error IS NULL, points, NULL)")),
            settings,
        )
        .withColumn(
            "error", coalesce("error", error_if("model.noise IS NULL", FIT_FAILED))
        )
        .transform(
            with_forecast, "IF(error IS NULL, periods, 0)", STEP_SECONDS_SQL, settings
        )
        .withColumn(
            "error", coalesce("error", error_if(UNUSABLE_SQL, PREDICTION_FAILED))
        )
        .selectExpr(
            *tasks.columns,
            "training_points",
            "IF(error IS NULL, forecast, array()) AS forecast",
        )
        .drop("points")
    )


def explode_forecast_steps(outcomes: DataFrame) -> DataFrame:
    """Explode to one row per step with the forecast table's time, price and bounds. Other columns pass through."""
    return as_forecast_rows(
        outcomes.selectExpr("* EXCEPT (forecast)", "inline(forecast)")
    )


def build_forecast_rows(outcomes: DataFrame, now: datetime) -> DataFrame:
    """Apply :func:`explode_forecast_steps` and set ``created_at`` to ``now``."""
    return explode_forecast_steps(outcomes).withColumn("created_at", instant(now))
