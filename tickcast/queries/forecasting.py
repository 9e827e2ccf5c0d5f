"""Forecast jobs that read stored ticks and write forecasts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast.functions.times import HOUR
from tickcast.model.tasks import build_forecast_rows
from tickcast.operators.symbols import filter_by_symbols, get_priority_symbols
from tickcast.plans import forecasting, schedule
from tickcast.plans.on_demand import process_requests
from tickcast.queries.defaults import NOW, create_scratch_store
from tickcast.queries.series import GRANULARITY_PLAN_SQL
from tickcast.schemas import TIMESTAMP_TYPE
from tickcast.sources.keyed import load
from tickcast.sources.scratch import generate_scratch_path
from tickcast.sources.snapshot import Snapshot

_VALUES = ("predicted_price", "lower_bound", "upper_bound", "created_at")


def forecast_all_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every tracked symbol, save the forecasts and run report, and return the new forecasts."""
    data = Snapshot(spark, data_dir)
    store = create_scratch_store(spark, "forecast-all")
    forecasts = load(store.forecasts, data.forecasts)
    outcomes = forecasting.forecast_all(
        data.ticks, data.symbols, forecasts, store.path("reports"), NOW
    )
    return build_forecast_rows(outcomes, NOW).select(
        "symbol", "forecast_time", "period_unit", "training_points", *_VALUES
    )


def forecast_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model for every tracked symbol, write the JSON report, and return each symbol's outcome."""
    data = Snapshot(spark, data_dir)
    return forecasting.dry_run(
        data.ticks, data.symbols, generate_scratch_path(spark, "report"), NOW
    )


FORECAST_BATCH_REPORT_SQL = f"""
SELECT symbol, IF(periods > 0, 'success', NULL) AS status, nullif(periods, 0)::BIGINT AS forecast_points,
       IF(periods > 0, NULL,
          printf('Insufficient data for %s (need at least 10 points, got %d)', symbol, minute_points)) AS error,
       count(period_unit) OVER () AS processed_symbols
FROM ({GRANULARITY_PLAN_SQL})
"""


def forecast_priority_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the priority symbols, and return all their stored forecasts with a ``refreshed`` flag."""
    data = Snapshot(spark, data_dir)
    store = create_scratch_store(spark, "forecast-priority")
    forecasts = load(store.forecasts, data.forecasts)
    outcomes = forecasting.refresh_priority(
        data.ticks, data.symbols, forecasts, store.path("reports"), NOW
    )
    refreshed_keys = outcomes.selectExpr(
        "symbol", "explode(forecast.ds) AS forecast_time", "true AS written"
    )
    return (
        filter_by_symbols(forecasts.read(), get_priority_symbols(data.symbols))
        .join(refreshed_keys, ["symbol", "forecast_time"], "left")
        .selectExpr(
            "symbol",
            "forecast_time",
            "id",
            *_VALUES,
            "written IS NOT NULL AS refreshed",
        )
    )


def forecast_on_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every forecast request, save the forecasts, and return the responses."""
    data = Snapshot(spark, data_dir)
    store = create_scratch_store(spark, "forecast-on-demand")
    forecasts = load(store.forecasts, data.forecasts)
    responses = process_requests(
        data.requests, data.ticks, data.symbols, forecasts, store.path("responses"), NOW
    )
    return responses.selectExpr(
        "request_id",
        "symbol",
        "period_unit",
        "error",
        "coalesce(array_size(forecast), 0L) AS forecast_points",
        f"CAST(get(forecast, 0).time AS {TIMESTAMP_TYPE}) AS first_time",
        "coalesce(forecast, array()) AS forecast",
    )


def forecast_refresh_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the last two hours of scheduled runs into an empty forecast table, and return that table."""
    data = Snapshot(spark, data_dir)
    store = create_scratch_store(spark, "schedule")
    start = NOW - 2 * HOUR
    end = NOW - schedule.PRIORITY_INTERVAL
    schedule.catch_up(
        data.ticks, data.symbols, store.forecasts, store.run_log, start, end
    )
    return store.forecasts.read().drop("id")


def ticks_to_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and save forecasts from stored ticks, and return the market sentiment report."""
    data = Snapshot(spark, data_dir)
    return forecasting.refresh_sentiment(
        data.ticks,
        data.symbols,
        create_scratch_store(spark, "sentiment").forecasts,
        NOW,
    )
