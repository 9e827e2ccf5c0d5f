"""Forecast multiple symbols in one run, save the results and report each symbol's status."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tickcast.analytics.market import build_outlook
from tickcast.functions.labels import sentiment
from tickcast.model import tasks
from tickcast.model.settings import DEFAULT_SETTINGS, ModelSettings
from tickcast.operators.documents import build_report_lines, build_status_rows
from tickcast.rules import SAVE_FAILED
from tickcast.sources.documents import write_documents
from tickcast.sources.keyed import upsert_with_ids
from tickcast.sources.scratch import materialize
from tickcast.sources.tables import Table


def write_report(outcomes: DataFrame, folder: str) -> str:
    """Write the report as JSON Lines, partitioned by ``section``, and return its path.

    ``summary`` has one line with ``processed_symbols``. ``results`` and ``errors`` have one line per symbol.
    """
    return write_documents(
        build_report_lines(build_status_rows(outcomes)),
        folder,
        keep_nulls=False,
        split_by="section",
    )


def save_and_report(
    outcomes: DataFrame,
    forecast_rows: DataFrame,
    forecasts: Table,
    report_fn: Callable[[DataFrame], str],
) -> str:
    """Upsert ``forecast_rows``, then report ``outcomes``. If the upsert fails, report the failure and re-raise."""
    try:
        upsert_with_ids(forecasts, forecast_rows)
    except Exception:
        error = coalesce("error", tasks.error_if("size(forecast) > 0", SAVE_FAILED))
        report_fn(
            outcomes.withColumns(
                {"error": error, "forecast": F.slice("forecast", 1, 0)}
            )
        )
        raise
    return report_fn(outcomes)


def _run_forecast_job(
    forecast_tasks: DataFrame,
    forecasts: Table,
    report_folder: str,
    now: datetime,
    settings: ModelSettings,
) -> DataFrame:
    outcomes = materialize(tasks.run_tasks(forecast_tasks, settings), "outcomes")
    forecast_rows = tasks.build_forecast_rows(outcomes, now)
    save_and_report(
        outcomes,
        forecast_rows,
        forecasts,
        lambda final_outcomes: write_report(final_outcomes, report_folder),
    )
    return outcomes


def forecast_all(
    ticks: DataFrame,
    symbols: DataFrame,
    forecasts: Table,
    report_folder: str,
    now: datetime,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast all ``symbols``, hourly if there is enough history and by minute otherwise, and return the outcomes."""
    return _run_forecast_job(
        tasks.build_batch_tasks(ticks, symbols, now),
        forecasts,
        report_folder,
        now,
        settings,
    )


def refresh_priority(
    ticks: DataFrame,
    symbols: DataFrame,
    forecasts: Table,
    report_folder: str,
    now: datetime,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh the forecasts for priority symbols only, and return the outcomes."""
    return _run_forecast_job(
        tasks.build_priority_tasks(ticks, symbols, now),
        forecasts,
        report_folder,
        now,
        settings,
    )


def dry_run(
    ticks: DataFrame,
    symbols: DataFrame,
    report_folder: str,
    now: datetime,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit all ``symbols``, write the report and return each symbol's status, without saving any forecasts."""
    outcomes = materialize(
        tasks.run_tasks(tasks.build_batch_tasks(ticks, symbols, now), settings),
        "outcomes",
    )
    write_report(outcomes, report_folder)
    success_count = outcomes.filter("error IS NULL").selectExpr("count(*)").scalar()
    return build_status_rows(outcomes).withColumn("processed_symbols", success_count)


def refresh_sentiment(
    ticks: DataFrame,
    symbols: DataFrame,
    forecasts: Table,
    now: datetime,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast all ``symbols``, upsert the forecasts and compute market sentiment from the updated table."""
    outcomes = tasks.run_tasks(tasks.build_batch_tasks(ticks, symbols, now), settings)
    upsert_with_ids(forecasts, tasks.build_forecast_rows(outcomes, now))
    return (
        build_outlook(ticks, forecasts.read_since(now), now)
        .selectExpr(
            "symbol",
            "price AS current_price",
            "forecast_time",
            "predicted_price AS next_forecast",
            "lower_bound",
            "upper_bound",
        )
        .withColumn("forecast_sentiment", sentiment("next_forecast", "current_price"))
    )
