"""Spark SQL interface for analysts: the tables, their combined view, and forecast functions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json

from tickcast.analytics import accuracy, market
from tickcast.analytics.listings import build_timeline
from tickcast.functions.times import instant
from tickcast.model import tasks
from tickcast.model.settings import DEFAULT_SETTINGS, ModelSettings
from tickcast.operators.documents import (
    FORECAST_DOCUMENT_SCHEMA,
    format_forecast_points,
    report_aggregates,
    build_report_lines,
    build_status_rows,
)
from tickcast.operators.model_output import as_forecast_rows
from tickcast.plans.forecasting import forecast_all
from tickcast.rules import DEFAULT_DAYS, NOT_SUPPORTED
from tickcast.schemas import TIMESTAMP_TYPE
from tickcast.sources.keyed import upsert_with_ids
from tickcast.sources.scratch import materialize
from tickcast.sources.store import FORECASTS_TABLE, TICKS_TABLE, TIMELINE_VIEW, Store
from tickcast.sources.tables import Table

REPORT_VIEWS = {
    "market_snapshot": market.snapshot,
    "market_status": market.status,
    "sentiment_board": market.sentiment_board,
    "top_movers": market.top_movers,
    "forecast_horizon": market.horizon,
    "forecast_accuracy": accuracy.summary,
    "accuracy_tracker": accuracy.tracker,
}

BATCH_PLACEHOLDER_PATTERN = re.compile(
    r"\{(batch_report|batch_report_lines|batch_forecasts)\}"
)

FORECAST_FUNCTION_DDL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION symbol_forecast(wanted STRING) RETURNS STRING
RETURN coalesce(
    (SELECT max(document) FROM default_forecasts WHERE symbol = wanted),
    to_json(named_struct('error', format_string('{NOT_SUPPORTED}', wanted))))
"""

REPORT_FUNCTION_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION batch_forecast() RETURNS STRING
RETURN (SELECT report FROM batch_report)
"""


def register_views(ticks: DataFrame, forecasts: DataFrame) -> None:
    """Register the temp views ``coin_ticks``, ``coin_forecasts`` and their union, ``coin_data_with_forecasts``."""
    ticks.createOrReplaceTempView(TICKS_TABLE)
    forecasts.createOrReplaceTempView(FORECASTS_TABLE)
    build_timeline(ticks, forecasts).createOrReplaceTempView(TIMELINE_VIEW)


def register_store(store: Store) -> None:
    """Create a store's two tables and timeline view, and register temp views so they resolve by unqualified name."""
    store.create_timeline()
    for name in (TICKS_TABLE, FORECASTS_TABLE, TIMELINE_VIEW):
        store.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {store.database}.{name}"
        )


def register_report_views(
    ticks: DataFrame, forecasts: DataFrame, now: datetime
) -> None:
    """Register the dashboard reports in ``REPORT_VIEWS`` as temp views, as of ``now``."""
    for name, build_report in REPORT_VIEWS.items():
        build_report(ticks, forecasts, now).createOrReplaceTempView(name)


def run_statement(
    spark: SparkSession, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL statement with its ``:name`` markers bound to ``parameters``. Datetimes are bound as naive UTC."""
    values = parameters or {}
    timestamps = {
        name: instant(value)
        for name, value in values.items()
        if isinstance(value, datetime)
    }
    return spark.sql(statement, args={**values, **timestamps})


def save_as_table(result: DataFrame, name: str, path: str) -> DataFrame:
    """Save a query result as a new external table at ``path``. Fails if the table already exists."""
    result.write.saveAsTable(name, format="parquet", path=path)
    return result.sparkSession.table(name)


def save_as_view(result: DataFrame, name: str) -> DataFrame:
    """Register a query, with its parameters bound, as a session-scoped temp view."""
    result.createOrReplaceTempView(name)
    return result.sparkSession.table(name)


def register_forecast_function(
    ticks: DataFrame,
    symbols: DataFrame,
    now: datetime,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> None:
    """Register ``symbol_forecast(symbol)``, which returns the default forecast or an ``error`` object as JSON.

    It is a SQL function over the ``default_forecasts`` view, so Spark plans a query's calls as one join and
    fits the models in parallel. It saves nothing, because a query may be evaluated any number of times; use
    :func:`save_forecast_responses` to save the results.
    """
    success_struct = f"struct(symbol, periods AS forecast_periods, period_unit, {DEFAULT_DAYS} AS training_days, forecast)"
    documents = (
        tasks.run_tasks(tasks.build_default_tasks(ticks, symbols, now), settings)
        .withColumn("forecast", format_forecast_points("forecast"))
        .selectExpr(
            "symbol",
            f"IF(error IS NULL, to_json({success_struct}), to_json(struct(error))) AS document",
        )
    )
    documents.createOrReplaceTempView("default_forecasts")
    ticks.sparkSession.sql(FORECAST_FUNCTION_DDL)


def parse_forecast_responses(
    responses: DataFrame, column: str = "document"
) -> DataFrame:
    """Parse distinct JSON responses into ``symbol, ds, yhat, yhat_lower, yhat_upper`` per step, skipping errors."""
    parsed = (
        responses.select(column)
        .distinct()
        .select(from_json(column, FORECAST_DOCUMENT_SCHEMA).alias("answer"))
    )
    steps = parsed.selectExpr(
        "answer.symbol", "inline(answer.forecast) AS (ds, yhat, yhat_lower, yhat_upper)"
    )
    return steps.withColumn("ds", col("ds").cast(TIMESTAMP_TYPE))


def save_forecast_responses(
    responses: DataFrame, forecasts: Table, now: datetime, column: str = "document"
) -> DataFrame:
    """Materialize a query that calls ``symbol_forecast``, and upsert the forecasts in its ``column``.

    Returns the materialized rows, so reading them again does not refit the models or repeat the write.
    """
    materialized = materialize(responses, "answers")
    upsert_with_ids(
        forecasts,
        as_forecast_rows(parse_forecast_responses(materialized, column)).withColumn(
            "created_at", instant(now)
        ),
    )
    return materialized


def register_batch_forecast(outcomes: DataFrame, now: datetime) -> None:
    """Register an all-symbol run as the views ``batch_forecasts`` and ``batch_report`` and as ``batch_forecast()``.

    The function returns the report as one JSON string, about 60 bytes per symbol. The ``batch_report_lines`` view has
    the same report with one row per symbol, so it need not fit in a single task. Querying them saves nothing.
    """
    tasks.build_forecast_rows(outcomes, now).drop(
        "periods", "error"
    ).createOrReplaceTempView("batch_forecasts")
    build_report_lines(build_status_rows(outcomes)).createOrReplaceTempView(
        "batch_report_lines"
    )
    totals = [
        expr("count(error) AS failed_symbols"),
        expr("coalesce(sum(forecast_points), 0) AS forecast_points"),
    ]
    report = build_status_rows(outcomes).agg(*report_aggregates(), *totals)
    report.selectExpr(
        "processed_symbols",
        "failed_symbols",
        "forecast_points",
        "to_json(struct(processed_symbols, results, errors)) AS report",
    ).createOrReplaceTempView("batch_report")
    outcomes.sparkSession.sql(REPORT_FUNCTION_DDL)


@dataclass
class BatchForecast:
    """An all-symbol run triggered by SQL that references a :func:`register_batch_forecast` view in braces.

    The first such statement fits and saves the forecasts before it is planned. The write therefore happens once, and
    never inside a task that Spark might retry.
    """

    ticks: DataFrame
    symbols: DataFrame
    forecasts: Table
    report_folder: str
    now: datetime
    settings: ModelSettings = DEFAULT_SETTINGS
    finished: bool = field(default=False, init=False)

    def run_statement(
        self, statement: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Like :func:`run_statement`, but first run the batch if the statement needs it and it has not run yet."""
        statement, placeholder_count = BATCH_PLACEHOLDER_PATTERN.subn(r"\1", statement)
        if placeholder_count and not self.finished:
            job_args = (
                self.ticks,
                self.symbols,
                self.forecasts,
                self.report_folder,
                self.now,
                self.settings,
            )
            register_batch_forecast(forecast_all(*job_args), self.now)
            self.finished = True
        return run_statement(self.ticks.sparkSession, statement, parameters)
