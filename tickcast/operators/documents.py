"""Nested output schemas and formatting for forecasts and run reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tickcast.functions.times import format_iso_sql
from tickcast.schemas import FORECAST_POINTS_TYPE

FORECAST_DOCUMENT_SCHEMA = f"symbol string, forecast_periods int, period_unit string, training_days int, forecast {FORECAST_POINTS_TYPE}"
RUN_DOCUMENT_SCHEMA = f"run_id bigint, {FORECAST_DOCUMENT_SCHEMA}"


def format_forecast_points(points: str) -> Column:
    """Convert an array of ``ds, yhat, yhat_lower, yhat_upper`` to the public field names, with ISO timestamps."""
    return expr(
        f"transform({points}, point -> struct({format_iso_sql('point.ds')} AS time, point.yhat AS predicted_price, "
        "point.yhat_lower AS lower_bound, point.yhat_upper AS upper_bound))"
    )


def build_status_rows(outcomes: DataFrame, *extra: str) -> DataFrame:
    """Return ``symbol, status, forecast_points, error`` per outcome. Failures have a null status and point count."""
    return outcomes.selectExpr(
        "symbol",
        "IF(error IS NULL, 'success', NULL) AS status",
        "IF(error IS NULL, CAST(size(forecast) AS BIGINT), NULL) AS forecast_points",
        "error",
        *extra,
    )


def report_aggregates() -> list[Column]:
    """Return the report aggregates ``processed_symbols, results, errors`` for :func:`build_status_rows` output."""
    successes = "collect_list(IF(error IS NULL, struct(symbol, struct(status, forecast_points)), NULL))"
    return [
        expr("count(status) AS processed_symbols"),
        expr(f"map_from_entries(sort_array({successes})) AS results"),
        expr("sort_array(collect_list(error)) AS errors"),
    ]


def build_report_lines(status_rows: DataFrame) -> DataFrame:
    """Build a flat report with one row per symbol and a summary row, each labelled with its ``section``.

    Unlike :func:`report_aggregates`, this does not collect the results into a single row.
    """
    summary = status_rows.selectExpr(
        "'summary' AS section", "count(status) AS processed_symbols"
    )
    details = status_rows.selectExpr(
        "IF(error IS NULL, 'results', 'errors') AS section", "*"
    )
    return summary.unionByName(details, allowMissingColumns=True)
