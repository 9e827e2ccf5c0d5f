"""Test the built-in queries for parity with their reference SQL, empty-table handling and sort order."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_rows, query_duckdb, collect_rows
from tickcast.queries.catalog import QUERIES, get_reference_sql

SORT_KEYS = {
    "price_timeline": ["symbol", "time"],
    "actual_vs_forecast": ["time"],
    "price_history": ["symbol", "time"],
    "market_snapshot": ["symbol"],
    "sentiment_board": ["-predicted_change_percent"],
    "top_movers": ["-predicted_change_percent"],
    "forecast_horizon": ["symbol", "forecast_time"],
    "forecast_horizon_latest": ["symbol", "forecast_time"],
    "hourly_volatility": ["symbol", "-hour"],
    "forecast_accuracy": ["avg_error_percent"],
    "forecast_mape": ["avg_error_percent"],
    "accuracy_tracker": ["avg_error_percent"],
    "latest_forecasts": ["-forecast_time"],
    "recent_forecasts": ["-created_at"],
}

SINGLE_ROW_QUERIES = {
    "tick_count": {"ticks": 0},
    "forecast_counts": {"forecasts": 0, "symbols": 0},
    "sql_batch_forecast": {
        "processed_symbols": 0,
        "failed_symbols": 0,
        "forecast_points": 0,
        "report": '{"processed_symbols":0,"results":{},"errors":[]}',
    },
}


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = query_duckdb(data_dir, get_reference_sql(name))
    assert expected
    assert_same_rows(collect_rows(QUERIES[name](spark, data_dir)), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    expected = [SINGLE_ROW_QUERIES[name]] if name in SINGLE_ROW_QUERIES else []
    assert collect_rows(QUERIES[name](spark, empty_dir)) == expected


@pytest.mark.parametrize("name", SORT_KEYS)
def test_rows_are_sorted_with_nulls_last(spark, odd_dir, name):
    rows = collect_rows(QUERIES[name](spark, odd_dir))
    expected = rows
    for key in reversed(SORT_KEYS[name]):
        column = key.lstrip("-")
        non_null_rows = [row for row in expected if row[column] is not None]
        null_rows = [row for row in expected if row[column] is None]
        expected = (
            sorted(
                non_null_rows, key=lambda row: row[column], reverse=key.startswith("-")
            )
            + null_rows
        )
    assert rows == expected
