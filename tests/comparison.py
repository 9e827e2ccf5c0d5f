"""Compare Spark results with DuckDB over the same exported tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickcast.sources.tables import Table

TABLES = (
    "tracked_symbols",
    "ticker_frames",
    "coin_ticks",
    "coin_forecasts",
    "pending_forecasts",
    "forecast_requests",
)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each exported table registered as a view."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"FROM read_parquet('{files}', can_have_nan = true)"
        ).create_view(table)
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_input_files(table: Table) -> set[str]:
    """Return the table's input files. The set changes on every write."""
    return set(table.relation().inputFiles())


def close(left: object, right: object, abs_tol: float = 0.0) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=abs_tol)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            close(a, b, abs_tol) for a, b in zip(left, right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            close(left[name], right[name], abs_tol) for name in left
        )
    return type(left) is type(right) and left == right


def _row_sort_key(row: dict) -> list[str]:
    return [
        str(value) for value in row.values() if not isinstance(value, (float, list))
    ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order. Float tolerance scales with each row's largest magnitude."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        abs_tol = 1e-13 * max(
            (abs(value) for value in expected_row.values() if isinstance(value, float)),
            default=0,
        )
        assert close(
            actual_row, expected_row, abs_tol
        ), f"{actual_row} instead of {expected_row}"
