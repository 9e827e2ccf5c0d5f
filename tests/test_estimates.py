"""Test sketch-based reports against exact counts and ranks."""

from __future__ import annotations

import math

from tests.comparison import query_duckdb, collect_rows
from tickcast.queries.accuracy import forecast_error_quantiles
from tickcast.queries.monitoring import daily_feed_coverage, ingest_delay_quantiles
from tickcast.queries.sql_parts import NOW_SQL, join_forecasts_to_ticks, seconds


def assert_within_half_a_percent_of_rank(
    estimate: float, quantile: float, sorted_values: list[float]
) -> None:
    count = len(sorted_values)
    lower_bound = sorted_values[max(math.floor((quantile - 0.005) * count), 1) - 1]
    upper_bound = sorted_values[
        min(math.ceil((quantile + 0.005) * count) + 1, count) - 1
    ]
    assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    days = query_duckdb(
        data_dir,
        f"""
        SELECT event_time::DATE AS day, list_sort(list({seconds("event_time", "ingest_ts")})) AS delays
        FROM coin_ticks WHERE ingest_ts IS NOT NULL GROUP BY 1 ORDER BY 1
        """,
    )
    for row, exact in zip(
        collect_rows(ingest_delay_quantiles(spark, data_dir).orderBy("day")),
        days,
        strict=True,
    ):
        delays = exact["delays"]
        assert (row["day"], row["ticks"], row["max_seconds"]) == (
            exact["day"],
            len(delays),
            delays[-1],
        )
        for percentile in (50, 95, 99):
            assert_within_half_a_percent_of_rank(
                row[f"p{percentile}_seconds"], percentile / 100, delays
            )


def test_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    scored_sql = f"{join_forecasts_to_ticks(1800)} WHERE price != 0 AND forecast_time < {NOW_SQL} - INTERVAL 1 HOUR"
    statement = f"SELECT symbol, list_sort(list(error)) AS errors FROM {scored_sql} GROUP BY 1 ORDER BY 1"
    symbols = query_duckdb(data_dir, statement)
    for row, exact in zip(
        collect_rows(forecast_error_quantiles(spark, data_dir).orderBy("symbol")),
        symbols,
        strict=True,
    ):
        assert (row["symbol"], row["pairs"]) == (exact["symbol"], len(exact["errors"]))
        for percentile in (50, 90, 99):
            assert_within_half_a_percent_of_rank(
                row[f"p{percentile}_error"], percentile / 100, exact["errors"]
            )


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    days = query_duckdb(
        data_dir,
        """
        SELECT event_time::DATE AS day, count(*) AS ticks, count(DISTINCT symbol) AS symbols,
               count(DISTINCT (symbol, date_trunc('minute', event_time))) AS symbol_minutes
        FROM coin_ticks GROUP BY 1 ORDER BY 1
        """,
    )
    for row, exact in zip(
        collect_rows(daily_feed_coverage(spark, data_dir).orderBy("day")),
        days,
        strict=True,
    ):
        assert (row["day"], row["ticks"]) == (exact["day"], exact["ticks"])
        for name in ("symbols", "symbol_minutes"):
            assert abs(row[name] - exact[name]) <= 0.05 * exact[name]
