"""End-to-end tests of the forecast jobs against a per-symbol reference implementation."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from tests.brute_force import MarketData, forecast_series
from tests.builders import (
    at,
    forecast,
    make_frame,
    make_hourly_ticks,
    make_symbols_df,
    make_request,
    symbol,
    table,
    make_ticker,
    make_ticks,
)
from tests.comparison import (
    assert_same_rows,
    query_duckdb,
    get_input_files,
    collect_rows,
)
from tests.costs import moved_rows
from tests.faults import CRASH_MESSAGE, crashing
from tickcast import schemas
from tickcast.functions.times import MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS, MINUTE, UNITS
from tickcast.operators.requests import (
    aggregate_totals_by_age,
    resolve_requests,
    get_totals_in_lookback,
)
from tickcast.plans import dashboard, forecasting, on_demand, schedule, sql
from tickcast.plans.ingest import ingest_frames
from tickcast.queries.catalog import QUERIES, get_reference_sql
from tickcast.queries.defaults import NOW
from tickcast.sources.keyed import load

INSUFFICIENT_DATA_ERROR = "Insufficient data for B (need at least 10 points, got 1)"


def assert_predictions(
    rows: list[dict], expected: dict[tuple, float], value_col: str = "predicted_price"
) -> None:
    assert expected and len(rows) == len(expected)
    assert all(
        row["lower_bound"] <= row[value_col] <= row["upper_bound"] for row in rows
    )
    actual = {
        (row["symbol"], row["forecast_time"]): float(row[value_col]) for row in rows
    }
    assert actual == pytest.approx(expected, rel=1e-6, abs=1e-8)


def assert_points(points: list[dict], expected: dict[datetime, float]) -> None:
    assert [point["time"] for point in points] == [
        time.isoformat() for time in expected
    ]
    assert [point["predicted_price"] for point in points] == pytest.approx(
        list(expected.values()), rel=1e-6
    )
    assert all(
        point["lower_bound"] <= point["predicted_price"] <= point["upper_bound"]
        for point in points
    )


def key_by_symbol_and_time(
    name: str, predictions: dict[datetime, float]
) -> dict[tuple, float]:
    return {(name, time): value for time, value in predictions.items()}


def read_json_lines(directory: str) -> list[dict]:
    files = sorted(Path(directory).rglob("part*.json"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def read_reports(directory: str) -> list[dict]:
    """Read each report under ``directory``, merging its section partitions into one document."""
    return [
        {
            **read_json_lines(f"{run_dir}/section=summary")[0],
            "results": {
                record.pop("symbol"): record
                for record in read_json_lines(f"{run_dir}/section=results")
            },
            "errors": sorted(
                record["error"]
                for record in read_json_lines(f"{run_dir}/section=errors")
            ),
        }
        for run_dir in sorted(Path(directory).iterdir())
    ]


@pytest.fixture
def ticks(spark):
    return table(
        schemas.TICKS_SCHEMA,
        make_hourly_ticks("A", 200, lambda hour: 5 + hour**2 % 7 / 10)
        + make_hourly_ticks("B", 9, float),
    )


def test_batch_forecast_selects_granularity_from_available_history(spark, data_dir):
    market = MarketData(data_dir)
    expected = {
        key: v
        for name in market.tracked
        for key, v in key_by_symbol_and_time(
            name, market.batch_forecast(name, NOW)
        ).items()
    }
    rows = collect_rows(QUERIES["forecast_all_symbols"](spark, data_dir))
    assert_predictions(rows, expected)
    plans = {
        row["symbol"]: row
        for row in query_duckdb(data_dir, get_reference_sql("granularity_plan"))
    }
    assert {row["period_unit"] for row in rows} == {"hour", "minute"}
    for row in rows:
        plan = plans[row["symbol"]]
        training_points = plan[
            "hourly_points" if plan["period_unit"] == "hour" else "minute_points"
        ]
        assert (row["period_unit"], row["training_points"], row["created_at"]) == (
            plan["period_unit"],
            training_points,
            NOW,
        )


def test_priority_refresh_changes_only_upserted_rows(spark, data_dir):
    market = MarketData(data_dir)
    priority_symbols = [
        name for name, is_priority in market.tracked.items() if is_priority
    ]
    expected = {
        key: v
        for name in priority_symbols
        for key, v in key_by_symbol_and_time(
            name, market.default_forecast(name, NOW)
        ).items()
    }
    rows = collect_rows(QUERIES["forecast_priority_refresh"](spark, data_dir))
    assert_predictions(
        [row for row in rows if row["refreshed"] and row["created_at"] == NOW], expected
    )

    rows_by_id = {row["id"]: row for row in rows}
    existing_rows = [
        row
        for row in query_duckdb(data_dir, "FROM coin_forecasts")
        if row["symbol"] in priority_symbols
    ]
    assert (
        len(rows_by_id)
        == len(rows)
        == len(
            expected.keys()
            | {(row["symbol"], row["forecast_time"]) for row in existing_rows}
        )
    )
    for old in existing_rows:
        new = rows_by_id[old["id"]]
        assert (new["symbol"], new["forecast_time"]) == (
            old["symbol"],
            old["forecast_time"],
        )
        assert new["refreshed"] or new == old | {"refreshed": False}


def test_scheduled_runs_use_point_in_time_data_and_last_write_wins(spark, data_dir):
    market = MarketData(data_dir)
    expected = {}
    expected_created_at = {}
    for run_time in (at(minutes=-minutes) for minutes in (120, 90, 60, 30)):
        for name, is_priority in market.tracked.items():
            predictions = (
                market.batch_forecast(name, run_time, run_time)
                if run_time.minute == 0
                else {}
            )
            predictions |= (
                market.default_forecast(name, run_time, run_time) if is_priority else {}
            )
            expected |= key_by_symbol_and_time(name, predictions)
            expected_created_at |= dict.fromkeys(
                key_by_symbol_and_time(name, predictions), run_time
            )
    rows = collect_rows(QUERIES["forecast_refresh_schedule"](spark, data_dir))
    assert_predictions(rows, expected)
    assert {
        (row["symbol"], row["forecast_time"]): row["created_at"] for row in rows
    } == expected_created_at


def test_sentiment_is_derived_from_newly_generated_forecasts(spark, data_dir):
    market, expected = MarketData(data_dir), {}
    for name in market.tracked:
        upcoming = [
            (time, value)
            for time, value in market.batch_forecast(name, NOW).items()
            if time >= NOW
        ]
        expected |= key_by_symbol_and_time(name, dict(upcoming[:1]))
    rows = collect_rows(QUERIES["ticks_to_sentiment"](spark, data_dir))
    assert_predictions(
        [row for row in rows if row["forecast_time"]], expected, "next_forecast"
    )
    latest_prices = {name: ticks[-1][1] for name, ticks in market.ticks.items()}
    assert {row["symbol"]: row["current_price"] for row in rows} == latest_prices
    for row in rows:
        price_change = (
            0
            if row["next_forecast"] is None
            else row["next_forecast"] - row["current_price"]
        )
        assert row["forecast_sentiment"] == (
            "BULLISH"
            if price_change > 0
            else "BEARISH" if price_change < 0 else "NEUTRAL"
        )


def test_batched_responses_match_per_request_reference(spark, data_dir):
    market = MarketData(data_dir)
    requests = query_duckdb(
        data_dir, get_reference_sql("request_resolution") + " ORDER BY request_id"
    )
    responses = collect_rows(
        QUERIES["forecast_on_demand"](spark, data_dir).orderBy("request_id")
    )
    for request, response in zip(requests, responses, strict=True):
        name = request["symbol"]
        unit = request["period_unit"]
        series = market.series(
            name, UNITS[unit], NOW, request["days" if unit == "hour" else "hours"]
        )
        error = f"Insufficient data for {name}" if len(series) < 10 else None
        error = error if request["supported"] else f"Symbol {name} not supported"
        expected = (
            {} if error else forecast_series(series, UNITS[unit], request["periods"])
        )
        assert_points(response.pop("forecast"), expected)
        first_time = min(expected, default=None)
        assert tuple(response.values()) == (
            request["request_id"],
            name,
            unit,
            error,
            len(expected),
            first_time,
        )


def test_sql_function_returns_forecast_or_error_document(spark, data_dir):
    market = MarketData(data_dir)
    rows = collect_rows(QUERIES["sql_forecast_function"](spark, data_dir))
    requested_symbols = query_duckdb(
        data_dir, "SELECT DISTINCT symbol FROM forecast_requests"
    )
    assert sorted(row["symbol"] for row in rows) == sorted(
        row["symbol"] for row in requested_symbols
    )
    for row in rows:
        name = row["symbol"]
        document = json.loads(row["document"])
        if expected := name in market.tracked and market.default_forecast(name, NOW):
            assert_points(document.pop("forecast"), expected)
            assert document == {
                "symbol": name,
                "forecast_periods": 24,
                "period_unit": "hour",
                "training_days": 30,
            }
            assert (row["error"], row["first_time"]) == (None, min(expected))
        else:
            error = (
                f"Insufficient data for {name}"
                if name in market.tracked
                else f"Symbol {name} not supported"
            )
            assert (document, row["error"], row["first_time"]) == (
                {"error": error},
                error,
                None,
            )


def test_sql_report_lists_every_symbol(spark, odd_dir):
    expected = query_duckdb(odd_dir, get_reference_sql("forecast_batch_report"))
    point_counts = {
        row["symbol"]: row["forecast_points"] for row in expected if row["status"]
    }
    results = {
        name: {"status": "success", "forecast_points": count}
        for name, count in point_counts.items()
    }
    errors = sorted(row["error"] for row in expected if row["error"])
    (row,) = QUERIES["sql_batch_forecast"](spark, odd_dir).collect()
    assert json.loads(row.report) == {
        "processed_symbols": len(results),
        "results": results,
        "errors": errors,
    }
    assert row[:3] == (
        len(results),
        len(errors),
        spark.table("batch_forecasts").count(),
    )
    assert spark.sql("SELECT batch_forecast()").first()[0] == row.report


def test_saved_view_matches_saved_table(spark, odd_dir):
    saved_df = QUERIES["sql_saved_summary"](spark, odd_dir)
    assert_same_rows(collect_rows(spark.table("daily_summary")), collect_rows(saved_df))


def test_rerun_is_idempotent_and_report_query_is_read_only(spark, store, ticks):
    load(
        store.forecasts,
        table(
            schemas.FORECASTS_SCHEMA,
            [forecast(77, "A", at(), "1"), forecast(78, "B", at(), "1")],
        ),
    )
    forecasting.forecast_all(
        ticks, make_symbols_df("A", "B"), store.forecasts, store.path("reports"), NOW
    )
    first_run_rows = collect_rows(store.forecasts.read())
    assert len(first_run_rows) == 25
    assert {
        row["id"]: row["created_at"] for row in first_run_rows if row["id"] <= 78
    } == {77: NOW, 78: None}

    outcomes = forecasting.forecast_all(
        ticks, make_symbols_df("A", "B"), store.forecasts, store.path("reports"), NOW
    )
    assert_same_rows(collect_rows(store.forecasts.read()), first_run_rows)
    results = {"A": {"status": "success", "forecast_points": 24}}
    report = {
        "processed_symbols": 1,
        "results": results,
        "errors": [INSUFFICIENT_DATA_ERROR],
    }
    assert read_reports(store.path("reports")) == [report, report]

    files_before = get_input_files(store.forecasts)
    sql.register_batch_forecast(outcomes, NOW)
    assert json.loads(spark.sql("SELECT batch_forecast()").first()[0]) == report
    assert get_input_files(store.forecasts) == files_before


def test_sql_statements_run_batch_forecast_lazily_and_only_once(store, ticks):
    batch = sql.BatchForecast(
        ticks, make_symbols_df("A"), store.forecasts, store.path("reports"), NOW
    )
    assert batch.run_statement("SELECT :n", {"n": 1}).first()[
        0
    ] == 1 and not get_input_files(store.forecasts)
    assert (
        batch.run_statement("SELECT * FROM {batch_forecasts}").count()
        == store.forecasts.read().count()
        == 24
    )
    files_before = get_input_files(store.forecasts)
    assert (
        batch.run_statement("SELECT processed_symbols FROM {batch_report}").first()[0]
        == 1
    )
    assert get_input_files(store.forecasts) == files_before


def test_sql_statement_reads_report_as_one_row_per_symbol(store, ticks):
    batch = sql.BatchForecast(
        ticks, make_symbols_df("A", "B"), store.forecasts, store.path("reports"), NOW
    )
    report_df = batch.run_statement("SELECT * FROM {batch_report_lines}")
    assert set(
        report_df.select(
            "section", "processed_symbols", "symbol", "forecast_points", "error"
        ).collect()
    ) == {
        ("summary", 1, None, None, None),
        ("results", None, "A", 24, None),
        ("errors", None, "B", None, INSUFFICIENT_DATA_ERROR),
    }


def test_large_report_has_same_layout_and_correct_total(spark, store):
    outcomes = spark.range(100_002).selectExpr(
        "string(id) AS symbol", "array(1) AS forecast", "IF(id = 0, 'x', NULL) AS error"
    )
    forecasting.write_report(outcomes, store.path("reports"))
    (report,) = read_reports(store.path("reports"))
    assert (report["processed_symbols"], len(report["results"]), report["errors"]) == (
        100_001,
        100_001,
        ["x"],
    )


def test_responses_match_documented_schemas_and_latest_request_wins_per_key(
    store, ticks
):
    request_rows = [
        make_request(1, "A", periods="3"),
        make_request(5, "A", days="2", periods="2"),
        make_request(2, "B"),
        make_request(3, "Z"),
    ]
    requests = table(
        schemas.REQUESTS_SCHEMA, [*request_rows, make_request(9, "A", periods="0")]
    )
    on_demand.process_requests(
        requests,
        ticks,
        make_symbols_df("A", "B"),
        store.forecasts,
        store.path("responses"),
        NOW,
    )
    responses = {
        document.pop("request_id"): document
        for document in read_json_lines(store.path("responses"))
    }

    long_forecast, short_forecast = (
        responses[request_id].pop("forecast") for request_id in (1, 5)
    )
    saved_prices = [
        float(row.predicted_price)
        for row in store.forecasts.read().orderBy("forecast_time").collect()
    ]
    assert (
        saved_prices
        == pytest.approx(
            [point["predicted_price"] for point in short_forecast + long_forecast[2:]]
        )
        and short_forecast != long_forecast[:2]
    )
    assert responses[5] == {
        "symbol": "A",
        "forecast_periods": 2,
        "period_unit": "hour",
        "training_days": 2,
    }
    assert responses[9]["forecast"] == []
    assert responses[3] == {
        "symbol": "Z",
        "period_unit": "hour",
        "error": "Symbol Z not supported",
    }
    error_fields = {
        "error": "Insufficient data for B",
        "required_points": 24,
        "available_points": 9,
    }
    assert responses[2] == {"symbol": "B", "period_unit": "hour", **error_fields}


def test_forecast_over_one_million_periods_is_returned_and_saved(store):
    ticks = table(
        schemas.TICKS_SCHEMA, make_ticks("A", MINUTE, 12, lambda _: 2.0, at())
    )
    requests = table(
        schemas.REQUESTS_SCHEMA,
        [make_request(1, "A", periods="1000001", granularity="minute")],
    )
    responses = on_demand.process_requests(
        requests,
        ticks,
        make_symbols_df("A"),
        store.forecasts,
        store.path("responses"),
        NOW,
    )
    summary = responses.selectExpr(
        "error", "size(forecast)", "forecast.time = sort_array(forecast.time)"
    ).first()
    assert summary == (None, 1_000_001, True)
    assert store.forecasts.read().selectExpr(
        "count(*)", "max(forecast_time)"
    ).first() == (1_000_001, at(minutes=1_000_001))


def test_long_lookback_or_unsupported_request_adds_no_buckets_for_other_symbols(ticks):
    def count_buckets_by_symbol(*extra_requests: dict) -> dict:
        requests = table(
            schemas.REQUESTS_SCHEMA, [make_request(1, "A", days="1"), *extra_requests]
        )
        totals = aggregate_totals_by_age(
            ticks, resolve_requests(requests, make_symbols_df("A", "B")), NOW
        )
        return dict(totals.groupBy("symbol").count().collect())

    assert count_buckets_by_symbol(
        make_request(2, "Z", days="900"),
        make_request(3, "Z", granularity="minute", hours="100000"),
    ) == {"A": 24}
    assert count_buckets_by_symbol(make_request(2, "B", days="900")) == {
        "A": 24,
        "B": 9,
    }


def test_many_lookbacks_for_one_symbol_do_not_skew_partitions(spark):
    ticks = table(schemas.TICKS_SCHEMA, make_hourly_ticks("A", 720, float))
    requests = table(
        schemas.REQUESTS_SCHEMA,
        [
            make_request(n, "A", granularity="minute", hours=str(n))
            for n in range(1, 721)
        ],
    )
    resolved = resolve_requests(requests, make_symbols_df("A"))
    lookback_totals = get_totals_in_lookback(
        resolved.withColumnRenamed("hours", "reach"),
        aggregate_totals_by_age(ticks, resolved, NOW),
    )
    partition_sizes = [
        row[1]
        for row in lookback_totals.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 720 * 721 // 2 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )


def test_response_exceeding_jvm_limits_fails_without_affecting_other_requests(
    store, ticks
):
    requests = table(
        schemas.REQUESTS_SCHEMA,
        [make_request(1, "A", periods="2147483647"), make_request(2, "A")],
    )
    responses = on_demand.process_requests(
        requests,
        ticks,
        make_symbols_df("A"),
        store.forecasts,
        store.path("responses"),
        NOW,
    )
    assert [row.error for row in responses.orderBy("request_id").collect()] == [
        "Failed to generate forecast for A",
        None,
    ]


def test_valid_tickers_with_extreme_timestamps_and_prices_do_not_fail_run(store, ticks):
    # Synthetic tickers at the limits of the feed's valid timestamp and price ranges.
    extreme_tickers = [
        make_ticker("C", E=millis)
        for millis in (MIN_EPOCH_MILLIS, -1, MAX_EPOCH_MILLIS)
    ]
    extreme_tickers += [
        make_ticker("C", at(seconds=-second), "9e29") for second in (1, 2)
    ]
    load(
        store.ticks,
        ticks.union(table(schemas.TICKS_SCHEMA, make_hourly_ticks("C", 30, float))),
    )
    inserted_df = ingest_frames(
        table(schemas.FRAMES_SCHEMA, [make_frame(1, extreme_tickers)]),
        make_symbols_df("C"),
        store.ticks,
        store.rejects,
    )
    assert inserted_df.count() == 5

    counts = []
    for _ in range(2):
        forecasting.forecast_all(
            store.ticks.read(),
            make_symbols_df("A", "C"),
            store.forecasts,
            store.path("reports"),
            NOW,
        )
        counts.append(dict(store.forecasts.read().groupBy("symbol").count().collect()))
    assert counts[0] == counts[1] and counts[0]["A"] == 24


def test_save_failure_is_reported_and_raised(store, ticks):
    requests = table(schemas.REQUESTS_SCHEMA, [make_request(1, "A")])
    with crashing(store.forecasts), pytest.raises(OSError, match=CRASH_MESSAGE):
        on_demand.process_requests(
            requests,
            ticks,
            make_symbols_df("A"),
            store.forecasts,
            store.path("responses"),
            NOW,
        )
    assert [
        document["error"] for document in read_json_lines(store.path("responses"))
    ] == ["Failed to save forecast for A"]

    with crashing(store.forecasts), pytest.raises(OSError, match=CRASH_MESSAGE):
        forecasting.forecast_all(
            ticks,
            make_symbols_df("A", "B"),
            store.forecasts,
            store.path("reports"),
            NOW,
        )
    errors = ["Failed to save forecast for A", INSUFFICIENT_DATA_ERROR]
    assert read_reports(store.path("reports")) == [
        {"processed_symbols": 0, "results": {}, "errors": errors}
    ]


def test_catch_up_resumes_from_first_incomplete_run(store, ticks):
    def run_catch_up():
        symbols = table(
            schemas.SYMBOLS_SCHEMA, [symbol("A", priority=True), symbol("B")]
        )
        time_range = at(minutes=-61), at(minutes=-1)
        return schedule.catch_up(
            ticks, symbols, store.forecasts, store.run_log, *time_range, runs_per_step=1
        )

    with crashing(store.run_log, on_call=2), pytest.raises(
        OSError, match=CRASH_MESSAGE
    ):
        run_catch_up()
    assert run_catch_up() == [at(minutes=-30)]
    assert run_catch_up() == []
    assert sorted(
        store.run_log.read()
        .select("run_time", "job", "symbol", "forecast_points")
        .collect()
    ) == [
        (at(minutes=-60), "all_symbols", "A", 24),
        (at(minutes=-60), "all_symbols", "B", None),
        (at(minutes=-60), "priority", "A", 24),
        (at(minutes=-30), "priority", "A", 24),
    ]


def test_catch_up_shuffles_history_once_per_run(spark, store):
    num_hours, num_runs = 600, 8
    history = table(
        schemas.TICKS_SCHEMA, make_hourly_ticks("A", num_hours, lambda _: 1.5)
    )
    symbols = table(schemas.SYMBOLS_SCHEMA, [symbol("A")])
    with moved_rows(spark) as row_metrics:
        schedule.catch_up(
            history,
            symbols,
            store.forecasts,
            store.run_log,
            at(),
            at(hours=num_runs - 1),
        )
    assert store.run_log.read("forecast_points = 24").count() == num_runs
    assert num_hours * num_runs <= row_metrics["shuffled"] < 1.6 * num_hours * num_runs


def test_backfilling_earlier_run_does_not_overwrite_newer_forecasts(store, ticks):
    for run_time in (at(), at(hours=-2)):
        assert schedule.catch_up(
            ticks,
            make_symbols_df("A"),
            store.forecasts,
            store.run_log,
            run_time,
            run_time,
        ) == [run_time]
    assert dict(store.forecasts.read().groupBy("created_at").count().collect()) == {
        at(): 24,
        at(hours=-2): 2,
    }


def test_saved_sql_forecasts_match_returned_values(spark, odd_dir):
    market = MarketData(odd_dir)
    requested_symbols = {
        row["symbol"] for row in query_duckdb(odd_dir, "FROM forecast_requests")
    } & market.tracked.keys()
    expected = {
        key: v
        for name in requested_symbols
        for key, v in key_by_symbol_and_time(
            name, market.default_forecast(name, NOW)
        ).items()
    }
    rows = {
        (row["symbol"], row["forecast_time"]): row
        for row in collect_rows(QUERIES["sql_forecast_save"](spark, odd_dir))
    }
    saved_rows = [
        row for row in rows.values() if row["saved"] and row["created_at"] == NOW
    ]
    assert_predictions(saved_rows, expected)
    assert all(
        float(row["predicted_price"])
        == pytest.approx(row["answered_price"], 1e-15, 6e-9)
        for row in saved_rows
    )
    assert len({row["id"] for row in rows.values()}) == len(rows)
    for old in query_duckdb(odd_dir, "FROM coin_forecasts"):
        new = rows[old["symbol"], old["forecast_time"]]
        assert new["id"] == old["id"] and (
            new["saved"] or new == old | {"saved": False, "answered_price": None}
        )


def test_dashboard_refresh_overwrites_all_charts(store, ticks):
    forecasts = table(schemas.FORECASTS_SCHEMA, [forecast(1, "A", at(hours=1), "1")])
    charts = dashboard.refresh_dashboard(ticks, forecasts, store.charts, NOW)
    assert {row.chart for row in charts.collect()} == {
        "prices",
        "actual_vs_forecast",
        "confidence_bands",
    }
    refreshed_charts = dashboard.refresh_dashboard(
        ticks, forecasts, store.charts, at(days=2)
    )
    assert {row.chart for row in refreshed_charts.collect()} == {"actual_vs_forecast"}
    assert dashboard.get_last_refresh_time(store.charts) == at(days=2)
