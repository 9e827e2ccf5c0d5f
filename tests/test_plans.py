"""Check physical plans for performance problems that would not show up on small datasets."""

from __future__ import annotations

import inspect
import re

import pytest

from tests.builders import make_request, table
from tickcast import schemas
from tickcast.model import tasks
from tickcast.operators import feed
from tickcast.operators.requests import aggregate_totals_by_age, resolve_requests
from tickcast.plans.sql import register_forecast_function
from tickcast.queries import (
    accuracy,
    charts,
    indicators,
    listings,
    market,
    models,
    monitoring,
    series,
)
from tickcast.queries.catalog import QUERIES
from tickcast.queries.defaults import NOW
from tickcast.sources.snapshot import Snapshot


def get_query_names(*modules) -> list[str]:
    return [
        name for name, query in QUERIES.items() if inspect.getmodule(query) in modules
    ]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_pattern}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    get_query_names(
        accuracy, charts, indicators, listings, market, models, monitoring, series
    ),
)
def test_reports_use_only_equi_joins_without_forced_broadcast(
    spark, odd_dir, plan_of, name
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(QUERIES[name](spark, odd_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not count_plan_nodes(plan, "(Broadcast|CartesianProduct|BatchEvalPython)")


@pytest.mark.parametrize(
    "name",
    [
        "hourly_volatility",
        "accuracy_tracker",
        "chart_prices",
        "price_history",
        "model_fit",
    ],
)
def test_tick_scan_uses_predicate_pushdown_and_column_pruning(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(event_time", plan)
    assert (
        "ReadSchema: struct<symbol:string,event_time:timestamp_ntz,price:decimal(38,8)>"
        in plan
    )


@pytest.mark.parametrize("name", get_query_names(models))
def test_filtering_query_results_does_not_refit_models(spark, odd_dir, plan_of, name):
    result = QUERIES[name](spark, odd_dir)
    filtered = result.filter(
        " AND ".join(
            f"{column} > 0" for column, dtype in result.dtypes if dtype == "double"
        )
    )
    models_per_series = 2 if name == "minute_fallback_audit" else 1
    assert plan_of(filtered).count("fit_batch(") == models_per_series


def test_filtering_task_results_does_not_refit_models(spark, odd_dir, plan_of):
    data = Snapshot(spark, odd_dir)
    results = tasks.run_tasks(tasks.build_batch_tasks(data.ticks, data.symbols, NOW))
    assert (
        plan_of(tasks.build_forecast_rows(results.filter("error IS NULL"), NOW)).count(
            "fit_batch("
        )
        == 1
    )


def test_sql_forecast_function_pushes_down_symbol_filter(spark, odd_dir, plan_of):
    data = Snapshot(spark, odd_dir)
    register_forecast_function(data.ticks, data.symbols, NOW)
    plan = plan_of(spark.sql("SELECT symbol_forecast('FLATUSD')"))
    assert re.search(r"coin_ticks.*\nPushedFilters: .*EqualTo\(symbol,FLATUSD\)", plan)


def test_single_request_pushes_down_symbol_and_lookback_filters(
    spark, odd_dir, plan_of
):
    requests = table(schemas.REQUESTS_SCHEMA, [make_request(1, "FLATUSD", days="2")])
    data = Snapshot(spark, odd_dir)
    plan = plan_of(
        aggregate_totals_by_age(
            data.ticks, resolve_requests(requests, data.symbols), NOW
        )
    )
    assert plan.count("coin_ticks.parquet") == 1
    assert (
        "EqualTo(symbol,FLATUSD)" in plan
        and "GreaterThanOrEqual(event_time,2024-01-27T00:00)" in plan
    )


def test_every_payload_is_parsed_once(spark, odd_dir, plan_of):
    data = Snapshot(spark, odd_dir)
    names = ("frame_classification", "ticker_flatten", "untracked_symbols")
    results = [QUERIES[name](spark, odd_dir) for name in names]
    for result in [
        *results,
        feed.deduplicate_ticks(feed.validate_tickers(data.frames, data.symbols)),
    ]:
        assert plan_of(result).count("parseJson(concat") == 1
