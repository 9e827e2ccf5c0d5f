"""Test cluster conditions that local mode hides: executor loss and executors without this package installed."""

from __future__ import annotations

import subprocess
import sys
from unittest.mock import patch

import pytest
from pyspark import cloudpickle
from pyspark.sql.udf import UserDefinedFunction

from tests.comparison import assert_same_rows, collect_rows
from tickcast.queries.catalog import QUERIES


@pytest.mark.parametrize("name", ["tick_ingest_backfill", "forecast_upsert"])
def test_results_are_unchanged_when_cached_partitions_are_lost(spark, odd_dir, name):
    expected = collect_rows(QUERIES[name](spark, odd_dir))
    with patch.object(type(spark.range(0)), "persist"):
        assert_same_rows(collect_rows(QUERIES[name](spark, odd_dir)), expected)


@pytest.mark.parametrize(
    "name", ["forecast_ensemble", "macd_indicator", "ticker_flatten"]
)
def test_udfs_unpickle_without_package_installed(spark, odd_dir, name):
    original_call = UserDefinedFunction.__call__
    with patch.object(
        UserDefinedFunction, "__call__", autospec=True, side_effect=original_call
    ) as mock_call:
        QUERIES[name](spark, odd_dir)
    functions = [call.args[0].func for call in mock_call.call_args_list]
    loader = "import pickle, sys; sys.modules['tickcast'] = None; assert pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", loader],
        input=cloudpickle.dumps(functions),
        check=True,
        timeout=120,
    )
