"""Test tables, keyed writes, compaction, store setup and the database source."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from unittest.mock import MagicMock, patch
from urllib.parse import unquote

import pytest

from tests.builders import at, dec, forecast, table, make_tick, write
from tests.comparison import (
    assert_same_rows,
    query_duckdb,
    get_input_files,
    collect_rows,
)
from tests.costs import moved_rows
from tests.faults import CRASH_MESSAGE, crashing
from tickcast import schemas
from tickcast.analytics import listings
from tickcast.functions.times import HOUR
from tickcast.plans.compaction import (
    CompactionError,
    compact,
    find_fragmented_partitions,
)
from tickcast.plans.saving import save_model_output
from tickcast.plans.setup import load_ticks, set_up_store
from tickcast.plans.sql import register_store
from tickcast.queries.model_output import forecast_upsert
from tickcast.queries.sql_parts import LATEST_WRITES
from tickcast.sources.keyed import insert_new, load, upsert_with_ids
from tickcast.sources.scratch import generate_scratch_path
from tickcast.sources.store import Store
from tickcast.sources.tables import StaleCatalogError


def make_daily_ticks_df(days: range, minute: int = 0):
    return table(
        schemas.TICKS_SCHEMA,
        [
            make_tick("A", at(days=day, minutes=minute), "1", high=dec("2"))
            for day in days
        ],
    )


def index_by_key(rows: list[dict]) -> dict:
    return {(row["symbol"], row["forecast_time"]): row for row in rows}


def test_timeline_view_reflects_writes_across_sessions_and_prunes_partitions(
    spark, store
):
    other_session = spark.newSession()
    timeline = store.create_timeline()
    register_store(store)
    for row_count in (3, 6):
        store.ticks.append(make_daily_ticks_df(range(3), minute=row_count))
        assert (
            other_session.table(timeline).count()
            == spark.table("coin_data_with_forecasts").count()
            == row_count
        )
    compact(store.ticks)
    assert (
        other_session.table(timeline).count()
        == spark.read.parquet(store.path("coin_ticks")).count()
        == 6
    )

    single_day_df = other_session.sql(
        f"SELECT * FROM {timeline} WHERE day = '2024-01-30'"
    )
    assert [Path(file).parent.name for file in single_day_df.inputFiles()] == [
        "day=2024-01-30"
    ]
    assert (
        single_day_df.drop("day").dtypes
        == listings.build_timeline(store.ticks.read(), store.forecasts.read()).dtypes
    )


def test_new_catalog_reads_current_rows_and_stale_catalog_rejects_writes(spark, store):
    load(
        store.forecasts,
        table(
            schemas.FORECASTS_SCHEMA,
            [forecast(1, "A", at(), "1"), forecast(2, "A", at(days=1), "1")],
        ),
    )
    for price in "23":
        upsert_with_ids(
            store.forecasts,
            table(schemas.FORECASTS_SCHEMA, [forecast(0, "A", at(), price)]),
        )
    store.forecasts.append(
        table(schemas.FORECASTS_SCHEMA, [forecast(3, "B", at(), "4")])
    )
    store.forecasts.stage(
        table(schemas.FORECASTS_SCHEMA, [forecast(4, "A", at(), "9")])
    )

    reopened = Store(spark, store.location, f"{store.database}_reopened").forecasts
    assert sorted(reopened.read().select("id", "predicted_price").collect()) == [
        (1, 3),
        (2, 1),
        (3, 4),
    ]

    new_df = table(schemas.FORECASTS_SCHEMA, [forecast(0, "C", at(), "5")])
    upsert_with_ids(reopened, new_df)
    for write_fn in (load, upsert_with_ids):
        with pytest.raises(StaleCatalogError):
            write_fn(store.forecasts, new_df)


def test_replace_does_not_affect_existing_readers(store):
    store.ticks.append(make_daily_ticks_df(range(3)))
    snapshot_df = store.spark.read.parquet(*map(unquote, get_input_files(store.ticks)))
    store.ticks.replace(make_daily_ticks_df(range(1)))
    assert (snapshot_df.count(), store.ticks.read().count()) == (3, 1)
    superseded_paths = store.ticks.superseded(min_age=timedelta(0))
    assert len(superseded_paths) == 3 and all(
        Path(path.removeprefix("file:")).exists() for path in superseded_paths
    )


def test_staged_write_is_not_listed_as_superseded(store):
    store.ticks.stage(make_daily_ticks_df(range(1)))
    assert store.ticks.superseded(min_age=timedelta(0)) == []


def test_read_since_prunes_earlier_partitions(store):
    recent = load(store.ticks, make_daily_ticks_df(range(-5, 1), minute=10)).read_since(
        at(days=-2, minutes=11)
    )
    assert {Path(file).parent.name for file in recent.inputFiles()} == {
        f"day=2024-01-{day}" for day in (27, 28, 29)
    }
    assert recent.count() == 2


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    spark = MagicMock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    spark.conf.get.return_value = "hdfs:///shared/"
    assert generate_scratch_path(spark, "x").startswith("hdfs:///shared/tickcast/x-")
    spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        generate_scratch_path(spark, "x")


def test_forecast_upsert_updates_values_and_preserves_ids(spark, data_dir):
    existing = index_by_key(query_duckdb(data_dir, "FROM coin_forecasts"))
    updates = index_by_key(
        query_duckdb(data_dir, f"SELECT * EXCLUDE (write_id) FROM {LATEST_WRITES}")
    )
    rows = collect_rows(forecast_upsert(spark, data_dir))
    assert updates.keys() & existing.keys() and updates.keys() - existing.keys()
    assert (
        len({row["id"] for row in rows})
        == len(rows)
        == len(existing.keys() | updates.keys())
    )
    for key, row in index_by_key(rows).items():
        assert row == existing.get(key, {"id": row["id"]}) | updates.get(key, {})


def test_save_model_output_is_crash_safe_and_idempotent(store):
    existing = [
        forecast(50, "A", at(), "1", "0", "2"),
        forecast(7, "A", at(days=-9), "1"),
    ]
    load(store.forecasts, table(schemas.FORECASTS_SCHEMA, existing))
    writes = [
        write(1, 1, "A", at(), 3.0),
        write(2, 1, "B", at(), 4.0),
        write(3, 2, "A", at(), 5.0),
    ]
    output = table(schemas.MODEL_OUTPUT_SCHEMA, [*writes, write(4, 2, "A", None, 6.0)])

    with crashing(store.forecasts), pytest.raises(OSError, match=CRASH_MESSAGE):
        save_model_output(output, store.forecasts, store.refused_runs)
    assert_same_rows(collect_rows(store.forecasts.read()), existing)

    unaffected_files = {
        file for file in get_input_files(store.forecasts) if "day=2024-01-20" in file
    }
    save_model_output(output, store.forecasts, store.refused_runs)
    saved = collect_rows(store.forecasts.read())
    assert (
        forecast(50, "A", at(), "3", created=at(seconds=1)) in saved and len(saved) == 3
    )

    save_model_output(output, store.forecasts, store.refused_runs)
    assert_same_rows(collect_rows(store.forecasts.read()), saved)
    assert unaffected_files and unaffected_files < get_input_files(store.forecasts)
    assert [
        (row.run_id, row.missing_value) for row in store.refused_runs.read().collect()
    ] == [(2, True)]


def test_corrected_run_is_saved_with_original_run_id(store):
    for yhat in (None, 3.0):
        output = table(schemas.MODEL_OUTPUT_SCHEMA, [write(1, 1, "A", at(), yhat)])
        save_model_output(output, store.forecasts, store.refused_runs)
    assert [row.predicted_price for row in store.forecasts.read().collect()] == [3]


def test_generated_ids_exceed_max_id_after_bulk_load(store):
    upsert_with_ids(
        store.forecasts, table(schemas.FORECASTS_SCHEMA, [forecast(0, "A", at(), "1")])
    )
    load(
        store.forecasts,
        table(schemas.FORECASTS_SCHEMA, [forecast(10**12, "B", at(days=-3), "1")]),
    )
    upsert_with_ids(
        store.forecasts, table(schemas.FORECASTS_SCHEMA, [forecast(0, "C", at(), "1")])
    )
    assert store.forecasts.read().filter("symbol = 'C'").first().id > 10**12


@pytest.fixture
def scattered(store):
    for minute in range(3):
        store.ticks.append(make_daily_ticks_df(range(3), minute))
    return store.ticks


def test_interrupted_compaction_resumes_with_remaining_partitions(scattered):
    initial_rows = collect_rows(scattered.read())
    initial_file_count = len(scattered.read().inputFiles())
    with crashing(scattered, on_call=2), pytest.raises(OSError, match=CRASH_MESSAGE):
        compact(scattered, partitions_per_step=1)
    assert_same_rows(collect_rows(scattered.read()), initial_rows)

    assert compact(scattered) == ["2024-01-30", "2024-01-31"]
    assert compact(scattered) == []
    assert_same_rows(collect_rows(scattered.read()), initial_rows)
    assert (initial_file_count, len(scattered.read().inputFiles())) == (9, 3)


def test_compaction_does_not_commit_if_rewritten_rows_differ(scattered):
    original_stage = scattered.stage

    def stage_with_swapped_columns(df):
        return original_stage(
            df.selectExpr("* EXCEPT (high, low)", "low AS high", "high AS low")
        )

    with patch.object(scattered, "stage", stage_with_swapped_columns), pytest.raises(
        CompactionError
    ):
        compact(scattered)
    assert len(find_fragmented_partitions(scattered)) == 3


def test_compaction_preserves_concurrent_appends(scattered):
    original_stage = scattered.stage

    def stage_then_append(df):
        staged = original_stage(df)
        insert_new(scattered, make_daily_ticks_df(range(1), minute=30))
        return staged

    with patch.object(scattered, "stage", stage_then_append):
        assert compact(scattered) == ["2024-01-30", "2024-01-31"]
    assert scattered.read().count() == 10


def test_compaction_skips_partitions_on_or_after_cutoff(scattered):
    assert compact(scattered, before_day="2024-01-30") == ["2024-01-29"]


def test_setup_reports_violations_and_is_idempotent(spark, store):
    rows = [
        make_tick("A", at(), "1"),
        make_tick("A", at(), "2"),
        make_tick("B" * 17, at(), "1"),
        make_tick("C", at(), None),
    ]
    ticks = table(schemas.TICKS_SCHEMA, [*rows, make_tick("É" * 16, at(), "1")])
    forecasts = table(schemas.FORECASTS_SCHEMA, [forecast(1, "A", at(), "1")])

    violations = set_up_store(store, ticks, forecasts).select(
        "symbol", "repeated_key", "symbol_too_long", "missing_value"
    )
    expected = [
        ("A", True, False, False),
        ("B" * 17, False, True, False),
        ("C", False, False, True),
    ]
    assert sorted(violations.collect()) == expected
    files = get_input_files(store.ticks), get_input_files(store.forecasts)

    set_up_store(store, ticks, forecasts)
    assert (get_input_files(store.ticks), get_input_files(store.forecasts)) == files
    assert sorted(spark.table("coin_ticks").select("symbol", "price").collect()) == [
        ("A", 1),
        ("É" * 16, 1),
    ]
    assert spark.table("coin_data_with_forecasts").count() == 3


def test_load_quarantines_invalid_rows_exactly_once_across_crash_and_rerun(store):
    load(store.ticks, table(schemas.TICKS_SCHEMA, [make_tick("OLD", at(), "1")]))
    records = [
        ("OLD", "2"),
        ("A", None),
        ("A", "5"),
        ("A", "4"),
        ("A", "4"),
        ("B" * 17, "1"),
        (None, "1"),
        ("C", "0"),
    ]
    ticks = table(
        f"{schemas.TICKS_SCHEMA}, turn int",
        [
            make_tick(name, at(), price, turn=n)
            for n, (name, price) in enumerate(records)
        ],
    )
    with crashing(store.ticks), pytest.raises(OSError, match=CRASH_MESSAGE):
        load_ticks(ticks, store.ticks, store.quarantine, ["turn"])
    for _ in range(2):
        load_ticks(ticks, store.ticks, store.quarantine, ["turn"])
        assert sorted(store.ticks.read().select("symbol", "price").collect()) == [
            ("A", 5),
            ("C", 0),
            ("OLD", 1),
        ]
        violation_counts = dict(
            store.quarantine.read().groupBy("violation").count().collect()
        )
        assert violation_counts == {
            "repeated_key": 3,
            "missing_value": 2,
            "symbol_too_long": 1,
        }


def test_load_shuffles_and_writes_valid_rows_once_plus_one_key_shuffle(spark, store):
    valid_rows = [make_tick("A", at(seconds=n), "1") for n in range(2000)]
    ticks = table(
        schemas.TICKS_SCHEMA,
        [*valid_rows, make_tick("A", at(), "2"), make_tick("B", at(), None)],
    )
    with moved_rows(spark) as metrics:
        load_ticks(ticks, store.ticks, store.quarantine)
    assert (
        store.ticks.read("price = 1").count()
        == store.ticks.read().count()
        == len(valid_rows)
    )
    quarantined_df = store.quarantine.read().select("symbol", "price", "violation")
    assert sorted(quarantined_df.collect()) == [
        ("A", 2, "repeated_key"),
        ("B", None, "missing_value"),
    ]
    assert len(valid_rows) < metrics["written"] < 1.1 * len(valid_rows)
    assert metrics["shuffled"] < 2.1 * len(valid_rows)
