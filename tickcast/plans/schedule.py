"""The forecast schedule: all symbols on the hour, and the priority symbols every half hour.

An orchestrator or the live service supplies the current time. A run is complete once it is recorded in the run log,
so an interrupted catch-up resumes from the first pending run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, lit

from tickcast.functions.prices import merged_totals
from tickcast.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    as_utc,
    floor_time,
    in_range,
    literal_sql,
    units_between,
)
from tickcast.model import tasks
from tickcast.model.settings import DEFAULT_SETTINGS, ModelSettings
from tickcast.operators.documents import build_status_rows
from tickcast.operators.keys import latest_per_key
from tickcast.operators.resample import (
    hourly_totals,
    minute_totals,
    regroup_short_series,
    to_series,
)
from tickcast.operators.symbols import filter_by_symbols, get_priority_symbols
from tickcast.rules import FALLBACK_LOOKBACK, HOURLY_LOOKBACK
from tickcast.session import get_shuffle_partitions
from tickcast.sources.keyed import upsert, upsert_with_ids
from tickcast.sources.scratch import materialize
from tickcast.sources.store import Store
from tickcast.sources.tables import Table

ALL_SYMBOLS_INTERVAL = HOUR
PRIORITY_INTERVAL = 30 * MINUTE

# Runs in the same batch share their scans, model fitting stage and write.
RUNS_PER_BATCH = 24

_RUN_KEY = ("symbol", "run_time")


def get_scheduled_runs(start: datetime, end: datetime) -> list[datetime]:
    """Return the scheduled run times from ``start`` to ``end``, inclusive."""
    first_run = floor_time(start + PRIORITY_INTERVAL - MICROSECOND, PRIORITY_INTERVAL)
    return [
        first_run + index * PRIORITY_INTERVAL
        for index in range((as_utc(end) - first_run) // PRIORITY_INTERVAL + 1)
    ]


def get_pending_runs(run_log: Table, start: datetime, end: datetime) -> list[datetime]:
    """Return the scheduled run times from ``start`` to ``end`` that are not in the run log."""
    logged_runs = run_log.read_since(start).filter(
        in_range("run_time", end=end + MICROSECOND)
    )
    completed_times = {
        row.run_time for row in logged_runs.select("run_time").distinct().collect()
    }
    return [
        run_time
        for run_time in get_scheduled_runs(start, end)
        if run_time not in completed_times
    ]


def _run_times_sql(runs: Sequence[datetime]) -> str:
    return f"array({', '.join(map(literal_sql, runs))})"


def _aggregate_totals_per_run(
    ticks: DataFrame,
    aggregate_fn: Callable[..., DataFrame],
    runs: Sequence[datetime],
    lookback: timedelta,
) -> DataFrame:
    """Compute bucket totals with ``aggregate_fn`` over each run's lookback window, inclusive at both ends.

    Ticks are aggregated once, grouped by the first and last schedule slot whose window contains them. Only these
    partial totals are exploded per run, after repartitioning by symbol, so merging them needs no further shuffle.
    """
    origin = literal_sql(runs[0])
    step = literal_sql(PRIORITY_INTERVAL)
    first_slot = greatest(
        units_between(origin, "event_time", PRIORITY_INTERVAL), lit(0)
    )
    expiry_slot = -units_between(
        "event_time", literal_sql(runs[0] - lookback), PRIORITY_INTERVAL
    )
    last_slot = least(expiry_slot, lit((runs[-1] - runs[0]) // PRIORITY_INTERVAL))
    ticks_in_range = ticks.filter(
        in_range("event_time", runs[0] - lookback, runs[-1] + MICROSECOND)
    )
    slot_predicate = f"run >= {origin} + first_slot * {step} AND run <= {origin} + last_slot * {step}"
    partial_totals = aggregate_fn(
        ticks_in_range, first_slot.alias("first_slot"), last_slot.alias("last_slot")
    )
    partial_totals = partial_totals.repartition(
        get_shuffle_partitions(ticks.sparkSession), "symbol"
    )
    return partial_totals.selectExpr(
        "*",
        f"explode(filter({_run_times_sql(runs)}, run -> {slot_predicate})) AS run_time",
    )


def _build_scheduled_tasks(
    ticks: DataFrame, symbols: DataFrame, runs: Sequence[datetime]
) -> DataFrame:
    """Build the forecast tasks for all ``runs``, each tagged with its ``run_time`` and ``job``."""

    def build_hourly_series(
        source_ticks: DataFrame, run_times: Sequence[datetime]
    ) -> DataFrame:
        partial_totals = _aggregate_totals_per_run(
            source_ticks, hourly_totals, run_times, HOURLY_LOOKBACK
        )
        return to_series(partial_totals.groupBy(*_RUN_KEY, "ds").agg(*merged_totals()))

    def build_run_keys(
        job_symbols: DataFrame, run_times: Sequence[datetime]
    ) -> DataFrame:
        return job_symbols.selectExpr(
            "symbol", f"explode({_run_times_sql(run_times)}) AS run_time"
        )

    priority_symbols = get_priority_symbols(symbols)
    scheduled_tasks = tasks.build_hourly_tasks(
        build_hourly_series(filter_by_symbols(ticks, priority_symbols), runs),
        build_run_keys(priority_symbols, runs),
    )
    scheduled_tasks = scheduled_tasks.selectExpr("*", "'priority' AS job")
    if all_symbol_runs := [
        run for run in runs if floor_time(run, ALL_SYMBOLS_INTERVAL) == run
    ]:
        minute_series = regroup_short_series(
            _aggregate_totals_per_run(
                ticks, minute_totals, all_symbol_runs, FALLBACK_LOOKBACK
            ),
            _RUN_KEY,
        )
        all_symbol_tasks = tasks.build_fallback_tasks(
            build_hourly_series(ticks, all_symbol_runs),
            minute_series,
            build_run_keys(symbols, all_symbol_runs),
        )
        scheduled_tasks = scheduled_tasks.unionByName(
            all_symbol_tasks.selectExpr("*", "'all_symbols' AS job")
        )
    return scheduled_tasks


def _save_outcomes(outcomes: DataFrame, forecasts: Table, run_log: Table) -> None:
    """Upsert forecasts and log the runs. Each key keeps its latest run, stored or new, preferring the priority job."""
    forecast_rows = tasks.explode_forecast_steps(
        outcomes.selectExpr("symbol", "job", "run_time AS created_at", "forecast")
    )
    latest_forecasts = latest_per_key(
        forecast_rows, forecasts.spec.key, "struct(created_at, job = 'priority')"
    )
    upsert_with_ids(forecasts, latest_forecasts, order="struct(created_at, incoming)")
    upsert(run_log, build_status_rows(outcomes, "job", "run_time"))


def catch_up(
    ticks: DataFrame,
    symbols: DataFrame,
    forecasts: Table,
    run_log: Table,
    start: datetime,
    end: datetime,
    settings: ModelSettings = DEFAULT_SETTINGS,
    runs_per_step: int = RUNS_PER_BATCH,
) -> list[datetime]:
    """Execute pending runs from ``start`` to ``end``, each using ticks up to its run time, and return the run times."""
    pending_runs = get_pending_runs(run_log, start, end)
    for offset in range(0, len(pending_runs), runs_per_step):
        outcomes = tasks.run_tasks(
            _build_scheduled_tasks(
                ticks, symbols, pending_runs[offset : offset + runs_per_step]
            ),
            settings,
        )
        _save_outcomes(materialize(outcomes, "outcomes"), forecasts, run_log)
    return pending_runs


def catch_up_store(
    store: Store,
    symbols: DataFrame,
    start: datetime,
    end: datetime,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> list[datetime]:
    """Run :func:`catch_up` on a store, skipping tick partitions older than the lookback window."""
    ticks = store.ticks.read_since(start - HOURLY_LOOKBACK)
    return catch_up(
        ticks, symbols, store.forecasts, store.run_log, start, end, settings
    )
