"""Update forecast tables from a stream of model runs, or by refitting as ticks arrive."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import size
from pyspark.sql.streaming import StreamingQuery

from tickcast.functions.prices import MERGED_TOTALS
from tickcast.functions.times import HOUR, floor_time, in_range
from tickcast.model.features import aggregate_series
from tickcast.model.settings import DEFAULT_SETTINGS, ModelSettings
from tickcast.model.tasks import build_day_ahead_tasks, run_tasks
from tickcast.operators.resample import hourly_totals, to_series
from tickcast.operators.symbols import semi_join_symbols, filter_by_symbols
from tickcast.plans.saving import save_model_output
from tickcast.rules import HOURLY_LOOKBACK, PREFERRED_HOURLY_POINTS
from tickcast.schemas import PRICE_TYPE, TIMESTAMP_TYPE
from tickcast.sources.scratch import cached
from tickcast.sources.tables import Table, TableSpec
from tickcast.streaming.batches import (
    FLUSH_INTERVAL,
    exactly_once,
    record_changes,
    start_batches,
)

ORDERED_FORECASTS = TableSpec.daily(
    f"symbol string, forecast_time {TIMESTAMP_TYPE}, write_id bigint, predicted_price {PRICE_TYPE}, lower_bound {PRICE_TYPE}, "
    f"upper_bound {PRICE_TYPE}, created_at {TIMESTAMP_TYPE}",
    ("symbol", "forecast_time"),
    "forecast_time",
).folded(latest_by="write_id")

HOURLY_TOTALS = TableSpec.daily(
    f"symbol string, ds {TIMESTAMP_TYPE}, tick_count bigint, exact_sum {PRICE_TYPE}, rough_sum double",
    ("symbol", "ds"),
    "ds",
).folded(**MERGED_TOTALS)

CURRENT_FORECASTS = TableSpec(
    "symbol string, training_points bigint, error string, "
    f"forecast array<struct<ds:{TIMESTAMP_TYPE},yhat:double,yhat_lower:double,yhat_upper:double>>",
    ("symbol",),
).folded()


def start_saving_runs(
    model_output: DataFrame,
    forecasts: Table,
    rejected_runs: Table,
    checkpoint: str,
    interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Save a stream of model runs. Each run must arrive within a single micro-batch.

    The table stores every row's ``write_id``, so a late or replayed run never overwrites a newer one.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        save_model_output(
            batch_df,
            forecasts,
            rejected_runs,
            partial(record_changes, batch_id=batch_id),
        )

    return start_batches(model_output, process_batch, checkpoint, interval)


def start_refitting(
    ticks: DataFrame,
    symbols: DataFrame,
    clock: Callable[[], datetime],
    totals: Table,
    current_forecasts: Table,
    checkpoint: str,
    interval: timedelta | None = FLUSH_INTERVAL,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Refit and upsert the day-ahead forecast for only those tracked symbols that receive new ticks.

    ``totals`` stores exact sums per symbol and hour, so a refit reads no ticks and does not depend on batch
    boundaries. ``current_forecasts`` stores each symbol's full forecast in one row.
    """
    append_totals = exactly_once(totals)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lookback_start = clock() - HOURLY_LOOKBACK
        with cached(
            semi_join_symbols(
                hourly_totals(batch_df.filter(in_range("event_time", lookback_start))),
                symbols,
            )
        ) as batch_totals:
            append_totals(batch_totals, batch_id)
            updated_totals = filter_by_symbols(
                totals.read_since(floor_time(lookback_start, HOUR)),
                batch_totals.select("symbol").distinct(),
            )
            eligible_series = aggregate_series(to_series(updated_totals)).filter(
                size("points") >= PREFERRED_HOURLY_POINTS
            )
            record_changes(
                current_forecasts,
                run_tasks(build_day_ahead_tasks(eligible_series), settings),
                batch_id,
            )

    return start_batches(
        ticks.select("symbol", "event_time", "price"),
        process_batch,
        checkpoint,
        interval,
    )


def explode_current_forecasts(current_forecasts: Table) -> DataFrame:
    """Explode the table maintained by :func:`start_refitting` into one row per symbol and target time."""
    forecast_points = current_forecasts.read().selectExpr(
        "symbol", "training_points", "inline(forecast)"
    )
    return forecast_points.selectExpr(
        "symbol",
        "ds AS forecast_time",
        "training_points",
        "yhat AS predicted_price",
        "yhat_lower AS lower_bound",
        "yhat_upper AS upper_bound",
    )
