"""Create and load a store, excluding rows that violate a constraint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tickcast.analytics.listings import summarize_by_day
from tickcast.operators.constraints import (
    filter_and_deduplicate,
    find_key_violations,
    split_valid_and_suspect_rows,
    find_duplicate_keys,
    with_violation,
)
from tickcast.operators.spans import time_spans
from tickcast.plans.sql import register_store
from tickcast.sources.keyed import load
from tickcast.sources.scratch import cached, materialize
from tickcast.sources.store import FORECASTS_TABLE, TICKS_TABLE, TIMELINE_VIEW, Store
from tickcast.sources.tables import Table

# Columns that must be non-null, in addition to the key columns.
REQUIRED_TICK_COLUMNS = ("price",)
REQUIRED_FORECAST_COLUMNS = ("id", "predicted_price")


def set_up_store(store: Store, ticks: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Create the tick and forecast tables and their view if missing, and insert rows with new keys.

    Returns the constraint violations in the exports, which are also saved to the store. Rows with a missing required
    value or an overlong symbol are dropped, and the rest are deduplicated by key.
    """
    register_store(store)
    exports = (
        (TICKS_TABLE, store.ticks, ticks, REQUIRED_TICK_COLUMNS),
        (FORECASTS_TABLE, store.forecasts, forecasts, REQUIRED_FORECAST_COLUMNS),
    )
    violations = []
    for table_name, table, df, required_columns in exports:
        violations.append(
            find_key_violations(df, table.spec.time, required_columns).withColumn(
                "relation", lit(table_name)
            )
        )
        load(table, filter_and_deduplicate(df, table.spec.time, required_columns))
    store.violations.replace(violations[0].unionByName(violations[1]))
    return store.violations.read()


def _compute_load_id(df: DataFrame) -> str:
    """Compute a load ID from the row count and an order-independent content hash."""
    hash_inputs = ", ".join(f"`{column}`, `{column}` IS NULL" for column in df.columns)
    row_count, digest = df.selectExpr(
        "count(*)", f"coalesce(sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28,0))), 0)"
    ).first()
    return f"n{row_count}-{int(digest) % 2**64:016x}"


def load_ticks(
    df: DataFrame, ticks: Table, quarantine: Table, order_by: Sequence[str] = ()
) -> None:
    """Write each typed tick in ``df`` to ``ticks`` if valid, or to ``quarantine`` with its violation.

    For duplicate keys, an existing row takes precedence, then the first row by the ``order_by`` columns. Rejected rows
    are quarantined under a content-based load ID before any tick is appended. The load is therefore idempotent:
    retrying with the same rows only completes an interrupted load.

    Duplicates are detected from the key columns alone. Only duplicate and invalid rows are ranked, so the rest are
    shuffled just once, on write.
    """
    with cached(df):
        load_id = _compute_load_id(df)
        existing_ticks = ticks.read(ticks.near(time_spans(df, "event_time")))
        duplicate_keys = materialize(
            find_duplicate_keys(
                df, existing_ticks, "event_time", REQUIRED_TICK_COLUMNS
            ),
            "suspect-keys",
        )
        valid_rows, suspect_rows = split_valid_and_suspect_rows(
            df, duplicate_keys, "event_time", REQUIRED_TICK_COLUMNS
        )
        existing_matches = existing_ticks.join(
            duplicate_keys, duplicate_keys.columns, "left_semi"
        )
        checked_rows = materialize(
            with_violation(
                suspect_rows,
                existing_matches,
                "event_time",
                REQUIRED_TICK_COLUMNS,
                order_by,
            ),
            "doubtful-ticks",
        )
        if load_id not in quarantine.partitions():
            rejected_rows = checked_rows.filter("violation IS NOT NULL").withColumn(
                "load_name", lit(load_id)
            )
            quarantine.adopt(quarantine.stage(rejected_rows), emptied=[load_id])
        ticks.append(
            valid_rows.unionByName(
                checked_rows.filter("violation IS NULL").drop("violation")
            )
        )


def summarize_store(store: Store) -> DataFrame:
    """Return daily summaries of the tick table, the forecast table and the timeline view."""

    def summarize_relation(name: str, time_column: str) -> DataFrame:
        df = store.spark.table(f"{store.database}.{name}").drop("day")
        return summarize_by_day(df, time_column).select(
            lit(name).alias("relation"), "*"
        )

    return (
        summarize_relation(TICKS_TABLE, "event_time")
        .unionByName(summarize_relation(FORECASTS_TABLE, "forecast_time"))
        .unionByName(summarize_relation(TIMELINE_VIEW, "time"))
    )
