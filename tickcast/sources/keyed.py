"""Idempotent inserts and upserts by table key. Incremental writes read only the partitions they affect.

Incoming rows must already be deduplicated by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from tickcast.operators.keys import with_surrogate_ids
from tickcast.operators.spans import Spans, time_spans
from tickcast.sources.scratch import cached, materialize
from tickcast.sources.tables import BATCH_ID, Table

MAX_ID = "highest_id"


def load(table: Table, rows: DataFrame) -> Table:
    """Bulk-load ``rows``, skipping keys that already exist in the table."""
    key_cols = list(table.spec.key)
    if table.partitions():
        rows = rows.join(table.read().select(*key_cols), key_cols, "left_anti")
    if "id" in table.schema.names:
        table.set_property(MAX_ID, "")
    table.append(rows)
    return table


def _find_new_rows(table: Table, rows: DataFrame, spans: Spans) -> DataFrame:
    if not table.partitions():
        return rows
    key_cols = [
        name for name in table.schema.names if name in (*table.spec.key, BATCH_ID)
    ]
    # Semi-joining the existing keys first lets Spark broadcast a small batch instead of shuffling the table.
    existing_keys_df = table.relation().filter(table.near(spans)).select(*key_cols)
    return rows.join(
        existing_keys_df.join(rows.select(*key_cols), key_cols, "left_semi"),
        key_cols,
        "left_anti",
    )


def insert_new(table: Table, rows: DataFrame) -> None:
    """Append rows with new keys to a date-partitioned table, leaving existing rows unchanged."""
    with cached(rows):
        if spans := time_spans(rows, table.spec.time):
            table.append(_find_new_rows(table, rows, spans))


def insert_and_list(table: Table, rows: DataFrame) -> DataFrame:
    """Insert rows as in :func:`insert_new` and return a materialized copy of the inserted rows."""
    with cached(rows):
        new_df = _find_new_rows(table, rows, time_spans(rows, table.spec.time))
        inserted_df = materialize(new_df.select(*table.schema.names), "added")
    table.append(inserted_df)
    return inserted_df


def upsert(table: Table, rows: DataFrame) -> None:
    """Insert rows with new keys and replace rows with existing keys, rewriting the affected partitions."""
    with cached(rows):
        _rewrite_partitions(
            table,
            rows,
            rows.agg(collect_set(table.spec.partition())).first()[0],
            "incoming",
        )


def upsert_with_ids(table: Table, rows: DataFrame, order: str = "incoming") -> None:
    """Upsert into a table with a surrogate ``id``, preserving existing IDs and assigning unused IDs to new keys.

    As with a database sequence, every incoming row consumes an ID, so updates leave gaps. On a key conflict, the row
    with the greater ``order`` value is kept. By default this is the incoming row, as in :func:`upsert`.
    """
    # Only the first upsert after a bulk load has to scan the table for the maximum ID.
    max_id = table.get_property(MAX_ID) or table.read().agg(F.max("id")).first()[0] or 0
    with cached(
        with_surrogate_ids(rows, table.spec.key, above=int(max_id))
    ) as with_ids_df:
        partitions, new_max_id = with_ids_df.agg(
            collect_set(table.spec.partition()), F.max("id")
        ).first()
        table.set_property(MAX_ID, max_id if new_max_id is None else new_max_id)
        _rewrite_partitions(table, with_ids_df, partitions, order, id="min(id)")


def _rewrite_partitions(
    table: Table,
    rows: DataFrame,
    partitions: Sequence[str],
    order: str,
    **agg_overrides: str,
) -> None:
    if not partitions:
        return
    if existing_partitions := set(partitions).intersection(table.partitions()):
        existing_df = table.read(table.among(existing_partitions)).selectExpr(
            "*", "false AS incoming"
        )
        combined_df = existing_df.unionByName(
            rows.selectExpr(*table.schema.names, "true AS incoming")
        )
        value_cols = [name for name in table.schema.names if name not in table.spec.key]
        agg_exprs = (
            expr(agg_overrides.get(name, f"max_by({name}, {order})")).alias(name)
            for name in value_cols
        )
        rows = combined_df.groupBy(*table.spec.key).agg(*agg_exprs)
    table.adopt(table.stage(rows))
