"""Test that micro-batch cost scales with batch size rather than the size of the target date partition."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import at, make_frame, make_symbols_df, table, make_ticker
from tests.comparison import get_input_files
from tickcast import schemas
from tickcast.functions.times import literal_sql
from tickcast.sources.landing import write_frames, stream_frames
from tickcast.streaming import rollups
from tickcast.streaming.ingest import start_ingest

ROWS_PER_DAY = 200_000
NUM_BATCHES = 20


def large_day(spark):
    """Generate synthetic ticks for 50 symbols within the first six hours of a day."""
    ticks = spark.range(ROWS_PER_DAY).selectExpr(
        "concat('S', id % 50) AS symbol",
        f"{literal_sql(at())} + id * INTERVAL '0.1' SECOND AS event_time",
        "1 AS price",
    )
    return ticks.unionByName(table(schemas.TICKS_SCHEMA, []), allowMissingColumns=True)


def rows_scanned(spark) -> dict[int, int]:
    """Return the number of records each recent stage read from files and caches, using Spark's task metrics."""
    context, jvm = spark._jsc.sc(), spark._jvm
    context.listenerBus().waitUntilEmpty()
    empty_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = context.statusStore().stageList(
        None, False, False, empty_quantiles, jvm.java.util.ArrayList()
    )
    return {
        stage.stageId(): stage.inputRecords()
        for stage in jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
    }


def test_small_batches_do_not_scan_or_rewrite_large_partition(spark, store):
    store.ticks.append(large_day(spark))
    series = store.table("series", rollups.MINUTE_SERIES)
    initial_files = get_input_files(store.ticks)
    for index in range(NUM_BATCHES):
        frame = make_frame(index, [make_ticker("S1", at(hours=7, minutes=3 * index))])
        write_frames(
            table(schemas.FRAMES_SCHEMA, [frame]).coalesce(1), store.path("landing")
        )
    frames = stream_frames(spark, store.path("landing"), max_files_per_batch=1)

    first_stage_id = max(rows_scanned(spark)) + 1
    query = rollups.start_minute_series(
        frames,
        make_symbols_df("S1"),
        store.ticks,
        series,
        store.checkpoint("series"),
        None,
    )
    query.awaitTermination()
    input_counts = [
        count
        for stage_id, count in rows_scanned(spark).items()
        if stage_id >= first_stage_id
    ]

    assert (
        query.lastProgress["batchId"] == NUM_BATCHES - 1
        and series.read().count() == NUM_BATCHES
    )
    assert max(input_counts) == 1
    assert initial_files < get_input_files(store.ticks)
    written_files = [
        *Path(store.path("series")).rglob("*.parquet"),
        *Path(store.path("coin_ticks")).rglob("*.parquet"),
    ]
    assert (
        sum(pq.read_metadata(file).num_rows for file in written_files)
        == ROWS_PER_DAY + 2 * NUM_BATCHES
    )


def test_ingest_limits_files_per_batch_and_is_append_only(spark, store):
    for index in range(3):
        frame = make_frame(index, [make_ticker("A", at(seconds=index))])
        write_frames(
            table(schemas.FRAMES_SCHEMA, [frame]).coalesce(1), store.path("landing")
        )
    start_query = partial(
        start_ingest,
        stream_frames(spark, store.path("landing"), 2),
        make_symbols_df("A"),
        store.ticks,
        store.rejects,
    )
    start_query(store.checkpoint("ingest"), None).awaitTermination()
    assert (store.ticks.read().count(), len(get_input_files(store.ticks))) == (3, 2)
