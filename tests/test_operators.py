"""Test the keyed and temporal operators against brute-force reference implementations."""

from __future__ import annotations

from datetime import timedelta

import pytest
from hypothesis import strategies as st

from tests.builders import at, make_symbols_df, table
from tests.comparison import assert_same_rows, collect_rows
from tickcast.functions.times import HOUR, MINUTE
from tickcast.operators import keys, spans, symbols
from tickcast.operators.model_output import summarize_revisions
from tickcast.operators.smoothing import EmaSpec, exponential_averages
from tickcast.schemas import TIMESTAMP_TYPE
from tickcast.sources.snapshot import Snapshot

TOLERANCE = 5 * MINUTE
NO_EVENT = {"seen": None, "value": None}

# Generate timestamps at multiples of half the tolerance, +/- 1 microsecond, so ties and boundary cases are common.
timestamps = st.builds(
    at,
    seconds=st.sampled_from(range(-9000, 9001, 150)),
    microseconds=st.integers(-1, 1),
)
keyed_timestamps = st.lists(
    st.tuples(st.sampled_from("ABC"), timestamps),
    min_size=60,
    max_size=120,
    unique=True,
)


def make_join_inputs(
    probe_keys: list, event_keys: list
) -> tuple[list[dict], list[dict]]:
    probes = [
        {"symbol": name, "asked": time}
        for name, time in [*probe_keys, ("NO EVENTS", at())]
    ]
    events = [
        {"symbol": name, "seen": time, "value": index % 3 or None}
        for index, (name, time) in enumerate(event_keys)
    ]
    return probes, events


def run_join(
    join_fn, probes: list[dict], events: list[dict], interval: timedelta
) -> list[dict]:
    left = table(f"symbol string, asked {TIMESTAMP_TYPE}", probes)
    right = table(f"symbol string, seen {TIMESTAMP_TYPE}, value int", events)
    return collect_rows(
        join_fn(left, right, "asked", "seen", interval).select(
            "symbol", "asked", "seen", "value"
        )
    )


def events_within_tolerance(probe: dict, events: list[dict]) -> list[dict]:
    return [
        e
        for e in events
        if e["symbol"] == probe["symbol"]
        and abs(e["seen"] - probe["asked"]) < TOLERANCE
    ]


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    def assign_ids(num_partitions: int) -> dict:
        df = spark.range(0, 100_000, 1, num_partitions).toDF("key")
        return {
            row["key"]: row["id"]
            for row in collect_rows(keys.with_surrogate_ids(df, ["key"], above=-7))
        }

    ids = assign_ids(1)
    assert ids == assign_ids(5)
    assert len(set(ids.values())) == len(ids) and min(ids.values()) > -7


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(300).selectExpr("IF(id < 200, 0, id) AS key", "id")
    uniform_df = spark.range(500).selectExpr("id DIV 2 AS key", "id AS other")
    assert_same_rows(
        collect_rows(keys.salted_join(skewed_df, uniform_df, ["key"], "id", how)),
        collect_rows(skewed_df.join(uniform_df, "key", how)),
    )


@pytest.mark.parametrize("count", [0, 2, symbols.MAX_INLINE_SYMBOLS + 1])
def test_filters_by_symbols_below_and_above_inline_limit(spark, count):
    df = spark.range(1000).selectExpr("CAST(id AS STRING) AS symbol")
    requested = [str(index) for index in range(count)]
    assert sorted(
        row["symbol"]
        for row in collect_rows(
            symbols.filter_by_symbols(df, make_symbols_df(*requested))
        )
    ) == sorted(requested)


@pytest.mark.parametrize("days", [0, 3, spans.MAX_SPANS_IN_FILTER + 1])
def test_time_span_filter_matches_all_source_rows(spark, days):
    df = table(
        f"time {TIMESTAMP_TYPE}",
        [
            {"time": at(days=day, microseconds=offset)}
            for day in range(days)
            for offset in (1, 5)
        ],
    )
    predicate = spans.time_span_filter("time", spans.time_spans(df, "time"))
    assert (
        df.unionByName(table(f"time {TIMESTAMP_TYPE}", [{"time": at()}]))
        .filter(predicate)
        .count()
        == 2 * days
    )


def test_exponential_averages_preserve_state_across_arrow_batches(spark):
    df = spark.range(2000).selectExpr(
        "id % 3 AS key", "id", "CAST(id * id % 17 AS DOUBLE) AS value"
    )
    expected, state = [], {}
    for row in collect_rows(df.orderBy("id")):
        previous = state.get(row["key"], row["value"])
        state[row["key"]] = previous + 0.01 * (row["value"] - previous)
        expected.append(row | {"smooth": state[row["key"]]})
    assert_same_rows(
        collect_rows(
            exponential_averages(df, "key", "id", [EmaSpec("smooth", "value", 0.01)])
        ),
        expected,
    )


def test_late_row_does_not_widen_batch_time_spans(spark):
    batch = table(
        f"time {TIMESTAMP_TYPE}", [{"time": at(hours=hours)} for hours in (-90, 2, 20)]
    )
    stored = table(
        f"time {TIMESTAMP_TYPE}",
        [{"time": at(hours=hours)} for hours in range(-100, 24)],
    )
    assert (
        stored.filter(
            spans.time_span_filter("time", spans.time_spans(batch, "time"), HOUR)
        ).count()
        == 9
    )


def test_revision_summary_is_independent_of_bucket_size(spark, odd_dir):
    output = Snapshot(spark, odd_dir).model_output
    assert_same_rows(
        collect_rows(summarize_revisions(output, 1)),
        collect_rows(summarize_revisions(output, 10**9)),
    )
