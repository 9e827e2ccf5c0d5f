"""Compute the time spans covered by a batch, so that reads of historical data can be pruned to those spans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, hour

from tickcast.functions.times import MICROSECOND, epoch_micros_sql, from_epoch_sql

Spans = Sequence[tuple[int, int]]
"""Sorted, inclusive ``(start, end)`` pairs in epoch microseconds."""

MAX_SPANS_IN_FILTER = 16


def time_spans(df: DataFrame, time_col: str) -> Spans:
    """Return up to ``MAX_SPANS_IN_FILTER`` spans covering all timestamps in ``df``, split at the largest gaps.

    Collects one row per hour to the driver.
    """
    grouped_by_hour = df.dropna(subset=time_col).groupBy(
        expr(f"CAST({time_col} AS DATE)"), hour(time_col)
    )
    hourly_bounds = grouped_by_hour.agg(
        *(
            expr(epoch_micros_sql(f"{agg_name}({time_col})"))
            for agg_name in ("min", "max")
        )
    )
    spans = sorted(tuple(row[2:]) for row in hourly_bounds.collect())
    split_indices = nlargest(
        MAX_SPANS_IN_FILTER - 1,
        range(1, len(spans)),
        key=lambda i: spans[i][0] - spans[i - 1][1],
    )
    return [
        (spans[start][0], spans[stop - 1][1])
        for start, stop in pairwise(sorted({0, *split_indices, len(spans)}))
    ]


def time_span_filter(
    time_col: str,
    spans: Spans,
    margin: timedelta = timedelta(0),
    bound_template: str = "{}",
) -> Column:
    """Build a predicate that matches timestamps within ``margin`` of any span.

    To filter on a coarser column, such as a date, pass the SQL that derives it from the timestamp as ``bound_template``.
    """

    def format_bound(micros: int) -> str:
        return bound_template.format(from_epoch_sql(f"{micros}L", MICROSECOND))

    margin_micros = margin // MICROSECOND
    conditions = (
        f"{time_col} >= {format_bound(start - margin_micros)} AND {time_col} <= {format_bound(end + margin_micros)}"
        for start, end in spans
    )
    return expr(" OR ".join(conditions) or "false")
