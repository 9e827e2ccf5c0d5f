"""Resolve the settings and available history of on-demand forecast requests.

Requests are never joined to ticks. Ticks are bucketed once and tagged with an ``age``, the shortest lookback
that includes them. Each request is then mapped to a ``reach``, the maximum age within its lookback, and all requests
with the same symbol, unit and reach share one training series.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickcast.functions.parsing import parse_integer
from tickcast.functions.times import DAY, HOUR, in_range, literal_sql, units_between
from tickcast.operators.keys import salted_join
from tickcast.operators.resample import (
    hourly_totals,
    minute_totals,
    regroup_short_series,
)
from tickcast.operators.symbols import prefilter_by_symbols
from tickcast.rules import (
    DEFAULT_DAYS,
    DEFAULT_HOURS,
    DEFAULT_PERIODS,
    MIN_POINTS,
    PREFERRED_HOURLY_POINTS,
)
from tickcast.sources.scratch import materialize

SERIES_KEY = ("symbol", "period_unit", "reach")


def _settings(requests: DataFrame) -> DataFrame:
    parsed_cols = {
        name: parse_integer(name, "int") for name in ("days", "periods", "hours")
    }
    return requests.withColumns(parsed_cols).selectExpr(
        "request_id",
        "symbol",
        "IF(granularity = 'minute', 'minute', 'hour') AS period_unit",
        f"coalesce(days, {DEFAULT_DAYS}) AS days",
        f"coalesce(periods, {DEFAULT_PERIODS}) AS periods",
        f"coalesce(nullif(hours, 0), {DEFAULT_HOURS}) AS hours",
    )


def resolve_requests(requests: DataFrame, symbols: DataFrame) -> DataFrame:
    """Parse each request's settings, apply defaults and flag whether its symbol is ``supported``."""
    return (
        _settings(requests)
        .join(symbols.selectExpr("symbol", "true AS listed"), "symbol", "left")
        .withColumn("supported", expr("listed IS NOT NULL"))
        .select(
            "request_id",
            "symbol",
            "supported",
            "period_unit",
            "days",
            "periods",
            "hours",
        )
    )


def _get_max_lookbacks(resolved_requests: DataFrame, *group_cols: str) -> DataFrame:
    max_days = expr("max(IF(period_unit = 'hour', days, NULL)) AS days")
    max_hours = expr("max(IF(period_unit = 'minute', hours, NULL)) AS hours")
    return (
        resolved_requests.filter("supported")
        .groupBy(*group_cols)
        .agg(max_days, max_hours)
    )


def _start(now: datetime, unit: timedelta, lookback: int) -> datetime:
    """Return the time ``lookback`` units before ``now``, clamped to the ``datetime`` range on overflow."""
    try:
        return now - lookback * unit
    except OverflowError:
        return datetime.min if lookback > 0 else datetime.max


def history_start(resolved_requests: DataFrame, now: datetime) -> datetime:
    """Return a lower bound on the event times needed by the supported requests."""
    max_days, max_hours = _get_max_lookbacks(resolved_requests).first()
    return min(_start(now, DAY, max_days or 0), _start(now, HOUR, max_hours or 0))


def _filter_to_lookback(
    ticks: DataFrame, now: datetime, unit: timedelta, lookback: int | None
) -> DataFrame:
    """Return the ticks since ``lookback`` units before ``now``, or no rows if ``lookback`` is None."""
    return (
        ticks.limit(0)
        if lookback is None
        else ticks.filter(in_range("event_time", _start(now, unit, lookback)))
    )


def aggregate_totals_by_age(
    ticks: DataFrame, resolved_requests: DataFrame, now: datetime
) -> DataFrame:
    """Aggregate price totals by supported symbol, ``period_unit``, bucket and ``age``, up to the symbol's max lookback.

    Lookbacks and ages are in days for hourly requests and in hours for minute requests.
    """
    lookbacks = materialize(
        _get_max_lookbacks(resolved_requests, "symbol"), "look-backs"
    )
    max_lookbacks = lookbacks.selectExpr(
        "max(days) AS days", "max(hours) AS hours"
    ).first()
    ticks = prefilter_by_symbols(ticks, lookbacks)

    def get_ticks_with_age(unit: timedelta, lookback_col: str) -> DataFrame:
        requested_ticks = _filter_to_lookback(
            ticks, now, unit, max_lookbacks[lookback_col]
        ).join(lookbacks.select("symbol", lookback_col), "symbol")
        return requested_ticks.withColumn(
            "age", units_between("event_time", literal_sql(now), unit)
        ).filter(f"age <= {lookback_col}")

    hourly_df = hourly_totals(get_ticks_with_age(DAY, "days"), "age")
    minute_df = minute_totals(get_ticks_with_age(HOUR, "hours"), "age")
    return hourly_df.selectExpr(
        "*", "ds AS nearest", "'hour' AS period_unit"
    ).unionByName(minute_df.selectExpr("*", "'minute' AS period_unit"))


def _count_points_by_age(totals: DataFrame) -> DataFrame:
    """Compute ``depths`` per symbol and unit: the cumulative series length at each age that has ticks.

    Buckets are reduced to counts per age first, so each window partition holds only those counts.
    """
    series_cols = ("symbol", "period_unit")
    cumulative_window = Window.partitionBy(*series_cols).orderBy("age")
    depth_sql = f"struct(age, IF(floored < {MIN_POINTS}, rounded, floored) AS points)"
    return (
        totals.selectExpr(
            *series_cols,
            "age",
            "stack(2, false, ds, true, nearest) AS (is_rounded, bucket)",
        )
        .groupBy(*series_cols, "is_rounded", "bucket")
        .agg(F.min("age").alias("age"))
        .groupBy(*series_cols, "age")
        .agg(
            expr("count_if(NOT is_rounded) AS floored"),
            expr("count_if(is_rounded) AS rounded"),
        )
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("floored", "rounded")
            }
        )
        .groupBy(*series_cols)
        .agg(expr(f"collect_list({depth_sql}) AS depths"))
    )


def with_history_sufficiency(
    resolved_requests: DataFrame, totals: DataFrame
) -> DataFrame:
    """Add ``reach``, ``required_points``, ``available_points`` and a ``sufficient`` flag to each request."""
    depths_in_lookback_sql = (
        "filter(depths, depth -> depth.age <= IF(period_unit = 'hour', days, hours))"
    )
    return (
        salted_join(
            resolved_requests,
            _count_points_by_age(totals),
            ["symbol", "period_unit"],
            spread_by="request_id",
            how="left",
        )
        .withColumn("deepest", expr(f"array_max({depths_in_lookback_sql})"))
        .selectExpr(
            *resolved_requests.columns,
            "deepest.age AS reach",
            f"IF(period_unit = 'hour', {PREFERRED_HOURLY_POINTS}, {MIN_POINTS}) AS required_points",
            "coalesce(deepest.points, 0) AS available_points",
            f"coalesce(deepest.points, 0) >= {MIN_POINTS} AS sufficient",
        )
    )


def check_history_sufficiency(
    requests: DataFrame, ticks: DataFrame, symbols: DataFrame, now: datetime
) -> DataFrame:
    """Check whether each request for a supported symbol has enough history, without fitting a model."""
    supported_requests = resolve_requests(requests, symbols).filter("supported")
    return with_history_sufficiency(
        supported_requests, aggregate_totals_by_age(ticks, supported_requests, now)
    ).select(
        "request_id", "symbol", "required_points", "available_points", "sufficient"
    )


def get_totals_in_lookback(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the totals within the lookback of each distinct symbol, unit and reach in ``requests``.

    The join is salted to distribute a symbol's buckets across tasks before they are replicated for each reach.
    """
    series_keys = requests.select(*SERIES_KEY).distinct()
    return salted_join(
        totals, series_keys, ["symbol", "period_unit"], spread_by="ds", fans_out=True
    ).filter("age <= reach")


def build_requested_series(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """Build the training series for each distinct symbol, unit and reach in ``requests``."""
    return regroup_short_series(
        get_totals_in_lookback(requests, totals), SERIES_KEY
    ).drop("regrouped")
