"""Model features built with Spark expressions.

An *aggregated* series is a single row whose ``points`` array holds its time buckets in order. The array stores buckets
rather than raw ticks, so its size is bounded by the hours or minutes in the lookback window: 721 entries for 30 days
of hourly data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickcast.functions.times import epoch_seconds_sql
from tickcast.model.settings import (
    DEFAULT_SETTINGS,
    EXPORTED_SEASONALITIES,
    ModelSettings,
    Seasonality,
)
from tickcast.rules import MIN_POINTS
from tickcast.session import get_shuffle_partitions


def collect_points_sql(condition: str = "true", fields: str = "ds, y") -> str:
    """Return a SQL aggregate that collects the rows matching ``condition`` into a sorted array."""
    return f"sort_array(collect_list(IF({condition}, struct({fields}), NULL)))"


def aggregate_series(
    series: DataFrame, key: Sequence[str] = ("symbol",), **aggregates: str
) -> DataFrame:
    """Group by ``key`` and compute the named SQL ``aggregates``, which default to ``points``.

    The input is explicitly repartitioned to distribute the series across all shuffle partitions.
    """
    aggregates = aggregates or {"points": collect_points_sql()}
    return (
        series.repartition(get_shuffle_partitions(series.sparkSession), *key)
        .groupBy(*key)
        .agg(*(expr(f"{sql} AS {name}") for name, sql in aggregates.items()))
    )


def scaled_time_sql(seconds: str) -> str:
    """Return a SQL expression that scales epoch ``seconds`` so that the series spans [0, 1]."""
    return f"(({seconds} - origin) / span)"


def with_scales_and_changepoints(
    aggregated: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each series' point count, first and last timestamps, scaling parameters and ``changepoints``.

    Changepoints are placed at evenly spaced indices in the first 80% of a series, so the extrapolated slope is
    estimated from the entire last 20%.
    """
    changepoint_index = "CAST(round(j * last_position / bend_count) AS INT)"
    return (
        aggregated.selectExpr(
            "*",
            "CAST(size(points) AS BIGINT) AS training_points",
            "array_min(points.ds) AS first_ds",
            "array_max(points.ds) AS last_ds",
            "coalesce(nullif(greatest(array_max(points.y), -array_min(points.y)), 0), 1) AS y_scale",
            f"transform(points.ds, ds -> {epoch_seconds_sql('ds')}) AS seconds",
        )
        .selectExpr(
            "*",
            f"{epoch_seconds_sql('first_ds')} AS origin",
            "greatest(CAST(last_ds - first_ds AS BIGINT), 1) AS span",
            "4 * training_points DIV 5 - 1 AS last_position",
        )
        .selectExpr(
            "*", f"least({settings.max_changepoints}, last_position) AS bend_count"
        )
        .selectExpr(
            "* EXCEPT (last_position, bend_count)",
            f"IF(bend_count < 1, array(), transform(sequence(1, bend_count), "
            f"j -> {scaled_time_sql(f'seconds[{changepoint_index}]')})) AS changepoints",
        )
    )


def fourier_terms_sql(seconds: str, seasonality: Seasonality) -> list[str]:
    """Return SQL expressions for the sine and cosine of each harmonic at epoch ``seconds``, in that order."""
    period = seasonality.period_seconds
    phase = f"(2 * pi() * pmod({seconds}, {period}) / {period})"
    return [
        f"{func}({harmonic} * {phase})"
        for harmonic in range(1, seasonality.order + 1)
        for func in ("sin", "cos")
    ]


def seasonal_features(
    series: DataFrame,
    seasonalities: Sequence[Seasonality] = EXPORTED_SEASONALITIES,
    decimals: int = 8,
) -> DataFrame:
    """Compute each point's rounded Fourier terms, with one array column per seasonality."""
    array_exprs = []
    for seasonality in seasonalities:
        terms = (
            f"rint({term} * 1e{decimals}) / 1e{decimals} + 0"
            for term in fourier_terms_sql("seconds", seasonality)
        )
        array_exprs.append(f"array({', '.join(terms)}) AS {seasonality.name}")
    return series.selectExpr("*", f"{epoch_seconds_sql('ds')} AS seconds").selectExpr(
        "symbol", "ds", *array_exprs
    )


def trend_features(
    series: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each point's scaled time, scaled price and changepoint basis, skipping series too short to fit."""
    return (
        with_scales_and_changepoints(
            aggregate_series(series).filter(f"size(points) >= {MIN_POINTS}"), settings
        )
        .selectExpr(
            "symbol", "origin", "span", "y_scale", "changepoints", "inline(points)"
        )
        .withColumn("t", expr(scaled_time_sql(epoch_seconds_sql("ds"))))
        .selectExpr(
            "symbol",
            "ds",
            "t",
            "y / y_scale AS y_scaled",
            "transform(changepoints, c -> greatest(t - c, 0)) AS basis",
        )
    )
