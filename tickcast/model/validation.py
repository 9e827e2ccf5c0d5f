"""Evaluate the model on holdout data. Ticks are resampled once, regardless of the number of cutoffs or settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    expr,
    lit,
    row_number,
    struct,
)

from tickcast.functions.prices import merged_totals
from tickcast.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    as_utc,
    bucket_start,
    floor_time,
    in_range,
    instant,
    literal_sql,
    shift_time,
    units_between,
)
from tickcast.model.features import aggregate_series, collect_points_sql
from tickcast.model.fitting import PRIOR_SCALES, fit
from tickcast.model.prediction import PREDICTION_COLUMNS, predict
from tickcast.model.settings import DEFAULT_SETTINGS, ModelSettings
from tickcast.operators.resample import (
    hourly_series,
    minute_totals,
    regroup_short_series,
    to_series,
)
from tickcast.operators.symbols import semi_join_symbols
from tickcast.rules import (
    FALLBACK_PERIODS,
    HOURLY_LOOKBACK,
    MIN_POINTS,
    PREFERRED_HOURLY_POINTS,
)

CHANGEPOINT_SCALES = (0.005, 0.05, 0.5)
SEASONALITY_SCALES = (0.1, 1.0, 10.0)


def daily_cutoffs(now: datetime, days: int) -> list[datetime]:
    """Return a cutoff at the current hour of day for each of the last ``days`` days, oldest first."""
    return [floor_time(now, HOUR) - days_ago * DAY for days_ago in range(days, 0, -1)]


def _build_folds(
    ticks: DataFrame,
    symbols: DataFrame,
    cutoffs: Sequence[datetime],
    horizon: timedelta,
) -> DataFrame:
    """Split each symbol's series into training ``points`` before each ``cutoff`` and a ``holdout`` starting at it."""
    if any(floor_time(cutoff, HOUR) != as_utc(cutoff) for cutoff in cutoffs):
        raise ValueError(
            "Cutoffs must be full hours, or an hour's later ticks would leak into training"
        )
    series = semi_join_symbols(
        hourly_series(ticks, min(cutoffs) - HOURLY_LOOKBACK, max(cutoffs) + horizon),
        symbols,
    )
    in_fold = (col("ds") >= shift_time("cutoff", -HOURLY_LOOKBACK)) & (
        col("ds") < shift_time("cutoff", horizon)
    )
    fold_rows = series.withColumn(
        "cutoff", explode(array(*map(instant, set(cutoffs))))
    ).filter(in_fold)
    folds = aggregate_series(
        fold_rows,
        ["symbol", "cutoff"],
        points=collect_points_sql("ds < cutoff"),
        holdout=collect_points_sql("ds >= cutoff"),
    )
    return folds.filter(
        f"size(points) >= {PREFERRED_HOURLY_POINTS} AND size(holdout) > 0"
    )


def backtest(
    ticks: DataFrame,
    symbols: DataFrame,
    cutoffs: Sequence[datetime],
    horizon: timedelta = DAY,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refit at each cutoff and return predictions with the ``actual`` mean and the ``naive`` last-value baseline.

    ``lead_hours`` is measured from the last training point, like the steps of a forecast.
    """
    return (
        fit(_build_folds(ticks, symbols, cutoffs, horizon), settings)
        .selectExpr("* EXCEPT (points)", "element_at(points, -1).y AS naive")
        .selectExpr("* EXCEPT (holdout)", "inline(holdout) AS (ds, actual)")
        .transform(predict, settings)
        .withColumn("lead_hours", units_between("last_ds", "ds", HOUR))
        .select(
            "symbol",
            "cutoff",
            "ds",
            "lead_hours",
            "training_points",
            "actual",
            "naive",
            *PREDICTION_COLUMNS,
        )
    )


def score_backtest(predictions: DataFrame) -> DataFrame:
    """Compute the win rate against the ``naive`` baseline and the prediction interval coverage per lead hour.

    The model assumes independent hourly errors. Prices are autocorrelated, so out-of-sample coverage tends to fall
    below the nominal level; this shows by how much.
    """
    return predictions.groupBy("lead_hours").agg(
        expr("count(*) AS points"),
        expr(
            "count_if(abs(yhat - actual) < abs(naive - actual)) * 100 / count(*) AS win_percent"
        ),
        expr(
            "count_if(actual BETWEEN yhat_lower AND yhat_upper) * 100 / count(*) AS within_bounds_percent"
        ),
    )


def _build_minute_folds(
    ticks: DataFrame, symbols: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Build a fold per symbol and hourly ``cutoff``: the previous hour's minute ``points`` and a later ``holdout``."""
    key_columns = ["symbol", "cutoff"]
    hour_sql = literal_sql(HOUR)
    ticks_in_range = ticks.filter(
        in_range("event_time", start - HOUR, end + HOUR + MINUTE)
    )
    totals = semi_join_symbols(minute_totals(ticks_in_range), symbols).withColumn(
        "hour", bucket_start("ds", HOUR)
    )
    training = regroup_short_series(
        totals.withColumn("cutoff", shift_time("hour", HOUR)), key_columns
    ).drop("regrouped")
    means = to_series(totals.groupBy("symbol", "hour", "ds").agg(*merged_totals()))
    # A regrouped series can end at its cutoff, in which case its forecast includes the first minute of the next hour.
    cutoffs = f"IF(ds = hour, array(hour - {hour_sql}, hour), array(hour))"
    holdout = means.selectExpr("symbol", "ds", "y", f"explode({cutoffs}) AS cutoff")
    combined = training.selectExpr("*", "true AS trains").unionByName(
        holdout.selectExpr("*", "false AS trains")
    )
    fold_rows = combined.filter(in_range("cutoff", start, end + MINUTE))
    folds = aggregate_series(
        fold_rows,
        key_columns,
        points=collect_points_sql("trains"),
        holdout=collect_points_sql("NOT trains"),
    )
    in_horizon = f"(point.ds - array_max(points.ds)) DIV {literal_sql(MINUTE)} BETWEEN 1 AND {FALLBACK_PERIODS}"
    trimmed_folds = folds.withColumn(
        "holdout", expr(f"filter(holdout, point -> {in_horizon})")
    )
    return trimmed_folds.filter(f"size(points) >= {MIN_POINTS} AND size(holdout) > 0")


def minute_backtest(
    ticks: DataFrame,
    symbols: DataFrame,
    start: datetime,
    end: datetime,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backtest the minute fallback for short-history symbols at each full hour from ``start`` to ``end``, inclusive.

    Each fold trains on one hour of minute data. The output has ``actual``, ``naive``, the prediction and
    ``trend_yhat`` from a fit without seasonal terms, which is equivalent to ``min_cycles=1`` on a series this short.
    """
    trend_settings = replace(settings, seasonalities=())
    folds = _build_minute_folds(ticks, symbols, start, end)
    trend_models = fit(folds, trend_settings).selectExpr(
        *folds.columns, "model AS trend_model"
    )
    columns = ["symbol", "cutoff", "ds", "training_points", "actual", "naive"]
    return (
        fit(trend_models, settings)
        .selectExpr("* EXCEPT (points)", "element_at(points, -1).y AS naive")
        .selectExpr("* EXCEPT (holdout)", "inline(holdout) AS (ds, actual)")
        .transform(predict, settings)
        .withColumns(
            {"seasonal": struct(*PREDICTION_COLUMNS), "model": col("trend_model")}
        )
        .drop(*PREDICTION_COLUMNS)
        .transform(predict, trend_settings)
        .selectExpr(*columns, "seasonal.*", "yhat AS trend_yhat")
    )


def _explode_param_values(values: Sequence[float]) -> Column:
    return explode(lit([float(value) for value in values]))


def search_prior_scales(
    ticks: DataFrame,
    symbols: DataFrame,
    cutoff: datetime,
    changepoint_scales: Sequence[float] = CHANGEPOINT_SCALES,
    seasonality_scales: Sequence[float] = SEASONALITY_SCALES,
    horizon: timedelta = DAY,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Grid-search prior scales per symbol, returning each combination's holdout RMSE. Ties favour smaller scales."""
    trials = (
        _build_folds(ticks, symbols, [cutoff], horizon)
        .withColumn(
            "changepoint_prior_scale", _explode_param_values(changepoint_scales)
        )
        .withColumn(
            "seasonality_prior_scale", _explode_param_values(seasonality_scales)
        )
    )
    rank_window = Window.partitionBy("symbol").orderBy(
        asc_nulls_last("rmse"), *PRIOR_SCALES
    )
    return (
        fit(trials, settings)
        .selectExpr("* EXCEPT (points, holdout)", "inline(holdout)")
        .transform(predict, settings)
        .groupBy("symbol", *PRIOR_SCALES, "training_points")
        .agg(
            expr("count(*) AS holdout_points"),
            expr("sqrt(avg(pow(y - yhat, 2))) AS rmse"),
        )
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )
