"""Diagnostics for fitted models: coefficients, in-sample error, decomposition and outliers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size

from tickcast.model.features import aggregate_series
from tickcast.model.fitting import fit
from tickcast.model.prediction import predict
from tickcast.model.settings import DEFAULT_SETTINGS, ModelSettings
from tickcast.operators.resample import hourly_series
from tickcast.operators.symbols import semi_join_symbols
from tickcast.rules import (
    DEFAULT_PERIODS,
    HOURLY_LOOKBACK,
    MIN_POINTS,
    PREFERRED_HOURLY_POINTS,
)


def _fit_hourly_models(
    ticks: DataFrame,
    symbols: DataFrame,
    now: datetime,
    min_points: int,
    settings: ModelSettings,
) -> DataFrame:
    series = semi_join_symbols(hourly_series(ticks, now - HOURLY_LOOKBACK), symbols)
    return fit(aggregate_series(series).filter(size("points") >= min_points), settings)


def describe_fits(
    ticks: DataFrame,
    symbols: DataFrame,
    now: datetime,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one summary row per model, including its in-sample ``rmse`` in price units.

    ``coefficients`` lists the offset, the slope, the slope change at each changepoint and the seasonal weights.
    """
    return _fit_hourly_models(ticks, symbols, now, MIN_POINTS, settings).selectExpr(
        "symbol",
        "training_points",
        "first_ds",
        "last_ds",
        "y_scale",
        "size(changepoints) AS changepoints",
        "concat(array(model.offset, model.slope), model.bends, model.weights) AS coefficients",
        "model.rmse * y_scale AS rmse",
    )


def decompose_forecast(
    ticks: DataFrame,
    symbols: DataFrame,
    now: datetime,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Decompose fitted values and the next day's forecast into trend and seasonalities. Future rows have null ``y``."""
    future_points = (
        f"transform(sequence(1, {DEFAULT_PERIODS}), "
        "step -> struct(last_ds + INTERVAL 1 HOUR * step AS ds, CAST(NULL AS DOUBLE) AS y))"
    )
    return (
        _fit_hourly_models(ticks, symbols, now, PREFERRED_HOURLY_POINTS, settings)
        .selectExpr("* EXCEPT (points)", f"inline(concat(points, {future_points}))")
        .transform(predict, settings)
        .select(
            "symbol",
            "ds",
            "y",
            "trend",
            *(seasonality.name for seasonality in settings.seasonalities),
            "yhat",
        )
    )


def flag_band_outliers(
    ticks: DataFrame,
    symbols: DataFrame,
    now: datetime,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each training point with its prediction interval and an ``outside`` flag marking outliers."""
    return (
        _fit_hourly_models(ticks, symbols, now, PREFERRED_HOURLY_POINTS, settings)
        .selectExpr("* EXCEPT (points)", "inline(points)")
        .transform(predict, settings)
        .select("symbol", "ds", "y", "yhat", "yhat_lower", "yhat_upper")
        .withColumn("outside", expr("y < yhat_lower OR y > yhat_upper"))
    )
