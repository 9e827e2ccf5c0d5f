"""Weighted ensemble of the trend-and-seasonality, autoregressive and neural network forecasts.

Each model is fitted twice per symbol: once with the last day of points held out to measure its error, and once on the
full series. The final forecasts are weighted by inverse holdout MSE, so a model that performs poorly on a symbol is
down-weighted for that symbol.
"""

from __future__ import annotations

from datetime import datetime

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, expr, lit, pandas_udf, size, sqrt

from tickcast.functions.times import HOUR, SECOND
from tickcast.model import autoregression
from tickcast.model.features import aggregate_series
from tickcast.model.fitting import fit
from tickcast.model.prediction import with_forecast
from tickcast.model.settings import DEFAULT_SETTINGS, ModelSettings
from tickcast.operators.columns import with_costly_columns
from tickcast.operators.resample import hourly_series
from tickcast.operators.symbols import semi_join_symbols
from tickcast.rules import DEFAULT_PERIODS, HOURLY_LOOKBACK, PREFERRED_HOURLY_POINTS

cloudpickle.register_pickle_by_value(autoregression)

MEMBERS = ("seasonal", "autoregressive", "neural")

HOUR_SECONDS = HOUR // SECOND

# Errors below this fraction of the price level are treated as equal, so models with zero error share the weight.
ERROR_FLOOR = 1e-9


def _make_lag_models_udf():
    """Build a pandas UDF for the autoregressive and neural models, which require evenly spaced values."""

    def forecast_batch(offsets, values):
        rows = []
        for offset_seconds, y in zip(offsets, values):
            levels = autoregression.interpolate_gaps(offset_seconds // HOUR_SECONDS, y)
            trainers = (autoregression.train_linear, autoregression.train_network)
            rows.append(
                [
                    autoregression.forecast_recursively(levels, DEFAULT_PERIODS, train)
                    for train in trainers
                ]
            )
        return pd.DataFrame(rows, columns=["autoregressive", "neural"])

    return pandas_udf(
        forecast_batch, "autoregressive array<double>, neural array<double>"
    )


def _compute_member_forecasts(
    aggregated: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Return each model's forecast per symbol and hour, for the validation fit (with ``actual``) and the final fit."""
    train_size = f"size(points) - {DEFAULT_PERIODS}"
    folds = aggregated.selectExpr(
        "*",
        f"explode(IF({train_size} >= {PREFERRED_HOURLY_POINTS}, array(false, true), array(true))) AS is_final",
    ).selectExpr(
        "symbol",
        "is_final",
        f"IF(is_final, points, slice(points, 1, {train_size})) AS points",
        f"map_from_entries(slice(points, -{DEFAULT_PERIODS}, {DEFAULT_PERIODS})) AS last_day",
    )
    lag_forecasts = _make_lag_models_udf()(
        expr("transform(points.ds, ds -> CAST(ds - last_ds AS BIGINT))"), "points.y"
    )
    return (
        fit(folds, settings)
        .transform(with_costly_columns, lag_forecasts.alias("lagged"))
        .transform(with_forecast, str(DEFAULT_PERIODS), str(HOUR_SECONDS), settings)
        .selectExpr("*", "posexplode(forecast) AS (i, point)")
        .selectExpr(
            "symbol",
            "is_final",
            "training_points",
            "y_scale",
            "point.ds AS forecast_time",
            "last_day[point.ds] AS actual",
            "point.yhat_upper - point.yhat AS seasonal_margin",
            "point.yhat AS seasonal_price",
            "lagged.autoregressive[i] AS autoregressive_price",
            "lagged.neural[i] AS neural_price",
        )
    )


def forecast_with_ensemble(
    ticks: DataFrame,
    symbols: DataFrame,
    now: datetime,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the 24-hour ensemble forecast per symbol, with prediction intervals and each model's price and weight.

    Intervals are based on the ensemble's holdout RMSE. A series too short for a one-day holdout is also too short for
    weekly seasonality, so it falls back to the mean of the other two models and the seasonal model's interval width.
    """
    series = semi_join_symbols(hourly_series(ticks, now - HOURLY_LOOKBACK), symbols)
    member_forecasts = _compute_member_forecasts(
        aggregate_series(series).where(size("points") >= PREFERRED_HOURLY_POINTS),
        settings,
    )
    symbol_window = (
        Window.partitionBy("symbol")
        .orderBy("is_final", "forecast_time")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    weights = {
        f"{name}_weight": coalesce(
            1
            / (
                expr(f"avg(pow(({name}_price - actual) / y_scale, 2))").over(
                    symbol_window
                )
                + ERROR_FLOOR**2
            ),
            lit(float(name != "seasonal")),
        )
        for name in MEMBERS
    }
    holdout_rmse = sqrt(
        expr("avg(pow(predicted_price - actual, 2))").over(symbol_window)
    )
    return (
        member_forecasts.withColumns(weights)
        .withColumns(
            {weight: expr(f"{weight} / ({' + '.join(weights)})") for weight in weights}
        )
        .withColumn(
            "predicted_price",
            expr(" + ".join(f"{name}_weight * {name}_price" for name in MEMBERS)),
        )
        .withColumn(
            "margin",
            coalesce(holdout_rmse * settings.interval_deviations, "seasonal_margin"),
        )
        .where("is_final")
        .selectExpr(
            "symbol",
            "forecast_time",
            "training_points",
            "predicted_price",
            "predicted_price - margin AS lower_bound",
            "predicted_price + margin AS upper_bound",
            *(f"{name}_price" for name in MEMBERS),
            *weights,
        )
    )
