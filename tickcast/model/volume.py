"""Forecasts that use trading volume as an additional regressor.

Volume is lagged by one day so that it is available for every hour of a day-ahead forecast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, last, size

from tickcast.functions.times import HOUR, MICROSECOND, bucket_start, shift_time
from tickcast.model.features import aggregate_series, collect_points_sql
from tickcast.model.fitting import fit
from tickcast.model.prediction import predict
from tickcast.model.settings import DEFAULT_SETTINGS, ModelSettings
from tickcast.operators.resample import hourly_series
from tickcast.operators.symbols import semi_join_symbols
from tickcast.rules import DEFAULT_PERIODS, HOURLY_LOOKBACK, PREFERRED_HOURLY_POINTS

VOLUME_LAG = DEFAULT_PERIODS * HOUR


def _build_lagged_volume_series(ticks: DataFrame, now: datetime) -> DataFrame:
    """Return each training and forecast hour with the latest volume as of one day before that hour starts."""
    volumes = (
        ticks.filter("volume IS NOT NULL")
        .withColumn(
            "usable_from", shift_time("event_time", VOLUME_LAG + HOUR - MICROSECOND)
        )
        .groupBy("symbol", bucket_start("usable_from", HOUR).alias("ds"))
        .agg(expr("max_by(volume, event_time) AS volume"))
    )
    symbol_window = Window.partitionBy("symbol")
    steps = f"sequence(0, IF(y IS NOT NULL AND ds = last_ds, {DEFAULT_PERIODS}, 0))"
    return (
        hourly_series(ticks, now - HOURLY_LOOKBACK)
        .unionByName(volumes, allowMissingColumns=True)
        .withColumn("last_ds", expr("max(IF(y IS NULL, NULL, ds))").over(symbol_window))
        .selectExpr("*", f"explode({steps}) AS step")
        .selectExpr(
            "symbol",
            "ds + INTERVAL 1 HOUR * step AS ds",
            "IF(step = 0, y, NULL) AS y",
            "volume",
        )
        .withColumn(
            "lagged_volume",
            last("volume", ignorenulls=True).over(symbol_window.orderBy("ds")),
        )
        .filter("volume IS NULL AND lagged_volume IS NOT NULL")
    )


def forecast_with_volume(
    ticks: DataFrame,
    symbols: DataFrame,
    now: datetime,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast the next 24 hours per symbol. ``volume_coefficient`` is the price change per unit of lagged volume."""
    aggregated = aggregate_series(
        semi_join_symbols(_build_lagged_volume_series(ticks, now), symbols),
        points=collect_points_sql(
            "y IS NOT NULL", "ds, y, CAST(lagged_volume AS DOUBLE) AS x"
        ),
        future=collect_points_sql("y IS NULL", "ds, lagged_volume"),
    )
    # Summing the sorted array makes the mean and standard deviation deterministic. Subtracting the first value
    # ensures that a constant series has exactly zero variance.
    mean = "points[0].x + aggregate(points.x, 0D, (s, x) -> s + (x - points[0].x)) / size(points)"
    stddev = "sqrt(aggregate(points.x, 0D, (s, x) -> s + pow(x - centre, 2)) / (size(points) - 1))"
    standardised = (
        aggregated.filter(size("points") >= PREFERRED_HOURLY_POINTS)
        .withColumn("centre", expr(mean))
        .withColumn("spread", expr(stddev))
        .withColumn(
            "regressor",
            expr("transform(points.x, x -> IF(spread > 0, (x - centre) / spread, 0))"),
        )
    )
    coefficient = "IF(spread > 0, element_at(model.weights, -1) * y_scale / spread, 0)"
    return (
        fit(standardised, settings, regressors=("regressor",))
        .selectExpr(
            "* EXCEPT (points, regressor, future)",
            f"{coefficient} AS volume_coefficient",
            "inline(future)",
        )
        .transform(
            predict, settings, extra="volume_coefficient * (lagged_volume - centre)"
        )
        .selectExpr(
            "symbol",
            "ds AS forecast_time",
            "training_points",
            "lagged_volume",
            "volume_coefficient",
            "yhat AS predicted_price",
            "yhat_lower AS lower_bound",
            "yhat_upper AS upper_bound",
        )
    )
