"""Calibrate prediction intervals to their nominal coverage with split conformal prediction (Lei et al., 2018).

The model assumes independent errors, but prices drift, so its intervals are too narrow out of sample. A backtest
estimates a correction factor for each lead time. Errors are normalized by each forecast's interval half-width, so
symbols can be pooled regardless of price and volatility.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx, size

from tickcast.functions.times import DAY, HOUR
from tickcast.model.features import aggregate_series, collect_points_sql
from tickcast.model.fitting import fit
from tickcast.model.prediction import with_forecast
from tickcast.model.settings import DEFAULT_SETTINGS, ModelSettings
from tickcast.model.validation import backtest, daily_cutoffs
from tickcast.operators.resample import hourly_series
from tickcast.operators.symbols import semi_join_symbols
from tickcast.rules import HOURLY_LOOKBACK, PREFERRED_HOURLY_POINTS
from tickcast.sources.scratch import materialize

CALIBRATION_DAYS = 3


def compute_calibration_factors(
    backtest_results: DataFrame, coverage: float
) -> DataFrame:
    """Return ``lead_hours, stretch``, where ``stretch`` scales the intervals to achieve ``coverage`` in the backtest.

    The quantile is approximated with a mergeable sketch to avoid collecting all rows for a lead time in one task.
    Rows with a zero or null interval half-width are ignored.
    """
    normalized_error = "try_divide(abs(actual - yhat), yhat_upper - yhat)"
    return backtest_results.groupBy("lead_hours").agg(
        percentile_approx(expr(normalized_error), coverage).alias("stretch")
    )


def calibrated_forecast(
    ticks: DataFrame,
    symbols: DataFrame,
    now: datetime,
    days: int = CALIBRATION_DAYS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast the next 24 hours per symbol, with prediction intervals calibrated on a backtest of the last ``days``.

    Point forecasts are unchanged. Lead times with no backtest data get a null ``stretch`` and uncalibrated intervals.
    """
    backtest_results = backtest(
        ticks, symbols, daily_cutoffs(now, days), settings=settings
    )
    factors = materialize(
        compute_calibration_factors(backtest_results, settings.interval_width),
        "stretches",
    )
    series = aggregate_series(
        semi_join_symbols(hourly_series(ticks, now - HOURLY_LOOKBACK), symbols),
        points=collect_points_sql("true"),
    )
    models = fit(series.filter(size("points") >= PREFERRED_HOURLY_POINTS), settings)
    margin = "(yhat_upper - yhat) * coalesce(stretch, 1)"
    return (
        with_forecast(models, str(DAY // HOUR), str(HOUR.seconds), settings)
        .selectExpr("symbol", "posexplode(forecast) AS (step, point)")
        .selectExpr("symbol", "step + 1L AS lead_hours", "point.*")
        .join(factors, "lead_hours", "left")
        .selectExpr(
            "symbol",
            "ds AS forecast_time",
            "lead_hours",
            "stretch",
            "yhat AS predicted_price",
            f"yhat - {margin} AS lower_bound",
            f"yhat + {margin} AS upper_bound",
        )
    )
