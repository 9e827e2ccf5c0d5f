"""Queries for fitting, diagnosing, validating and extending the forecasting model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast.functions.times import DAY, HOUR
from tickcast.model import calibration, diagnostics, ensemble, validation, volume
from tickcast.queries.defaults import NOW
from tickcast.sources.snapshot import Snapshot

_CUTOFFS = validation.daily_cutoffs(NOW, 3)


def model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per tracked symbol and return its coefficients and residual error."""
    data = Snapshot(spark, data_dir)
    return diagnostics.describe_fits(data.ticks, data.symbols, NOW)


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each symbol's fitted values and day-ahead forecast into trend, daily and weekly components."""
    data = Snapshot(spark, data_dir)
    return diagnostics.decompose_forecast(data.ticks, data.symbols, NOW)


def fitted_band_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's in-sample 80% prediction interval and flag the hours outside it."""
    data = Snapshot(spark, data_dir)
    return diagnostics.flag_band_outliers(data.ticks, data.symbols, NOW)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest day-ahead forecasts against actuals, refitting at the start of each of the last three days."""
    data = Snapshot(spark, data_dir)
    return validation.backtest(data.ticks, data.symbols, _CUTOFFS).drop("lead_hours")


def backtest_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the backtest per lead hour on interval coverage and win rate against a naive last-price baseline."""
    data = Snapshot(spark, data_dir)
    return validation.score_backtest(
        validation.backtest(data.ticks, data.symbols, _CUTOFFS)
    )


def calibrated_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead forecasts with prediction intervals calibrated to 80% coverage over the last three days."""
    data = Snapshot(spark, data_dir)
    return calibration.calibrated_forecast(data.ticks, data.symbols, NOW)


def minute_fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest hour-ahead minute forecasts at hourly cutoffs over the last day, with and without seasonality."""
    data = Snapshot(spark, data_dir)
    return validation.minute_backtest(data.ticks, data.symbols, NOW - DAY, NOW - HOUR)


def prior_scale_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search nine combinations of the two prior scales per symbol, scoring each on the last day."""
    data = Snapshot(spark, data_dir)
    return validation.search_prior_scales(data.ticks, data.symbols, NOW - DAY)


def forecast_with_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead forecasts using each symbol's trading volume, lagged by one day, as an extra regressor."""
    data = Snapshot(spark, data_dir)
    return volume.forecast_with_volume(data.ticks, data.symbols, NOW)


def forecast_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a day-ahead ensemble of seasonal, autoregressive and neural forecasts, weighted by holdout error."""
    data = Snapshot(spark, data_dir)
    return ensemble.forecast_with_ensemble(data.ticks, data.symbols, NOW)
