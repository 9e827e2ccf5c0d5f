"""Test the forecast model on synthetic series and on holdout periods of the sample data."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import MarketData
from tests.builders import (
    at,
    dec,
    export_tables,
    make_hourly_ticks,
    line_and_wave,
    make_symbols_df,
    symbol,
    table,
)
from tests.comparison import assert_same_rows, query_duckdb, collect_rows
from tickcast import schemas
from tickcast.functions.times import HOUR, MICROSECOND, MINUTE, in_range
from tickcast.model import (
    autoregression,
    calibration,
    diagnostics,
    ensemble,
    prediction,
    tasks,
    validation,
)
from tickcast.model.settings import ModelSettings, Seasonality
from tickcast.queries import models
from tickcast.queries.defaults import NOW
from tickcast.queries.sql_parts import HOURLY_POINTS
from tickcast.sources.snapshot import Snapshot

TRACKED_POINTS_SQL = (
    f"(SELECT * FROM {HOURLY_POINTS} SEMI JOIN tracked_symbols USING (symbol))"
)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def load_tracked_series(data_dir: str, min_points: int) -> dict[str, pd.Series]:
    points = pd.DataFrame(
        query_duckdb(data_dir, f"FROM {TRACKED_POINTS_SQL} ORDER BY ds")
    )
    return {
        name: rows.set_index("ds").y
        for name, rows in points.groupby("symbol")
        if len(rows) >= min_points
    }


@pytest.fixture(scope="module")
def known_dir(spark, tmp_path_factory) -> str:
    volumes = np.random.default_rng(3).uniform(100, 200, 720)
    series = {
        "WAVE": line_and_wave,
        "FLAT": lambda _: 0.00001234,
        "FALLING": lambda hour: 725.0 - hour,
        # Ticks occur at half past, so the latest tick at least a day before the start of an hour is at lag 25.
        "DRIVEN": lambda hour: 50 + 0.25 * volumes[hour - 25],
    }
    ticks = [
        row | {"volume": dec(volume)}
        for name, price_fn in series.items()
        for row, volume in zip(make_hourly_ticks(name, 720, price_fn), volumes)
    ]
    return export_tables(
        tmp_path_factory.mktemp("known"),
        coin_ticks=ticks,
        tracked_symbols=[symbol(n, True) for n in series],
    )


def test_fit_metadata_matches_series_and_rmse_is_no_worse_than_linear_fit(
    spark, data_dir
):
    series = load_tracked_series(data_dir, 10)
    fits = collect_rows(models.model_fit(spark, data_dir))
    assert sorted(fit["symbol"] for fit in fits) == sorted(series)
    for fit in fits:
        y = series[fit["symbol"]]
        hours = (y.index - y.index[0]).total_seconds() / 3600
        linear_rmse = np.sqrt(
            np.mean((np.polyval(np.polyfit(hours, y, 1), hours) - y.to_numpy()) ** 2)
        )
        assert (fit["training_points"], fit["first_ds"], fit["last_ds"]) == (
            len(y),
            y.index[0],
            y.index[-1],
        )
        assert fit["y_scale"] == pytest.approx(y.abs().max() or 1)
        assert fit["changepoints"] == min(25, 4 * len(y) // 5 - 1)
        assert (
            len(fit["coefficients"]) == 24 + fit["changepoints"]
            and np.isfinite(fit["coefficients"]).all()
        )
        assert fit["rmse"] <= 1.05 * linear_rmse + 1e-4 * fit["y_scale"]


def test_fit_is_independent_of_other_symbols_and_row_order(spark, sample_dir):
    data = Snapshot(spark, sample_dir)
    single_fit = diagnostics.describe_fits(
        data.ticks.repartition(7), make_symbols_df("KORVAUSD"), NOW
    )
    all_fits = collect_rows(models.model_fit(spark, sample_dir))
    assert collect_rows(single_fit) == [
        row for row in all_fits if row["symbol"] == "KORVAUSD"
    ]


def test_components_are_additive_and_periodic_and_match_solver_rmse(spark, sample_dir):
    rmse_by_symbol = {
        row["symbol"]: row["rmse"]
        for row in collect_rows(models.model_fit(spark, sample_dir))
    }
    components = to_pandas(models.forecast_components(spark, sample_dir))
    series = load_tracked_series(sample_dir, 24)
    assert set(components.symbol) == set(series)
    for name, rows in components.sort_values("ds").groupby("symbol"):
        tolerance = 1e-9 * series[name].max()
        future = rows[rows.y.isna()]
        assert (len(rows), len(future)) == (len(series[name]) + 24, 24)
        assert (
            np.abs(rows.trend + rows.daily + rows.weekly - rows.yhat).max() <= tolerance
        )
        assert rows.groupby(rows.ds.dt.hour).daily.nunique().max() == 1
        assert (
            rows.groupby([rows.ds.dt.weekday, rows.ds.dt.hour]).weekly.nunique().max()
            == 1
        )
        assert np.abs(np.diff(future.trend, 2)).max() <= tolerance
        assert math.sqrt(((rows.y - rows.yhat) ** 2).mean()) == pytest.approx(
            rmse_by_symbol[name], abs=tolerance
        )


def test_outlier_rate_is_about_20_percent_and_zero_for_constant_series(
    spark, sample_dir, odd_dir
):
    points = to_pandas(models.fitted_band_outliers(spark, sample_dir))
    long_nonconstant = points.groupby("symbol").filter(
        lambda rows: len(rows) >= 168 and rows.y.nunique() > 1
    )
    assert 0.1 <= long_nonconstant.outside.mean() <= 0.3
    assert (
        points.outside
        == ((points.y < points.yhat_lower) | (points.y > points.yhat_upper))
    ).all()
    constant = to_pandas(
        models.fitted_band_outliers(spark, odd_dir).where(
            "symbol IN ('FLATUSD', 'ZEROUSD')"
        )
    )
    assert len(constant) == 85 and not constant.outside.any()


def test_backtest_beats_naive_baseline(spark, sample_dir):
    rows = to_pandas(models.forecast_backtest(spark, sample_dir)).query(
        "actual != 0 and training_points >= 168"
    )
    assert ((rows.yhat / rows.actual - 1).abs().median()) < (
        (rows.naive / rows.actual - 1).abs().median()
    )


def test_backtest_trains_strictly_before_each_cutoff(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """
        WITH points AS (
            SELECT symbol, date_trunc('hour', event_time) AS ds, avg(price) AS y,
                   unnest(['2024-01-26', '2024-01-27', '2024-01-28']::TIMESTAMP[]) AS cutoff
            FROM coin_ticks SEMI JOIN tracked_symbols USING (symbol) GROUP BY 1, 2),
        training AS (
            SELECT symbol, cutoff, count(*) AS training_points, arg_max(y, ds) AS naive FROM points
            WHERE ds < cutoff AND ds >= cutoff - INTERVAL 30 DAY GROUP BY ALL HAVING count(*) >= 24)
        SELECT symbol, cutoff, ds, training_points, y AS actual, naive FROM points JOIN training USING (symbol, cutoff)
        WHERE ds >= cutoff AND ds < cutoff + INTERVAL 1 DAY
        """,
    )
    result = models.forecast_backtest(spark, data_dir).where(
        "yhat BETWEEN yhat_lower AND yhat_upper"
    )
    assert_same_rows(
        collect_rows(result.drop("yhat", "yhat_lower", "yhat_upper")), expected
    )


def test_backtest_does_not_leak_future_ticks(spark):
    def run_backtest(shock: float) -> list[dict]:
        ticks = table(
            schemas.TICKS_SCHEMA,
            make_hourly_ticks(
                "A", 200, lambda hour: 9 + math.sin(hour**2) + shock * (hour >= 176)
            ),
        )
        return collect_rows(
            validation.backtest(ticks, make_symbols_df("A"), [at(days=-1)]).drop(
                "actual"
            )
        )

    assert run_backtest(0) == run_backtest(50) != []
    with pytest.raises(ValueError, match="full hours"):
        validation.backtest(
            table(schemas.TICKS_SCHEMA, []), make_symbols_df("A"), [at(minutes=-30)]
        )


def test_grid_search_selects_one_best_trial_that_usually_beats_naive_baseline(
    spark, sample_dir
):
    trials = to_pandas(models.prior_scale_search(spark, sample_dir))
    holdout = to_pandas(models.forecast_backtest(spark, sample_dir))
    holdout = holdout[holdout.cutoff == at(days=-1)].set_index("symbol")
    beats_naive = []
    for name, rows in trials.groupby("symbol"):
        ranked = rows.sort_values(
            ["rmse", "changepoint_prior_scale", "seasonality_prior_scale"]
        )
        holdout_day = holdout.loc[[name]]
        default_trial = rows.query(
            "changepoint_prior_scale == 0.05 and seasonality_prior_scale == 10"
        ).iloc[0]
        assert list(ranked.is_best) == [True] + [False] * 8
        assert default_trial.holdout_points == len(holdout_day)
        assert default_trial.rmse == pytest.approx(
            math.sqrt(((holdout_day.yhat - holdout_day.actual) ** 2).mean())
        )
        if default_trial.training_points >= 168:
            beats_naive.append(
                ranked.rmse.iloc[0]
                < math.sqrt(((holdout_day.naive - holdout_day.actual) ** 2).mean())
            )
    assert np.mean(beats_naive) > 0.5


def test_recovers_volume_coefficient(spark, known_dir):
    rows = (
        models.forecast_with_volume(spark, known_dir)
        .where("symbol = 'DRIVEN'")
        .collect()
    )
    assert [row.volume_coefficient for row in rows] == pytest.approx([0.25] * 24)
    expected = [50 + 0.25 * float(row.lagged_volume) for row in rows]
    assert [row.predicted_price for row in rows] == pytest.approx(expected)


def test_lagged_volume_is_latest_value_at_least_one_day_old(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        f"""
        WITH volumes AS (
            SELECT symbol, event_time + INTERVAL 1 DAY AS ds, volume FROM coin_ticks WHERE volume IS NOT NULL),
        future AS (
            SELECT symbol, count(*) AS training_points, max(ds) + to_hours(unnest(range(1, 25))) AS ds
            FROM {TRACKED_POINTS_SQL} ASOF JOIN volumes USING (symbol, ds) GROUP BY symbol HAVING count(*) >= 24)
        SELECT symbol, ds AS forecast_time, training_points, volume AS lagged_volume
        FROM future ASOF JOIN volumes USING (symbol, ds)
        """,
    )
    result = models.forecast_with_volume(spark, data_dir).where(
        "predicted_price BETWEEN lower_bound AND upper_bound"
    )
    assert_same_rows(collect_rows(result.select(*expected[0])), expected)


def test_ensemble_beats_naive_baseline_on_holdout_day(spark, sample_dir):
    data = Snapshot(spark, sample_dir)
    cutoff = at(days=-1)
    forecast = ensemble.forecast_with_ensemble(
        data.ticks.where(in_range("event_time", end=cutoff)), data.symbols, cutoff
    )
    holdout = validation.backtest(data.ticks, data.symbols, [cutoff]).withColumnRenamed(
        "ds", "forecast_time"
    )
    rows = to_pandas(
        forecast.join(holdout.drop("training_points"), ["symbol", "forecast_time"])
    )
    assert list(rows.filter(like="_weight").sum(axis=1)) == pytest.approx(
        [1] * len(rows)
    )
    assert (rows.predicted_price / rows.actual - 1).abs().median() < (
        rows.naive / rows.actual - 1
    ).abs().median()


def test_scorecard_aggregates_backtest_by_lead_time(spark, data_dir):
    backtest = to_pandas(models.forecast_backtest(spark, data_dir))
    series = load_tracked_series(data_dir, 1)
    last_training_times = [
        series[row.symbol].loc[: row.cutoff - HOUR].index[-1]
        for row in backtest.itertuples()
    ]
    backtest["lead"] = (backtest.ds - pd.Series(last_training_times)) // HOUR
    expected = [
        {
            "lead_hours": lead,
            "points": len(rows),
            "win_percent": 100
            * (
                (rows.yhat - rows.actual).abs() < (rows.naive - rows.actual).abs()
            ).mean(),
            "within_bounds_percent": 100
            * rows.actual.between(rows.yhat_lower, rows.yhat_upper).mean(),
        }
        for lead, rows in backtest.groupby("lead")
    ]
    assert_same_rows(collect_rows(models.backtest_scorecard(spark, data_dir)), expected)


def test_calibration_factor_is_minimum_that_meets_target_coverage_per_lead_time(spark):
    errors = [(1, 2.0, error) for error in (1, -2, 3, -8, 50)] + [
        (1, 0.0, 9),
        (2, 10.0, 5),
        (3, 0.0, 1),
    ]
    rows = [
        {
            "lead_hours": lead,
            "yhat": 100.0,
            "yhat_upper": 100 + margin,
            "actual": 100.0 + error,
        }
        for lead, margin, error in errors
    ]
    backtest = table(
        "lead_hours bigint, yhat double, yhat_upper double, actual double", rows
    )
    assert dict(calibration.compute_calibration_factors(backtest, 0.8).collect()) == {
        1: 4.0,
        2: 0.5,
        3: None,
    }


def test_calibrated_bounds_are_closer_to_target_coverage_on_holdout_day(
    spark, sample_dir
):
    data = Snapshot(spark, sample_dir)
    cutoff = at(days=-1)
    training_ticks = data.ticks.where(in_range("event_time", end=cutoff))
    forecast = calibration.calibrated_forecast(training_ticks, data.symbols, cutoff)
    holdout = validation.backtest(data.ticks, data.symbols, [cutoff]).withColumnRenamed(
        "ds", "forecast_time"
    )
    rows = to_pandas(forecast.join(holdout, ["symbol", "forecast_time", "lead_hours"]))
    assert list(rows.predicted_price) == pytest.approx(list(rows.yhat))
    calibrated_coverage = rows.actual.between(rows.lower_bound, rows.upper_bound).mean()
    uncalibrated_coverage = rows.actual.between(rows.yhat_lower, rows.yhat_upper).mean()
    assert abs(calibrated_coverage - 0.8) < min(abs(uncalibrated_coverage - 0.8), 0.1)


def test_prediction_intervals_widen_by_hand_computed_margins(spark):
    model = spark.range(1).selectExpr(
        "0L AS origin",
        "7200L AS span",
        "10D AS y_scale",
        "array(0.25D, 0.5D) AS changepoints",
        "struct(1D AS offset, 0D AS slope, array(0.4D, -0.2D) AS bends, 0.1D AS noise) AS model",
    )
    # Two slope changes of mean magnitude 0.3 add 2 * 2 * 0.09 / 3 * h**3 to the 0.01 noise variance, at h = 0.5 and 1.
    margins = [1.2815515655 * 10 * math.sqrt(variance) for variance in (0.025, 0.13)]
    expected = [
        value
        for y, margin in zip((13, 14), margins)
        for value in (y, y - margin, y + margin)
    ]
    settings = ModelSettings(seasonalities=())
    forecast_df = prediction.with_forecast(model, "2", "3600", settings)
    assert [
        value for point in forecast_df.first().forecast for value in point[1:]
    ] == pytest.approx(expected)
    pointwise_df = prediction.predict(
        forecast_df.selectExpr("*", "explode(forecast.ds) AS ds"), settings
    )
    assert [
        value
        for row in pointwise_df.select(*prediction.PREDICTION_COLUMNS).collect()
        for value in row
    ] == pytest.approx(expected)


def test_gap_interpolation_preserves_all_points_before_far_future_tick():
    hours = np.array([*range(721), 10**7])
    levels = autoregression.interpolate_gaps(hours, np.arange(722.0))
    assert (
        list(levels[:721]) == list(range(721))
        and levels[-1] == 721
        and len(levels) < 750
    )


def test_minute_fallback_audit_scores_every_minute_after_each_training_hour(
    spark, sample_dir
):
    market, expected = MarketData(sample_dir), {}
    means_sql = "SELECT symbol, date_trunc('minute', event_time) AS ds, avg(price) AS y FROM coin_ticks GROUP BY ALL"
    actual = {
        (row["symbol"], row["ds"]): row["y"]
        for row in query_duckdb(sample_dir, means_sql)
    }
    for name in market.tracked:
        for cutoff in (at(hours=-hours) for hours in range(1, 25)):
            series = market.series(name, MINUTE, cutoff, 1, cutoff - MICROSECOND)
            for ds in (
                max(series) + step * MINUTE
                for step in range(1, 61)
                if len(series) >= 10
            ):
                if (name, ds) in actual:
                    expected[name, cutoff, ds] = pytest.approx(
                        (len(series), actual[name, ds], series[max(series)])
                    )
    rows = to_pandas(models.minute_fallback_audit(spark, sample_dir))
    assert {
        tuple(row[:3]): tuple(row[3:6]) for row in rows.itertuples(index=False)
    } == expected
    assert (
        len(rows) == len(expected) > 100
        and rows.yhat.between(rows.yhat_lower, rows.yhat_upper).all()
    )
    nonzero = rows[rows.actual != 0]
    trend_error, naive_error = (
        (nonzero[column] / nonzero.actual - 1).abs().median()
        for column in ("trend_yhat", "naive")
    )
    assert trend_error <= 3 * naive_error


def test_seasonalities_and_interval_width_are_configurable(spark):
    rows = make_hourly_ticks(
        "A",
        300,
        lambda hour: 9 + math.sin(2 * math.pi * hour / 36) + 0.01 * (-1) ** hour,
    )
    ticks = table(schemas.TICKS_SCHEMA, rows)
    settings = ModelSettings(
        seasonalities=(Seasonality("tidal", 1.5, 1),),
        interval_width=0.5,
        max_changepoints=0,
    )
    components = to_pandas(
        diagnostics.decompose_forecast(ticks, make_symbols_df("A"), NOW, settings)
    )
    assert components.tidal.max() == pytest.approx(1, abs=0.01)
    assert to_pandas(
        diagnostics.flag_band_outliers(ticks, make_symbols_df("A"), NOW, settings)
    ).outside.all()


def test_fit_and_overflow_failures_are_isolated_per_series(spark):
    def make_task(name: str, price_fn) -> dict:
        points = [{"ds": at(hours=hour), "y": price_fn(hour)} for hour in range(200)]
        return {"symbol": name, "period_unit": "hour", "periods": 24, "points": points}

    rows = [
        make_task("GOOD", float),
        make_task("NAN", lambda _: math.nan),
        make_task("STEEP", lambda hour: 4.9e27 * hour),
    ]
    points_type = "array<struct<ds:timestamp_ntz,y:double>>"
    schema = f"symbol string, period_unit string, periods int, points {points_type}, error string"
    results = {
        row.symbol: (row.error, len(row.forecast))
        for row in tasks.run_tasks(table(schema, rows)).collect()
    }
    assert results == {
        "GOOD": (None, 24),
        "NAN": ("Failed to create model for NAN", 0),
        "STEEP": ("Failed to generate forecast for STEEP", 0),
    }
