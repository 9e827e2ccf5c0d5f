"""Test the numerical solvers against optimality conditions and known solutions."""

from __future__ import annotations

import numpy as np
import pytest

from tickcast.model import autoregression, solver

SEASONALITIES = [(86_400, 8), (604_800, 3)]


def make_solver_inputs(
    num_points: int, step_seconds: int, seed: int
) -> tuple[np.ndarray, ...]:
    rng = np.random.default_rng(seed)
    seconds = 1_706_000_000 + step_seconds * np.sort(
        rng.choice(2 * num_points, num_points, replace=False)
    )
    t = (seconds - seconds[0]) / np.ptp(seconds)
    y = (
        0.8
        + 0.2 * np.abs(t - 0.4)
        + 0.02 * np.sin(2 * np.pi * seconds / 86_400)
        + rng.normal(0, 0.004, num_points)
    )
    last_index = 4 * num_points // 5 - 1
    changepoints = t[
        np.rint(np.linspace(0, last_index, min(25, last_index) + 1)[1:]).astype(int)
    ]
    return t, y, changepoints, solver.fourier_columns(seconds, SEASONALITIES)


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize(
    ("points", "step"),
    [(10, 60), (10, 3600), (24, 3600), (60, 60), (168, 3600), (720, 3600)],
)
def test_fit_satisfies_posterior_optimality_conditions(points, step, seed):
    t, y, changepoints, fourier_terms = make_solver_inputs(points, step, seed)
    model = solver.solve(t, y, changepoints, fourier_terms, 0.05, 10)
    hinges = np.maximum(t[:, None] - changepoints, 0)
    residual = (
        y
        - model["offset"]
        - model["slope"] * t
        - hinges @ model["bends"]
        - fourier_terms @ model["weights"]
    )
    scaled_residual = residual / model["noise"] ** 2

    assert np.sqrt(np.mean(residual**2)) == pytest.approx(model["rmse"], abs=1e-10)
    assert [scaled_residual.sum(), scaled_residual @ t] == pytest.approx(
        [model["offset"] / 25, model["slope"] / 25], abs=1e-2
    )
    assert fourier_terms.T @ scaled_residual == pytest.approx(
        model["weights"] / 100, abs=1e-2
    )
    is_active = model["bends"] != 0
    assert (hinges.T @ scaled_residual)[is_active] == pytest.approx(
        np.sign(model["bends"][is_active]) / 0.05, abs=1e-2
    )
    assert np.all(np.abs(hinges.T @ scaled_residual) <= 1 / 0.05 + 1e-2)


def test_recovers_noise_level_and_slope_change():
    model = solver.solve(*make_solver_inputs(720, 3600, 0), 0.05, 10)
    assert model["noise"] == pytest.approx(0.004, rel=0.1)
    assert [model["slope"], model["slope"] + model["bends"].sum()] == pytest.approx(
        [-0.2, 0.2], abs=0.03
    )


def test_fit_matches_least_squares_without_changepoints_or_seasonality():
    t, y, *_ = make_solver_inputs(200, 3600, 1)
    model = solver.solve(t, y, np.empty(0), np.empty((200, 0)), 0.05, 10)
    assert [model["slope"], model["offset"]] == pytest.approx(
        np.polyfit(t, y, 1), abs=1e-5
    )


def test_min_cycles_disables_seasonalities_longer_than_series():
    columns = solver.fourier_columns(3600 * np.arange(48), SEASONALITIES, min_cycles=1)
    assert columns[:, :16].any(axis=0).all() and not columns[:, 16:].any()


@pytest.mark.parametrize(
    "train", [autoregression.train_linear, autoregression.train_network]
)
def test_autoregressive_models_extrapolate_daily_seasonality(train):
    levels = 100 + 0.05 * np.arange(744) + 3 * np.sin(2 * np.pi * np.arange(744) / 24)
    assert autoregression.forecast_recursively(
        levels[:720], 24, train
    ) == pytest.approx(levels[720:], rel=0.002)
    assert (
        list(autoregression.forecast_recursively(np.full(30, 0.1), 3, train))
        == [0.1] * 3
    )
