"""Autoregressive forecasting on the first differences of one series. Runs inside Spark tasks and needs only NumPy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Predictor = Callable[[np.ndarray], float]

MAX_LAGS = 24

# Differences beyond this multiple of the median nonzero absolute difference are treated as bad ticks and clipped.
OUTLIER_LIMIT = 5.0

RIDGE_PENALTY = 10.0

HIDDEN_UNITS = 8
EPOCHS = 150
LEARNING_RATE = 0.05
MOMENTUM = 0.9


def interpolate_gaps(steps: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Linearly interpolate ``values`` to fill the gaps between ``steps``.

    Gaps are capped at ``MAX_LAGS`` missing steps, since no lag spans more than that.
    """
    positions = np.concatenate(
        [[0], np.cumsum(np.minimum(np.diff(steps), MAX_LAGS + 1))]
    )
    return np.interp(np.arange(positions[-1] + 1), positions, values)


def train_linear(lags: np.ndarray, targets: np.ndarray) -> Predictor:
    """Fit a ridge autoregression and return its predictor."""
    weights = np.linalg.solve(
        lags.T @ lags + RIDGE_PENALTY * np.eye(lags.shape[1]), lags.T @ targets
    )
    return lambda x: x @ weights


def train_network(lags: np.ndarray, targets: np.ndarray) -> Predictor:
    """Train a neural network with one hidden layer by gradient descent, using a fixed seed for reproducibility."""
    inputs = np.column_stack([lags, np.ones(len(lags))])
    hidden_weights = np.random.default_rng(0).normal(
        0, 0.5 / np.sqrt(inputs.shape[1]), (inputs.shape[1], HIDDEN_UNITS)
    )
    output_weights = np.zeros(HIDDEN_UNITS)
    hidden_velocity = np.zeros_like(hidden_weights)
    output_velocity = np.zeros_like(output_weights)
    step_size = LEARNING_RATE / len(targets)
    for _ in range(EPOCHS):
        hidden = np.tanh(inputs @ hidden_weights)
        errors = hidden @ output_weights - targets
        hidden_grad = (
            inputs.T @ (np.outer(errors, output_weights) * (1 - hidden**2))
            + RIDGE_PENALTY * hidden_weights
        )
        output_grad = hidden.T @ errors + RIDGE_PENALTY * output_weights
        hidden_velocity = MOMENTUM * hidden_velocity - step_size * hidden_grad
        output_velocity = MOMENTUM * output_velocity - step_size * output_grad
        hidden_weights, output_weights = (
            hidden_weights + hidden_velocity,
            output_weights + output_velocity,
        )
    return lambda x: np.tanh(np.append(x, 1) @ hidden_weights) @ output_weights


def forecast_recursively(
    levels: np.ndarray,
    periods: int,
    train: Callable[[np.ndarray, np.ndarray], Predictor],
) -> np.ndarray:
    """Forecast the next ``periods`` values of evenly spaced ``levels``, reusing each predicted difference as a lag."""
    diffs = np.diff(levels)
    if not diffs.any():
        return np.full(periods, levels[-1])
    median_abs_diff = np.median(np.abs(diffs[diffs != 0]))
    scaled = np.clip(diffs / median_abs_diff, -OUTLIER_LIMIT, OUTLIER_LIMIT)
    num_lags = min(MAX_LAGS, len(scaled) // 3)
    windows = sliding_window_view(scaled, num_lags + 1)
    predictor = train(windows[:, :-1], windows[:, -1])
    for _ in range(periods):
        scaled = np.append(
            scaled,
            np.clip(predictor(scaled[-num_lags:]), -OUTLIER_LIMIT, OUTLIER_LIMIT),
        )
    return levels[-1] + median_abs_diff * np.cumsum(scaled[-periods:])
