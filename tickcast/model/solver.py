"""Penalised least-squares solver for one scaled series. It runs inside Spark tasks and depends only on NumPy.

The priors are normal on the offset, the slope and the seasonal weights, Laplace on the slope changes, and
half-normal on the noise level.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

LINE_PRIOR_SCALE = 5.0
NOISE_PRIOR_SCALE = 0.5

# The tolerance for treating a series as constant, and the noise floor otherwise. Both are relative to its maximum.
FLAT = 1e-13
MIN_NOISE = 1e-6

MAX_NOISE_UPDATES = 50
NOISE_TOLERANCE = 1e-6


def fourier_columns(
    seconds: np.ndarray, seasonalities: Sequence[tuple[int, int]], min_cycles: float = 0
) -> np.ndarray:
    """Build Fourier features: a sine and then a cosine column per harmonic of each ``(period in seconds, order)``.

    If the series spans fewer than ``min_cycles`` periods, that seasonality gets zero columns and hence zero weights.
    """
    blocks = [np.empty((len(seconds), 0))]
    for period, order in seasonalities:
        angles = np.outer(
            2 * np.pi * (seconds % period) / period, np.arange(1, order + 1)
        )
        features = np.stack([np.sin(angles), np.cos(angles)], axis=2).reshape(
            len(seconds), -1
        )
        blocks.append(
            features
            if np.ptp(seconds) >= min_cycles * period
            else np.zeros_like(features)
        )
    return np.hstack(blocks)


def solve_lasso(
    gram: np.ndarray, target: np.ndarray, penalty: float, start: np.ndarray
) -> np.ndarray:
    """Minimise ``w'Gw / 2 - target'w + penalty * |w|_1`` with an active-set method, warm-started from ``start``.

    Neighbouring changepoints are almost collinear, so coordinate descent would converge slowly.
    """
    weights, signs = start.copy(), np.sign(start)
    for _ in range(20 * len(target)):
        active = np.flatnonzero(signs)
        candidate = np.zeros_like(weights)
        candidate[active] = np.linalg.solve(
            gram[active][:, active], target[active] - penalty * signs[active]
        )
        sign_flips = np.flatnonzero(candidate * signs < 0)
        if sign_flips.size:
            step_sizes = weights[sign_flips] / (
                weights[sign_flips] - candidate[sign_flips]
            )
            weights += step_sizes.min() * (candidate - weights)
            leaving_index = sign_flips[step_sizes.argmin()]
            weights[leaving_index] = signs[leaving_index] = 0
            continue
        weights = candidate
        neg_gradient = np.where(signs == 0, target - gram @ weights, 0)
        entering_index = np.abs(neg_gradient).argmax()
        if abs(neg_gradient[entering_index]) <= penalty:
            break
        signs[entering_index] = np.sign(neg_gradient[entering_index])
    return weights


def solve(
    t: np.ndarray,
    y: np.ndarray,
    changepoints: np.ndarray,
    terms: np.ndarray,
    changepoint_scale: float,
    term_scale: float,
) -> dict:
    """Fit ``y = offset + slope * t + bends . max(t - changepoints, 0) + weights . terms + noise``.

    Alternates between the maximum a posteriori (MAP) coefficients and the noise variance. The variance estimate is
    corrected for the fit's effective degrees of freedom, or it would collapse to zero on short series. A single
    singular value decomposition eliminates the coefficients with normal priors at every noise level, leaving a
    lasso problem with one slope change (``bends``) per changepoint.
    """
    if not (np.isfinite(y).all() and np.isfinite(terms).all()):
        raise ValueError("the series holds values that are not finite")
    slope_changes = np.zeros(len(changepoints))
    if np.ptp(y) <= FLAT:
        return _build_model_params(
            np.r_[np.median(y), 0, np.zeros(terms.shape[1])], slope_changes, FLAT, 0.0
        )

    prior_scales = np.r_[
        LINE_PRIOR_SCALE, LINE_PRIOR_SCALE, np.full(terms.shape[1], term_scale)
    ]
    u, s, vt = np.linalg.svd(
        np.column_stack([np.ones_like(t), t, terms]) * prior_scales, full_matrices=False
    )
    hinges_and_y = np.column_stack([np.maximum(t[:, None] - changepoints, 0), y])
    projected = u.T @ hinges_and_y
    residuals = hinges_and_y - u @ projected
    residual_gram = residuals.T @ residuals

    next_variance = max(y.var(), MIN_NOISE**2)
    for _ in range(MAX_NOISE_UPDATES):
        variance = next_variance
        shrinkage = variance / (s**2 + variance)
        gram = residual_gram + projected.T @ (shrinkage[:, None] * projected)
        slope_changes = solve_lasso(
            gram[:-1, :-1], gram[:-1, -1], variance / changepoint_scale, slope_changes
        )
        resid_coefs = np.append(-slope_changes, 1)
        squared_error = np.sum((residuals @ resid_coefs) ** 2) + np.sum(
            (shrinkage * (projected @ resid_coefs)) ** 2
        )
        next_variance = _estimate_noise_variance(
            squared_error, len(y) - len(s) + shrinkage.sum()
        )
        if abs(next_variance - variance) <= NOISE_TOLERANCE * variance:
            break

    ridge_coefs = prior_scales * (
        vt.T @ (s / (s**2 + variance) * (projected @ resid_coefs))
    )
    return _build_model_params(
        ridge_coefs, slope_changes, np.sqrt(variance), np.sqrt(squared_error / len(y))
    )


def _estimate_noise_variance(squared_error: float, dof: float) -> float:
    """Return the MAP variance ``v``, floored at ``MIN_NOISE**2``.

    Solves ``(v / NOISE_PRIOR_SCALE)**2 + dof * v = squared_error`` for ``dof`` residual degrees of freedom.
    """
    root = (
        2
        * squared_error
        / (dof + np.sqrt(dof**2 + 4 * squared_error / NOISE_PRIOR_SCALE**2))
    )
    return max(root, MIN_NOISE**2)


def _build_model_params(
    smooth: np.ndarray, bends: np.ndarray, noise: float, rmse: float
) -> dict:
    offset = smooth[0]
    slope = smooth[1]
    weights = smooth[2:]
    return {
        "offset": offset,
        "slope": slope,
        "bends": bends,
        "weights": weights,
        "noise": noise,
        "rmse": rmse,
    }
