"""Fit one model per aggregated series in a single Spark stage."""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pandas_udf

from tickcast.model import solver
from tickcast.model.features import with_scales_and_changepoints
from tickcast.model.settings import DEFAULT_SETTINGS, ModelSettings
from tickcast.operators.columns import with_costly_columns

# Pickle the solver by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(solver)

# Schema of a fitted model, in scaled units: time spans [0, 1] and the largest absolute price is 1.
MODEL_FIELDS = {
    "offset": "double",
    "slope": "double",
    "bends": "array<double>",
    "weights": "array<double>",
    "noise": "double",
    "rmse": "double",
}

PRIOR_SCALES = ("changepoint_prior_scale", "seasonality_prior_scale")


def _make_fit_udf(settings: ModelSettings):
    """Build a pandas UDF that fits a model to each series' arrays.

    The closure captures only plain values, so executors do not need this package installed.
    """
    seasonalities = [
        (seasonality.period_seconds, seasonality.order)
        for seasonality in settings.seasonalities
    ]
    min_cycles = settings.min_cycles

    def fit_series(
        seconds,
        y,
        y_scale,
        changepoints,
        changepoint_scale,
        seasonality_scale,
        *regressors,
    ) -> dict:
        if seconds is None or len(seconds) < 2:
            return dict.fromkeys(MODEL_FIELDS)
        try:
            t = (seconds - seconds[0]) / (seconds[-1] - seconds[0])
            features = np.column_stack(
                [
                    solver.fourier_columns(seconds, seasonalities, min_cycles),
                    *regressors,
                ]
            )
            return solver.solve(
                t,
                y / y_scale,
                changepoints,
                features,
                changepoint_scale,
                seasonality_scale,
            )
        except (ArithmeticError, ValueError) as error:
            logging.getLogger("tickcast").warning(
                "A series could not be fitted: %s", error
            )
            return dict.fromkeys(MODEL_FIELDS)

    def fit_batch(*columns):
        return pd.DataFrame(
            [fit_series(*row) for row in zip(*columns)],
            columns=list(MODEL_FIELDS),
            dtype=object,
        )

    return pandas_udf(
        fit_batch,
        ", ".join(f"{name} {data_type}" for name, data_type in MODEL_FIELDS.items()),
    )


def fit(
    aggregated: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    regressors: tuple[str, ...] = (),
) -> DataFrame:
    """Add scaling parameters, changepoints and the fitted ``model`` to each aggregated series.

    Other columns pass through. A series that fails to fit gets null model fields without affecting other series.
    Columns named in ``PRIOR_SCALES`` override the settings per row. ``regressors`` names array columns with one
    standardized value per point; their weights are appended after the seasonal weights.
    """
    prior_scales = [
        name if name in aggregated.columns else lit(float(getattr(settings, name)))
        for name in PRIOR_SCALES
    ]
    model = _make_fit_udf(settings)(
        "seconds", "points.y", "y_scale", "changepoints", *prior_scales, *regressors
    )
    return with_costly_columns(
        with_scales_and_changepoints(aggregated, settings), model.alias("model")
    ).drop("seconds")
