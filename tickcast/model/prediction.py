"""Evaluate fitted models with Spark expressions. Predictions are not clipped at zero."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickcast.functions.times import epoch_seconds_sql, from_epoch_sql
from tickcast.model.features import fourier_terms_sql, scaled_time_sql
from tickcast.model.settings import DEFAULT_SETTINGS, ModelSettings
from tickcast.operators.columns import with_costly_columns

PREDICTION_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")

# Assume future slope changes have the same frequency and magnitude as in training. With S changes of mean magnitude b
# per unit of scaled time, the trend variance at horizon h is this rate, 2 * S * b**2 / 3, times h**3.
_DRIFT_SQL = "2 * pow(aggregate(model.bends, 0D, (s, bend) -> s + abs(bend)), 2) / greatest(size(model.bends), 1) / 3"


def _trend_sql(t: str) -> str:
    """Return SQL for the piecewise linear trend at scaled time ``t``, in price units."""
    hinges = (
        f"zip_with(model.bends, changepoints, (bend, c) -> bend * greatest({t} - c, 0))"
    )
    return f"y_scale * aggregate({hinges}, model.offset + model.slope * {t}, (s, hinge) -> s + hinge)"


def _seasonalities_sql(seconds: str, settings: ModelSettings) -> dict[str, str]:
    """Return SQL for each seasonal component at epoch ``seconds``, in price units, keyed by name."""
    components, weight_offset = {}, 0
    for seasonality in settings.seasonalities:
        terms = fourier_terms_sql(seconds, seasonality)
        weighted_sum = " + ".join(
            f"model.weights[{index}] * {term}"
            for index, term in enumerate(terms, weight_offset)
        )
        components[seasonality.name] = f"y_scale * ({weighted_sum})"
        weight_offset += len(terms)
    return components


def _margin_sql(t: str, drift: str, settings: ModelSettings) -> str:
    """Return SQL for the prediction interval half-width at scaled time ``t``, in price units."""
    variance = f"pow(model.noise, 2) + IF({t} > 1, {drift} * pow({t} - 1, 3), 0)"
    return f"{settings.interval_deviations}D * y_scale * sqrt({variance})"


def predict(
    models: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS, extra: str = "0"
) -> DataFrame:
    """Evaluate each row's model at its ``ds``, adding one column per component, ``yhat`` and its interval bounds.

    ``extra`` is a SQL expression for an additive term in price units, such as the effect of a regressor.
    """
    components = {"trend": _trend_sql("t"), **_seasonalities_sql("seconds", settings)}
    return (
        models.selectExpr("*", f"{epoch_seconds_sql('ds')} AS seconds")
        .selectExpr("*", f"{scaled_time_sql('seconds')} AS t")
        .withColumns({name: expr(sql) for name, sql in components.items()})
        .withColumn("yhat", expr(" + ".join([*components, extra])))
        .withColumn("margin", expr(_margin_sql("t", _DRIFT_SQL, settings)))
        .selectExpr(
            "* EXCEPT (seconds, t, margin)",
            "yhat - margin AS yhat_lower",
            "yhat + margin AS yhat_upper",
        )
    )


def with_forecast(
    models: DataFrame,
    periods: str,
    step_seconds: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    skip: str = "0",
) -> DataFrame:
    """Add ``forecast``, an array of ``ds, yhat, yhat_lower, yhat_upper`` for ``periods`` steps after the last point.

    Steps start from the last training timestamp, not the current time, so a halted symbol's forecast may be in the
    past. The extrapolated trend is linear, so its parameters (``tail``) are computed once per series. ``skip`` is a
    step offset for building a long forecast in chunks.
    """
    slope = "y_scale * aggregate(model.bends, model.slope, (s, bend) -> s + bend)"
    trend_params = f"struct({_trend_sql('1')} AS level, {slope} AS slope, {_DRIFT_SQL} AS drift) AS tail"

    t = scaled_time_sql("at")
    yhat = " + ".join(
        [
            f"tail.level + tail.slope * ({t} - 1)",
            *_seasonalities_sql("at", settings).values(),
        ]
    )
    estimate = f"struct({from_epoch_sql('at')} AS ds, {yhat} AS y, {_margin_sql(t, 'tail.drift', settings)} AS margin)"
    point = "struct(e.ds AS ds, e.y AS yhat, e.y - e.margin AS yhat_lower, e.y + e.margin AS yhat_upper)"

    steps = f"IF({periods} > 0, sequence(1L, {periods}), array())"
    timestamps = (
        f"transform({steps}, step -> origin + span + ({skip} + step) * {step_seconds})"
    )
    forecast = f"transform(transform({timestamps}, at -> {estimate}), e -> {point}) AS forecast"
    return with_costly_columns(
        models.selectExpr("*", trend_params), expr(forecast)
    ).drop("tail")
