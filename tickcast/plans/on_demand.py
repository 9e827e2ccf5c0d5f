"""Process a queue of on-demand forecast requests in one run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from tickcast.model import tasks
from tickcast.model.features import aggregate_series
from tickcast.model.fitting import fit
from tickcast.model.prediction import with_forecast
from tickcast.model.settings import DEFAULT_SETTINGS, ModelSettings
from tickcast.operators.documents import (
    FORECAST_DOCUMENT_SCHEMA,
    format_forecast_points,
)
from tickcast.operators.keys import latest_per_key, salted_join
from tickcast.operators.requests import (
    SERIES_KEY,
    aggregate_totals_by_age,
    build_requested_series,
    resolve_requests,
    with_history_sufficiency,
)
from tickcast.plans.forecasting import save_and_report
from tickcast.rules import (
    FIT_FAILED,
    NOT_SUPPORTED,
    PREDICTION_FAILED,
    INSUFFICIENT_DATA,
)
from tickcast.session import get_shuffle_partitions
from tickcast.sources.documents import read_documents, write_documents
from tickcast.sources.scratch import materialize
from tickcast.sources.tables import Table

RESPONSE_SCHEMA = f"request_id bigint, {FORECAST_DOCUMENT_SCHEMA}, error string, required_points int, available_points bigint"

STEPS_PER_BLOCK = 10_000

# Minimum serialized size of one forecast step. Each response is a single JSON line and must fit the JVM's 2 GiB limit.
_MIN_STEP_JSON_BYTES = len(
    '{"time":"2024-01-29T00:00:00","predicted_price":0.0,"lower_bound":0.0,"upper_bound":0.0},'
)
_RESPONSE_TOO_LARGE_SQL = f"periods * {_MIN_STEP_JSON_BYTES}L >= {2**31}"

_RESPONSE_KEY = [*SERIES_KEY, "periods"]
_BLOCK_OFFSETS_SQL = f"explode(sequence(0, periods - 1, {STEPS_PER_BLOCK})) AS skipped"
_BLOCK_SIZE_SQL = f"least(periods - skipped, {STEPS_PER_BLOCK})"


def _validate_requests(resolved_requests: DataFrame, totals: DataFrame) -> DataFrame:
    error = coalesce(
        tasks.error_if("NOT supported", NOT_SUPPORTED),
        tasks.error_if("NOT sufficient", INSUFFICIENT_DATA),
        tasks.error_if(_RESPONSE_TOO_LARGE_SQL, PREDICTION_FAILED),
    )
    return with_history_sufficiency(resolved_requests, totals).withColumn(
        "error", error
    )


def _forecast_blocks(
    validated_requests: DataFrame, totals: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Compute the ``forecast`` for each distinct series and horizon, in blocks distributed across tasks.

    Duplicate requests keep the latest ``request_id``, and each distinct series is fitted once. ``failure`` is set
    on blocks that cannot be computed or stored.
    """
    valid_requests = validated_requests.filter("error IS NULL AND periods > 0")
    distinct_requests = valid_requests.groupBy(*_RESPONSE_KEY).agg(
        F.max("request_id").alias("request_id")
    )
    models = fit(
        aggregate_series(build_requested_series(distinct_requests, totals), SERIES_KEY),
        settings,
    ).drop("points")
    failure = coalesce(
        tasks.error_if("model.noise IS NULL", FIT_FAILED),
        tasks.error_if(tasks.UNUSABLE_SQL, PREDICTION_FAILED),
    )
    return (
        models.join(distinct_requests, list(SERIES_KEY))
        .selectExpr("*", _BLOCK_OFFSETS_SQL)
        .repartition(
            get_shuffle_partitions(totals.sparkSession), *_RESPONSE_KEY, "skipped"
        )
        .transform(
            with_forecast,
            _BLOCK_SIZE_SQL,
            tasks.STEP_SECONDS_SQL,
            settings,
            skip="skipped",
        )
        .select(
            *_RESPONSE_KEY,
            "request_id",
            "skipped",
            "forecast",
            failure.alias("failure"),
        )
    )


def _get_latest_predictions(blocks: DataFrame, now: datetime) -> DataFrame:
    """Return the prediction from the latest successful request for each symbol and forecast time."""
    successful_blocks = blocks.join(
        blocks.filter("failure IS NOT NULL").select(*_RESPONSE_KEY),
        _RESPONSE_KEY,
        "left_anti",
    )
    forecast_rows = tasks.build_forecast_rows(
        successful_blocks.select("symbol", "request_id", "forecast"), now
    )
    return latest_per_key(forecast_rows, ["symbol", "forecast_time"], "request_id")


def _build_outcomes(validated_requests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each request with its error or complete forecast. This is the only step that concatenates blocks."""
    merged_forecasts = blocks.groupBy(*_RESPONSE_KEY).agg(
        F.min("failure").alias("failure"),
        expr(
            "flatten(sort_array(collect_list(struct(skipped, forecast))).forecast) AS forecast"
        ),
    )
    return (
        salted_join(
            validated_requests,
            merged_forecasts,
            _RESPONSE_KEY,
            spread_by="request_id",
            how="left",
        )
        .withColumn("error", coalesce("error", "failure"))
        .withColumn(
            "forecast", expr("IF(error IS NULL AND periods > 0, forecast, array())")
        )
    )


def _build_responses(outcomes: DataFrame) -> DataFrame:
    return outcomes.withColumn(
        "forecast", format_forecast_points("forecast")
    ).selectExpr(
        "request_id",
        "symbol",
        "IF(error IS NULL, periods, NULL) AS forecast_periods",
        "period_unit",
        "IF(error IS NULL, days, NULL) AS training_days",
        "IF(error IS NULL, forecast, NULL) AS forecast",
        "error",
        "IF(supported AND NOT sufficient, required_points, NULL) AS required_points",
        "IF(supported AND NOT sufficient, available_points, NULL) AS available_points",
    )


def process_requests(
    requests: DataFrame,
    ticks: DataFrame,
    symbols: DataFrame,
    forecasts: Table,
    response_folder: str,
    now: datetime,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast at each request's granularity, save the forecasts and write one JSON response per request.

    A failed request gets an error response and does not block the others. Returns the written responses.
    """

    def write_responses(outcomes: DataFrame) -> str:
        return write_documents(
            _build_responses(outcomes), response_folder, keep_nulls=False
        )

    resolved_requests = resolve_requests(requests, symbols)
    totals = materialize(
        aggregate_totals_by_age(ticks, resolved_requests, now), "totals"
    )
    validated_requests = materialize(
        _validate_requests(resolved_requests, totals), "requests"
    )
    blocks = materialize(
        _forecast_blocks(validated_requests, totals, settings), "steps"
    )
    path = save_and_report(
        _build_outcomes(validated_requests, blocks),
        _get_latest_predictions(blocks, now),
        forecasts,
        write_responses,
    )
    return read_documents(forecasts.spark, path, RESPONSE_SCHEMA)
