"""Queries that validate, save and export pending model output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast.operators import model_output
from tickcast.operators.documents import RUN_DOCUMENT_SCHEMA
from tickcast.plans.saving import save_model_output
from tickcast.queries.defaults import create_scratch_store
from tickcast.queries.sql_parts import VALIDATED_WRITES
from tickcast.sources.documents import read_documents, write_documents
from tickcast.sources.keyed import load
from tickcast.sources.scratch import generate_scratch_path
from tickcast.sources.snapshot import Snapshot


def forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending model output, rejecting any run with an invalid row, and return the forecast table."""
    data = Snapshot(spark, data_dir)
    store = create_scratch_store(spark, "upsert")
    save_model_output(
        data.model_output, load(store.forecasts, data.forecasts), store.refused_runs
    )
    return store.forecasts.read().select(
        "symbol",
        "forecast_time",
        "id",
        "predicted_price",
        "lower_bound",
        "upper_bound",
        "created_at",
    )


def forecast_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending writes that would violate a forecast table constraint."""
    return model_output.find_constraint_violations(
        Snapshot(spark, data_dir).model_output
    )


FORECAST_CONSTRAINT_VIOLATIONS_SQL = f"""
SELECT write_id, run_id, missing_value, symbol_too_long, bad_number,
       symbol IS NOT NULL AND ds IS NOT NULL AND write_id < max(write_id) OVER (PARTITION BY symbol, ds) AS repeated_key
FROM {VALIDATED_WRITES} QUALIFY missing_value OR symbol_too_long OR bad_number OR repeated_key
"""


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how predictions changed across successive runs for each symbol and target time."""
    return model_output.summarize_revisions(Snapshot(spark, data_dir).model_output)


FORECAST_REVISIONS_SQL = f"""
SELECT symbol, ds, count(*) AS versions, arg_min(yhat, write_id) AS first_prediction,
       arg_max(yhat, write_id) AS last_prediction, max(revision) AS largest_revision,
       (last_prediction - first_prediction) / nullif(first_prediction, 0) * 100 AS change_percent
FROM (SELECT *, abs(yhat - lag(yhat) OVER (PARTITION BY symbol, ds ORDER BY write_id)) AS revision
      FROM {VALIDATED_WRITES} WHERE NOT missing_value AND isfinite(yhat) AND abs(yhat) < 1e30)
GROUP BY symbol, ds HAVING versions > 1
"""


def forecast_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each model run as a nested JSON document, and read the documents back."""
    documents_df = model_output.build_run_documents(
        Snapshot(spark, data_dir).model_output
    )
    return read_documents(
        spark,
        write_documents(documents_df, generate_scratch_path(spark, "documents")),
        RUN_DOCUMENT_SCHEMA,
    )


FORECAST_DOCUMENTS_SQL = f"""
SELECT run_id, symbol, count(*)::INT AS forecast_periods, first(period_unit ORDER BY write_id) AS period_unit,
       first(training_days ORDER BY write_id) AS training_days,
       list(struct_pack("time" := strftime(ds, '%Y-%m-%dT%H:%M:%S'), predicted_price := yhat,
                        lower_bound := IF(isfinite(yhat_lower), yhat_lower, NULL),
                        upper_bound := IF(isfinite(yhat_upper), yhat_upper, NULL)) ORDER BY ds, write_id) AS forecast
FROM {VALIDATED_WRITES} WHERE NOT missing_value AND isfinite(yhat) GROUP BY run_id, symbol
"""
