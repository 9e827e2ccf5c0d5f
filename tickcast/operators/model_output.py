"""Validate and transform model output before it is saved.

Rows are ordered by ``write_id``. A retried write produces an exact duplicate row, which every operator counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag

from tickcast.functions.prices import to_price, any_invalid_price_sql
from tickcast.operators.documents import format_forecast_points
from tickcast.operators.keys import latest_per_key
from tickcast.schemas import MAX_SYMBOL_LENGTH

# Row-level constraints of the forecast table. Each condition is true when the constraint is violated.
ROW_CHECKS = {
    "missing_value": "symbol IS NULL OR ds IS NULL OR yhat IS NULL",
    "symbol_too_long": f"coalesce(length(symbol) > {MAX_SYMBOL_LENGTH}, false)",
    "bad_number": any_invalid_price_sql("yhat", "yhat_lower", "yhat_upper"),
}

# Maximum number of consecutive write ids sorted together for one key.
WRITES_PER_BUCKET = 100_000


def _with_violation_flags(model_output: DataFrame) -> DataFrame:
    return model_output.selectExpr(
        "*", *(f"{condition} AS {name}" for name, condition in ROW_CHECKS.items())
    )


def find_constraint_violations(model_output: DataFrame) -> DataFrame:
    """Return invalid writes with one flag per constraint. ``repeated_key`` marks a write superseded by a later one."""
    # Join back on the write id instead of the key to avoid skew from keys with many writes.
    latest_writes = model_output.groupBy("symbol", "ds").agg(
        F.max("write_id").alias("write_id")
    )
    return (
        _with_violation_flags(model_output)
        .selectExpr(
            "write_id",
            "run_id",
            *ROW_CHECKS,
            "symbol IS NOT NULL AND ds IS NOT NULL AS has_key",
        )
        .dropDuplicates(["write_id"])
        .join(
            latest_writes.selectExpr("write_id", "true AS is_last"), "write_id", "left"
        )
        .selectExpr(
            "write_id",
            "run_id",
            *ROW_CHECKS,
            "has_key AND is_last IS NULL AS repeated_key",
        )
        .filter(" OR ".join([*ROW_CHECKS, "repeated_key"]))
    )


def refused_runs(model_output: DataFrame) -> DataFrame:
    """Return the rejected runs with their violation flags. A single invalid row rejects the entire run."""
    return (
        _with_violation_flags(model_output)
        .filter(" OR ".join(ROW_CHECKS))
        .groupBy("run_id")
        .agg(
            F.expr("min(write_id) AS first_bad_write"),
            F.expr("min(created_at) AS created_at"),
            *(F.expr(f"bool_or({name}) AS {name}") for name in ROW_CHECKS),
        )
    )


def as_forecast_rows(predictions: DataFrame) -> DataFrame:
    """Round the predictions and rename ``ds, yhat, yhat_lower, yhat_upper`` to match the forecast table schema."""
    column_mapping = {
        "yhat": "predicted_price",
        "yhat_lower": "lower_bound",
        "yhat_upper": "upper_bound",
    }
    rounded_df = predictions.withColumns(
        {name: to_price(name) for name in column_mapping}
    )
    return rounded_df.withColumnsRenamed({"ds": "forecast_time", **column_mapping})


def get_latest_writes(model_output: DataFrame, rejected_runs: DataFrame) -> DataFrame:
    """Return the latest write per symbol and forecast time as a forecast row, excluding ``rejected_runs``."""
    accepted_df = model_output.join(rejected_runs, "run_id", "left_anti").select(
        "symbol", "ds", "write_id", "yhat", "yhat_lower", "yhat_upper", "created_at"
    )
    return as_forecast_rows(latest_per_key(accepted_df, ["symbol", "ds"], "write_id"))


def _merge_revision_buckets(stretches: DataFrame, *key: str) -> DataFrame:
    """Merge consecutive bucket summaries into one row per ``key``, including revisions across bucket boundaries."""
    previous_prediction = lag("last_prediction").over(
        Window.partitionBy(*key).orderBy("write_id")
    )
    return (
        stretches.withColumn("previous", previous_prediction)
        .groupBy(*key)
        .agg(
            F.expr("min(write_id) AS write_id"),
            F.expr("sum(versions) AS versions"),
            F.expr("min_by(first_prediction, write_id) AS first_prediction"),
            F.expr("max_by(last_prediction, write_id) AS last_prediction"),
            F.expr(
                "max(greatest(largest_revision, abs(first_prediction - previous))) AS largest_revision"
            ),
        )
    )


def summarize_revisions(
    model_output: DataFrame, writes_per_bucket: int = WRITES_PER_BUCKET
) -> DataFrame:
    """Summarize how predictions changed across runs per symbol and forecast time. Upserts discard this history.

    Versions are pre-aggregated in buckets of write ids to avoid skew from keys with many versions.
    """
    versions = (
        model_output.filter(
            f"NOT ({ROW_CHECKS['missing_value']} OR {any_invalid_price_sql('yhat')})"
        )
        .select("symbol", "ds", "write_id", "yhat")
        .distinct()
        .selectExpr(
            "*",
            f"write_id DIV {writes_per_bucket} AS stretch",
            "1L AS versions",
            "yhat AS first_prediction",
            "yhat AS last_prediction",
            "0D AS largest_revision",
        )
    )
    return (
        versions.transform(_merge_revision_buckets, "symbol", "ds", "stretch")
        .transform(_merge_revision_buckets, "symbol", "ds")
        .filter("versions > 1")
        .drop("write_id")
        .selectExpr(
            "*",
            "try_divide(last_prediction - first_prediction, first_prediction) * 100 AS change_percent",
        )
    )


def _finite_or_null_sql(expr: str) -> str:
    return f"IF(abs({expr}) < double('infinity'), {expr}, NULL)"


def build_run_documents(model_output: DataFrame) -> DataFrame:
    """Build one nested forecast document per run and symbol. Non-finite bounds are invalid JSON and become null."""
    bounds_sql = ", ".join(
        f"{_finite_or_null_sql(name)} AS {name}"
        for name in ("yhat_lower", "yhat_upper")
    )
    return (
        model_output.filter(
            f"symbol IS NOT NULL AND ds IS NOT NULL AND {_finite_or_null_sql('yhat')} IS NOT NULL"
        )
        .distinct()
        .groupBy("run_id", "symbol")
        .agg(
            F.expr("CAST(count(*) AS INT) AS forecast_periods"),
            F.expr("min_by(period_unit, write_id) AS period_unit"),
            F.expr("min_by(training_days, write_id) AS training_days"),
            F.expr(
                f"sort_array(collect_list(struct(ds, write_id, yhat, {bounds_sql}))) AS forecast"
            ),
        )
        .withColumn("forecast", format_forecast_points("forecast"))
    )
