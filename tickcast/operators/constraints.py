"""Checks for constraints that Parquet cannot enforce. Rows are keyed by ``symbol`` and a timestamp column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, row_number, when

from tickcast.operators.keys import first_per_key
from tickcast.schemas import MAX_SYMBOL_LENGTH
from tickcast.session import get_shuffle_partitions

_SYMBOL_TOO_LONG_SQL = f"coalesce(length(symbol) > {MAX_SYMBOL_LENGTH}, false)"


def _missing_value_sql(time_col: str, required: Sequence[str]) -> str:
    return " OR ".join(f"{name} IS NULL" for name in ("symbol", time_col, *required))


def _valid_row_sql(time_col: str, required: Sequence[str]) -> str:
    return f"NOT ({_missing_value_sql(time_col, required)} OR {_SYMBOL_TOO_LONG_SQL})"


def find_key_violations(
    df: DataFrame, time_col: str, required: Sequence[str]
) -> DataFrame:
    """Return keys that are duplicated, exceed the maximum symbol length or have a null in a required column."""
    return (
        df.groupBy("symbol", col(time_col).alias("time"))
        .agg(
            expr("count(*) AS row_count"),
            expr(f"bool_or({_missing_value_sql(time_col, required)}) AS missing_value"),
        )
        .selectExpr(
            "*",
            f"{_SYMBOL_TOO_LONG_SQL} AS symbol_too_long",
            "row_count > 1 AS repeated_key",
        )
        .filter("missing_value OR symbol_too_long OR repeated_key")
    )


def filter_and_deduplicate(
    df: DataFrame, time_col: str, required: Sequence[str]
) -> DataFrame:
    """Drop rows that fail the null or symbol length checks, then deduplicate by key."""
    return first_per_key(
        df.filter(
            f"NOT ({_missing_value_sql(time_col, required)} OR {_SYMBOL_TOO_LONG_SQL})"
        ),
        ["symbol", time_col],
        order=[],
    )


def find_duplicate_keys(
    df: DataFrame, existing_df: DataFrame, time_col: str, required: Sequence[str]
) -> DataFrame:
    """Return keys that occur more than once across ``existing_df`` and the otherwise valid rows of ``df``."""
    keys_df = (
        df.filter(_valid_row_sql(time_col, required))
        .select("symbol", time_col)
        .unionByName(existing_df.select("symbol", time_col))
    )
    # Most keys are unique, so partial aggregation before the shuffle would only fill memory and spill.
    key_counts = (
        keys_df.repartition("symbol", time_col).groupBy("symbol", time_col).count()
    )
    return key_counts.filter("`count` > 1").drop("count")


def split_valid_and_suspect_rows(
    df: DataFrame, suspect_keys: DataFrame, time_col: str, required: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and suspect rows, which fail validation or have a key in ``suspect_keys``."""
    valid_df = df.filter(_valid_row_sql(time_col, required))
    join_keys = ["symbol", time_col]
    suspect_df = df.filter(f"NOT {_valid_row_sql(time_col, required)}").unionByName(
        valid_df.join(suspect_keys, join_keys, "left_semi")
    )
    return valid_df.join(suspect_keys, join_keys, "left_anti"), suspect_df


def with_violation(
    df: DataFrame,
    existing_df: DataFrame,
    time_col: str,
    required: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add each row's first ``violation``: ``missing_value``, ``symbol_too_long``, ``repeated_key`` or null.

    A row is a duplicate if its key is in ``existing_df``, or if an otherwise valid row with that key precedes it by
    ``order_by``. Keys are salted (``lane``) to mitigate skew: rows are ranked within each salt bucket, then only the
    first row of each bucket is ranked across the whole key.
    """
    salted_key = ["symbol", time_col, "lane"]
    final_salt = -1
    rank_window = Window.partitionBy(*salted_key).orderBy(
        "violation", *order_by, *df.columns
    )
    is_first_valid = (row_number().over(rank_window) == 1) & col("violation").isNull()
    violation_sql = f"CASE WHEN {_missing_value_sql(time_col, required)} THEN 'missing_value' WHEN {_SYMBOL_TOO_LONG_SQL} THEN 'symbol_too_long' END"
    return (
        df.withColumn(
            "lane",
            pmod(F.hash(*df.columns), lit(get_shuffle_partitions(df.sparkSession))),
        )
        .withColumn("violation", expr(violation_sql))
        .withColumn("lane", when(is_first_valid, final_salt).otherwise(col("lane")))
        .withColumn("wins", is_first_valid & (col("lane") == final_salt))
        .join(
            existing_df.selectExpr(
                "symbol", time_col, f"{final_salt} AS lane", "true AS taken"
            ),
            salted_key,
            "left",
        )
        .selectExpr(
            *df.columns,
            "coalesce(violation, IF(wins AND taken IS NULL, NULL, 'repeated_key')) AS violation",
        )
    )
