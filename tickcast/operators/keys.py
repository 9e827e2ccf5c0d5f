"""Key-based operators. Aggregations use partial aggregation before the shuffle, so hot keys add no extra cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickcast.session import get_shuffle_partitions

ID_SHARDS = 65_536
MAX_SALTS = 1024


def latest_per_key(df: DataFrame, key_cols: Sequence[str], order: str) -> DataFrame:
    """Return the row with the greatest ``order`` for each key, preserving any null values in that row."""
    agg_exprs = [
        expr(f"max_by({name}, {order}) AS {name}")
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key by ``order``. The remaining columns break ties deterministically."""
    sort_cols = [
        *order,
        *(name for name in df.columns if name not in (*key_cols, *order)),
    ]
    return (
        df.groupBy(*key_cols)
        .agg(expr(f"min(struct({', '.join(sort_cols)})) AS first"))
        .selectExpr(*key_cols, "first.*")
    )


def with_surrogate_ids(
    df: DataFrame, key_cols: Sequence[str], above: int, id_col: str = "id"
) -> DataFrame:
    """Assign unique surrogate ids greater than ``above`` to rows with unique keys.

    Rows are numbered within each hash shard, and ids are interleaved across shards. This avoids a global sort and
    makes the ids depend only on the set of keys, so they are stable across task retries.
    """
    row_number = F.row_number().over(Window.partitionBy("shard").orderBy(*key_cols))
    return (
        df.withColumn(
            "shard", expr(f"pmod(xxhash64({', '.join(key_cols)}), {ID_SHARDS})")
        )
        .withColumn(id_col, row_number)
        .withColumn(
            id_col, expr(f"{above}L + 1 + shard + ({id_col} - 1L) * {ID_SHARDS}")
        )
        .drop("shard")
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    fans_out: bool = False,
) -> DataFrame:
    """Run an inner or left join on ``join_keys``, salting ``skewed_df`` to distribute each key across tasks.

    Adaptive query execution cannot split a skewed join when one side comes directly from an aggregate on the same key.
    ``lookup_df`` is replicated only for the salts that occur, so it never grows larger than the result. Set
    ``fans_out`` when the output has far more rows than the input, to keep full parallelism even for a small input.
    """
    num_partitions = get_shuffle_partitions(skewed_df.sparkSession)
    salted_df = skewed_df.withColumn(
        "salt",
        expr(f"pmod(xxhash64({spread_by}), {min(8 * num_partitions, MAX_SALTS)})"),
    )
    replicated_df = lookup_df.join(
        salted_df.select(*join_keys, "salt").distinct(), list(join_keys)
    )
    if fans_out:
        salted_df, replicated_df = (
            df.repartition(num_partitions, *join_keys, "salt")
            for df in (salted_df, replicated_df)
        )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")
