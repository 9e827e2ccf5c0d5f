"""Exponential moving averages (EMAs), computed in pandas because window functions cannot express them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType


class EmaSpec(NamedTuple):
    """Definition of an EMA column ``name`` with smoothing factor ``weight``, seeded with its first input value.

    ``source`` is a column name or an arithmetic expression over columns and previously listed EMAs.
    """

    name: str
    source: str
    weight: float


def exponential_averages(
    df: DataFrame, key_col: str, order_col: str, ema_specs: Sequence[EmaSpec]
) -> DataFrame:
    """Add an EMA column for each of ``ema_specs``, partitioned by ``key_col`` and ordered by ``order_col``.

    Sorted rows are processed in Arrow batches, and only the last row is kept as state between batches, so a task
    never needs to hold an entire series in memory.
    """
    spec_tuples = [tuple(spec) for spec in ema_specs]

    def compute_emas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_row = None
        for batch in batches:
            series_ids = batch[key_col].ne(batch[key_col].shift()).cumsum()
            continues_series = (
                last_row is not None and last_row[key_col] == batch[key_col].iat[0]
            )
            for name, source, alpha in spec_tuples:
                inputs = batch.eval(source).copy()
                if continues_series:
                    inputs.iat[0] = last_row[name] + alpha * (
                        inputs.iat[0] - last_row[name]
                    )
                batch[name] = (
                    inputs.groupby(series_ids)
                    .ewm(alpha=alpha, adjust=False)
                    .mean()
                    .to_numpy()
                )
            last_row = batch.iloc[-1]
            yield batch

    schema = StructType(
        [*df.schema, *(StructField(spec.name, DoubleType()) for spec in ema_specs)]
    )
    return (
        df.repartition(key_col)
        .sortWithinPartitions(key_col, order_col)
        .mapInPandas(compute_emas, schema)
    )
