"""Helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

CELL_COUNTS_SCHEMA = "cell long, n long"


def chunks(texts: pa.Array, max_bytes: int) -> list[slice]:
    """Return slices of whole texts, about ``max_bytes`` each, to bound task memory regardless of batch size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
        if stop > start
    ]


def to_strings(texts: pa.Array) -> list[str]:
    """Decode ``texts`` to Python strings. Nulls become empty and invalid UTF-8 becomes replacement characters."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_sparse_counts(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Return the index (``cell``) and value (``n``) of each nonzero entry in ``counts``."""
    indices = np.flatnonzero(counts)
    return {"cell": indices, "n": counts[indices]}


def sum_cell_counts(sparse_counts: DataFrame, size: int) -> np.ndarray:
    """Sum ``n`` by ``cell`` in Spark and collect the result into a dense array of length ``size``."""
    aggregated = sparse_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[aggregated["cell"].to_numpy()] = aggregated["n"].to_numpy()
    return totals


def aggregate_dense_counts(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]], size: int
) -> np.ndarray:
    """Sum the count arrays of length ``size`` that ``count_fn`` yields for each batch of ``df``.

    Counts are pre-aggregated per partition and merged by Spark, so the driver collects at most ``size`` values.
    """

    def aggregate_partition(batches: Batches) -> Batches:
        totals = np.zeros(size, np.int64)
        for batch in batches:
            for counts in count_fn(batch):
                totals += counts
        yield pa.record_batch(to_sparse_counts(totals))

    return sum_cell_counts(df.mapInArrow(aggregate_partition, CELL_COUNTS_SCHEMA), size)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
