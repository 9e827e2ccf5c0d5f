"""Batch the words of a text block for shuffling, with one row per hash shard instead of one row per word.

A word takes only a few bytes, far less than the overhead of shuffling and sorting a row. All batches for a shard are
grouped together, and a group contains each word at most once per block, regardless of its frequency.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import crc32

from tickcast.llm.batches import to_list_array


@dataclass(frozen=True)
class ShardBatches:
    """Word indices in shard order (``places``), with each batch's shard id, word count and space-joined words."""

    places: np.ndarray
    shards: np.ndarray
    sizes: np.ndarray
    words: pa.Array

    def rows(self, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
        """Return one row per batch, with ``shard, words`` and the given ``columns``."""
        return pa.record_batch({"shard": self.shards, "words": self.words, **columns})

    def turns(self, indices: np.ndarray) -> np.ndarray:
        """Map word ``indices`` to their positions in shard order. Every index must be in ``self.places``."""
        positions = np.zeros(self.places.max(initial=0) + 1, np.int32)
        positions[self.places] = np.arange(len(self.places))
        return positions[indices]


def shard_id(word_column: str, num_shards: int) -> Column:
    """Return the shard id that :func:`partition_words` assigns to each word in ``word_column``."""
    return crc32(word_column) % num_shards


def partition_words(
    words: pa.Array, indices: np.ndarray, num_shards: int
) -> ShardBatches:
    """Hash-partition the ``words`` at ``indices`` into per-shard batches. Words must not contain spaces."""
    word_bytes = words.take(indices).cast(pa.binary()).to_numpy(zero_copy_only=False)
    shard_ids = (
        np.fromiter(map(zlib.crc32, word_bytes), np.int64, len(word_bytes)) % num_shards
    )
    sorted_indices = indices[
        np.argsort(shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable")
    ]
    sizes = np.bincount(shard_ids)
    nonempty_shards = np.flatnonzero(sizes)
    return ShardBatches(
        sorted_indices,
        nonempty_shards,
        sizes[nonempty_shards],
        pc.binary_join(
            to_list_array(words.take(sorted_indices), sizes[nonempty_shards]), " "
        ),
    )


def unpack_words(word_batches: pa.ChunkedArray) -> pa.Array:
    """Split space-joined ``word_batches`` into a flat array of words."""
    return pc.split_pattern(word_batches.combine_chunks(), " ").flatten()


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Serialize ``values`` to a binary array whose element ``i`` holds the next ``lengths[i]`` values."""
    offsets = pa.array(
        np.concatenate([[0], np.cumsum(lengths)]) * values.itemsize, pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def unpack(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize the output of :func:`pack` into a flat array of ``dtype``."""
    return np.frombuffer(b"".join(packed.to_numpy()), dtype)
