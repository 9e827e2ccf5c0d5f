"""Pack documents into training sequences by best-fit decreasing (Ding et al., 2024), keeping related ones apart.

Two pieces conflict if they share a source or a duplicate cluster. A sequence never contains conflicting pieces, so a
model cannot learn to copy from an earlier document in its context.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Hashable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, row_number
from pyspark.sql.types import StructType

from tickcast.session import get_shuffle_partitions
from tickcast.sources.scratch import materialize

CAPACITY = 2048
PIECES_PER_SHARD = 4096

_SORT_KEYS = [
    ("length", "descending"),
    *((name, "ascending") for name in ("doc_id", "start", "source", "cluster")),
]


def _bitmaps(values: Iterable[Hashable]) -> list[int]:
    """Encode each value as a bitmask, with one bit per distinct value and 0 for null."""
    masks = {None: 0}
    return [
        masks[value] if value in masks else masks.setdefault(value, 1 << len(masks))
        for value in values
    ]


def best_fit(
    lengths: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> Iterator[tuple[int, int]]:
    """Yield each piece's bin id and offset, in input order. Ties between compatible bins go to the oldest bin."""
    open_bins: list[tuple[int, int, int, int]] = []
    num_bins = 0
    for length, source_bit, cluster_bit in zip(
        lengths, _bitmaps(sources), _bitmaps(clusters)
    ):
        for index in range(bisect_left(open_bins, (length,)), len(open_bins)):
            remaining, bin_id, source_mask, cluster_mask = open_bins[index]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[index]
                break
        else:
            remaining = capacity
            bin_id = num_bins
            source_mask = 0
            cluster_mask = 0
            num_bins += 1
        yield bin_id, capacity - remaining
        if remaining > length:
            insort(
                open_bins,
                (
                    remaining - length,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )


def pack_documents(
    docs: DataFrame, capacity: int = CAPACITY, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Pack ``docs`` (``doc_id, n_tokens, source, cluster``) into sequences of at most ``capacity`` tokens.

    Each output row assigns ``length`` tokens of a document, beginning at token ``start``, to ``offset`` in
    ``sequence_id``. Only documents longer than ``capacity`` are split, into full-length pieces and a remainder. Rows
    with a null or zero token count produce no pieces, a null source or cluster never conflicts, and duplicate rows
    are each packed.

    Pieces are hash-partitioned into shards of about ``pieces_per_shard``, which spreads a skewed source or cluster
    evenly, and shards are packed independently. Ties are broken by id, so the result does not depend on partitioning.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    doc_metadata = docs.select("doc_id", "n_tokens", "source", "cluster")
    distinct_docs = materialize(
        doc_metadata.groupBy(*doc_metadata.columns).count(), "token-counts"
    ).filter("n_tokens > 0")
    num_pieces = distinct_docs.selectExpr(
        f"coalesce(sum(`count` * ((n_tokens - 1) DIV {capacity} + 1)), 0)"
    ).first()[0]
    num_shards = num_pieces // pieces_per_shard + 1
    pieces = (
        distinct_docs.selectExpr("*", "explode(sequence(1, `count`)) AS copy")
        .selectExpr("*", f"explode(sequence(0L, n_tokens - 1, {capacity})) AS start")
        .selectExpr(
            f"pmod(xxhash64(doc_id, n_tokens, source, cluster, copy, start), {num_shards}) AS shard",
            "doc_id",
            "start",
            f"int(least(n_tokens - start, {capacity})) AS length",
            "source",
            "cluster",
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(_SORT_KEYS)
        placements = best_fit(
            *(shard[name].to_pylist() for name in ("length", "source", "cluster")),
            capacity,
        )
        bin_ids, offsets = np.array(list(placements)).T
        with_sequence_ids = shard.append_column(
            "sequence_id", pa.array(bin_ids * num_shards + shard["shard"][0].as_py())
        )
        return with_sequence_ids.append_column("offset", pa.array(offsets, pa.int32()))

    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset int")]
    ).toNullable()
    repartitioned = pieces.repartition(
        get_shuffle_partitions(docs.sparkSession), "shard"
    )
    packed = repartitioned.groupBy("shard").applyInArrow(pack_shard, schema)
    return packed.select(
        "sequence_id", "offset", "doc_id", "start", "length", "source", "cluster"
    )


def summarize_sequences(packed: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Aggregate :func:`pack_documents` output into each sequence's ordered ``pieces`` and ``padding`` length."""
    return packed.groupBy("sequence_id").agg(
        expr(
            "sort_array(collect_list(struct(offset, doc_id, start, length))) AS pieces"
        ),
        (capacity - F.sum("length")).alias("padding"),
    )


def materialize_sequences(
    packed: DataFrame, docs: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Build unpadded training sequences (``sequence_id, tokens, doc_ids, lengths``) from :func:`pack_documents` output.

    ``docs`` (``doc_id, tokens``) are the rows that were packed. ``lengths`` gives the boundaries for an attention
    mask. Null and empty token lists produce no pieces. Pieces with the same id, start and length, such as those from
    duplicate rows, are matched to placements in token sort order, so each is used once. No aggregation group is
    larger than one sequence.
    """
    slices_sql = f"transform(sequence(0, size(tokens) DIV {capacity}), n -> slice(tokens, n * {capacity} + 1, {capacity}))"
    piece_tokens = (
        docs.selectExpr("doc_id", f"posexplode({slices_sql}) AS (turn, tokens)")
        .filter("size(tokens) > 0")
        .selectExpr(
            f"struct(doc_id, turn * {capacity}L AS start, size(tokens) AS length) AS piece",
            "tokens",
        )
    )
    placements = packed.selectExpr(
        "struct(doc_id, start, length) AS piece", "struct(sequence_id, offset) AS place"
    )
    # Number and pair both sides under one partitioning, since a join would shuffle the tokens again.
    combined = piece_tokens.unionByName(
        placements, allowMissingColumns=True
    ).repartition("piece")
    copy_number = row_number().over(
        Window.partitionBy("piece", isnull("place")).orderBy("place", "tokens")
    )
    return (
        combined.withColumn("copy", copy_number)
        .groupBy("piece", "copy")
        .agg(F.max("place").alias("place"), F.max("tokens").alias("tokens"))
        .groupBy("place.sequence_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(place.offset, piece.doc_id, piece.length, tokens))) AS held"
            )
        )
        .selectExpr(
            "sequence_id",
            "flatten(held.tokens) AS tokens",
            "held.doc_id AS doc_ids",
            "held.length AS lengths",
        )
    )
