"""Near-duplicate vector detection with query-aware LSH collision counting (Huang et al., *QALSH*, 2015).

Unit vectors are projected onto random directions. In each projection, a vector collides with those inside a window
centred on it, and pairs with enough collisions are verified by cosine similarity. The collision threshold is the
highest count that a pair at the minimum similarity still reaches with the target probability.

Each window covers a fixed fraction of all vectors, so counting over the whole corpus would be quadratic. Vectors are
therefore first bucketed into cells by random-hyperplane LSH, using enough independent tables to meet the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tickcast.llm.batches import to_list_array
from tickcast.llm.components import connected_components, to_star_edges
from tickcast.operators.keys import salted_join
from tickcast.session import get_shuffle_partitions
from tickcast.sources.scratch import materialize

_QUERY_BATCH_SIZE = 128
_MAX_BATCH_ELEMENTS = 1 << 20


@dataclass(frozen=True)
class Settings:
    """Similarity threshold, target recall and LSH parameters.

    ``recall`` is the minimum probability of finding a pair at ``min_cosine``; it is higher for more similar pairs. The
    window's half-width is ``window_deviations`` standard deviations of the projected distance at ``min_cosine``. Cells
    hold about ``cell_size`` vectors, and those with more than twice that are split into blocks.
    """

    min_cosine: float = 0.9
    recall: float = 0.999
    projections: int = 48
    window_deviations: float = 1.5
    cell_size: int = 2048
    seed: int = 7

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "min_cosine and recall must lie between 0 and 1, and projections between 1 and 255"
            )

    @property
    def window(self) -> float:
        return self.window_deviations * math.sqrt(2 - 2 * self.min_cosine)

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that uses at most half of the false-negative budget, ``1 - recall``."""
        p = math.erf(self.window_deviations / math.sqrt(2))
        n = self.projections
        binomial_cdf = np.cumsum(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )
        return int(np.searchsorted(binomial_cdf, (1 - self.recall) / 2, side="right"))

    def draws(self, num_bits: int) -> int:
        """Return how many LSH tables with ``num_bits``-bit codes keep misses within half the false-negative budget."""
        same_cell_prob = (1 - math.acos(self.min_cosine) / math.pi) ** num_bits
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-same_cell_prob))
            if num_bits
            else 1
        )

    def lines(self, stream_id: int, dimensions: int, count: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (dimensions, count)
        )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two to keep squares in range without rounding error."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


class _Block:
    """A subset of one cell's vectors, with their projections and their cells in earlier LSH tables."""

    def __init__(self, rows: pa.Table, settings: Settings) -> None:
        self.slots, self.ids, self.copies = (
            rows[name].to_numpy() for name in ("slot", "id", "copies")
        )
        self.vectors = _to_scaled_matrix(rows["embedding"])
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.projected = (
            self.vectors
            @ settings.lines(0, self.vectors.shape[1], settings.projections)
        ).T / self.norms
        self.earlier = (
            pc.list_flatten(rows["earlier"]).to_numpy().reshape(len(rows), -1)
        )


def _find_candidate_pairs(
    queries: _Block, targets: _Block, settings: Settings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs that meet the collision threshold. Pairs within one block are yielded once."""
    # A window is a range of ranks, so unsigned wraparound checks both bounds in one comparison.
    rank_type = np.min_scalar_type(len(targets.slots) + 1)
    order = targets.projected.argsort(axis=1)
    ranks = order.argsort(axis=1).astype(rank_type)
    projections = list(
        zip(np.take_along_axis(targets.projected, order, axis=1), queries.projected)
    )
    lower = np.array(
        [
            np.searchsorted(values, centres - settings.window, "left")
            for values, centres in projections
        ],
        rank_type,
    )
    width = (
        np.array(
            [
                np.searchsorted(values, centres + settings.window, "right")
                for values, centres in projections
            ],
            rank_type,
        )
        - lower
    )

    min_collisions = settings.min_collisions
    chunk_size = max(1, _MAX_BATCH_ELEMENTS // targets.vectors.shape[1])
    for start in range(0, len(queries.slots), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        target_start = start if queries is targets else 0
        counts = np.zeros(
            (len(queries.slots[batch]), len(targets.slots) - target_start), np.uint8
        )
        for i in range(settings.projections):
            counts += (
                ranks[i, target_start:] - lower[i, batch, None] < width[i, batch, None]
            ).view(np.uint8)
        left, right = np.nonzero(
            np.triu(counts >= min_collisions, 1)
            if queries is targets
            else counts >= min_collisions
        )
        for offset in range(0, len(left), chunk_size):
            yield left[offset : offset + chunk_size] + start, right[
                offset : offset + chunk_size
            ] + target_start


def _search_tile(rows: pa.Table, settings: Settings) -> pa.Table:
    """Find near-duplicates between two blocks of a cell, or within one block.

    Rather than emitting every pair, return each vector's ``links`` count and star edges with the same connectivity.
    """
    sides = [
        rows.filter(pc.equal(rows["block"], rows[side][0]))
        for side in ("low_block", "high_block")
    ]
    slots = links = left_ids = right_ids = np.zeros(0, np.int64)
    if all(map(len, sides)):
        queries = _Block(sides[0], settings)
        targets = (
            queries
            if rows["low_block"][0] == rows["high_block"][0]
            else _Block(sides[1], settings)
        )
        slots = np.concatenate([queries.slots, targets.slots])
        links = np.zeros(len(slots), np.int64)
        for left, right in _find_candidate_pairs(queries, targets, settings):
            is_new = (queries.earlier[left] != targets.earlier[right]).all(axis=1)
            left, right = left[is_new], right[is_new]
            dot_products = np.einsum(
                "ij,ij->i", queries.vectors[left], targets.vectors[right]
            )
            is_match = (
                dot_products / (queries.norms[left] * targets.norms[right])
                >= settings.min_cosine
            )
            left, right = left[is_match], right[is_match]
            np.add.at(links, left, targets.copies[right])
            np.add.at(links, len(queries.slots) + right, queries.copies[left])
            left_ids, right_ids = to_star_edges(
                np.append(left_ids, queries.ids[left]),
                np.append(right_ids, targets.ids[right]),
            )
    degrees = pa.table({"slot": slots[links > 0], "links": links[links > 0]})
    edges = pa.table({"left_id": left_ids, "right_id": right_ids})
    return pa.concat_tables([degrees, edges], promote_options="default")


def _search(distinct_vectors: DataFrame, settings: Settings) -> DataFrame:
    num_bits = math.ceil(
        math.log2(max(distinct_vectors.count() / settings.cell_size, 1))
    )
    num_tables = settings.draws(num_bits)

    @arrow_udf("array<long>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(vectors).to_numpy()
        cells = np.zeros((len(vectors), num_tables), np.int64)
        for size in np.unique(sizes):
            matrix = _to_scaled_matrix(vectors.filter(sizes == size))
            for table_idx in range(num_tables):
                sign_bits = matrix @ settings.lines(1 + table_idx, size, num_bits) > 0
                cells[sizes == size, table_idx] = sign_bits @ (1 << np.arange(num_bits))
        return to_list_array(cells.ravel(), np.full(len(vectors), num_tables))

    hashed = materialize(
        distinct_vectors.drop("content").withColumn("cells", assign_cells("embedding")),
        "vector-cells",
    )
    exploded = hashed.selectExpr("*", "posexplode(cells) AS (turn, code)").selectExpr(
        "struct(turn, code, size(embedding) AS size) AS cell",
        "slice(cells, 1, turn) AS earlier",
        *("slot", "id", "copies", "embedding"),
    )
    block_counts = exploded.groupBy("cell").agg(
        expr(f"int(ceil(count(*) / {2 * settings.cell_size})) AS blocks")
    )
    hot_cells = materialize(block_counts.filter("blocks > 1"), "crowded-cells")
    # Replicating hot cells across all salts is cheap, as there is at most one per several thousand vectors.
    num_salts = get_shuffle_partitions(distinct_vectors.sparkSession)
    salted = hot_cells.selectExpr(
        "*", f"explode(sequence(0L, {num_salts - 1})) AS salt"
    )
    tiles = (
        exploded.withColumn("salt", pmod(xxhash64("slot"), lit(num_salts)))
        .join(salted, ["cell", "salt"], "left")
        .fillna(1, ["blocks"])
        .selectExpr(
            "*",
            "pmod(hash(slot), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS partner",
        )
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("salt", "blocks", "partner")
    )
    tile_keys = ["cell", "low_block", "high_block"]
    grouped = tiles.repartition(num_salts, *tile_keys).groupBy(*tile_keys)
    schema = "slot long, links long, left_id long, right_id long"
    return grouped.applyInArrow(lambda rows: _search_tile(rows, settings), schema)


def find_near_duplicates(
    vectors: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding``).

    Rows are linked if their double-precision cosine similarity is at least ``min_cosine``. ``n_links`` counts direct
    neighbours, ``component_id`` is the smallest id in the connected component, and ``kept`` flags the row with that id.
    Identical vectors are always linked and are deduplicated before the search. Vectors of different dimensions are not
    linked. Vectors that are null, empty, zero, non-finite or missing an id have no links. Rows that share an id share
    a component.
    """
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    is_valid = f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    content_hash = f"IF({is_valid}, struct(xxhash64(embedding) AS a, xxhash64(1, embedding) AS b), NULL) AS content"
    hashed = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding", content_hash)
    distinct_vectors = (
        hashed.dropna(subset="content")
        .groupBy("content")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )
    distinct_vectors = materialize(
        distinct_vectors.withColumn("slot", monotonically_increasing_id()),
        "distinct-vectors",
    )

    matches = materialize(_search(distinct_vectors, settings), "vector-links")
    degrees = (
        matches.dropna(subset="slot").groupBy("slot").agg(F.sum("links").alias("links"))
    )
    labels = (
        distinct_vectors.join(degrees, "slot", "left")
        .join(connected_components(matches), col("id") == col("node"), "left")
        .selectExpr(
            "content",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(component, id) AS component",
        )
    )
    return salted_join(
        hashed.drop("embedding"), labels, ["content"], spread_by="vec_id", how="left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )
