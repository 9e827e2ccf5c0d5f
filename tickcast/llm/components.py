"""Connected components using large-star/small-star (Kiveris et al., 2014), with partition-local edge contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickcast.llm.batches import Batches
from tickcast.operators.keys import salted_join
from tickcast.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the ``left``-``right`` edges with one edge from each non-root node to its component's smallest node."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _contract_edges(edges: DataFrame, links_per_task: int) -> DataFrame:
    def flush(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer)
        return pa.record_batch(
            list(to_star_edges(table["high"].to_numpy(), table["low"].to_numpy())),
            ["high", "low"],
        )

    def contract_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield flush(buffer)
                buffer = []
        if buffer:
            yield flush(buffer)

    return edges.coalesce(edges.count() // links_per_task + 1).mapInArrow(
        contract_partition, "high long, low long"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours, then its smaller ones, to the smallest node in its neighbourhood.

    Most nodes in a large component soon point to the same node, so the join on ``low`` is salted. ``high`` cannot be
    a hot key, because contraction leaves each node one outgoing edge per flushed buffer.
    """
    with_low_min = salted_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("high", "low"),
        ["low"],
        spread_by="high",
        how="left",
    )
    large_star_edges = with_low_min.selectExpr(
        "high", "coalesce(lowest, low) AS low"
    ).distinct()
    with_high_min = large_star_edges.join(_min_neighbours(large_star_edges), "high")
    return with_high_min.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, hangs)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(hangs) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )


def connected_components(
    input_edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for each node in ``input_edges`` (``left_id, right_id``) connected to a smaller node.

    The component ID is the smallest reachable node. Self-loops, duplicate edges and edges with a null endpoint are
    ignored. Each task buffers about ``links_per_task`` edges at a time and adjacency lists are never collected, so
    components can be of any size. The number of iterations is logarithmic in the component size.
    """
    oriented = input_edges.selectExpr(
        "bigint(greatest(left_id, right_id)) AS high",
        "bigint(least(left_id, right_id)) AS low",
    )
    edges = oriented.filter("high > low")
    while True:
        edges = materialize(
            _contract_edges(materialize(edges, "links"), links_per_task), "stars"
        )
        if _has_converged(edges):
            return edges.toDF("node", "component")
        edges = _large_small_star_step(edges)
