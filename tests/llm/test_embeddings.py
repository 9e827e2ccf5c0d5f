"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np

from tests.builders import table
from tests.llm.corpus import SCHEMAS, reference_components, export_tables
from tickcast.llm import embeddings, queries


def make_embedding_rows(vectors) -> list[dict]:
    return [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_links_are_counted_once_across_rounds_blocks_and_duplicates(spark):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((150, 32))[
        np.r_[np.zeros(200, int), rng.integers(150, size=400)]
    ]
    vectors = centroids + 0.12 * rng.standard_normal(centroids.shape)
    vectors = np.vstack([vectors, vectors[::7], vectors[:1].repeat(50, axis=0)])
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]
    result_df = embeddings.find_near_duplicates(
        table(SCHEMAS["embeddings"], make_embedding_rows(vectors)),
        embeddings.Settings(cell_size=40),
    )
    assert sorted(result_df.collect()) == expected


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(2)
    anchors = l2_normalize(rng.standard_normal((1000, 64)))
    noise = rng.standard_normal((1000, 64))
    orthogonal = l2_normalize(
        noise - anchors * (anchors * noise).sum(axis=1, keepdims=True)
    )
    cosines = np.r_[np.full(800, 0.9001), np.full(200, 0.8999)][:, None]
    vectors = np.vstack(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    result_df = embeddings.find_near_duplicates(
        table(SCHEMAS["embeddings"], make_embedding_rows(vectors)),
        embeddings.Settings(cell_size=250),
    )
    link_counts = [row.n_links for row in sorted(result_df.collect())]
    assert sum(link_counts[:800]) >= 0.99 * 800 and not any(link_counts[800:1000])


def test_invalid_vectors_have_no_links(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = make_embedding_rows(
        [
            *invalid_vectors,
            [1e300, 1e300],
            [1e-300, 1e-300],
            [1.0, 1.0, 0.0],
            [-1.0, -1.0],
        ]
    )
    rows += [rows[-1], {"vec_id": None, "embedding": [1.0, 1.0]}]
    actual = (
        queries.embedding_groups(spark, export_tables(tmp_path, embeddings=rows))
        .orderBy("vec_id")
        .collect()
    )
    expected_valid = [
        (12, 1, 12, True),
        (13, 1, 12, False),
        (14, 0, 14, True),
        (15, 1, 15, True),
        (15, 1, 15, True),
    ]
    assert actual == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(12)),
        *expected_valid,
    ]
