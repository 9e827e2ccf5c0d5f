"""Test SimHash fingerprints, Hamming search and connected components against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations, pairwise, product

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import xxhash64

from tests.builders import table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    reference_components,
    make_documents_df,
    export_tables,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tickcast.llm import hamming, queries, simhash
from tickcast.llm.components import connected_components


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_fingerprints_df(values: list[int]):
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    return table(
        "id bigint, fingerprint bigint",
        [{"id": n, "fingerprint": value} for n, value in enumerate(signed)],
    )


def test_groups_match_brute_force_pairwise_comparison(spark, tmp_path):
    base_words = generate_text(7, 400).split()
    variants = [
        " ".join(base_words[:index] + ["EDIT"] + base_words[index + 1 :])
        for index in range(0, 400, 5)
    ]
    rows = (
        make_document_rows(
            [
                *variants,
                *[generate_text(8, 40)] * 30,
                generate_text(8, 40).upper(),
                "two words",
            ],
            first=-5,
        )
        + make_edge_case_rows()
    )
    fingerprints = [(row["doc_id"], reference_simhash(row["text"])) for row in rows]
    with_ids = [pair for pair in fingerprints if pair[0] is not None]
    component_by_id = reference_components(
        dict(with_ids),
        [
            (a, b)
            for (a, x), (b, y) in combinations(with_ids, 2)
            if (x ^ y).bit_count() <= 2
        ],
    )
    component_by_hash = {value: component_by_id[doc_id] for doc_id, value in with_ids}
    assert len(set(component_by_hash.values())) < len(component_by_hash) - 5
    expected = [
        {
            "doc_id": n,
            "fingerprint": f"{value:016x}",
            "component_id": component_by_hash.get(value),
        }
        for n, value in fingerprints
    ]
    assert_same_rows(
        collect_rows(
            queries.simhash_groups(spark, export_tables(tmp_path, documents=rows))
        ),
        expected,
    )


def test_deduplication_tie_break_is_independent_of_input_order(spark):
    rows = [
        {"doc_id": 1, "text": generate_text(1, 20), "source": source}
        for source in "bac"
    ]
    for input_rows in (rows, rows[::-1]):
        assert [
            row.source
            for row in simhash.drop_near_duplicates(
                make_documents_df(input_rows)
            ).collect()
        ] == ["a"]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    actual, expected = (
        make_documents_df(make_document_rows(["é b c"]))
        .select(simhash.fingerprint("text"), xxhash64("text"))
        .first()
    )
    assert actual == expected


@pytest.mark.parametrize(
    "radius, crowded_bucket", [(0, 2048), (2, 2048), (2, 10), (3, 60)]
)
def test_finds_all_pairs_within_radius_in_sparse_and_skewed_buckets(
    spark, radius, crowded_bucket
):
    rng = random.Random(3)
    centres = [0, 2**64 - 1] * 40 + [rng.getrandbits(64) for _ in range(40)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(700)
    )
    values = sorted({rng.choice(centres) ^ mask for mask in flip_masks})
    expected = {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(values), 2)
        if (x ^ y).bit_count() <= radius
    }
    actual = hamming.find_close_pairs(
        make_fingerprints_df(values), radius, crowded_bucket
    ).collect()
    assert {tuple(sorted(pair)) for pair in actual} == expected


def test_threshold_allocation_minimises_cost_with_full_recall():
    costs = np.random.default_rng(2).exponential(size=(3, 4, 50)).cumsum(axis=1)
    thresholds = hamming.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 0).all() and thresholds.min() == -1
    for item, allocation in enumerate(thresholds.T):
        min_cost = min(
            costs[range(3), units, item].sum()
            for units in product(range(4), repeat=3)
            if sum(units) == 3
        )
        assert costs[range(3), allocation + 1, item].sum() == pytest.approx(min_cost)


def test_correlated_bits_share_a_partition(spark):
    rng = random.Random(4)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 8))
    values = [
        rng.getrandbits(64) & ~correlated_mask | rng.choice((0, correlated_mask))
        for _ in range(500)
    ]
    partitions = hamming.group_bits(make_fingerprints_df(values), 500, 3)
    assert sorted(sum(partitions, [])) == list(range(64)) and set(
        range(0, 64, 8)
    ) <= set(partitions[0])


def test_connected_components_merges_edges_across_tasks(spark):
    nodes = random.Random(6).sample(range(-100, 200), 300)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[60:200]),
        *combinations(nodes[200:210], 2),
    ]
    random.Random(6).shuffle(edges)
    edges_df = table(
        "left_id bigint, right_id bigint",
        [{"left_id": a, "right_id": b} for a, b in [*edges, (None, 1)]],
    )
    expected = {
        node: root
        for node, root in reference_components(nodes, edges).items()
        if node != root
    }
    assert sorted(
        connected_components(edges_df, links_per_task=20).collect()
    ) == sorted(expected.items())
