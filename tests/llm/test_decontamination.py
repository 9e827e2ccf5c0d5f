"""Test detection of benchmark items injected into documents against a brute-force comparison of all spans and items."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.builders import table
from tests.comparison import collect_rows
from tests.llm.corpus import (
    SCHEMAS,
    make_documents_df,
    export_tables,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tickcast.llm import decontamination, queries


def make_benchmark_rows(texts: list[str | None]) -> list[dict]:
    return [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)]


def shingles(words: list[str]) -> set[tuple]:
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def best_similarity(words: list[str], item: list[str], weights: dict) -> float:
    overlaps = (
        shingles(item) & shingles(words[start : start + len(item)])
        for start in range(len(words))
    )
    return max(
        (sum(map(weights.get, overlap)) for overlap in overlaps), default=0
    ) / sum(map(weights.get, shingles(item)))


def test_detects_items_of_any_length_at_any_offset_without_false_positives(
    spark, tmp_path
):
    items = [
        generate_text(length, length, "qu ax ob iz") for length in (*range(2, 76), 400)
    ]
    contaminated = [
        f"{generate_text(n, n % 11)}\n«{item.upper().replace(' ', ', ')}» {generate_text(n, n % 2)}"
        for n, item in enumerate(items * 3)
    ]
    reordered = [" ".join(sorted(item.split())) for item in items[20:30]]
    rows = (
        make_document_rows(contaminated)
        + make_document_rows(
            [generate_text(5, 500), items[-1][:600], *reordered], first=1000
        )
        + make_edge_case_rows()
    )
    benchmark = make_benchmark_rows([*items[3:], None, "", "?!", items[9]])
    actual = collect_rows(
        queries.benchmark_contamination(
            spark,
            export_tables(
                tmp_path, documents=rows, benchmark=benchmark + benchmark[:1]
            ),
        )
    )
    assert Counter(row["doc_id"] for row in actual) == Counter(
        row["doc_id"] for row in rows
    )
    flagged = {
        row["doc_id"]: row["similarity"] for row in actual if row["contaminated"]
    }
    assert flagged == {n: 1.0 for n in range(len(contaminated)) if n % len(items) >= 3}


@pytest.mark.parametrize(
    "part_rows", [40, 400, decontamination.INDEX_ROWS_PER_PARTITION]
)
def test_edited_item_detection_matches_reference_shingle_similarity(spark, part_rows):
    instruction = "choose the best answer to the question below"
    items = [f"{instruction} {generate_text(n, 12 + 9 * n)}".split() for n in range(10)]
    frequencies = Counter(shingle for item in items for shingle in shingles(item))
    weights = {
        shingle: math.log1p(len(items) / count)
        for shingle, count in frequencies.items()
    }
    texts = [
        [*generate_text(pos, pos).split(), *item[:pos], "edit", *item[pos + 1 :]]
        for item in items
        for pos in range(0, 20, 3)
    ]
    texts = [
        words + generate_text(99, 70).split()
        for words in [*texts, *(item[3:] for item in items)]
    ]
    similarities = {
        (doc_id, item_id): best_similarity(words, item, weights)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = {
        pair: value
        for pair, value in similarities.items()
        if value >= decontamination.MIN_SIMILARITY
    }
    assert len(texts) / 2 < len(expected) < len(texts)

    benchmark_df = table(
        SCHEMAS["benchmark"], make_benchmark_rows([" ".join(item) for item in items])
    )
    docs = make_documents_df(make_document_rows(map(" ".join, texts)))
    matches_df = decontamination.find_benchmark_matches(
        docs, benchmark_df, index_rows_per_part=part_rows
    )
    assert {
        (row.document.doc_id, row.item_id): row.similarity
        for row in matches_df.collect()
    } == pytest.approx(expected)


def test_detects_all_edited_or_truncated_items_near_threshold(spark):
    # The items and their deliberately corrupted copies are synthetic test data.
    items = [
        [f"i{n}w{index}" for index in range(length)]
        for n, length in enumerate([24, 29, 31, 56] * 5)
    ]
    items.append([f"loop{index % 17}" for index in range(40)])
    texts, expected = [], {}
    for item_id, item in enumerate(items):
        variants = [
            item[:-3],
            item[3:],
            item[:-5],
            item[:15] * 2,
            [*item[:15], *["gap"] * 60, *item[11:]],
        ]
        for pos in range(0, len(item), 4):
            edited = [*item[:pos], "edit", *item[pos + 1 :]]
            variants += [edited, [*edited[:-9], "edit", *edited[-8:]]]
            variants += [
                item[:pos] + item[pos + 1 :],
                [*item[:pos], "edit", *item[pos:]],
            ]
        for variant in variants:
            words = (
                ["before"] * (len(texts) % 61) + variant + ["after"] * (len(texts) % 3)
            )
            spans = [words[start : start + len(item)] for start in range(len(words))]
            similarities = [
                len(shingles(item) & shingles(span)) / len(shingles(item))
                for span in spans
            ]
            if max(similarities) >= decontamination.MIN_SIMILARITY:
                best_start = similarities.index(max(similarities))
                expected[len(texts), item_id] = (
                    best_start,
                    len(spans[best_start]),
                    max(similarities),
                )
            texts.append(" ".join(words))
    assert len(texts) / 3 < len(expected) < len(texts)

    benchmark_df = table(
        SCHEMAS["benchmark"], make_benchmark_rows([" ".join(item) for item in items])
    )
    rows = decontamination.find_benchmark_matches(
        make_documents_df(make_document_rows(texts)), benchmark_df
    ).collect()
    assert len(rows) == len(expected)
    assert {(row.document.doc_id, row.item_id): row[2:] for row in rows} == expected


def test_item_shorter_than_shingle_requires_full_match(spark):
    docs = make_documents_df(
        make_document_rows(
            ["so Red fox", "fox red", "red", "owl", "a b c d e", "a b c x d"],
            document="kept",
        )
    )
    matches_df = decontamination.find_benchmark_matches(
        docs,
        table(SCHEMAS["benchmark"], make_benchmark_rows(["red fox", "owl", "a b c d"])),
    )
    clean_df = decontamination.drop_contaminated(docs, matches_df)
    assert sorted(clean_df.select("doc_id", "document").collect()) == [
        (1, "kept"),
        (2, "kept"),
        (5, "kept"),
    ]
