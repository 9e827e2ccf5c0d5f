"""Test language identification on held-out texts in synthetic languages."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

from tests.comparison import collect_rows
from tests.llm.corpus import (
    make_documents_df,
    export_tables,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tickcast.llm import language, queries


def generate_syllables(seed: int) -> str:
    rng = random.Random(seed)
    letters = "абвгдежзик" if seed == 9 else "aeioubcdfghklmnprst"
    return " ".join("".join(rng.choices(letters, k=2)) for _ in range(12))


def test_identifies_held_out_texts_without_label_leakage(spark, tmp_path):
    true_labels = {n: f"l{n % 10}" for n in range(600)}
    held_out = {n for n in true_labels if zlib.crc32(b"%d" % n) % 4 == 2}
    rows = [
        {
            "doc_id": n,
            "text": generate_text(n, 40, generate_syllables(n % 10)).title(),
            "lang": "decoy" if n in held_out else label,
        }
        for n, label in true_labels.items()
    ]
    predictions = collect_rows(
        queries.predicted_languages(
            spark, export_tables(tmp_path, documents=rows + make_edge_case_rows())
        )
    )
    assert Counter(row["doc_id"] for row in predictions) == Counter(
        row["doc_id"] for row in rows + make_edge_case_rows()
    )
    assert {
        row["doc_id"]: row["lang_pred"]
        for row in predictions
        if row["doc_id"] in true_labels
    } == true_labels
    assert {
        row["doc_id"] for row in predictions if row["held_out"]
    } & true_labels.keys() == held_out
    assert {row["doc_id"] for row in predictions if row["lang_pred"] == "und"} == {
        9000,
        9001,
        9002,
        9005,
        None,
    }
    assert all(
        0 <= row["score"] <= 1 and row["lang_pred"] != "decoy" for row in predictions
    )


def test_false_positives_do_not_favour_language_with_more_saturated_filter(spark):
    rich_syllables = " ".join(generate_syllables(seed) for seed in range(3))
    docs = make_documents_df(
        make_document_rows([generate_text(1, 20_000, rich_syllables)], lang="rich")
        + make_document_rows([generate_text(2, 500, "ba di ku")], lang="poor")
    )
    filters = language.fit(docs, slots=4096)
    assert filters.false_positives[0] > 0.4 > 0.01 > filters.false_positives[1]
    unknown_text = generate_text(3, 300, generate_syllables(9))
    scores = filters.shares(
        [unknown_text, f"{unknown_text} {generate_text(4, 150, 'ba di ku')}"]
    )
    assert (
        scores[0] == pytest.approx([0, 0], abs=0.2)
        and filters.languages[scores[1].argmax()] == "poor"
    )


def test_language_is_undetermined_without_labels(spark):
    docs = make_documents_df(make_document_rows(["some words"]))
    assert language.identify(docs, language.fit(docs)).collect() == [(0, "und", 0.0)]


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = make_documents_df(
        make_document_rows(["some words", "слова", "12 34 !!", "", None])
    )
    assert sorted(
        row.doc_id
        for row in language.keep_identified(docs, language.fit(docs)).collect()
    ) == [0, 1]


def test_default_sizing_avoids_filter_saturation_with_many_ngrams(spark):
    clean_rows = [
        {
            "doc_id": n,
            "text": generate_text(n, 200, generate_syllables(n % 2)),
            "lang": f"l{n % 2}",
        }
        for n in range(100)
    ]
    letters = " ".join(map(chr, range(0x4E00, 0x5000)))
    noise_rows = [
        {"text": generate_text(n, 50_000, letters), "lang": f"l{n}"} for n in range(2)
    ]
    saturated_filters = language.fit(
        make_documents_df(clean_rows + noise_rows), slots=9000
    )
    assert (
        language.keep_identified(
            make_documents_df(clean_rows), saturated_filters
        ).count()
        == 0
    )

    filters = language.fit(make_documents_df(clean_rows + noise_rows))
    assert filters.false_positives.max() < 0.3
    predictions = language.identify(make_documents_df(clean_rows), filters).collect()
    assert {row.doc_id: row.lang_pred for row in predictions} == {
        row["doc_id"]: row["lang"] for row in clean_rows
    }
    assert language.keep_identified(
        make_documents_df(clean_rows), filters
    ).count() == len(clean_rows)


def test_language_with_millions_of_ngrams_retains_singletons(spark):
    # Use synthetic text of random ideographs so that nearly every n-gram occurs only once.
    letters = [chr(code) for code in range(0x4E00, 0x5000)]
    texts = ["".join(random.Random(n).choices(letters, k=20_000)) for n in range(100)]
    docs = make_documents_df(
        make_document_rows(texts, lang="wide")
        + make_document_rows([generate_text(1, 200)], first=100, lang="narrow")
    )
    filters = language.fit(docs)
    assert language.keep_identified(docs, filters).count() == 101
    assert (
        filters.shares(texts)[:, 0].min() == 1 and filters.false_positives.max() < 0.25
    )


def test_stored_and_broadcast_filters_give_same_results(spark):
    rows = [
        {
            "doc_id": n,
            "text": generate_text(n, 40, generate_syllables(n % 10)),
            "lang": f"l{n % 10}",
        }
        for n in range(200)
    ]
    train_df = make_documents_df(rows[:100])
    docs = make_documents_df(rows + make_edge_case_rows())
    slots = language.MIN_SLOTS + 3
    broadcast_filters = language.fit(train_df, slots)
    stored_filters = language.fit(train_df, slots, carried_bytes=0)
    assert isinstance(broadcast_filters, language.LanguageFilters) and isinstance(
        stored_filters, language.StoredFilters
    )
    for transform in (language.identify, language.keep_identified):
        assert Counter(transform(docs, stored_filters).collect()) == Counter(
            transform(docs, broadcast_filters).collect()
        )
