"""Test the class-based language model against a per-token reference and on a language with known word classes."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.costs import moved_rows, count_python_workers_per_task
from tests.llm.corpus import (
    make_documents_df,
    export_tables,
    make_document_rows,
    make_edge_case_rows,
)
from tickcast.llm import class_lm, exchange, queries


def tokens(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()] + [
        class_lm.END
    ]


def generate_sentences(count: int) -> list[str]:
    rng = random.Random(5)
    return [
        " ".join(
            f"{pos_tag}{int(rng.paretovariate(0.7))}"
            for _ in range(6)
            for pos_tag in ("Det", "noun", "verb")
        )
        for _ in range(count)
    ]


def test_counts_and_baseline_match_reference_and_model_beats_baseline_on_held_out_text(
    spark, tmp_path
):
    rows = make_document_rows(generate_sentences(300)) + make_edge_case_rows()
    held_out = [
        row["doc_id"] is not None and zlib.crc32(b"%d" % row["doc_id"]) % 10 == 0
        for row in rows
    ]
    counts = Counter(
        token
        for row, is_held_out in zip(rows, held_out)
        if not is_held_out
        for token in tokens(row["text"])
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        {
            "doc_id": row["doc_id"],
            "held_out": is_held_out,
            "n_tokens": len(doc_tokens := tokens(row["text"])),
            "n_known": sum(token in counts for token in doc_tokens),
            "train_tokens": counts.total(),
            "base_score": math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in doc_tokens
            ),
        }
        for row, is_held_out in zip(rows, held_out)
    ]
    scored = sorted(
        collect_rows(
            queries.class_model_scores(spark, export_tables(tmp_path, documents=rows))
        ),
        key=lambda r: r["base_score"],
    )
    expected.sort(key=lambda row: row["base_score"])
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in scored], expected
    )
    assert all(-math.inf < row["score"] < 0 for row in scored)
    assert all(
        row["score"] > row["base_score"]
        for row in scored
        if row["held_out"] and row["doc_id"] < 300
    )


def test_scores_match_reference_with_partially_broadcast_vocabulary(spark):
    texts = [
        *generate_sentences(400),
        "qq ww ee rr tt yy",
        "verb1 noun1 det1 verb1 noun1 det1",
    ]
    settings = class_lm.Settings(
        classes=3, order=2, core_words=40, carried_words=5, prior_weight=2
    )
    training = [tokens(text) for text in texts[:300]]
    model = class_lm.fit(make_documents_df(make_document_rows(texts[:300])), settings)
    classes = {row["word"]: row["class"] for row in collect_rows(model.lexicon)}
    counts = Counter(token for text in training for token in text)
    assert classes.keys() == counts.keys()
    pos_class_counts = Counter(
        (word[:3], class_id) for word, class_id in classes.items() if word
    )
    assert sum(count for _, count in pos_class_counts.most_common(3)) > 0.8 * len(
        classes
    )
    assert len({class_id for (_, class_id), _ in pos_class_counts.most_common(3)}) == 3

    class_counts = Counter(classes[token] for token in counts.elements())
    bigram_counts = Counter(
        (classes[text[i - 1]], classes[token])
        for text in training
        for i, token in enumerate(text)
    )
    n_singletons, n_doubletons = (
        list(counts.values()).count(frequency) for frequency in (1, 2)
    )
    oov_mass = (n_singletons + 1) / (counts.total() + 2)
    n_oov_words = n_singletons**2 / (2 * n_doubletons + 2)

    def probability(prev_token: str, token: str) -> float:
        if token not in counts:
            return oov_mass / n_oov_words
        prev_class = classes.get(prev_token)
        token_class = classes[token]
        transition = (
            bigram_counts[prev_class, token_class]
            + 2 * class_counts[token_class] / class_counts.total()
        ) / (class_counts[prev_class] + 2)
        return (1 - oov_mass) * transition * counts[token] / class_counts[token_class]

    assert sum(probability("det1", token) for token in counts) == pytest.approx(
        1 - oov_mass
    )
    expected = [
        sum(math.log10(probability(text[i - 1], t)) for i, t in enumerate(text))
        for text in map(tokens, texts)
    ]
    scored = collect_rows(
        class_lm.score(make_documents_df(make_document_rows(texts)), model).orderBy(
            "doc_id"
        )
    )
    assert [row["score"] for row in scored] == pytest.approx(expected)
    max_fluent_perplexity = max(row["perplexity"] for row in scored[:-2])
    assert all(row["perplexity"] > max_fluent_perplexity for row in scored[-2:])


def test_exchange_clustering_reaches_local_optimum():
    sequence = np.random.default_rng(1).zipf(1.4, 3000) % 14
    bigrams = (
        np.bincount(np.roll(sequence, 1) * 14 + sequence, minlength=196)
        .reshape(14, 14)
        .astype(float)
    )

    def log_likelihood(classes: np.ndarray) -> float:
        counts = exchange.class_bigrams(bigrams, classes, 4)
        return sum(n * math.log(n) for n in counts.ravel() if n) - 2 * sum(
            n * math.log(n) for n in counts.sum(1) if n
        )

    assignments = exchange.cluster_words(bigrams, np.arange(14) % 4, 4, 4, sweeps=100)
    candidates = (
        np.where(np.arange(14) == word, target, assignments)
        for word in range(14)
        for target in range(4)
    )
    assert max(map(log_likelihood, candidates)) == pytest.approx(
        log_likelihood(assignments), abs=1e-5
    )


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    scored_df = class_lm.score(
        make_documents_df(make_document_rows(["a b"])),
        class_lm.fit(make_documents_df([])),
    )
    assert scored_df.first() == pytest.approx((0, 3, 0, 0, 0, 1))


def test_non_broadcast_words_are_not_shuffled_per_token(spark, monkeypatch):
    texts = [" ".join(f"w{(n + i * i) % 211}" for i in range(1000)) for n in range(60)]
    docs = make_documents_df(make_document_rows(texts))
    settings = {"classes": 3, "order": 2, "core_words": 10}
    expected = collect_rows(
        class_lm.score(docs, class_lm.fit(docs, class_lm.Settings(**settings)))
    )
    monkeypatch.setattr(class_lm, "_CHUNK_BYTES", 20_000)
    monkeypatch.setattr(class_lm, "_WORDS_PER_MOVE", 7)
    with moved_rows(spark) as metrics:
        scored = collect_rows(
            class_lm.score(
                docs, class_lm.fit(docs, class_lm.Settings(**settings, carried_words=5))
            )
        )
    assert_same_rows(scored, expected)
    assert 0 < metrics["shuffled"] < 6000


def test_fit_uses_one_python_worker_per_task(spark):
    docs = make_documents_df(make_document_rows(generate_sentences(20)))
    with patch.object(
        type(docs), "toArrow", autospec=True, side_effect=type(docs).toArrow
    ) as to_arrow_spy:
        with patch.object(
            class_lm, "materialize", wraps=class_lm.materialize
        ) as materialize_spy:
            class_lm.fit(docs)
    assert (
        max(
            count_python_workers_per_task(call.args[0])
            for call in to_arrow_spy.call_args_list + materialize_spy.call_args_list
        )
        == 1
    )


def test_score_uses_one_python_worker_per_task(spark):
    docs = make_documents_df(make_document_rows(generate_sentences(20)))
    assert count_python_workers_per_task(class_lm.score(docs, class_lm.fit(docs))) == 1
