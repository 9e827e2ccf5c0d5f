"""Test each stage of the corpus pipeline, and every query on empty tables."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.comparison import collect_rows
from tests.llm.corpus import (
    make_documents_df,
    export_tables,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tickcast.llm import queries
from tickcast.llm.token_counts import tokenize_with_eos
from tickcast.sources.scratch import materialize


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    benchmark_text = generate_text(500, 25)
    clean = make_document_rows(
        (generate_text(100 + n, 80) for n in range(40)),
        lang="ka",
        source="web",
        row="kept",
    )
    dirty_texts = [
        generate_text(1, 80, "zy xw qj"),
        clean[0]["text"].upper(),
        f"{generate_text(501, 50)} {benchmark_text}",
        f"{generate_text(502, 50)} j@mail.example",
    ]
    rows = clean + make_document_rows(dirty_texts, first=100) + make_edge_case_rows()
    input_dir = export_tables(
        tmp_path, documents=rows, benchmark=[{"item_id": 1, "text": benchmark_text}]
    )
    docs = original = queries.read_table(spark, input_dir, "documents")
    dropped_ids_by_stage = [
        [100, *range(9000, 9008), None],
        [101, 9009, 9009, None],
        [102],
        [],
    ]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        input_df, docs = docs, materialize(stage(spark, docs, input_dir), name)
        assert docs.dtypes == original.dtypes
        ids_before, ids_after = (
            Counter(row["doc_id"] for row in collect_rows(df.select("doc_id")))
            for df in (input_df, docs)
        )
        assert ids_before == ids_after + Counter(dropped_ids), name

    rows_by_id = {row["doc_id"]: row for row in collect_rows(docs)}
    assert rows_by_id[103]["text"].endswith(" [EMAIL]") and rows_by_id[103][
        "n_chars"
    ] == len(rows_by_id[103]["text"])
    assert all(row.items() <= rows_by_id[row["doc_id"]].items() for row in clean)
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs, input_dir).collect()
    } == rows_by_id.keys()


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path):
    input_dir = export_tables(tmp_path, documents=make_edge_case_rows())
    docs = queries.read_table(spark, input_dir, "documents")
    deduplicated = corpus_pipeline.drop_near_duplicates(spark, docs, input_dir)
    assert sorted(row.doc_id for row in deduplicated.select("doc_id").collect()) == [
        9000,
        *range(9003, 9010),
    ]
    assert (
        corpus_pipeline.drop_benchmark_leaks(spark, docs, input_dir).count()
        == docs.count()
    )
    assert (
        corpus_pipeline.pack_sequences(spark, docs, input_dir)
        .filter("start = 0")
        .count()
        == docs.count()
    )


def test_training_sequences_contain_tokens_of_sanitised_texts(spark, tmp_path):
    clean = [generate_text(n, 80) for n in range(5)]
    input_dir = export_tables(
        tmp_path, documents=make_document_rows([*clean, clean[0], "j@mail.example"])
    )
    (sequence,) = corpus_pipeline.training_sequences(spark, input_dir).collect()
    expected = make_document_rows(clean) + make_document_rows(["[EMAIL]"], first=6)
    tokens = dict(
        make_documents_df(expected)
        .select("doc_id", tokenize_with_eos("text"))
        .collect()
    )
    assert sorted(sequence.doc_ids) == sorted(tokens)
    assert sequence.tokens == [
        token for doc_id in sequence.doc_ids for token in tokens[doc_id]
    ]


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.class_model_scores,
        queries.simhash_groups,
        queries.personal_data_spans,
        queries.license_labels,
        queries.archive_round_trip,
        queries.packed_sequences,
        queries.benchmark_contamination,
        queries.embedding_groups,
        queries.predicted_languages,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert collect_rows(query(spark, export_tables(tmp_path))) == []
