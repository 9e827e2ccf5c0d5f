"""Test secret scanning on held-out findings. Every credential is a synthetic random string."""

from __future__ import annotations

import random
import string

import pytest

from tests.builders import table
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tickcast.llm import secrets


def finding(number: int) -> dict:
    """Build a document with one candidate. Each type of false positive differs from a secret in only one respect."""
    rng = random.Random(number)
    name = rng.choice(("token", "api_key", "password"))
    path = rng.choice(("src/app.py", "deploy/prod.env"))
    value = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 40))
    )
    match number % 5:
        case 1:
            name = rng.choice(("commit", "etag"))
        case 2:
            path = "tests/fixtures.py"
        case 3:
            value = generate_text(number, 8).replace(" ", "")
        case 4:
            value = "x" * len(value)
    return {
        "doc_id": number,
        "source": path,
        "text": f'📈 {generate_text(number, 6)} {name} = "{value}" {generate_text(-number, 6)}',
    }


@pytest.fixture(scope="module")
def model(spark) -> secrets.SecretModel:
    docs = make_documents_df(map(finding, range(1000)))
    labelled_df = secrets.extract_candidates(docs).selectExpr(
        "*", "IF(doc_id = 7, NULL, doc_id % 5 = 0) AS is_secret"
    )
    null_value_df = table("value string, is_secret boolean", [{"is_secret": False}])
    findings = labelled_df.unionByName(null_value_df, allowMissingColumns=True)
    return secrets.fit(findings, secrets.build_dictionary(docs), max_rows=1000)


def test_random_forest_detects_unseen_secrets_and_filters_false_positives(model):
    rows = [finding(doc_id) for doc_id in range(1000, 1500)]
    actual = secrets.scan_secrets(
        make_documents_df(rows + make_edge_case_rows()), model
    ).collect()
    expected = {
        (row["doc_id"], row["text"].index('"') + 1, row["text"].rindex('"'))
        for row in rows[::5]
    }
    assert len({row[:3] for row in actual} ^ expected) <= 2


def test_scan_handles_duplicate_rows_null_ids_and_empty_tables(model):
    rows = [finding(2000), finding(2000), finding(2005) | {"doc_id": None}]
    assert [
        row.doc_id
        for row in secrets.scan_secrets(make_documents_df(rows), model)
        .orderBy("doc_id")
        .collect()
    ] == [None, 2000, 2000]
    assert secrets.scan_secrets(make_documents_df([]), model).count() == 0


def test_extracts_assigned_values_and_long_tokens_without_overlap(spark):
    text = f"pw: 'hunter2!x' short=abc see https://a.example key={'A1' * 12}.tail and {'b' * 20}=="
    candidates = secrets.extract_candidates(
        make_documents_df(make_document_rows([text]))
    ).collect()
    assert [text[row.start : row.end] for row in candidates] == [
        "hunter2!x",
        f"{'A1' * 12}.tail",
        f"{'b' * 20}==",
    ]


@pytest.mark.parametrize(
    "label, kept", [("true", 1), ("false", 0), ("boolean(NULL)", 1)]
)
def test_prediction_is_constant_when_training_data_lacks_a_class(spark, label, kept):
    docs = make_documents_df([finding(0)])
    constant_model = secrets.fit(
        secrets.extract_candidates(docs).selectExpr("*", f"{label} AS is_secret"), []
    )
    assert secrets.scan_secrets(docs, constant_model).count() == kept
