"""Test PII detection against reference regexes, and redaction on a corpus with known counts. All data is synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    export_tables,
    make_document_rows,
    make_edge_case_rows,
)
from tickcast.llm import pii, queries


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit << index % 2, 10))
            for index, digit in enumerate(reversed(extract_digits(text)))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_entities(text: str) -> list[str]:
    entities = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(entities)]


def test_detected_entities_match_reference_regexes(spark, tmp_path):
    fragments = [
        "a@b.example",
        "_x@c.example",
        "@",
        ".",
        " ",
        "-",
        "📈",
        "é\n",
        "192.0.2.1",
        "0000000000255",
        "256",
        "7",
    ]
    fragments += [
        "4111 1111-1111 1111",
        "4111111111111112",
        "+1 (202) 555-0143",
        "+",
        "1.2.3",
    ]
    rng = random.Random(9)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(400)]
    texts += [
        "1 " * 30_000,
        "a@b" + ".c" * 30_000,
        " ".join(f"name{n} u{n}@mail.example" for n in range(2000)),
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    actual = collect_rows(
        queries.personal_data_spans(spark, export_tables(tmp_path, documents=rows))
    )
    expected = [
        {
            "doc_id": row["doc_id"],
            **{
                f"n_{kind}": sum(span.startswith(kind) for span in spans)
                for kind in REFERENCE_DETECTORS
            },
            "base_sha256": hashlib.sha256(",".join(spans).encode()).hexdigest(),
            "spans": ",".join(spans),
        }
        for row, spans in ((row, reference_entities(row["text"] or "")) for row in rows)
    ]
    assert any(
        "generalised" in row["spans"] or "removed" in row["spans"] for row in actual
    )
    for row in actual:
        row["spans"] = ",".join(
            span
            for span in row["spans"].split(",")
            if span.startswith(tuple(REFERENCE_DETECTORS))
        )
    assert_same_rows(actual, expected)


def test_generalises_or_removes_quasi_identifiers_and_preserves_common_terms(spark):
    clean = ["write to the office about the budget and marketing"] * 60 + [
        None,
        "",
        "Wexford stays",
    ]
    pii_cases = {
        "Marlowitz: write to 📈 j@mail.example about Zyxxa, the MARLOWITZ budget": (
            "mar*: write to 📈 [EMAIL] about [REMOVED], the mar* budget"
        ),
        "the office +1 202 555 0143 and 192.0.2.1": "the office [PHONE] and [IP]",
        "192.0.2.1@host.example": "[EMAIL]",
        "q" * 200_000 + " @ k@mail.example": "[REMOVED] @ [EMAIL]",
    }
    docs = make_documents_df(make_document_rows([*clean, *pii_cases], spans="kept"))
    result = pii.sanitise(docs)
    assert result.dtypes == docs.dtypes
    rows = sorted(collect_rows(result), key=lambda row: row["doc_id"])
    assert [row["text"] for row in rows] == [*clean, *pii_cases.values()] and {
        row["spans"] for row in rows
    } == {"kept"}


def test_redacts_quasi_identifiers_regardless_of_distance_from_entity(spark):
    # The names and addresses are synthetic test data.
    body = "write to the office about the budget and marketing " * 3
    pii_texts = [f"Marlowitz {body} a@mail.example"] * 3
    pii_texts += [f"{body} Zyxxa b@mail.example"] * 2 + [
        f"Zyxxa {body} b@mail.example"
    ] * 8
    pii_texts += [
        f"Quillon {body} c@mail.example d@mail.example",
        f"{'Wexford ' * 5}{body} e@mail.example",
    ]
    clean = [body] * 100 + [f"Wexford {body}"] * 4
    docs = make_documents_df(make_document_rows(pii_texts + clean))

    def collect_sanitised_texts(policy: pii.RedactionPolicy) -> list[str]:
        return [
            row["text"]
            for row in collect_rows(pii.sanitise(docs, policy).orderBy("doc_id"))
        ]

    emails_masked = [
        re.sub(r"\w@mail\.example", "[EMAIL]", text) for text in pii_texts + clean
    ]
    expected = [
        text.replace("Marlowitz", "mar*").replace("Zyxxa", "[REMOVED]")
        for text in emails_masked
    ]
    assert collect_sanitised_texts(pii.RedactionPolicy()) == [
        text.replace("Quillon", "[REMOVED]") for text in expected
    ]
    assert collect_sanitised_texts(pii.RedactionPolicy(min_documents=2)) == expected
