"""Test the licence similarity join against a brute-force comparison of all blocks and templates."""

from __future__ import annotations

import random
import re

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    export_tables,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tickcast.llm import licenses, queries
from tickcast.llm.license_templates import PHRASES, TEMPLATES, VARIANTS


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def template_stride(template: str) -> int:
    return next(2**power for power in range(20) if 2**power >= len(tokenize(template)))


def reference_matches(
    text: str | None, templates, threshold: float
) -> list[tuple[int, int, float]]:
    words, matches = tokenize(text), []
    for template_id, (_, template) in enumerate(templates):
        template_words = set(tokenize(template))
        stride = template_stride(template)
        for start in range(0, max(len(words) - stride, 1), stride):
            if (
                containment := len(
                    template_words.intersection(words[start : start + 2 * stride])
                )
                / len(template_words)
            ) >= threshold:
                matches.append((start, template_id, containment))
    return matches


def filter_most_specific(
    matches: list[tuple[int, int, float]],
) -> list[tuple[int, int, float]]:
    blocks = [
        (
            TEMPLATES[n][0],
            set(range(start, start + 2 * template_stride(TEMPLATES[n][1]))),
        )
        for start, n, _ in matches
    ]
    return [
        match
        for match, (label, positions) in zip(matches, blocks)
        if not any(
            (other_label, label) in VARIANTS and positions & other_positions
            for other_label, other_positions in blocks
        )
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_do_not_drop_or_duplicate_matching_blocks(spark, threshold):
    templates = [(f"t{n}", generate_text(n, 1 + n % 13, "a b c")) for n in range(30)]
    texts = [generate_text(100 + n, n, "a b c") for n in range(60)]
    matches_df = licenses.find_matching_blocks(
        make_documents_df(make_document_rows(texts)), templates, threshold
    )
    expected = [
        (n, *match)
        for n, text in enumerate(texts)
        for match in reference_matches(text, templates, threshold)
    ]
    assert sorted(
        matches_df.select(
            "document.doc_id", "first_word", "template", "containment"
        ).collect()
    ) == sorted(expected)


def test_labels_license_names_and_notices_regardless_of_line_wrapping(spark, tmp_path):
    rng = random.Random(2)
    notices = [
        f"{generate_text(n, n)} {re.sub(' ', lambda _: rng.choice(' \n'), text)} {generate_text(n, 9)}"
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    mentions = [
        "CC-BY cc by; MIT\nLicense",
        "apache licenses, émit license, mİt license",
        "cc",
        notices[4].replace("binary", "x"),
    ]
    rows = make_document_rows(notices + mentions) + make_edge_case_rows()
    expected = []
    for row in rows:
        words, template_matches = tokenize(row["text"]), filter_most_specific(
            reference_matches(row["text"], TEMPLATES, licenses.MIN_CONTAINMENT)
        )
        phrases = [(label, text.split()) for label, text in PHRASES]
        phrase_matches = [
            (i, label)
            for i in range(len(words))
            for label, phrase in phrases
            if words[i : i + len(phrase)] == phrase
        ]
        phrase_labels = {label for _, label in phrase_matches}
        expected.append(
            {
                "doc_id": row["doc_id"],
                "n_words": len(words),
                "n_base": len(phrase_matches),
                "first_word": phrase_matches[0][0] if phrase_matches else None,
                "last_word": phrase_matches[-1][0] if phrase_matches else None,
                "base_labels": ",".join(sorted(phrase_labels)),
                "labels": ",".join(
                    sorted(
                        phrase_labels
                        | {
                            TEMPLATES[template_id][0]
                            for _, template_id, _ in template_matches
                        }
                    )
                ),
                "score": max(
                    (containment for *_, containment in template_matches), default=0.0
                ),
            }
        )
    assert all(
        label in row["labels"].split(",")
        for (label, _), row in zip(TEMPLATES, expected)
    )
    assert 0.9 <= expected[len(notices) + 3]["score"] < 1
    assert_same_rows(
        collect_rows(
            queries.license_labels(spark, export_tables(tmp_path, documents=rows))
        ),
        expected,
    )


def test_variant_is_not_labelled_as_its_base_license(spark):
    notice = "you can redistribute it and/or modify it under the terms of the GNU {} General Public License"
    expected = {
        notice.format(""): ["gpl"],
        notice.format("Lesser"): ["lgpl"],
        f"{generate_text(1, 45)} {notice.format('Affero')} {generate_text(2, 70)}": [
            "agpl"
        ],
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 License": [
            "cc-by-nc"
        ],
        f"SPDX-License-Identifier: GPL-2.0 {generate_text(3, 200)} {notice.format('Lesser')}": [
            "gpl",
            "lgpl",
        ],
    }
    docs = make_documents_df(make_document_rows(expected))
    assert [
        row.labels for row in licenses.scan_licenses(docs).orderBy("doc_id").collect()
    ] == list(expected.values())
    assert licenses.scan_licenses(docs, variants=()).filter(
        "doc_id = 1"
    ).first().labels == ["gpl", "lgpl"]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs a word"):
        licenses.find_matching_blocks(make_documents_df([]), [("empty", "...")])


def test_case_folding_is_ascii_only_and_ascii_templates_skip_translate(spark):
    texts = ["KIT", "\N{KELVIN SIGN}IT", "KİT", "É KIT—x KIT", "CAFé", "CAFÉ"]
    docs = make_documents_df(make_document_rows(texts))
    for word, matching_ids in {"kit": [0, 3], "café": [4], "cafÉ": [5]}.items():
        result_df = licenses.scan_licenses(
            docs, templates=[("notice", word)], phrases=[("name", word)]
        )
        assert [
            (row.n_words, row.labels) for row in result_df.orderBy("doc_id").collect()
        ] == [
            (len(tokenize(text)), ["name", "notice"] if n in matching_ids else [])
            for n, text in enumerate(texts)
        ]
        assert (
            "translate(" in result_df._jdf.queryExecution().analyzed().toString()
        ) != word.isascii()
