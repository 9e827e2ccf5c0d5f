"""Test packing against brute-force best fit, and token counts against full-text encoding."""

from __future__ import annotations

import base64
import random
from collections import Counter, defaultdict
from itertools import accumulate

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    export_tables,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tickcast.llm import packing, queries
from tickcast.llm.token_counts import SPLIT_PATTERN, tokenize_with_eos, token_count

LABEL_STRATEGY = st.none() | st.integers(0, 5)


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(1, 12), LABEL_STRATEGY, LABEL_STRATEGY),
        min_size=1,
        max_size=40,
    )
)
def test_best_fit_selects_tightest_compatible_bin(chunks):
    bins, expected = [], []
    for length, source, cluster in chunks:
        candidates = [
            (-used, bin_index)
            for bin_index, contents in enumerate(bins)
            if (used := sum(chunk[0] for chunk in contents)) + length <= 12
            and (source is None or source not in [chunk[1] for chunk in contents])
            and (cluster is None or cluster not in [chunk[2] for chunk in contents])
        ]
        used, bin_index = min(candidates, default=(0, len(bins)))
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append((length, source, cluster))
        expected.append((bin_index, -used))
    assert list(packing.best_fit(*zip(*chunks), 12)) == expected


def test_packs_each_token_once_without_conflicts_regardless_of_partitioning(spark):
    rng = random.Random(4)
    schema = "doc_id bigint, n_tokens bigint, source string, cluster bigint, length int, shard int"
    sources = [None, *["hot"] * 5, *"abcdefghi"]
    rows = [
        {
            "doc_id": n,
            "n_tokens": rng.randint(1, 130),
            "source": rng.choice(sources),
            "cluster": rng.choice((n, n, 0, None)),
        }
        for n in range(1500)
    ]
    rows += [
        rows[0],
        {"doc_id": None, "n_tokens": 5},
        {"doc_id": -1, "n_tokens": 0},
        {"doc_id": -2, "n_tokens": None},
    ]
    packed = packing.pack_documents(table(schema, rows), 100, pieces_per_shard=400)
    chunks = collect_rows(packed)
    by_sequence = defaultdict(list)
    placement_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        preceding = by_sequence[chunk["sequence_id"]]
        assert (
            chunk["offset"]
            == sum(other["length"] for other in preceding)
            <= 100 - chunk["length"]
        )
        assert not any(
            chunk[name] == other[name] is not None
            for other in preceding
            for name in ("source", "cluster")
        )
        preceding.append(chunk)
        placement_counts.update(
            (chunk["doc_id"], chunk["start"] + token)
            for token in range(chunk["length"])
        )
    assert placement_counts == Counter(
        (row["doc_id"], token) for row in rows for token in range(row["n_tokens"] or 0)
    )
    assert (
        packing.summarize_sequences(packed, 100).selectExpr("avg(padding)").first()[0]
        < 10
    )
    assert_same_rows(
        collect_rows(
            packing.pack_documents(table(schema, rows[::-1]).repartition(5), 100, 400)
        ),
        chunks,
    )


def test_materialized_sequences_contain_each_chunk_once_at_its_offset(spark):
    rng = random.Random(5)
    ids = [*range(200), None, None, 7]
    rows = [
        {
            "doc_id": n,
            "tokens": rng.choices(range(1000), k=rng.randint(0, 50)),
            "piece": "extra",
        }
        for n in ids
    ]
    rows += [
        rows[0],
        {"doc_id": -1, "tokens": None},
        {"doc_id": -2, "tokens": list(range(32_000))},
    ]
    docs = table(
        "doc_id bigint, tokens array<int>, source string, cluster bigint, piece string",
        rows,
    )
    packed = packing.pack_documents(
        docs.selectExpr("*", "size(tokens) AS n_tokens"), 16
    )
    chunk_counts = Counter()
    placement_counts = Counter()
    for sequence_id, tokens, doc_ids, lengths in packing.materialize_sequences(
        packed, docs, 16
    ).collect():
        assert len(tokens) == sum(lengths) <= 16
        for doc_id, length, end in zip(doc_ids, lengths, accumulate(lengths)):
            chunk_counts[doc_id, tuple(tokens[end - length : end])] += 1
            placement_counts[sequence_id, end - length, doc_id] += 1
    assert placement_counts == Counter(
        packed.select("sequence_id", "offset", "doc_id").collect()
    )
    assert chunk_counts == Counter(
        (row["doc_id"], tuple(row["tokens"][start : start + 16]))
        for row in rows
        for start in range(0, len(row["tokens"] or []), 16)
    )
    assert packing.materialize_sequences(packed.limit(0), docs.limit(0)).collect() == []


def test_token_counts_match_full_text_encoding(spark, tmp_path):
    merges = [
        b"  ",
        b"\n ",
        b" \n",
        b" a",
        b"ab",
        b" ab",
        b"'s",
        b"\xc2\xa0",
        b"\xc2\xa0\xc2\xa0",
        b"\n\n",
        b"ka",
    ]
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([byte]) for byte in range(256)] + merges)
    }
    vocab_path = tmp_path / "made_up.tiktoken"
    vocab_path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for token, rank in ranks.items()
        )
    )
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(8)
    rows = (
        make_document_rows(
            "".join(rng.choices(" \n\xa0\x1fab's1 ", k=12)) for _ in range(2000)
        )
        + make_edge_case_rows()
    )
    for text, count in (
        make_documents_df(rows)
        .select("text", token_count("text", str(vocab_path)))
        .collect()
    ):
        assert count == len(encoding.encode_ordinary(text or ""))
    for text, tokens in (
        make_documents_df(rows)
        .select("text", tokenize_with_eos("text", str(vocab_path)))
        .collect()
    ):
        assert tokens == [*encoding.encode_ordinary(text or ""), len(ranks)]


def test_near_duplicates_from_different_sources_get_different_sequences(
    spark, tmp_path
):
    near_duplicates = [
        {"doc_id": n, "text": generate_text(1, 20) + " " * n, "source": str(n)}
        for n in range(5)
    ]
    rows = near_duplicates + make_edge_case_rows()
    chunks = collect_rows(
        queries.packed_sequences(spark, export_tables(tmp_path, documents=rows))
    )
    assert (
        len({chunk["sequence_id"] for chunk in chunks if chunk["doc_id"] in range(5)})
        == 5
    )
    assert Counter(
        chunk["doc_id"] for chunk in chunks if chunk["start"] == 0
    ) == Counter(row["doc_id"] for row in rows)
