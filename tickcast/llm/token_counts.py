"""Byte-level BPE tokenization and fast token counting."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tickcast.llm.batches import chunks, to_strings

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for this vocabulary family, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Words are deduplicated within each chunk of this size. Splitting and encoding run in smaller batches.
_CHUNK_BYTES = 16 << 20
_SPLIT_BYTES = 1 << 20
_WORD_BATCH_SIZE = 10_000


def _read_vocabulary(vocabulary: str | None) -> bytes:
    return Path(
        vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()


def _parse_ranks(vocab_bytes: bytes) -> dict[bytes, int]:
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocab_bytes.splitlines())
    }


def _build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _count_word_tokens(
    words: pa.Array, encoding: tiktoken.Encoding, is_word_start: np.ndarray
) -> np.ndarray:
    """Count the tokens in each word, prefixed with a space; 0 if it is empty or has leading or trailing whitespace."""
    token_counts = np.zeros(len(words), np.int32)
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        indexed_words = enumerate(
            to_strings(words[start : start + _WORD_BATCH_SIZE]), start
        )
        if valid_words := {
            index: word
            for index, word in indexed_words
            if word and word == word.strip()
        }:
            tokens = encoding.encode_ordinary(" " + " ".join(valid_words.values()))
            token_counts[list(valid_words)] = np.diff(
                np.flatnonzero(is_word_start[tokens]), append=len(tokens)
            )
    return token_counts


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    word_lists = pc.split_pattern(texts.fill_null(""), " ")
    return word_lists.flatten().dictionary_encode(), word_lists.offsets.to_numpy()[:-1]


def _count_text_tokens(
    texts: pa.Array, encoding: tiktoken.Encoding, is_word_start: np.ndarray
) -> Iterator[int]:
    """Yield the token count of each text.

    Tokens never cross a single space between words, so the count for each distinct word is computed once and reused.
    Texts with a space adjacent to other whitespace fall back to full encoding.
    """
    slices = chunks(texts, _SPLIT_BYTES)
    word_chunks, offset_chunks = zip(
        *(_split_words(texts[row_slice]) for row_slice in slices)
    )
    word_chunks = pa.chunked_array(word_chunks).unify_dictionaries().chunks
    tokens_per_word = _count_word_tokens(
        word_chunks[0].dictionary, encoding, is_word_start
    )
    for row_slice, words, offsets in zip(slices, word_chunks, offset_chunks):
        counts = tokens_per_word[words.indices.to_numpy()]
        splittable_mask = np.minimum.reduceat(counts, offsets) > 0
        tail_counts = np.add.reduceat(counts, offsets) - counts[offsets]
        for text, is_splittable, tail_count in zip(
            to_strings(texts[row_slice]), splittable_mask, tail_counts.tolist()
        ):
            head, tail_count = (
                (text.partition(" ")[0], tail_count) if is_splittable else (text, 0)
            )
            yield len(encoding.encode_ordinary(head)) + tail_count


def token_count(text: Column | str, vocabulary: str | None = None) -> Column:
    """Count the tokens in a text, returning 0 for null. Special tokens are treated as ordinary text.

    ``vocabulary`` is the path to a local file of base64 tokens and their ranks. It defaults to a file in the directory
    set by the ``TOKENIZER_DIR`` environment variable. Its contents are shipped to executors in the UDF closure.
    """
    vocab_bytes = _read_vocabulary(vocabulary)

    @arrow_udf("long")
    def count_tokens(batch: pa.Array) -> pa.Array:
        ranks = _parse_ranks(vocab_bytes)
        encoding = _build_encoding(ranks)
        is_word_start = np.zeros(encoding.n_vocab, bool)
        is_word_start[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True
        counts = (
            _count_text_tokens(batch[row_slice], encoding, is_word_start)
            for row_slice in chunks(batch, _CHUNK_BYTES)
        )
        return pa.array(chain.from_iterable(counts), pa.int64())

    return count_tokens(text)


def tokenize_with_eos(text: Column | str, vocabulary: str | None = None) -> Column:
    """Tokenize a text as in :func:`token_count` and append an EOS token, using the first ID after the vocabulary."""
    vocab_bytes = _read_vocabulary(vocabulary)

    @arrow_udf("array<int>")
    def encode(batch: pa.Array) -> pa.Array:
        encoding = _build_encoding(_parse_ranks(vocab_bytes))
        texts = chain.from_iterable(
            to_strings(batch[row_slice]) for row_slice in chunks(batch, _SPLIT_BYTES)
        )
        tokens = [
            np.array([*encoding.encode_ordinary(text), encoding.n_vocab], np.int32)
            for text in texts
        ]
        return pa.array(tokens, pa.list_(pa.int32()))

    return encode(text)
