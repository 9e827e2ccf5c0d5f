"""Detect credentials in text: broad regexes extract candidates and a random forest filters out false positives."""

from __future__ import annotations

import math
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tickcast.llm.batches import Batches, chunks, to_list_array, to_strings
from tickcast.sources.scratch import materialize

CONTEXT_CHARACTERS = 48
DICTIONARY_WORDS = 50_000
MAX_TRAINING_ROWS = 50_000
NUM_TREES = 40
MAX_TREE_DEPTH = 10
MIN_PROBABILITY = 0.5

# Keywords typically found near credentials, near harmless identifiers, and near or inside placeholders, respectively.
CONTEXT_KEYWORDS = (
    (
        "auth",
        "bearer",
        "credential",
        "key",
        "pass",
        "private",
        "pwd",
        "secret",
        "token",
    ),
    (
        "build",
        "checksum",
        "commit",
        "digest",
        "etag",
        "hash",
        "md5",
        "request",
        "revision",
        "sha",
        "trace",
        "uuid",
    ),
    (
        "changeme",
        "dummy",
        "example",
        "fake",
        "placeholder",
        "sample",
        "test",
        "todo",
        "xxxx",
        "your",
    ),
)

CANDIDATE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value": pa.string(),
        "before": pa.string(),
        "after": pa.string(),
    }
)

_ASSIGNED_VALUE_PATTERN = re.compile(
    r"""[=:][ \t]*+["']?+(?!//)([!#-&*+\--:<-~]{8,}+)"""
)
_BARE_TOKEN_PATTERN = re.compile(r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{20,}+={0,2})")
_WORD_PATTERN = re.compile(r"[a-z0-9]+")
_KEYWORD_PATTERNS = [re.compile("|".join(words)) for words in CONTEXT_KEYWORDS]
_ALPHABETS = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_CHAR_CLASS_TABLE = bytes(
    next((n for n, alphabet in enumerate(_ALPHABETS) if chr(byte) in alphabet), 3)
    for byte in range(256)
)
_FEATURE_INPUT_COLUMNS = ("value", "path", "before", "after")
_FEATURES_SCHEMA = "features array<double>"
_NUM_HASH_BUCKETS = 16
_CHUNK_BYTES = 2 << 20


def _find_candidate_spans(text: str) -> list[tuple[int, int]]:
    match_spans = [
        match.span(1)
        for pattern in (_ASSIGNED_VALUE_PATTERN, _BARE_TOKEN_PATTERN)
        for match in pattern.finditer(text)
    ]
    spans = []
    # The sort is stable, so an assigned value takes precedence over a bare token with the same start offset.
    for start, end in sorted(match_spans, key=lambda span: span[0]):
        if not spans or start >= spans[-1][1]:
            spans.append((start, end))
    return spans


def _extract_candidate_batches(batches: Batches) -> Batches:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunks(batch["text"], _CHUNK_BYTES)
    ):
        rows = []
        for doc_id, path, text in zip(
            chunk["doc_id"].to_pylist(),
            to_strings(chunk["path"]),
            to_strings(chunk["text"]),
        ):
            for start, end in _find_candidate_spans(text):
                context = (
                    text[max(start - CONTEXT_CHARACTERS, 0) : start],
                    text[end : end + CONTEXT_CHARACTERS],
                )
                rows.append(
                    dict(
                        zip(
                            CANDIDATE_SCHEMA.names,
                            (doc_id, path, start, end, text[start:end], *context),
                        )
                    )
                )
        yield pa.RecordBatch.from_pylist(rows, CANDIDATE_SCHEMA)


def _select_text_columns(docs: DataFrame, path_column: str) -> DataFrame:
    typed_docs = docs.select(
        col("doc_id").cast("long"),
        col(path_column).cast("string"),
        col("text").cast("string"),
    )
    return typed_docs.toDF("doc_id", "path", "text")


def extract_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Return a :data:`CANDIDATE_SCHEMA` row for each assigned value (8+ characters) and bare token (20+ characters).

    Offsets are code points, end exclusive, and candidates do not overlap. ``path_column`` names the column with each
    document's origin. Null and empty texts produce no candidates, and duplicate rows produce duplicate candidates.
    """
    return _select_text_columns(docs, path_column).mapInArrow(
        _extract_candidate_batches, from_arrow_schema(CANDIDATE_SCHEMA)
    )


def build_dictionary(docs: DataFrame, max_words: int = DICTIONARY_WORDS) -> list[str]:
    """Return up to ``max_words`` of the most frequent words in ``docs`` that consist of 4 to 24 letters a-z.

    Words with the same count are included or excluded together, so the cutoff is found without sorting the vocabulary.
    """

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in chunks(batch["text"], _CHUNK_BYTES):
                token_counts = (
                    pc.ascii_split_whitespace(pc.ascii_lower(batch["text"][row_slice]))
                    .flatten()
                    .value_counts()
                )
                word_counts = token_counts.filter(
                    pc.match_substring_regex(token_counts.field(0), "^[a-z]{4,24}$")
                )
                yield pa.record_batch(
                    {"word": word_counts.field(0), "n": word_counts.field(1)}
                )

    counts = docs.selectExpr("string(text) AS text").mapInArrow(
        count_words, "word string, n long"
    )
    counts = materialize(
        counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    histogram = (
        counts.groupBy("n").count().orderBy(desc("n")).limit(max_words).collect()
    )
    cumulative_sizes = accumulate(num_words for _, num_words in histogram)
    frequency_cutoff = next(
        (
            row.n
            for row, num_words in zip(histogram, cumulative_sizes)
            if num_words > max_words
        ),
        0,
    )
    return sorted(
        counts.where(col("n") > frequency_cutoff).toArrow()["word"].to_pylist()
    )


def _character_features(value: str) -> list[float]:
    """Compute length, entropy, and the rates of character class transitions, repeats and sequential characters."""
    value_bytes = value.encode()
    num_bigrams = max(len(value_bytes) - 1, 1)
    transitions = Counter(pairwise(value_bytes.translate(_CHAR_CLASS_TABLE)))
    delta_counts = Counter(second - first for first, second in pairwise(value_bytes))
    entropy = -sum(
        n / len(value_bytes) * math.log2(n / len(value_bytes))
        for n in Counter(value_bytes).values()
    )
    transition_rates = [
        transitions[first, second] / num_bigrams
        for first in range(4)
        for second in range(4)
    ]
    return [
        len(value),
        entropy,
        1 - sum(transition_rates[::5]),
        delta_counts[0] / num_bigrams,
        delta_counts[1] / num_bigrams,
        *transition_rates,
    ]


def _dictionary_features(value: str, dictionary: ahocorasick.Automaton) -> list[float]:
    """Return the fraction of ``value`` covered by dictionary words and the length of the longest match."""
    covered, max_length = bytearray(len(value)), 0
    for end_index, length in dictionary.iter(value) if len(dictionary) else ():
        covered[end_index + 1 - length : end_index + 1] = b"\x01" * length
        max_length = max(max_length, length)
    return [sum(covered) / max(len(value), 1), max_length]


def _keyword_features(text: str) -> list[bool]:
    return [pattern.search(text) is not None for pattern in _KEYWORD_PATTERNS]


def _hashed_word_features(words: Iterable[str]) -> list[bool]:
    buckets = {zlib.crc32(word.encode()) % _NUM_HASH_BUCKETS for word in words}
    return [bucket in buckets for bucket in range(_NUM_HASH_BUCKETS)]


def _context_features(path: str, before: str, after: str) -> list[float]:
    path_words = _WORD_PATTERN.findall(path)
    left_words = _WORD_PATTERN.findall(before)[-3:]
    right_words = _WORD_PATTERN.findall(after)[:3]
    syntax_features = [
        before.rstrip("\"' \t").endswith(("=", ":")),
        before.endswith(('"', "'")),
    ]
    neighbour_features = [
        *_keyword_features(" ".join(left_words[-1:])),
        *_keyword_features(" ".join(left_words)),
        *_keyword_features(" ".join(right_words)),
        *_hashed_word_features(left_words + right_words),
    ]
    return [
        *_keyword_features(path),
        *_hashed_word_features(path_words),
        *syntax_features,
        *neighbour_features,
    ]


def _extract_features(
    batches: Batches, dictionary_words: list[str], passthrough_columns: list[str]
) -> Batches:
    """Yield batches with each candidate's ``passthrough_columns`` and computed ``features``."""
    dictionary = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in dictionary_words:
        dictionary.add_word(word)
    dictionary.make_automaton()
    for batch in batches:
        rows = [
            [
                *_character_features(value),
                *_dictionary_features(value.lower(), dictionary),
                *_keyword_features(value.lower()),
            ]
            + _context_features(path.lower(), before.lower(), after.lower())
            for value, path, before, after in zip(
                *(to_strings(batch[name]) for name in _FEATURE_INPUT_COLUMNS)
            )
        ]
        features = to_list_array(
            np.array(rows, np.float64).ravel(), np.array([len(row) for row in rows])
        )
        yield batch.select(passthrough_columns).append_column("features", features)


def _with_feature_vectors(features_df: DataFrame) -> DataFrame:
    return features_df.withColumn("features", array_to_vector("features"))


@dataclass(frozen=True)
class SecretModel:
    """The feature dictionary and random forest. ``forest`` is a constant probability if no model could be trained."""

    dictionary: list[str]
    forest: RandomForestClassificationModel | float


def fit(
    findings: DataFrame,
    dictionary: list[str],
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = 7,
) -> SecretModel:
    """Train a secret classifier on reviewed ``findings``.

    ``findings`` has ``value, path, before, after`` as in :func:`extract_candidates`, plus the label ``is_secret``. At
    most ``max_rows`` distinct findings are used, sampled by hash. Unlabelled rows are dropped and other nulls are
    treated as empty strings. If all findings have the same label, the model always predicts it; if there are no
    labelled findings, it classifies every candidate as a secret.
    """
    columns = [*_FEATURE_INPUT_COLUMNS, "is_secret"]
    labelled = materialize(
        findings.select(*columns).dropna(subset="is_secret").distinct(), "findings"
    )
    # Downsample by hash first so that only about 2 * max_rows rows are sorted, regardless of input size.
    sampling_key = pmod(xxhash64(*columns), lit(2**52)) / 2**52
    downsampled = labelled.where(sampling_key * labelled.count() < 2 * max_rows)
    sample = materialize(
        downsampled.orderBy(sampling_key, *columns).limit(max_rows), "training-findings"
    )
    sample = sample.withColumn("label", col("is_secret").cast("double"))
    labels = [row.label for row in sample.select("label").distinct().collect()]
    if len(labels) < 2:
        return SecretModel(dictionary, min(labels, default=1.0))
    features_df = sample.mapInArrow(
        lambda batches: _extract_features(batches, dictionary, ["label"]),
        f"label double, {_FEATURES_SCHEMA}",
    )
    training_df = _with_feature_vectors(materialize(features_df, "features"))
    classifier = RandomForestClassifier(
        numTrees=NUM_TREES,
        maxDepth=MAX_TREE_DEPTH,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    return SecretModel(dictionary, classifier.fit(training_df))


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str = "source",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return ``doc_id, start, end, probability`` for each candidate that scores at least ``min_probability``.

    Candidates are found as in :func:`extract_candidates`. No data is shuffled, and their values never leave the tasks.
    """
    dictionary = model.dictionary
    passthrough_columns = ["doc_id", "start", "end"]

    def featurize_partition(batches: Batches) -> Batches:
        return _extract_features(
            _extract_candidate_batches(batches), dictionary, passthrough_columns
        )

    features_df = _select_text_columns(docs, path_column).mapInArrow(
        featurize_partition, f"doc_id long, start long, end long, {_FEATURES_SCHEMA}"
    )
    if isinstance(model.forest, float):
        scored = features_df.withColumn("probability", lit(model.forest))
    else:
        predictions = model.forest.transform(_with_feature_vectors(features_df))
        scored = predictions.withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    return scored.where(col("probability") >= min_probability).select(
        *passthrough_columns, "probability"
    )
