"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter, and all filters use the same hash functions. Each slot stores one bit per
language, so ANDing an n-gram's slots gives the mask of all languages that contain it. The filters grow with the
number of distinct n-grams. Small filters are shipped to each task; larger ones are stored as a table and joined.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from tickcast.llm.batches import Batches, chunks, to_strings
from tickcast.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_SIZE = 4
NUM_HASHES = 2
MIN_SLOTS = 1 << 22
MAX_LANGUAGES = 256
MIN_RELATIVE_RATE = 0.25
MIN_SCORE = 0.25

# Gives a fill ratio just under 50%, which keeps the false-positive rate below 25%.
SLOTS_PER_NGRAM = 3

MAX_BROADCAST_BYTES = 1 << 25

_CHUNK_BYTES = 1 << 20
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)

# Wide enough to address every slot of any filter, and narrow enough to avoid overflow when combining hashes.
_LOW_BITS_MASK = (1 << 62) - 1


def _normalize_code_point(code_point: int) -> int:
    character = chr(code_point)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _hash_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's hash and text index, after lowercasing and collapsing runs of non-letters to a space."""
    pad = " " * (NGRAM_SIZE - 1)
    padded = [pad + text for text in texts]
    codes = np.frombuffer("".join([*padded, pad]).encode("utf-32-le"), np.uint32)
    lookup = np.bincount(codes)
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [
        _normalize_code_point(code) for code in distinct_codes.tolist()
    ]
    codes = lookup[codes].view(np.uint64)

    offsets = np.cumsum([0, *map(len, padded)])
    keep_mask = codes != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:, None] + np.arange(len(pad))] = True
    codes = codes[keep_mask]
    text_indices = np.arange(len(texts)).repeat(
        np.add.reduceat(keep_mask, offsets, dtype=np.int64)[:-1]
    )

    hashes = np.zeros(len(text_indices), np.uint64)
    has_letter = np.zeros(len(text_indices), bool)
    for shift in range(NGRAM_SIZE):
        shifted_codes = codes[shift : shift + len(text_indices)]
        has_letter |= shifted_codes != _SPACE
        hashes += shifted_codes
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> _HALF_WORD_BITS
    return hashes[has_letter].view(np.int64), text_indices[has_letter]


def _slots_sql(slots: int) -> list[str]:
    """Return one SQL expression per hash function for the slot index of ``gram``."""
    return [
        f"((gram & {_LOW_BITS_MASK}) + {hash_idx} * shiftrightunsigned(gram, 32)) % {slots}"
        for hash_idx in range(NUM_HASHES)
    ]


def _correct_for_false_positives(
    hit_rates: np.ndarray, false_positive_rates: np.ndarray
) -> np.ndarray:
    return np.clip(
        (hit_rates - false_positive_rates) / np.maximum(1 - false_positive_rates, 1e-9),
        0,
        1,
    )


@dataclass(frozen=True)
class LanguageFilters:
    """In-memory Bloom filters: languages (most training text first), masks (slots x bytes) and false-positive rates."""

    languages: list[str]
    masks: np.ndarray
    false_positives: np.ndarray

    def shares(self, texts: list[str]) -> np.ndarray:
        """Return the n-gram hit rate per text and language, corrected for false positives."""
        hashes, text_indices = _hash_ngrams(texts)
        low = hashes & _LOW_BITS_MASK
        high = (hashes >> 32) & 0xFFFFFFFF
        slots = [
            (low + hash_idx * high) % len(self.masks) for hash_idx in range(NUM_HASHES)
        ]
        bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        ).astype(np.float64)
        hits = []
        for plane in self.masks.T:
            hit_masks = np.bitwise_and.reduce([plane[slot] for slot in slots])
            hits.append(
                np.bincount(
                    text_indices * 256 + hit_masks, minlength=len(texts) * 256
                ).reshape(-1, 256)
                @ bits
            )
        totals = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
        hit_rates = np.hstack(hits)[:, : len(self.languages)] / totals[:, None]
        return _correct_for_false_positives(hit_rates, self.false_positives)


@dataclass(frozen=True)
class StoredFilters:
    """Bloom filters too large to broadcast. ``masks`` has a ``slot`` and its ``mask`` bytes for each non-empty slot."""

    languages: list[str]
    slots: int
    masks: DataFrame
    false_positives: np.ndarray


Filters = LanguageFilters | StoredFilters


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunks(texts, _CHUNK_BYTES):
                ngrams, counts = np.unique(
                    _hash_ngrams(to_strings(texts[chunk]))[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


def _stored(
    entries: DataFrame, languages: list[str], slots: int, mask_bytes: int
) -> StoredFilters:
    """Build table-backed filters from the ``slot, bit`` rows of ``entries``, with ``mask_bytes`` bytes per mask."""
    planes = ", ".join(
        f"bit_or(IF(bit DIV 8 = {plane}, shiftleft(1, bit % 8), 0))"
        for plane in range(mask_bytes)
    )
    masks = materialize(
        entries.groupBy("slot").agg(expr(f"array({planes}) AS mask")),
        "language-filters",
    )
    set_bit_counts = masks.selectExpr(
        *(f"count_if({_has_bit_sql('mask', bit)})" for bit in range(len(languages)))
    ).first()
    return StoredFilters(
        languages, slots, masks, (np.array(tuple(set_bit_counts)) / slots) ** NUM_HASHES
    )


def _has_bit_sql(mask: str, bit: int) -> str:
    return f"getbit({mask}[{bit // 8}], {bit % 8}) = 1"


def fit(
    docs: DataFrame,
    slots: int | None = None,
    min_relative_rate: float = MIN_RELATIVE_RATE,
    max_languages: int = MAX_LANGUAGES,
    carried_bytes: int = MAX_BROADCAST_BYTES,
) -> Filters:
    """Build the filters from the ``text`` and ``lang`` of ``docs``, ignoring rows with no label or no letters.

    An n-gram is added to a language's filter if its rate there is at least ``min_relative_rate`` of its highest rate in
    any language. Without this, quotations and mislabelled rows would put every n-gram in every filter as data grows.

    The model uses ``slots`` bits per language, sized by default for the language with the most distinct n-grams. More
    than ``max_languages`` labels raise ``ValueError``. Filters that exceed both ``MIN_SLOTS`` and ``carried_bytes`` are
    stored as a table, which does not affect results.
    """
    labelled = docs.selectExpr("string(text) AS text", "string(lang) AS lang").dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("gram", "lang").agg(F.sum("n").alias("n")), "gram-counts"
    )
    language_stats = counts.groupBy("lang").agg(
        F.sum("n").alias("total"), count("*").alias("grams")
    )
    totals = (
        language_stats.orderBy(desc("total"), "lang").limit(max_languages + 1).collect()
    )
    if len(totals) > max_languages:
        raise ValueError(f"More than {max_languages} distinct values of lang")
    languages = [row.lang for row in totals]
    if not languages:
        return LanguageFilters(
            [], np.zeros((slots or MIN_SLOTS, 0), np.uint8), np.zeros(0)
        )
    slots = slots or max(MIN_SLOTS, SLOTS_PER_NGRAM * max(row.grams for row in totals))
    mask_bytes = -(-len(languages) // 8)

    indexed = counts.withColumn(
        "bit", (array_position(lit(languages), col("lang")) - 1).cast("int")
    )
    with_rate = indexed.withColumn(
        "rate", col("n") / get(lit([row.total for row in totals]), "bit")
    )
    with_max_rate = with_rate.withColumn(
        "top", F.max("rate").over(Window.partitionBy("gram"))
    )
    members = with_max_rate.filter(col("rate") >= min_relative_rate * col("top"))
    entries = members.selectExpr(
        f"explode(array({', '.join(_slots_sql(slots))})) AS slot", "bit"
    )
    if slots > max(MIN_SLOTS, carried_bytes // mask_bytes):
        return _stored(entries, languages, slots, mask_bytes)

    masks = np.zeros((slots, mask_bytes), np.uint8)
    nonzero_bytes = (
        entries.groupBy(expr(f"int(slot * {mask_bytes} + bit DIV 8) AS cell"))
        .agg(expr("smallint(bit_or(shiftleft(1, bit % 8))) AS mask"))
        .toArrow()
    )
    masks.ravel()[nonzero_bytes["cell"].to_numpy()] = nonzero_bytes["mask"].to_numpy()
    fill_ratios = (
        np.array(
            [
                np.count_nonzero(masks[:, bit // 8] & (1 << bit % 8))
                for bit in range(len(languages))
            ]
        )
        / slots
    )
    return LanguageFilters(languages, masks, fill_ratios**NUM_HASHES)


def _select_best_language(
    languages: list[str], texts: list[str], hit_rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-scoring language and its score for each text."""
    has_letter = [any(map(str.isalpha, text)) for text in texts]
    labels = np.array(languages, object)[hit_rates.argmax(axis=1)]
    return np.where(has_letter, labels, UNDETERMINED), np.where(
        has_letter, hit_rates.max(axis=1), 0
    )


def predict_language(text: Column | str, filters: LanguageFilters) -> Column:
    """Return a struct of ``lang_pred``, the language with the highest n-gram hit rate, and that rate as ``score``.

    Ties are broken by most training text, then by language name. Texts that are null or have no letters get ``und``
    with score 0, as do all texts if the model has no languages.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(column: pa.Array) -> pa.Array:
        labels = np.full(len(column), UNDETERMINED, object)
        scores = np.zeros(len(column))
        for chunk in chunks(column, _CHUNK_BYTES) if filters.languages else []:
            texts = to_strings(column[chunk])
            labels[chunk], scores[chunk] = _select_best_language(
                filters.languages, texts, filters.shares(texts)
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    return predict(text)


def _document_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in chunks(batch["text"], _CHUNK_BYTES):
            ngrams, text_indices = _hash_ngrams(to_strings(batch["text"][chunk]))
            occurrences = pa.table(
                {"id": batch["id"][chunk].take(text_indices), "gram": ngrams}
            )
            counts = occurrences.group_by(["id", "gram"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from counts.select(["id", "gram", "count_all"]).rename_columns(
                ["id", "gram", "n"]
            ).to_batches()


def _predict_with_join(df: DataFrame, filters: StoredFilters) -> DataFrame:
    """Join n-grams to the filters and return each ``row`` with its :func:`predict_language` result as ``found``."""
    languages = filters.languages
    false_positive_rates = filters.false_positives

    @arrow_udf("lang_pred string, score double")
    def predict(column: pa.Array, raw_hit_rates: pa.Array) -> pa.Array:
        hit_rates = _correct_for_false_positives(
            raw_hit_rates.flatten().to_numpy().reshape(-1, len(languages)),
            false_positive_rates,
        )
        labels, scores = _select_best_language(languages, to_strings(column), hit_rates)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    df = materialize(
        df.withColumn("id", monotonically_increasing_id()), "language-texts"
    )
    texts = df.selectExpr("id", "string(row.text) AS text")
    ngrams = texts.mapInArrow(_document_ngrams, "id long, gram long, n long")
    for hash_idx, slot_sql in enumerate(_slots_sql(filters.slots)):
        masks = filters.masks.withColumnRenamed("mask", f"mask_{hash_idx}")
        ngrams = ngrams.withColumn("slot", expr(slot_sql)).join(masks, "slot", "left")
    hit_conditions = [
        " AND ".join(
            _has_bit_sql(f"mask_{hash_idx}", bit) for hash_idx in range(NUM_HASHES)
        )
        for bit in range(len(languages))
    ]
    hit_rates_agg = array(
        *(expr(f"sum(IF({condition}, n, 0)) / sum(n)") for condition in hit_conditions)
    )
    raw_hit_rates = coalesce("raw", array_repeat(lit(0.0), len(languages)))
    with_hit_rates = df.join(
        ngrams.groupBy("id").agg(hit_rates_agg.alias("raw")), "id", "left"
    )
    return with_hit_rates.select(
        "row", predict("row.text", raw_hit_rates).alias("found")
    )


def _with_predictions(docs: DataFrame, filters: Filters) -> DataFrame:
    """Return each row of ``docs`` as a ``row`` struct, with its prediction as ``found``."""
    row = struct("*").alias("row")
    if isinstance(filters, StoredFilters):
        return _predict_with_join(docs.select(row), filters)
    return docs.select(row, predict_language("text", filters).alias("found"))


def identify(docs: DataFrame, filters: Filters) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for each row of ``docs``, based only on its full text, regardless of id."""
    return _with_predictions(docs.select("doc_id", "text"), filters).select(
        "row.doc_id", "found.*"
    )


def keep_identified(
    docs: DataFrame, filters: Filters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter ``docs`` to rows in a known language with a score of at least ``min_score``, leaving them unchanged.

    A model with no languages cannot rule any text out, so only texts that are null or have no letters are dropped.
    """
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = _with_predictions(docs, filters).select("row", inline(array("found")))
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")
