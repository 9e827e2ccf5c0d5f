"""A class-based n-gram language model (Brown et al., 1992): P(word | history) = P(class | classes) P(word | class).

Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. All counts cover the full
training corpus and every training word is assigned a class. The lexicon grows with the corpus, so it stays a
DataFrame: only its most frequent words are broadcast to tasks, and the rest are looked up by shard. Words are shuffled
in packed batches, so no stage has a row per token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, log10
from pyspark.sql.pandas.types import from_arrow_schema

from tickcast.llm.batches import (
    CELL_COUNTS_SCHEMA,
    Batches,
    sum_cell_counts,
    chunks,
    aggregate_dense_counts,
    to_sparse_counts,
)
from tickcast.llm.exchange import class_bigrams, cluster_words, move_gains
from tickcast.llm.parcels import partition_words, pack, shard_id, unpack, unpack_words
from tickcast.session import get_shuffle_partitions
from tickcast.sources.scratch import materialize

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""

UNIGRAM_PSEUDOCOUNT = 0.1

_CHUNK_BYTES = 6 << 20

# The shard count scales with input bytes and vocabulary size, which keeps shards small at any corpus size.
_SHARD_BYTES = 24 << 20
_SHARD_WORDS = 1 << 19

_WORDS_PER_MOVE = 1 << 14

# A text block yields one row per document (null shard), plus one lookup row per shard for its non-broadcast words.
_BLOCK_ROWS = pa.schema(
    {
        "block": pa.int64(),
        "doc_id": pa.int64(),
        "classes": pa.binary(),
        "n_known": pa.int64(),
        "log_count": pa.float64(),
        "log_smoothed": pa.float64(),
        "missing": pa.binary(),
        "shard": pa.int64(),
        "words": pa.string(),
    }
)


@dataclass(frozen=True)
class Settings:
    """Model training parameters.

    The ``core_words`` most frequent words are clustered one at a time with the exchange algorithm; all others start
    in a shared pool class and are reassigned in one pass. ``prior_weight`` is the pseudocount given to the lower-order
    estimate. ``carried_words`` is the number of words broadcast to tasks and does not affect results.
    """

    classes: int = 64
    order: int = 3
    core_words: int = 1024
    prior_weight: float = 500.0
    carried_words: int = 1 << 18

    def __post_init__(self) -> None:
        if (
            self.classes < 1
            or self.order < 1
            or self.size > 256
            or self.size**self.order > 1 << 24
        ):
            raise ValueError(
                "There must be 1 to 253 classes and at most 2^24 class n-grams"
            )

    @property
    def pool(self) -> int:
        return self.classes

    @property
    def end(self) -> int:
        return self.classes + 1

    @property
    def unknown(self) -> int:
        return self.classes + 2

    @property
    def size(self) -> int:
        return self.classes + 3


@dataclass(frozen=True)
class ClassModel:
    """The ``lexicon`` (``word, n, class``), its totals, and log10 P(class | history) / N(class) per class n-gram."""

    settings: Settings
    lexicon: DataFrame
    tokens: int
    words: int
    log_factors: np.ndarray


@dataclass(frozen=True)
class _Tokens:
    """Dictionary-encoded tokens: ``places`` indexes the distinct ``words``; ``lengths`` counts tokens per text."""

    words: pa.Array
    places: np.ndarray
    lengths: np.ndarray

    def ranks(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each distinct word's index in ``vocabulary``, or ``len(vocabulary)`` if it is missing."""
        return pc.index_in(self.words, vocabulary).fill_null(len(vocabulary)).to_numpy()


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values``. Segments must be non-empty."""
    return np.add.reduceat(values, np.cumsum(lengths) - lengths)


def _tokenize(texts: pa.Array) -> _Tokens:
    # Append a space so that splitting leaves a trailing empty string, which serves as the end token.
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string()).fill_null("")), END, " "
    )
    tokens = pc.ascii_split_whitespace(padded)
    keep_mask = pc.binary_length(tokens.flatten()).to_numpy() > 0
    keep_mask[tokens.offsets.to_numpy()[1:] - 1] = True
    encoded = tokens.flatten().dictionary_encode()
    lengths = _segment_sums(keep_mask, tokens.value_lengths().to_numpy())
    return _Tokens(encoded.dictionary, encoded.indices.to_numpy()[keep_mask], lengths)


def _tokenize_batch(batch: pa.RecordBatch) -> Iterator[_Tokens]:
    return (
        _tokenize(batch["text"][chunk]) for chunk in chunks(batch["text"], _CHUNK_BYTES)
    )


def _shard_count(texts: DataFrame) -> int:
    total_bytes = texts.selectExpr(
        "coalesce(sum(octet_length(string(text))), 0)"
    ).first()[0]
    return max(total_bytes // _SHARD_BYTES, get_shuffle_partitions(texts.sparkSession))


def _count_words(texts: DataFrame, num_shards: int) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for tokens in (
            tokens for batch in batches for tokens in _tokenize_batch(batch)
        ):
            sharded = partition_words(
                tokens.words, np.arange(len(tokens.words)), num_shards
            )
            counts = np.bincount(tokens.places).astype(np.int32)
            yield sharded.rows(counts=pack(counts[sharded.places], sharded.sizes))

    def merge_counts(shard: pa.Table) -> pa.Table:
        encoded = unpack_words(shard["words"]).dictionary_encode()
        counts = np.bincount(
            encoded.indices.to_numpy(), unpack(shard["counts"], np.int32)
        )
        return pa.table({"word": encoded.dictionary, "n": counts.astype(np.int64)})

    by_shard = texts.mapInArrow(
        count_partition, "shard long, words string, counts binary"
    ).groupBy("shard")
    return by_shard.applyInArrow(merge_counts, "word string, n long")


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` frequent words, end token first. A prefilter bounds the sort to ``64 * limit`` words."""
    num_tokens = counts.selectExpr("coalesce(sum(n), 0)").first()[0]
    frequent = counts.where(f"n > {num_tokens // (64 * limit)} OR word = '{END}'")
    return (
        frequent.orderBy(expr(f"word != '{END}'"), desc("n"), "word")
        .limit(limit)
        .toArrow()
    )


def _cluster_core(
    texts: DataFrame, core_words: pa.Array, settings: Settings
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster ``core_words`` and return the class assignments (end token first, pool last) and class bigram counts."""
    vocab_size = len(core_words) + 1

    def count_bigrams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for tokens in _tokenize_batch(batch):
            ranks = tokens.ranks(core_words).astype(np.int64)[tokens.places]
            yield np.bincount(
                np.roll(ranks, 1) * vocab_size + ranks,
                minlength=vocab_size * vocab_size,
            )

    bigrams = (
        aggregate_dense_counts(texts, count_bigrams, vocab_size * vocab_size)
        .reshape(vocab_size, vocab_size)
        .astype(np.float64)
    )
    initial_classes = np.arange(vocab_size) % settings.classes
    initial_classes[0], initial_classes[-1] = settings.end, settings.pool
    classes = cluster_words(bigrams, initial_classes, settings.classes, settings.size)
    return classes, class_bigrams(bigrams, classes, settings.size)


def _cluster_pool(
    texts: DataFrame, core_counts: pa.Table, settings: Settings, num_shards: int
) -> DataFrame:
    """Return ``word, n, class`` for all words, giving each pooled word its best class by context (possibly the pool)."""
    core_words = core_counts["word"].combine_chunks()
    classes, bigrams = _cluster_core(texts, core_words, settings)
    gains = move_gains(bigrams)[:, : settings.pool + 1]
    num_features = 2 * settings.size

    def count_contexts(batches: Batches) -> Batches:
        for tokens in (
            tokens for batch in batches for tokens in _tokenize_batch(batch)
        ):
            word_classes = classes.astype(np.uint8)[tokens.ranks(core_words)]
            sharded = partition_words(
                tokens.words, np.flatnonzero(word_classes == settings.pool), num_shards
            )
            sequence = word_classes[tokens.places]
            pool_positions = np.flatnonzero(sequence == settings.pool)
            offsets = (
                sharded.turns(tokens.places[pool_positions]).astype(np.int64)
                * num_features
            )
            context_ids = np.concatenate(
                [
                    offsets + sequence[pool_positions + 1],
                    offsets + settings.size + sequence[pool_positions - 1],
                ]
            )
            flat_indices, counts = np.unique(context_ids, return_counts=True)
            lengths = np.bincount(flat_indices // num_features)
            entries_per_shard = _segment_sums(lengths, sharded.sizes)
            yield sharded.rows(
                lengths=pack(lengths.astype(np.uint16), sharded.sizes),
                slots=pack(
                    (flat_indices % num_features).astype(
                        np.min_scalar_type(num_features)
                    ),
                    entries_per_shard,
                ),
                counts=pack(counts.astype(np.int32), entries_per_shard),
            )

    def assign_classes(shard: pa.Table) -> pa.Table:
        encoded = unpack_words(shard["words"]).dictionary_encode()
        word_ids = np.repeat(
            encoded.indices.to_numpy(), unpack(shard["lengths"], np.uint16)
        )
        feature_ids = unpack(shard["slots"], np.min_scalar_type(num_features))
        counts = unpack(shard["counts"], np.int32)
        assignments = []
        for start in range(0, len(encoded.dictionary), _WORDS_PER_MOVE):
            words = encoded.dictionary[start : start + _WORDS_PER_MOVE]
            chunk_indices = np.flatnonzero(
                (word_ids >= start) & (word_ids < start + len(words))
            )
            flat_indices = (
                word_ids[chunk_indices] - start
            ) * num_features + feature_ids[chunk_indices]
            contexts = np.bincount(
                flat_indices, counts[chunk_indices], len(words) * num_features
            ).reshape(-1, num_features)
            n = contexts[:, : settings.size].sum(axis=1).astype(np.int64)
            assignments.append(
                pa.table(
                    {
                        "word": words,
                        "n": n,
                        "class": (contexts @ gains).round(6).argmax(axis=1),
                    }
                )
            )
        return pa.concat_tables(assignments).combine_chunks()

    schema = "shard long, words string, lengths binary, slots binary, counts binary"
    pool_lexicon = (
        texts.mapInArrow(count_contexts, schema)
        .groupBy("shard")
        .applyInArrow(assign_classes, "word string, n long, class long")
    )
    core_lexicon = pa.table(
        {"word": core_words, "n": core_counts["n"], "class": classes[:-1]}
    )
    return pool_lexicon.unionByName(
        texts.sparkSession.createDataFrame(core_lexicon, pool_lexicon.schema)
    )


def _token_contributions(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Compute each token's contribution to the per-document sums over known tokens, given its word's count."""
    return {
        "n_known": counts > 0,
        "log_count": np.log10(np.maximum(counts, 1)),
        "log_smoothed": np.where(counts > 0, np.log10(counts + UNIGRAM_PSEUDOCOUNT), 0),
    }


def _lookup_words(
    words: pa.Array, lexicon: pa.Table, settings: Settings
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each word's count and class. Words missing from ``lexicon`` get a zero count and the unknown class."""
    entries = lexicon.select(["n", "class"]).take(
        pc.index_in(words, lexicon["word"].combine_chunks())
    )
    return entries["n"].fill_null(0).to_numpy(), entries["class"].fill_null(
        settings.unknown
    ).to_numpy().astype(np.uint8)


def _encode_with_broadcast_lexicon(
    docs: DataFrame, broadcast_lexicon: pa.Table, settings: Settings, num_shards: int
) -> DataFrame:
    """Encode ``docs`` as block rows. ``missing`` holds each non-broadcast token's index in its block's lookup words."""

    def conform_to_schema(rows: pa.RecordBatch, block_id: int) -> pa.RecordBatch:
        columns = dict(
            zip(rows.column_names, rows.columns), block=np.full(len(rows), block_id)
        )
        return pa.record_batch(
            {
                f.name: columns.get(f.name, pa.nulls(len(rows), f.type))
                for f in _BLOCK_ROWS
            }
        )

    def encode_partition(batches: Batches) -> Batches:
        blocks = (
            batch[chunk]
            for batch in batches
            for chunk in chunks(batch["text"], _CHUNK_BYTES)
        )
        for block_id, rows in enumerate(blocks):
            tokens = _tokenize(rows["text"])
            counts, classes = _lookup_words(tokens.words, broadcast_lexicon, settings)
            sharded = partition_words(
                tokens.words, np.flatnonzero(counts == 0), num_shards
            )
            sequence = classes[tokens.places]
            sums = {
                name: _segment_sums(term[tokens.places], tokens.lengths)
                for name, term in _token_contributions(counts).items()
            }
            missing = pack(
                sharded.turns(tokens.places[sequence == settings.unknown]),
                tokens.lengths - sums["n_known"],
            )
            doc_columns = {
                "doc_id": rows["doc_id"],
                "classes": pack(sequence, tokens.lengths),
                "missing": missing,
            }
            yield conform_to_schema(pa.record_batch(doc_columns | sums), block_id)
            yield conform_to_schema(sharded.rows(), block_id)

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    encoded = texts.mapInArrow(encode_partition, from_arrow_schema(_BLOCK_ROWS))
    return encoded.withColumn(
        "block", expr("shiftleft(bigint(spark_partition_id()), 32) + block")
    )


def _map_encoded(
    docs: DataFrame,
    lexicon: DataFrame,
    settings: Settings,
    num_shards: int,
    map_fn: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each block of documents, encoded as one class byte per token plus sums over known tokens.

    ``map_fn`` runs inside the UDF that finishes encoding the block. A separate Python UDF would need a second worker
    process per task, and executors keep idle workers alive without releasing their memory.
    """

    def lookup_shard(shard_requests: pa.Table, shard_lexicon: pa.Table) -> pa.Table:
        counts, classes = _lookup_words(
            unpack_words(shard_requests["words"]), shard_lexicon, settings
        )
        sizes = pc.count_substring(shard_requests["words"], " ").to_numpy() + 1
        columns = {"counts": pack(counts, sizes), "found": pack(classes, sizes)}
        return pa.table(
            {
                "block": shard_requests["block"],
                "shard": shard_requests["shard"],
                **columns,
            }
        )

    def resolve_and_map_block(rows: pa.Table, lookups: pa.Table) -> pa.Table:
        lookups = lookups.sort_by("shard")
        lookup_indices = unpack(rows["missing"], np.int32)
        sequence = unpack(rows["classes"], np.uint8).copy()
        lengths = pc.binary_length(rows["classes"]).to_numpy()
        sequence[sequence == settings.unknown] = unpack(lookups["found"], np.uint8)[
            lookup_indices
        ]
        doc_indices = np.repeat(
            np.arange(len(rows)), lengths - rows["n_known"].to_numpy()
        )
        columns = {
            "doc_id": rows["doc_id"].combine_chunks(),
            "classes": pack(sequence, lengths),
        }
        for name, term in _token_contributions(
            unpack(lookups["counts"], np.int64)
        ).items():
            partial_sums = rows[name].to_numpy()
            columns[name] = partial_sums + np.bincount(
                doc_indices, term[lookup_indices], len(rows)
            ).astype(partial_sums.dtype)
        return map_fn(pa.record_batch(columns))

    broadcast_lexicon = _most_frequent_words(
        lexicon, settings.carried_words
    ).combine_chunks()
    encoded = materialize(
        _encode_with_broadcast_lexicon(docs, broadcast_lexicon, settings, num_shards),
        "class-sequences",
    )
    requests_by_shard = (
        encoded.where("shard IS NOT NULL")
        .select("block", "shard", "words")
        .groupBy("shard")
    )
    lexicon_by_shard = lexicon.withColumn(
        "shard", shard_id("word", num_shards)
    ).groupBy("shard")
    lookup_results = requests_by_shard.cogroup(lexicon_by_shard).applyInArrow(
        lookup_shard, "block long, shard long, counts binary, found binary"
    )
    docs_by_block = (
        encoded.where("shard IS NULL").drop("shard", "words").groupBy("block")
    )
    return docs_by_block.cogroup(lookup_results.groupBy("block")).applyInArrow(
        resolve_and_map_block, schema
    )


def _class_ngram_ids(classes: pa.Array, settings: Settings) -> Iterator[np.ndarray]:
    """Yield, per document, the ID of the class n-gram ending at each token, left-padding with end tokens."""
    padding = bytes([settings.end]) * (settings.order - 1)
    weights = settings.size ** np.arange(settings.order, dtype=np.int32)
    for sequence in classes:
        yield np.convolve(
            np.frombuffer(padding + sequence.as_py(), np.uint8).astype(np.int32),
            weights,
            "valid",
        )


def _transition_probabilities(counts: np.ndarray, settings: Settings) -> np.ndarray:
    """Estimate P(class | history), recursively smoothing the counts towards the next lower-order estimate."""
    if counts.ndim == 1:
        return counts / max(counts.sum(), 1)
    prior = settings.prior_weight * _transition_probabilities(
        counts.sum(axis=0), settings
    )
    return (counts + prior) / (
        counts.sum(axis=-1, keepdims=True) + settings.prior_weight
    )


def fit(docs: DataFrame, settings: Settings = Settings()) -> ClassModel:
    """Fit a model on the full ``text`` of every row in ``docs``, including duplicates. Null is treated as empty.

    The probability mass for unknown words is estimated from singleton words (Good-Turing) and divided by the estimated
    number of unseen words (Chao, 1984), so gibberish scores poorly. With no training text, every token has probability 1.
    """
    texts = docs.selectExpr("string(text) AS text")
    num_shards = _shard_count(texts)
    counts = materialize(_count_words(texts, num_shards), "word-counts")
    corpus_stats = counts.selectExpr(
        "coalesce(sum(n), 0)", "count(*)", "count_if(n = 1)", "count_if(n = 2)"
    )
    num_tokens, vocab_size, singletons, doubletons = corpus_stats.first()
    core_counts = _most_frequent_words(counts, settings.core_words)
    lexicon = materialize(
        _cluster_pool(texts, core_counts, settings, num_shards), "lexicon"
    )
    num_ngrams = settings.size**settings.order

    def count_ngrams(block: pa.RecordBatch) -> pa.Table:
        ngram_ids = np.concatenate(list(_class_ngram_ids(block["classes"], settings)))
        return pa.table(to_sparse_counts(np.bincount(ngram_ids)))

    partial_counts = _map_encoded(
        texts.selectExpr("NULL AS doc_id", "text"),
        lexicon,
        settings,
        num_shards,
        count_ngrams,
        CELL_COUNTS_SCHEMA,
    )
    ngram_counts = sum_cell_counts(partial_counts, num_ngrams).reshape(
        (settings.size,) * settings.order
    )
    unseen_mass = (singletons + 1) / (num_tokens + 2) if num_tokens else 1.0
    class_counts = ngram_counts.reshape(-1, settings.size).sum(axis=0)
    factors = (
        (1 - unseen_mass)
        * _transition_probabilities(ngram_counts, settings)
        / np.maximum(class_counts, 1)
    )
    factors[..., settings.unknown] = unseen_mass / max(
        singletons + 1, singletons**2 / (2 * doubletons + 2)
    )
    with np.errstate(divide="ignore"):
        return ClassModel(
            settings, lexicon, num_tokens, vocab_size, np.log10(factors).ravel()
        )


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` per row, even for null or duplicate IDs.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is that of an add-0.1 unigram
    baseline. A null or empty text consists of only the end token.
    """
    settings = model.settings
    log_factors = model.log_factors

    def score_block(block: pa.RecordBatch) -> pa.Table:
        class_scores = [
            log_factors[ngram_ids].sum()
            for ngram_ids in _class_ngram_ids(block["classes"], settings)
        ]
        lengths = pc.binary_length(block["classes"]).cast(pa.int64())
        passthrough = {
            name: block[name] for name in ("doc_id", "n_known", "log_smoothed")
        }
        return pa.table(
            passthrough
            | {
                "n_tokens": lengths,
                "score": block["log_count"].to_numpy() + class_scores,
            }
        )

    n_tokens = col("n_tokens")
    normalizer = model.tokens + UNIGRAM_PSEUDOCOUNT * (model.words + 1)
    unknown_log_count = (n_tokens - col("n_known")) * log10(lit(UNIGRAM_PSEUDOCOUNT))
    num_shards = max(_shard_count(docs), model.words // _SHARD_WORDS)
    schema = (
        "doc_id long, n_known long, log_smoothed double, n_tokens long, score double"
    )
    scored = _map_encoded(
        docs, model.lexicon, settings, num_shards, score_block, schema
    ).select(
        "doc_id",
        "n_tokens",
        "n_known",
        (
            col("log_smoothed") + unknown_log_count - n_tokens * log10(lit(normalizer))
        ).alias("base_score"),
        "score",
    )
    return scored.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
