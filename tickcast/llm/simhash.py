"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, row_number, to_json

from tickcast.llm.components import connected_components
from tickcast.llm.hamming import FINGERPRINT_BITS, find_close_pairs
from tickcast.operators.keys import salted_join
from tickcast.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    shingle_count = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(bits)
    return np.packbits(2 * bit_counts > shingle_count).tobytes()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text.

    A bit is set if it is set in more than half of the word shingles' XXH64 hashes, counting duplicate shingles.
    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle; a null text or one with no words has fingerprint zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return simhash(text)


def with_connected_components(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id`` to ``fingerprints`` (``doc_id, fingerprint`` and any small pass-through columns).

    Fingerprints are deduplicated before the pair search, keeping the smallest ID, so each group of identical
    fingerprints contributes only one row.
    """
    fingerprints = materialize(
        fingerprints.selectExpr("struct(*) AS row", "doc_id", "fingerprint"),
        "fingerprints",
    )
    min_ids = (
        fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("id"))
    )
    distinct = materialize(min_ids, "distinct-fingerprints")
    components = connected_components(find_close_pairs(distinct, max_distance))
    labelled = distinct.join(components, col("id") == col("node"), "left")
    labels = labelled.selectExpr(
        "fingerprint", "coalesce(component, id) AS component_id"
    )
    joined = salted_join(
        fingerprints, labels, ["fingerprint"], spread_by="doc_id", how="left"
    )
    return joined.select(
        col("row").withField("component_id", col("component_id")).alias("row")
    ).select("row.*")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row of ``docs``, including duplicate rows.

    Documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``; the
    search is exact. The component ID is the smallest document ID in the component. Null and empty texts share
    fingerprint zero and are matched like any other text. A row with a null ID adds no edges and gets the component
    of its fingerprint, or null if there is none.
    """
    return with_connected_components(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")),
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID in each :func:`near_duplicates` component, preserving all columns.

    Rows with a null ID are dropped. Ties on ID are broken by text, then by the remaining columns.
    """
    canonical_ids = (
        near_duplicates(docs, shingle_words, max_distance)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    canonical_docs = docs.selectExpr("doc_id", "struct(*) AS row").join(
        canonical_ids, "doc_id", "left_semi"
    )
    tiebreaker = to_json(col("row").dropFields("text"))
    ranked = canonical_docs.withColumn(
        "copy",
        row_number().over(Window.partitionBy("doc_id").orderBy("row.text", tiebreaker)),
    )
    return ranked.filter("copy = 1").select("row.*")
