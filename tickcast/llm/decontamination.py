"""Detect benchmark contamination in documents using only DataFrame operations.

1. A span of the same length as an item matches if it contains enough of the item's shingles. Shingles are weighted by
   inverse frequency across items, so shared instructions contribute little.
2. An item's rarest shingles are its anchors, chosen so that the remaining weight cannot reach the threshold. Every
   match therefore contains an anchor, even if edited or truncated (prefix filtering, Chaudhuri et al., 2006). The
   shingle at every position of every document is looked up in the anchor index.
3. All spans around a hit are scored, so the result equals a brute-force comparison of every span with every item.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    log1p,
    monotonically_increasing_id,
)

from tickcast.llm.expressions import DOCUMENT_KEY, extract_terms
from tickcast.sources.scratch import materialize, generate_scratch_path

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# Approximate number of anchors per broadcast. Larger indexes are searched one partition at a time, with the same result.
INDEX_ROWS_PER_PARTITION = 1_000_000

# Weights are scaled to integers so that their sums are exact and order-independent.
_WEIGHT_SCALE = 1 << 32


def _explode_shingles(df: DataFrame, max_width: int) -> DataFrame:
    """Explode ``df`` (``words, width``) into one row per ``shingle``, with its ``start`` and ``fingerprint``."""
    words_sql = ", ".join(
        f"IF(width > {i}, get(words, start + {i}), NULL)" for i in range(max_width)
    )
    return (
        df.filter("size(words) >= width")
        .selectExpr("*", "explode(sequence(0, size(words) - width)) AS start")
        .selectExpr(
            "*",
            f"concat_ws(' ', {words_sql}) AS shingle",
            f"xxhash64({words_sql}) AS fingerprint",
        )
    )


def _build_item_index(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Build one row per distinct shingle of each distinct item, with its ``weight`` and the item's ``total``.

    ``rest`` is the maximum weight a span can match if it contains none of the item's rarer shingles.
    """
    tokenized = (
        benchmark.selectExpr("item_id", f"{extract_terms('text')} AS words")
        .filter("size(words) > 0")
        .distinct()
    )
    items = materialize(
        tokenized.withColumn("item", monotonically_increasing_id()), "benchmark"
    )
    with_widths = items.selectExpr(
        "*",
        "size(words) AS item_words",
        f"least(size(words), {shingle_words}) AS width",
    )
    shingles = (
        _explode_shingles(with_widths, shingle_words).drop("words", "start").distinct()
    )
    idf_weight = (log1p(items.count() / count("*")) * _WEIGHT_SCALE).cast("long")
    weighted = shingles.join(
        shingles.groupBy("shingle").agg(idf_weight.alias("weight")), "shingle"
    )
    item_window = Window.partitionBy("item")
    sums = {
        "total": F.sum("weight").over(item_window),
        "rest": F.sum("weight").over(item_window.orderBy("weight", "fingerprint")),
    }
    return materialize(weighted.withColumns(sums), "items")


def _find_candidates(
    docs: DataFrame, anchors: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return distinct ``document, document_words, item, place, shingle`` rows for the shingles near an anchor hit.

    Documents are split into item-length blocks (``cell``), so a span extends at most one block beyond its anchor's.
    """
    texts = docs.selectExpr(f"{DOCUMENT_KEY} AS document", "text")
    tokenized = texts.selectExpr(
        "document", f"explode(array({extract_terms('text')})) AS words"
    )
    probes = _explode_shingles(
        tokenized.withColumn("width", explode(lit(list(widths)))), max(widths)
    )
    hits = probes.join(
        broadcast(anchors.select("fingerprint", "item", "item_words")), "fingerprint"
    )
    block_start_sql = "start - start % item_words"
    nearby_blocks_sql = f"explode(sequence(greatest({block_start_sql} - item_words, 0), {block_start_sql} + item_words, item_words)) AS cell"
    words_sql = "slice(words, cell + 1, item_words + width - 1) AS words"
    blocks = hits.selectExpr("*", nearby_blocks_sql, "size(words) AS document_words")
    blocks = blocks.selectExpr(
        "document", "document_words", "item", "width", "cell", words_sql
    ).distinct()
    candidates = _explode_shingles(blocks, max(widths))
    return candidates.selectExpr(
        "document", "document_words", "item", "cell + start AS place", "shingle"
    )


def _verify_candidates(
    candidates: DataFrame, item_index: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the spans that meet ``min_similarity``, using a running sum of weights entering and leaving a sliding window."""
    matched_shingles = candidates.join(item_index, ["item", "shingle"]).repartition(
        "document", "item"
    )
    # Avoid double counting: a repeated shingle contributes only after the window passes its previous occurrence.
    prev_position = lag("place", default=-1).over(
        Window.partitionBy("document", "item", "shingle").orderBy("place")
    )
    enter_event_sql = "struct(greatest(place + width - item_words, previous + 1) AS first_word, weight AS change)"
    exit_event_sql = "struct(place + 1 AS first_word, -weight AS change)"
    running_weight = F.sum("change").over(
        Window.partitionBy("document", "item").orderBy("first_word")
    )
    return (
        matched_shingles.withColumn("previous", prev_position)
        .selectExpr("*", f"inline(array({enter_event_sql}, {exit_event_sql}))")
        .withColumn("similarity", running_weight / col("total"))
        .filter(col("similarity") >= min_similarity)
        .withColumn("n_words", expr("least(item_words, document_words - first_word)"))
        .select("document", "item_id", "first_word", "n_words", "similarity")
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    index_rows_per_part: int = INDEX_ROWS_PER_PARTITION,
) -> DataFrame:
    """Return ``document, item_id, first_word, n_words, similarity`` for the best matching span per document and item.

    ``document`` combines the ``doc_id`` with a text digest, which distinguishes documents with null or duplicate IDs
    and deduplicates identical rows. Words are case-insensitive alphanumeric sequences. Similarity is the fraction of
    the item's shingle weight in the span; ties go to the earliest span. Items shorter than a shingle must match in full.
    Null or empty texts on either side never match. Only candidate spans are shuffled, never full documents.
    """
    spark = docs.sparkSession
    item_index = _build_item_index(benchmark, shingle_words)
    anchors = item_index.filter(col("rest") / col("total") >= min_similarity)
    counts_by_width = dict(anchors.groupBy("width").count().collect())
    num_partitions = sum(counts_by_width.values()) // index_rows_per_part + 1
    widths = sorted(counts_by_width) or [1]
    paths = [
        generate_scratch_path(spark, "benchmark-spans") for _ in range(num_partitions)
    ]
    for partition_id, path in enumerate(paths):
        partition_anchors = anchors.filter(
            f"pmod(xxhash64(item), {num_partitions}) = {partition_id}"
        )
        _verify_candidates(
            _find_candidates(docs, partition_anchors, widths),
            item_index,
            min_similarity,
        ).write.parquet(path)
    best_span_sql = "max_by(struct(first_word, n_words, similarity), struct(similarity, -first_word, n_words)) AS best"
    spans = (
        spark.read.parquet(*paths)
        .groupBy("document", "item_id")
        .agg(expr(best_span_sql))
    )
    return spans.select("document", "item_id", "best.*")


def summarize_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarize :func:`find_benchmark_matches` output as ``doc_id, contaminated, n_items, similarity`` per ``docs`` row."""
    summary = matches.groupBy("document").agg(
        count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    return (
        docs.selectExpr("doc_id", f"{DOCUMENT_KEY} AS document")
        .join(summary, "document", "left")
        .selectExpr(
            "doc_id", "n_items IS NOT NULL AS contaminated", "n_items", "similarity"
        )
        .fillna(0, ["n_items", "similarity"])
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that have no match from :func:`find_benchmark_matches`."""
    contaminated_keys = materialize(
        matches.select("document").distinct(), "contaminated"
    )
    keyed_docs = docs.selectExpr("struct(*) AS row", f"{DOCUMENT_KEY} AS document")
    return keyed_docs.join(contaminated_keys, "document", "left_anti").select("row.*")
