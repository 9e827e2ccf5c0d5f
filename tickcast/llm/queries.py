"""``query(spark, data_dir)`` entry points that run each corpus operator on Parquet tables with production settings."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tickcast.llm import (
    class_lm,
    decontamination,
    embeddings,
    language,
    licenses,
    packing,
    pii,
    simhash,
    warc,
)
from tickcast.llm.token_counts import token_count
from tickcast.sources.scratch import generate_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(num_folds: int, holdout_fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold. Documents with a null id are never held out."""
    return expr(f"crc32(string(doc_id)) % {num_folds} <=> {holdout_fold}").alias(
        "held_out"
    )


def _format_spans_sql(spans_sql: str) -> str:
    return f"array_join(transform({spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based trigram model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _is_held_out(10, 0)
    model = class_lm.fit(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    scored = class_lm.score(docs, model)
    return scored.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII mentions by type, and list the spans of those mentions and of disclosing terms."""
    doc_spans = pii.find_spans(read_table(spark, data_dir, "documents"))
    count_exprs = [
        f"bigint(size(filter(spans, s -> s.kind = '{entity_type.name}'))) AS n_{entity_type.name}"
        for entity_type in pii.ENTITY_TYPES
    ]
    entity_spans_sql = _format_spans_sql(
        f"filter(spans, s -> s.rank < {len(pii.ENTITY_TYPES)})"
    )
    return doc_spans.selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({entity_spans_sql}, 256) AS base_sha256",
        f"{_format_spans_sql('spans')} AS spans",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences that it mentions or whose notices it contains."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.word) AS first_word",
        "array_max(phrases.word) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = generate_scratch_path(spark, "archives")
    records = warc.read_archives(
        warc.write_archives(pages, archive_dir, datetime.now(timezone.utc))
    )
    payload_size_sql = "IF(headers['warc-type'] = 'revisit', bigint(http_headers['content-length']), length(payload))"
    return records.selectExpr(
        f"bigint(headers['{warc.PAGE_ID_HEADER.lower()}']) AS page_id",
        f"{payload_size_sql} AS payload_bytes",
        "substring_index(headers['warc-payload-digest'], ':', -1) AS payload_digest",
        "headers['warc-type'] AS record_type",
        f"bigint(headers['{warc.REFERS_TO_PAGE_ID_HEADER.lower()}']) AS refers_to",
        "error",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, each with an EOS token, so that no sequence repeats a source or contains near duplicates."""
    docs = read_table(spark, data_dir, "documents")
    n_tokens = (token_count("text") + 1).alias("n_tokens")
    doc_metadata = docs.select(
        "doc_id", "source", n_tokens, simhash.fingerprint("text").alias("fingerprint")
    )
    return packing.pack_documents(
        simhash.with_connected_components(doc_metadata).withColumnRenamed(
            "component_id", "cluster"
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and how closely they match."""
    docs = read_table(spark, data_dir, "documents")
    matches = decontamination.find_benchmark_matches(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.summarize_contamination(docs, matches)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors connected by a cosine similarity of at least 0.9, and flag one per group to keep."""
    return embeddings.find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with filters trained on 75% of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _is_held_out(4, 2)
    return language.identify(docs, language.fit(docs.filter(~held_out))).select(
        "doc_id", held_out, "lang_pred", "score"
    )
