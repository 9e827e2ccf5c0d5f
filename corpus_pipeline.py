"""Turn raw documents into packed training sequences.

Each stage reads the previous stage's output. All stages except the last preserve the input schema. Usage::

    spark-submit corpus_pipeline.py TABLES OUTPUT [--tokens]
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tickcast.llm import decontamination, language, packing, pii, simhash
from tickcast.llm.queries import read_table
from tickcast.llm.token_counts import tokenize_with_eos, token_count
from tickcast.session import build_session
from tickcast.sources.scratch import materialize

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents with no known language or no letters.

    Unlabelled documents can still pass. If the corpus has no labels, every document containing a letter is kept.
    """
    return language.keep_identified(docs, language.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash cluster to a single row with the smallest id. Rows with a null id are dropped."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    matches_df = decontamination.find_benchmark_matches(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, matches_df)


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and the terms that disclose it, and update ``n_chars`` to match. No rows are dropped."""
    return pii.sanitise(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document and its EOS token into sequences with no repeated source. Null text yields only EOS.

    Near duplicates were removed upstream, so the only remaining clusters are texts made identical by PII sanitisation.
    """
    n_tokens = (token_count("text") + 1).alias("n_tokens")
    return packing.pack_documents(
        docs.select("doc_id", "source", n_tokens, xxhash64("text").alias("cluster"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", sanitise_personal_data),
    ("best_fit_packing", pack_sequences),
]


def _apply_stages(
    stages: Sequence[Stage], spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage for the next stage."""
    return _apply_stages(STAGES, spark, read_table(spark, sf_dir, "documents"), sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like :func:`run`, but return one row per packed sequence, filled with the tokens of the cleaned texts."""
    clean_df = _apply_stages(
        STAGES[:-1], spark, read_table(spark, sf_dir, "documents"), sf_dir
    )
    packed_df = _apply_stages(STAGES[-1:], spark, clean_df, sf_dir)
    return packing.materialize_sequences(
        packed_df, clean_df.select("doc_id", tokenize_with_eos("text").alias("tokens"))
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the placed pieces")
    parser.add_argument(
        "--tokens",
        action="store_true",
        help="write the sequences' tokens instead of their pieces",
    )
    args = parser.parse_args()
    job = training_sequences if args.tokens else run
    job(build_session(), args.tables).write.parquet(args.output)
