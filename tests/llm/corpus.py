"""Builders for small test corpora. Every text, address, number and credential in these tests is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.builders import table

# The trailing columns deliberately collide with column names that the operators use internally.
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, id string, score string, "
    "fingerprint string, spans string, words string, document string, lang_pred string, copy string, cluster string"
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": "item_id bigint, text string, item string, words string",
    "pages": "page_id bigint, url string, html string, payload string, refers_to string",
    "embeddings": "vec_id bigint, embedding array<double>, label int, content string, id string",
}


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tus va del po shi ng"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_document_rows(
    texts: Iterable[str | None], first: int = 0, **extra_fields: object
) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **extra_fields}
        for doc_id, text in enumerate(texts, first)
    ]


def make_edge_case_rows() -> list[dict]:
    """Build rows covering nulls, blanks, unusual characters, very long texts, a duplicate row, a duplicate id and null ids."""
    edge_case_texts = [
        "",
        " \t\n\x0b\x0c\r",
        "x",
        "İ ẞ Ǆ K É 📈 a b\x1fc\x00d",
        "12 34 !!",
        "</s> two",
        "z" * 100_000,
    ]
    rows = make_document_rows(
        [None, *edge_case_texts, generate_text(1, 60_000), generate_text(2, 30)],
        first=9000,
        row="kept",
        score="kept",
    )
    null_id_rows = [
        {"doc_id": None, "text": generate_text(3, 30)},
        {"doc_id": None, "text": None},
    ]
    return [*rows, rows[-1], rows[-1] | {"text": generate_text(4, 30)}, *null_id_rows]


def make_documents_df(rows: Iterable[dict]) -> DataFrame:
    return table(DOCUMENTS_SCHEMA, rows)


def export_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write each corpus table as three Parquet files. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        rows = list(tables.get(name, []))
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(3):
            arrow_table = pa.Table.from_pylist(
                rows[part::3], to_arrow_schema(StructType.fromDDL(schema))
            )
            pq.write_table(arrow_table, table_dir / f"{part}.parquet")
    return str(output_dir)


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
