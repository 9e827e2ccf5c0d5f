"""Write web pages to WARC archives and read archives into a DataFrame. Each task processes one file at a time.

Files are streamed through PyArrow, so ``folder`` must be a URL that it can open from every executor: a shared mount,
HDFS or an object store.
"""

from __future__ import annotations

import io
import itertools
import string
import uuid
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from tickcast.llm.batches import Batches, chunks
from tickcast.llm.warc_records import (
    digest,
    serialize_header,
    build_gzip_member,
    read_records,
)
from tickcast.operators.keys import salted_join
from tickcast.session import get_shuffle_partitions
from tickcast.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Extension headers that link records to their source rows.
PAGE_ID_HEADER = "WARC-Page-ID"
REFERS_TO_PAGE_ID_HEADER = "WARC-Refers-To-Page-ID"

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_BATCH_BYTES = 4 << 20


def _resolve(url: str) -> tuple[FileSystem, str]:
    if url.startswith("/"):
        return LocalFileSystem(), url
    return FileSystem.from_uri(quote(url.replace("s3a://", "s3://", 1), safe=":/@"))


def _record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {payload_digest}').urn}>"


def _serialize_page(page: dict, warc_date: str) -> bytes:
    payload = page["payload"]
    original_id = page["refers_to"]
    payload_digest = digest(payload)
    http_header = serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], payload_digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_HEADER: page["page_id"],
    }
    if original_id is None:
        return build_gzip_member(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id, payload_digest),
        REFERS_TO_PAGE_ID_HEADER: original_id,
    }
    return build_gzip_member(fields | revisit_fields, http_header)


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id, url, payload, refers_to``, where ``refers_to`` is the original page of a duplicate payload.

    Duplicates are grouped using only their hashes, so their payloads are never collected into a single task.
    """
    payloads = pages.selectExpr(
        "page_id", "binary(url) AS url", "binary(coalesce(html, '')) AS payload"
    )
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    candidates = payloads.where(length("payload") >= min_revisit_bytes)
    hashes = materialize(candidates.select("page_id", "content"), "payload-hashes")
    hash_groups = hashes.groupBy("content").agg(
        F.max("page_id").alias("refers_to"), count("*").alias("copies")
    )
    references = salted_join(
        hashes,
        hash_groups.where("copies > 1"),
        ["content"],
        spread_by="page_id",
        how="left",
    )
    revisits = references.where("refers_to IS NOT NULL AND NOT page_id <=> refers_to")
    join_key = struct("page_id", "content").alias("page")
    revisits = materialize(
        revisits.select(join_key, "refers_to").distinct(), "revisits"
    )
    joined = payloads.select(join_key, "url", "payload").join(revisits, "page", "left")
    return joined.select("page.page_id", "url", "payload", "refers_to")


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``) and return ``path, records`` for each file.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ID gets a response record and the others get revisit records. Duplicate
    rows are all written, a row with a null ID is never a revisit target, and a missing URL defaults to
    ``about:blank``. ``captured_at`` must be in UTC. Empty input produces no files.

    Each file is written to a temporary path and renamed on completion. Task retries use the same final name.
    """
    run_id = uuid.uuid4().hex[:12]
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Batches) -> Batches:
        page_chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in chunks(batch["payload"], _BATCH_BYTES)
        )
        if (first_chunk := next(page_chunks, None)) is None:
            return
        fs, root = _resolve(folder)
        filename = f"pages-{run_id}-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{root}/_{filename}.{TaskContext.get().taskAttemptId()}"
        record_count = 0
        fs.create_dir(root)
        with fs.open_output_stream(temp_path, compression=None) as out:
            for chunk in itertools.chain([first_chunk], page_chunks):
                out.write(
                    b"".join(
                        _serialize_page(page, warc_date) for page in chunk.to_pylist()
                    )
                )
                record_count += len(chunk)
        fs.move(temp_path, f"{root}/{filename}")
        yield pa.record_batch(
            {"path": [f"{folder.rstrip('/')}/{filename}"], "records": [record_count]}
        )

    manifest = _with_revisit_references(pages, min_revisit_bytes).mapInArrow(
        write_partition, "path string, records long"
    )
    return materialize(manifest, "archive-list")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.gz`` file under ``folder``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def _read_record_batches(path: str) -> Iterator[pa.RecordBatch]:
    fs, fs_path = _resolve(path)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(fs.open_input_file(fs_path), _BATCH_BYTES) as stream:
        for record in read_records(stream):
            rows.append({"path": path, **vars(record)})
            buffered_bytes += record.length + len(record.payload or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_archives(archives: DataFrame) -> DataFrame:
    """Read each distinct file in the ``path`` column and return one :data:`RECORD_SCHEMA` row per record.

    Lengths and digests are verified. A corrupt record or byte range produces a row with an ``error`` and no payload,
    without affecting adjacent records. Each task buffers a few megabytes plus one record, regardless of file size.
    """

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _read_record_batches(path)

    paths = archives.select("path").dropna().distinct()
    num_partitions = max(
        1, min(archives.count(), 4 * get_shuffle_partitions(archives.sparkSession))
    )
    return paths.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )
