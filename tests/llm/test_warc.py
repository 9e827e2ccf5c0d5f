"""Test WARC write/read round trips and the handling of intentionally corrupted archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
from datetime import datetime

import pytest

from tests.builders import table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import SCHEMAS, export_tables, generate_text
from tickcast.llm import queries, warc
from tickcast.llm.warc_records import digest, build_gzip_member, read_records

HTML = [
    None,
    "",
    "é📈\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    generate_text(1, 300_000),
    *["<p>copy</p>"] * 40,
    "\x00",
]
PAGES = [
    {"page_id": n, "url": [None, "http://é.example/a b\r\nX: y"][n % 2], "html": html}
    for n, html in enumerate(HTML)
]


def test_every_page_round_trips_as_response_or_revisit(spark, tmp_path):
    pages = [
        *PAGES,
        PAGES[1],
        PAGES[5],
        {"page_id": None, "html": ""},
        {"page_id": None, "html": "alone"},
    ]
    expected = []
    for page in pages:
        payload = (page["html"] or "").encode()
        same_payload_ids = [
            other["page_id"]
            for other in pages
            if (other["html"] or "") == (page["html"] or "")
        ]
        canonical_id = max(
            (page_id for page_id in same_payload_ids if page_id is not None),
            default=None,
        )
        expected.append(
            {
                "page_id": page["page_id"],
                "payload_bytes": len(payload),
                "payload_digest": base64.b32encode(
                    hashlib.sha1(payload).digest()
                ).decode(),
                "record_type": (
                    "response" if canonical_id == page["page_id"] else "revisit"
                ),
                "refers_to": None if canonical_id == page["page_id"] else canonical_id,
                "error": None,
            }
        )
    assert_same_rows(
        collect_rows(
            queries.archive_round_trip(spark, export_tables(tmp_path, pages=pages))
        ),
        expected,
    )


def test_preserves_payloads_and_writes_one_gzip_member_per_record(spark, tmp_path):
    warc_dir = tmp_path / "an archive"
    warc.write_archives(
        table(SCHEMAS["pages"], PAGES),
        str(warc_dir),
        datetime(2024, 1, 29),
        min_revisit_bytes=12,
    )
    records = collect_rows(warc.read_archives(warc.list_archives(spark, str(warc_dir))))
    payloads = {
        int(dict(record["headers"])["warc-page-id"]): record["payload"]
        for record in records
    }
    assert payloads == {n: (html or "").encode() for n, html in enumerate(HTML)}
    for record in records:
        archive_bytes = (warc_dir / record["path"].rpartition("/")[2]).read_bytes()
        content = gzip.decompress(
            archive_bytes[record["offset"] : record["offset"] + record["length"]]
        )
        assert content.startswith(b"WARC/1.1\r\n") and content.endswith(
            record["payload"] + b"\r\n\r\n"
        )
        assert "x" not in dict(record["headers"])


VALID_MEMBER = build_gzip_member(
    {"WARC-Type": "resource", "WARC-Payload-Digest": digest(b"12345")}, b"12345"
)


def make_modified_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_MEMBER).replace(old, new))


@pytest.mark.parametrize(
    "complaint, damaged",
    [
        ("block digest", make_modified_member(b"12345", b"12346")),
        (
            "payload digest",
            build_gzip_member({"WARC-Payload-Digest": digest(b"other")}, b"12345"),
        ),
        ("does not end", make_modified_member(b"Length: 5", b"Length: 4")),
        ("shorter", make_modified_member(b"Length: 5", b"Length: 500")),
        ("Content-Length", make_modified_member(b"Length: 5", b"Length: -5")),
        ("data check", VALID_MEMBER[:-8] + bytes(8)),
        ("header check", random.Random(1).randbytes(40_000) + b"\x1f\x8b\x08\xff"),
        ("no end", gzip.compress(b"")),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_reads_adjacent_records(complaint, damaged):
    first, middle, last = read_records(
        io.BytesIO(VALID_MEMBER + damaged + VALID_MEMBER)
    )
    assert (first.payload, middle.payload, last.payload) == (b"12345", None, b"12345")
    assert complaint in middle.error and (middle.offset, middle.length) == (
        len(VALID_MEMBER),
        len(damaged),
    )


def test_reports_error_for_record_truncated_at_any_offset():
    for size in range(1, len(VALID_MEMBER)):
        assert [
            bool(record.error)
            for record in read_records(io.BytesIO(VALID_MEMBER + VALID_MEMBER[:size]))
        ] == [False, True]
