"""Tests for reading and writing WARC files. All pages and corrupt archives are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, collect_sorted, frame
from wedgework.llm.warc import read_archives, resolve_revisits, write_archives
from wedgework.llm.warc_format import MalformedRecordError, encode_chunked, http_payload

PAGES_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def test_segmented_pages_round_trip_across_multiple_files(either, tmp_path):
    generator = TextGenerator()
    warc_like_body = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n"
    bodies = [
        *EDGE_CASE_TEXTS,
        warc_like_body,
        generator.text(20_000),
        *(generator.text(n) for n in range(1, 60)),
    ]
    bodies += [bodies[-1]] * 20 + ["one"]
    rows = [(n, f"http://a.test/{n}", body) for n, body in enumerate(bodies)]
    pages = frame(either, rows[::-1], PAGES_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS text", "3 AS row"
    )
    output_dir = str(tmp_path / "odd name")
    write_options = {
        "segment_bytes": 151,
        "chunk_bytes": 37,
        "file_bytes": 5000,
        "min_revisit_bytes": 4,
    }
    assert write_archives(pages, output_dir, **write_options).count() > 20

    records = collect_sorted(
        resolve_revisits(read_archives(either, output_dir)), "page_id"
    )
    payloads = [(body or "").encode() for body in bodies]
    for record, (page_id, url, _), payload in zip(records, rows, payloads, strict=True):
        original_id = payloads.index(payload) if len(payload) >= 4 else page_id
        expected = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        assert (record["record_type"], record["refers_to"]) == expected
        assert (record["url"], record["payload"], record["problem"]) == (
            url,
            payload,
            None,
        )
        assert record["payload_bytes"] == len(payload)
        assert (
            base64.b32decode(record["payload_digest"]) == hashlib.sha1(payload).digest()
        )
    assert max(record["segments"] for record in records) > 500
    with pytest.raises(FileExistsError):
        write_archives(pages, output_dir)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], set()),
        (
            [
                (None, None, "a"),
                (1, "x\r\nA: b", "a"),
                (1, "x\r\nA: b", "a"),
                (1, "é", "b"),
            ],
            {(None, "about:blank", 1), (1, "x%0D%0AA:%20b", None), (1, "é", None)},
        ),
    ],
)
def test_handles_edge_case_ids_and_urls(spark, tmp_path, rows, expected):
    write_archives(frame(spark, rows, PAGES_SCHEMA), str(tmp_path / "out"))
    records = resolve_revisits(read_archives(spark, str(tmp_path / "out")))
    actual = records.select("page_id", "url", "refers_to").collect()
    assert len(actual) == len(expected) and set(actual) == expected


def make_segment_record(
    origin_id: str, segment_number: int, block: bytes, *extra_headers: str
) -> bytes:
    """Build a WARC segment record as a third-party writer might format it."""
    folded_header = "Content-Type:\r\n application/http"
    first_headers = [
        f"warc-record-id: <{origin_id}>",
        "WARC-Type: response",
        folded_header,
    ]
    continuation_headers = [
        f"WARC-Record-ID: <{origin_id}-{segment_number}>",
        f"WARC-Segment-Origin-ID: <{origin_id}>",
    ]
    fields = [
        *(first_headers if segment_number == 1 else continuation_headers),
        f"WARC-Segment-Number: {segment_number}",
        *extra_headers,
    ]
    header = "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def test_reports_corruption_and_reads_valid_records(spark, tmp_path):
    message = (
        CHUNKED_RESPONSE_HEADER
        + b"5;x=y\r\nhello\r\nA\r\n, archive!\r\n0\r\nTrailer: 1\r\n\r\n"
    )
    total_length_header = f"WARC-Segment-Total-Length: {len(message)}"

    def make_segments(
        origin_id: str, middle_block: bytes = message[50:60], *extra_headers: str
    ) -> list[bytes]:
        first_segment = make_segment_record(origin_id, 1, message[:50], *extra_headers)
        return [
            first_segment,
            make_segment_record(origin_id, 2, middle_block),
            make_segment_record(origin_id, 3, message[60:], total_length_header),
        ]

    records = (
        make_segments("whole")[::-1]
        + make_segments("repeated") * 2
        + make_segments("gap")[::2]
    )
    records += (
        make_segments("headless")[1:]
        + make_segments("unfinished")[:2]
        + make_segments("short", b"x")
    )
    records += (
        make_segments("framing", b"x" * 10)
        + make_segments("torn")
        + make_segments("torn", b"y" * 10)
    )
    records += make_segments(
        "altered", message[50:60], f"WARC-Payload-Digest: sha1:{'A' * 32}"
    )
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]) + b"no record")
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2])) + gzip.compress(records[0])[:-20]
    )

    rows = read_archives(spark, str(tmp_path)).collect()
    outcomes = {
        row.record_id: row.problem or row.payload for row in rows if row.record_id
    }
    assert outcomes == {
        "<whole>": b"hello, archive!",
        "<repeated>": b"hello, archive!",
        "<gap>": "segments do not line up",
        "<headless>": "segments do not line up",
        "<torn>": "segments do not line up",
        "<unfinished>": "last segment missing",
        "<short>": "total length differs",
        "<framing>": "broken chunked framing",
        "<altered>": "payload digest differs",
    }
    assert [row.problem[:12] for row in rows if not row.record_id] == [
        "damaged file"
    ] * 2


def test_reports_oversized_content_lengths_and_missing_segment_ids(spark, tmp_path):
    valid_record = (
        b"WARC/1.1\r\nWARC-Record-ID: <a>\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    )
    segment_without_id = (
        b"WARC/1.1\r\nWARC-Segment-Number: 2\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    )
    for num_digits in (17, 5000):
        invalid_length_record = (
            b"WARC/1.1\r\nContent-Length: " + b"9" * num_digits + b"\r\n\r\nx"
        )
        (tmp_path / f"{num_digits}.warc").write_bytes(
            segment_without_id + valid_record + invalid_length_record
        )

    rows = read_archives(spark, str(tmp_path)).collect()
    assert Counter(row.problem or row.payload.decode() for row in rows) == {
        "ok": 2,
        "segment without an id": 2,
        "damaged file: record cut short": 1,
        "damaged file: record without a length": 1,
    }


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips_and_detects_truncation(payload, chunk_bytes):
    body = encode_chunked(payload, chunk_bytes)
    assert http_payload(CHUNKED_RESPONSE_HEADER + body) == payload
    assert http_payload(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body
    with pytest.raises(MalformedRecordError):
        http_payload(CHUNKED_RESPONSE_HEADER + body[:-4])
