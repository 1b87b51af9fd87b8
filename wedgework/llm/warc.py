"""Write pages to WARC files and read WARC files back into complete, verified payloads.

Large records are written as numbered segments, which may span multiple files. The reader groups
segments by origin id, sorts them, validates the segment sequence and the declared total length,
and then strips the HTTP framing. Only segmented records are shuffled.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.llm import task_files, warc_format
from wedgework.llm.batches import BATCH_BYTES, Batches, split_batches
from wedgework.llm.rows import KEY, Corpus
from wedgework.operators.skew import JoinSide, lookup
from wedgework.sources.files import HadoopPath
from wedgework.sources.scratch import save

# Maps each parsed column to its WARC header field.
_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "page_id": "Page-ID",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
    "content_type": "Content-Type",
    "refers_to_record": "WARC-Refers-To",
    "stated_digest": "WARC-Payload-Digest",
    "origin_id": "WARC-Segment-Origin-ID",
    "segment": "WARC-Segment-Number",
    "total_length": "WARC-Segment-Total-Length",
}
_NUMERIC_FIELDS = ("page_id", "segment", "total_length")
_HEADER_FIELDS = list(_FIELDS)[:-3]
_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    file_bytes: int = 128 << 20,
) -> DataFrame:
    """Write ``(page_id, url, html)`` to a new folder and return a ``(file, records, bytes)`` manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    id becomes a response record and the others become revisit records. Each record is a separate
    gzip member. Files roll over once they reach ``file_bytes``, and ``_SUCCESS`` is written after
    all files are closed.

    Null html is written as an empty payload and a null URL as ``about:blank``. Whitespace and control
    characters in URLs are percent-encoded. See :class:`Corpus` for how null and duplicate ids are
    handled. Empty input produces a folder with no archives. Other columns are ignored.
    """
    output_path = HadoopPath(pages.sparkSession, folder)
    output_path.require_absent()
    corpus = Corpus.of(pages.select("page_id", "url", "html"), "page_id", "html")
    digests = save(
        corpus.texts.filter(F.octet_length("text") >= min_revisit_bytes).select(
            *KEY, F.unhex(F.sha2("text", 256)).alias("digest")
        )
    ).frame
    originals = save(
        digests.groupBy("digest")
        .agg(F.min(F.struct(*KEY)).alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    revisits = save(
        lookup(digests, JoinSide.of(originals), ["digest"])
        .filter(F.struct(*KEY) != F.col("original"))
        .select(*KEY, "original")
    )
    text = corpus.text.alias("text")
    rows = corpus.join(revisits).select(
        *KEY, "row.page_id", "row.url", text, "original"
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records_of = partial(_build_page_records, date, segment_bytes, chunk_bytes)
    write_partition = partial(_write_files, str(output_path), file_bytes, records_of)
    # Sort so that task retries write identical files.
    sorted_rows = rows.sortWithinPartitions(*KEY)
    manifest = save(
        sorted_rows.mapInArrow(write_partition, "file string, records long, bytes long")
    ).frame
    (output_path / "_SUCCESS").write_text("")
    return manifest


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a folder or glob, one row per logical record.

    The columns are ``record_id, record_type, page_id, url, date, refers_to_record, segments,
    payload, payload_bytes, payload_digest, problem``. A corrupt record, the unreadable remainder of
    a corrupt file, and a segment with no id each produce a row with ``problem`` set and a null
    payload. Duplicate segments are counted once.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(path).select("path")

    def parse_records(segmented: bool) -> DataFrame:
        schema = (
            ", ".join(f"{name} string" for name in [*_FIELDS, "problem"])
            + ", block binary"
        )
        parsed = files.mapInArrow(partial(_parse_files, segmented), schema)
        return parsed.withColumns(
            {name: F.col(name).try_cast("long") for name in _NUMERIC_FIELDS}
        )

    unsegmented = parse_records(segmented=False).select(
        *_HEADER_FIELDS, F.lit(1).alias("segments"), "problem", "block"
    )
    records = unsegmented.unionByName(
        _reassemble_segments(parse_records(segmented=True))
    )
    decoded = F.arrow_udf(
        _decode, "payload binary, payload_digest string, problem string"
    )("block", "record_type", "content_type", "stated_digest", "problem")
    return records.withColumn("decoded", decoded).select(
        *(
            name
            for name in _HEADER_FIELDS
            if name not in ("content_type", "stated_digest")
        ),
        "segments",
        "decoded.payload",
        F.octet_length("decoded.payload").cast("long").alias("payload_bytes"),
        "decoded.payload_digest",
        "decoded.problem",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit record's payload columns from its original record.

    The original's ``page_id`` is added as ``refers_to``. Drop the payload column first if only its
    size and digest are needed. These columns stay null if the original is missing from the input.
    """
    materialized = save(records).frame
    payload_cols = [name for name in _PAYLOAD_COLUMNS if name in materialized.columns]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = materialized.filter(is_revisit)
    non_revisits = materialized.filter(~is_revisit)
    referenced_ids = save(
        revisits.select(F.col("refers_to_record").alias("record_id")).distinct()
    )
    originals = save(
        lookup(non_revisits, JoinSide.of(referenced_ids), ["record_id"], "semi")
        .dropDuplicates(["record_id"])
        .select("record_id", "page_id", *payload_cols)
        .toDF("refers_to_record", "refers_to", *payload_cols)
    )
    resolved = lookup(
        revisits.drop(*payload_cols),
        JoinSide.of(originals),
        ["refers_to_record"],
        "left",
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _build_page_records(
    date: str, segment_bytes: int, chunk_bytes: int, page: dict
) -> Iterator[bytes]:
    payload = page["text"].encode()
    digest = warc_format.sha1_digest(payload)

    def build_record_id(key: dict, segment: int = 1) -> str:
        name = f"{date} {key['id']} {key['variant']} {digest} {segment}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"

    def build_record(block: bytes, **columns: object) -> bytes:
        fields = {
            _FIELDS[name]: value for name, value in (columns | common_headers).items()
        }
        profile = _REVISIT_PROFILE if page["original"] else None
        return warc_format.record(fields | {"WARC-Profile": profile}, block)

    url = re.sub(
        r"[\x00-\x20\x7F]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    common_headers = {"url": url, "date": date}
    headers = {
        "record_id": build_record_id(page),
        "page_id": page["page_id"],
        "content_type": "application/http; msgtype=response",
        "stated_digest": f"sha1:{digest}",
    }
    if page["original"]:
        original_id = build_record_id(page["original"])
        yield build_record(
            _HTTP_HEAD, record_type="revisit", **headers, refers_to_record=original_id
        )
        return
    block = _HTTP_HEAD + warc_format.encode_chunked(payload, chunk_bytes)
    first_block, *continuations = (
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    )
    yield build_record(
        first_block,
        record_type="response",
        **headers,
        segment=1 if continuations else None,
    )
    for segment_number, segment_block in enumerate(continuations, start=2):
        yield build_record(
            segment_block,
            record_type="continuation",
            record_id=build_record_id(page, segment_number),
            origin_id=headers["record_id"],
            segment=segment_number,
            total_length=len(block) if segment_number > len(continuations) else None,
        )


def _write_files(
    folder: str, file_bytes: int, records_of: partial, batches: Batches
) -> Batches:
    pages = (page for batch in split_batches(batches) for page in batch.to_pylist())
    members = (
        gzip.compress(record, 3, mtime=0)
        for page in pages
        for record in records_of(page)
    )
    for file_index, first_member in enumerate(members):
        file_name = f"{TaskContext.get().partitionId():08d}-{file_index:05d}.warc.gz"
        entry = {"file": f"{folder}/{file_name}", "records": 0, "bytes": 0}
        with task_files.created(folder, file_name) as stream:
            for member in chain([first_member], members):
                entry["records"] += 1
                entry["bytes"] += stream.write(member)
                if entry["bytes"] >= file_bytes:
                    break
        yield pa.RecordBatch.from_pylist([entry])


def _parse_files(segmented: bool, batches: Batches) -> Batches:
    """Stream either the segments or the unsegmented records from the files as Arrow batches."""
    string_fields = [(name, pa.string()) for name in [*_FIELDS, "problem"]]
    schema = pa.schema([*string_fields, ("block", pa.binary())])
    buffer, buffer_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for row in _read_file_records(path):
            if (row.get("segment") is not None) == segmented:
                buffer.append(row)
                buffer_bytes += 512 + len(row.get("block", b""))
            if buffer_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _read_file_records(path: str) -> Iterator[dict]:
    header_names = {column: field.lower() for column, field in _FIELDS.items()}
    with task_files.opened(path) as raw:
        buffered = io.BufferedReader(raw, 1 << 20)
        stream = (
            gzip.GzipFile(fileobj=buffered, mode="rb")
            if path.endswith(".gz")
            else buffered
        )
        try:
            for fields, block in warc_format.read_records(stream):
                row = {
                    column: fields.get(name) or None
                    for column, name in header_names.items()
                }
                if row["segment"] and not (row["origin_id"] or row["record_id"]):
                    # Avoid skew: grouping on a null id would send all of these to one task.
                    yield row | {"segment": None, "problem": "segment without an id"}
                else:
                    yield row | {"block": block}
        except warc_format.CORRUPTION_ERRORS as error:
            yield {"url": path, "problem": f"damaged file: {error}"}


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    headers = F.when(F.col("segment") == 1, F.struct(*_HEADER_FIELDS[1:]))
    # Casting between binary and string is lossless, and concat_ws only joins arrays of strings.
    segment_struct = F.struct("segment", F.col("block").cast("string").alias("bytes"))
    grouped = (
        segments.groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
        .agg(
            F.max(headers).alias("head"),
            F.max("total_length").alias("total_length"),
            F.sort_array(F.collect_set(segment_struct)).alias("parts"),
        )
        .withColumn("segments", F.array_size("parts"))
        .withColumn("block", F.concat_ws("", "parts.bytes").cast("binary"))
    )
    is_contiguous = F.col("parts.segment") == F.sequence(F.lit(1), "segments")
    problem = (
        F.when(~is_contiguous, "segments do not line up")
        .when(F.col("total_length").isNull(), "last segment missing")
        .when(F.col("total_length") != F.octet_length("block"), "total length differs")
    )
    return grouped.select(
        "record_id", "head.*", "segments", problem.alias("problem"), "block"
    )


def _decode(*columns: pa.Array) -> pa.Array:
    fields = [
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
        ("problem", pa.string()),
    ]
    rows = zip(*(column.to_numpy(zero_copy_only=False) for column in columns))
    return pa.array([_decode_block(*row) for row in rows], pa.struct(fields))


def _decode_block(
    block: bytes,
    record_type: str | None,
    content_type: str | None,
    expected_digest: str | None,
    problem: str | None,
) -> dict:
    if problem or record_type == "revisit":
        return {"problem": problem}
    try:
        is_http = (content_type or "").lower().startswith("application/http")
        payload = warc_format.http_payload(block) if is_http else block
    except warc_format.MalformedRecordError as error:
        return {"problem": str(error)}
    digest = warc_format.sha1_digest(payload)
    expected_digest = (expected_digest or "").upper()
    if (
        re.fullmatch("SHA1:[A-Z2-7]{32}", expected_digest)
        and expected_digest != f"SHA1:{digest}"
    ):
        return {"problem": "payload digest differs"}
    return {"payload": payload, "payload_digest": digest}
