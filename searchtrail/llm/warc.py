"""Write web pages to WARC archives and read their payloads back.

A large record is split into a first segment and continuation records, which may span files. The
reader groups segments by origin record, sorts them by segment number and validates the total
length before decoding HTTP chunks, because chunk and segment boundaries do not align. Unsegmented
records are decoded in the task that reads them, without a shuffle.
"""

import gzip
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from searchtrail.llm.identity import deduplicate_by_id
from searchtrail.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    CorruptRecordError,
    digest,
    build_http_head,
    extract_http_payload,
    build_http_response,
    read_records,
    serialize_record,
)
from searchtrail.operators.joins import join_aggregate
from searchtrail.sources.folders import Folder
from searchtrail.workspace import broadcast_if_small, snapshot

Batches = Iterator[pa.RecordBatch]

_METADATA_FIELDS = [
    ("archive", pa.string()),
    ("record_id", pa.string()),
    ("record_type", pa.string()),
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("refers_to_record", pa.string()),
    ("payload_digest", pa.string()),
]
_PAYLOAD_FIELDS = [("payload_bytes", pa.int64()), ("payload", pa.binary())]
_CAPTURE_SCHEMA = pa.schema(
    [*_METADATA_FIELDS, *_PAYLOAD_FIELDS, ("status", pa.string())]
)
_SEGMENT_SCHEMA = pa.schema(
    [
        *_METADATA_FIELDS,
        ("is_http", pa.bool_()),
        ("origin", pa.string()),
        ("number", pa.int64()),
        ("total_length", pa.int64()),
        ("block", pa.binary()),
    ]
)
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 512
_GZIP_LEVEL = 3
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]|\s")


def write_warc(
    pages: DataFrame,
    output_path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16_384,
    chunk_bytes: int = 4_096,
    archive_bytes: int = 128 << 20,
) -> None:
    """Write one record per page to `.warc.gz` files, each as a separate gzip member.

    The payload is `html` encoded as UTF-8, or empty if `html` is null. For duplicate payloads, the
    largest `page_id` is written as the response and the rest as revisit records. The ID is stored
    in the `WARC-Page-ID` header. A null `url` is replaced with a URN, and whitespace in URLs is
    escaped. Rows with a null ID are dropped, duplicate IDs keep the row with the greatest `html`,
    and other columns are ignored. Spark commits the files, so task retries create no duplicates.

    Args:
        pages: DataFrame with `page_id`, `url` and `html` columns.
        output_path: Output directory, which must not already exist.
        captured_at: Record timestamp. Defaults to the current time.
        min_revisit_bytes: Payloads smaller than this are always written as responses.
        segment_bytes: Maximum segment size. Larger responses are split into segments.
        chunk_bytes: Maximum HTTP chunk size. Larger payloads use chunked transfer encoding.
        archive_bytes: Maximum uncompressed block bytes per file. A read task loads an entire file,
            so this bounds its memory usage.
    """
    if min(segment_bytes, chunk_bytes) < 1:
        raise ValueError("segments and chunks need a positive size")
    payloads = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "page_id",
        F.col("url").cast("binary"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    revisits = _find_revisits(payloads.where(F.length("payload") >= min_revisit_bytes))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    )
    members = payloads.join(broadcast_if_small(revisits), "page_id", "left").mapInArrow(
        partial(_compress_records, date, segment_bytes, chunk_bytes), "member binary"
    )
    # The text writer preserves raw bytes, and the NUL separator restores each member's last byte.
    writer = members.select(F.col("member").cast("string")).write.options(
        lineSep="\0",
        compression="none",
        maxRecordsPerFile=max(1, archive_bytes // segment_bytes),
    )
    writer.text(output_path)
    output_dir = Folder(pages.sparkSession, output_path)
    for name in output_dir.names():
        if name.endswith(".txt") and output_dir.size(name):
            output_dir.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per logical record in the `.warc` and `.warc.gz` files under `path`.

    The columns are `archive`, `record_id`, `record_type`, `page_id`, `url`, `refers_to_record`,
    `payload_digest` (SHA-1 in base32), `payload_bytes`, `payload` and `status`. Revisits have no
    payload until `resolve_revisits` is applied. Identical segments are deduplicated.

    Corrupt records never fail the job; they get a null payload and an error `status`. The status is
    `ok`, `missing_segment`, `conflicting_segments`, `wrong_length`, `bad_http`, `bad_chunks`,
    `wrong_digest`, or `damaged_archive` if the rest of a file is unreadable. Each task holds one
    file in memory, in its on-disk form.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(path).select("path", "content")
    schema = from_arrow_schema(_CAPTURE_SCHEMA)
    segments = files.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    dedup_keys = [name for name in _SEGMENT_SCHEMA.names if name != "archive"]
    unique_segments = segments.groupBy(*dedup_keys).agg(
        F.min("archive").alias("archive")
    )
    sorted_segments = unique_segments.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    return files.mapInArrow(_read_unsegmented_records, schema).union(
        sorted_segments.mapInArrow(_reassemble_captures, schema)
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Copy each response's payload columns to its revisits, with its `page_id` as `refers_to`.

    `captures` is scanned twice, so materialize it first; drop `payload` if only sizes and digests
    are needed. A revisit whose response is missing or corrupt gets the status `missing_response`.
    """
    payload_columns = [name for name in captures.columns if name.startswith("payload")]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = (
        captures.where(~is_revisit & (F.col("status") == "ok"))
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.max(F.struct("page_id", *payload_columns)).alias("refers_to"))
    )
    captures, response = captures.drop("refers_to"), F.col("refers_to")
    resolved = join_aggregate(
        captures.where(is_revisit), responses, ["refers_to_record"], "left"
    )
    resolved = resolved.withColumns(
        {name: F.coalesce(response[name], name) for name in payload_columns}
        | {
            "status": F.when(response.isNull(), "missing_response").otherwise(
                F.col("status")
            ),
            "refers_to": response["page_id"],
        }
    )
    return captures.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Map each revisit's `page_id` to its response's `page_id`, shuffling hashes, not payloads."""
    hashed = snapshot(
        payloads.select("page_id", F.unhex(F.sha2("payload", 256)).alias("hash"))
    )
    responses = (
        hashed.groupBy("hash")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    duplicates = join_aggregate(hashed, responses, ["hash"]).select(
        "page_id", "response_id"
    )
    return duplicates.where(F.col("page_id") != F.col("response_id"))


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(offset, _BATCH_ROWS).to_pylist()


def _batch_rows(rows: Iterable[dict], schema: pa.Schema, binary_column: str) -> Batches:
    """Group rows into Arrow batches, limited by row count and total bytes in `binary_column`."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get(binary_column) or b"")
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _compress_records(
    date: str, segment_bytes: int, chunk_bytes: int, batches: Batches
) -> Batches:
    """Compress each record as a gzip member and strip its trailing zero byte."""

    def compress_record(data: bytes) -> dict:
        member = gzip.compress(data, _GZIP_LEVEL, mtime=0)
        # A member ends with the high byte of its uncompressed size. If that byte is nonzero,
        # append an empty member so the output still ends in zero.
        return {
            "member": (member + gzip.compress(b"", mtime=0) if member[-1] else member)[
                :-1
            ]
        }

    records = (
        data
        for page in _iter_rows(batches)
        for data in _build_page_records(page, date, segment_bytes, chunk_bytes)
    )
    return _batch_rows(
        map(compress_record, records), pa.schema([("member", pa.binary())]), "member"
    )


def _build_page_records(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    """Yield a page's serialized revisit record, response record or response segments."""
    page_id = page["page_id"]
    payload = page["payload"]
    payload_digest = digest(payload)
    url = (page["url"] or b"").decode(errors="replace") or f"urn:page:{page_id}"
    target_uri = _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)

    def build_record_id(source_page_id: int, segment: int = 1) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{date}/{payload_digest}/{source_page_id}/{segment}').urn}>"

    def build_headers(record_type: str, segment: int = 1) -> dict[str, str]:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": build_record_id(page_id, segment),
        }
        return headers | {"WARC-Date": date, "WARC-Target-URI": target_uri}

    content_headers = {
        "WARC-Page-ID": str(page_id),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["response_id"] is not None:
        revisit_headers = {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": build_record_id(page["response_id"]),
        }
        yield serialize_record(
            build_headers("revisit") | content_headers | revisit_headers,
            build_http_head(len(payload)),
        )
        return
    block = build_http_response(payload, chunk_bytes)
    if len(block) > segment_bytes:
        content_headers["WARC-Segment-Number"] = "1"
    yield serialize_record(
        build_headers("response") | content_headers, block[:segment_bytes]
    )
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        segment_headers = {
            "WARC-Segment-Origin-ID": build_record_id(page_id),
            "WARC-Segment-Number": str(number),
        }
        if start + segment_bytes >= len(block):
            segment_headers["WARC-Segment-Total-Length"] = str(len(block))
        yield serialize_record(
            build_headers("continuation", number) | segment_headers,
            block[start : start + segment_bytes],
        )


def _iter_archive_records(files: Batches, segmented: bool) -> Iterator[dict]:
    """Yield segments if `segmented`, else unsegmented records and an error row per corrupt file."""
    for batch in files:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            try:
                for record_index, (headers, block) in enumerate(
                    read_records(content.as_py())
                ):
                    if ("warc-segment-number" in headers) == segmented:
                        yield _parse_record(path, record_index, headers, block)
            except CorruptRecordError as error:
                if not segmented:
                    yield {"archive": path, "status": str(error)}


def _parse_record(
    archive: str, record_index: int, headers: dict[str, str], block: bytes
) -> dict:
    def parse_int_header(name: str) -> int | None:
        text = headers.get(name, "")
        is_int64 = (
            re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        )
        return int(text) if is_int64 else None

    record_id = headers.get("warc-record-id") or f"<{archive}#{record_index}>"
    digest_match = re.fullmatch(
        r"sha1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "")
    )
    return {
        "archive": archive,
        "record_id": record_id,
        "record_type": headers.get("warc-type"),
        "page_id": parse_int_header("warc-page-id"),
        "url": headers.get("warc-target-uri"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": digest_match and digest_match[1],
        "is_http": headers.get("content-type", "").startswith("application/http"),
        "origin": headers.get("warc-segment-origin-id") or record_id,
        "number": parse_int_header("warc-segment-number"),
        "total_length": parse_int_header("warc-segment-total-length"),
        "block": block,
    }


def _read_segments(files: Batches) -> Batches:
    return _batch_rows(
        _iter_archive_records(files, segmented=True), _SEGMENT_SCHEMA, "block"
    )


def _read_unsegmented_records(files: Batches) -> Batches:
    return _batch_rows(
        map(_decode_capture, _iter_archive_records(files, segmented=False)),
        _CAPTURE_SCHEMA,
        "payload",
    )


def _reassemble_captures(segments: Batches) -> Batches:
    by_origin = groupby(_iter_rows(segments), itemgetter("origin"))
    return _batch_rows(
        (_decode_capture(_merge_segments(parts)) for _, parts in by_origin),
        _CAPTURE_SCHEMA,
        "payload",
    )


def _merge_segments(segments: Iterator[dict]) -> dict:
    """Merge one origin's segments into a single record. Input must be sorted by segment number."""
    parts = [next(segments)]
    record = parts[0] | {"record_id": parts[0]["origin"]}
    for segment in segments:
        if segment["number"] != parts[-1]["number"]:
            parts.append(segment)
        elif segment["block"] != parts[-1]["block"]:
            return record | {"status": "conflicting_segments"}
    numbers = [part["number"] for part in parts]
    total_length = parts[-1]["total_length"]
    if total_length is None or numbers != list(range(1, len(parts) + 1)):
        return record | {"status": "missing_segment"}
    block = b"".join(part["block"] for part in parts)
    return record | (
        {"block": block} if len(block) == total_length else {"status": "wrong_length"}
    )


def _decode_capture(stored: dict) -> dict:
    """Decode a complete record's payload and validate it against the declared digest."""
    if "status" in stored or stored["record_type"] == "revisit":
        return {"status": "ok"} | stored
    try:
        payload = (
            extract_http_payload(stored["block"])
            if stored["is_http"]
            else stored["block"]
        )
    except CorruptRecordError as error:
        return stored | {"status": str(error)}
    actual_digest = digest(payload)
    if stored["payload_digest"] not in (None, actual_digest):
        return stored | {"status": "wrong_digest"}
    decoded = {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": actual_digest,
    }
    return stored | decoded | {"status": "ok"}
