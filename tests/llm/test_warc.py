"""Test lossless WARC round trips and reading corrupt archives. All pages are synthetic."""

import gzip
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from searchtrail.llm.warc import read_warc, resolve_revisits, write_warc
from searchtrail.llm.warc_format import (
    digest,
    extract_http_payload,
    build_http_response,
    read_records,
    serialize_record,
)
from searchtrail.workspace import snapshot
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpus import prose

PAGE_SCHEMA = "page_id bigint, url string, html string, payload int"
CHUNKED_HTTP_HEAD = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def test_digest_is_base32_sha1():
    assert digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


@given(st.binary(), st.integers(1, 20))
def test_decodes_chunked_transfer_encoding(payload, chunk_bytes):
    assert (
        extract_http_payload(
            build_http_response(payload + b"\r\n0\r\n\r\n", chunk_bytes)
        )[:-7]
        == payload
    )


def test_edge_case_pages_round_trip_across_segments_and_files(spark, tmp_path):
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n0\r\n\0é😀" * 30
    pages = [
        (1, "http://a/", framing),
        (1, "http://a/", framing),
        (9, "http://b/\r\n c", framing),
    ]
    pages += [
        (2, None, None),
        (3, "u", ""),
        (-4, "u", prose(0, 3_000)),
        (None, "u", "lost"),
    ]
    pages_df = make_df(spark, [(*page, 0) for page in pages], PAGE_SCHEMA)
    warc_dir = tmp_path / "warc"
    write_warc(
        pages_df, str(warc_dir), segment_bytes=101, chunk_bytes=37, archive_bytes=2_000
    )

    files = list(warc_dir.glob("*.warc.gz"))
    assert len(files) > 10
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    captures_df = resolve_revisits(snapshot(read_warc(spark, str(warc_dir))))
    expected = [
        (1, "http://a/", "revisit", 9, framing.encode()),
        (9, "http://b/%0D%0A%20c", "response", None, framing.encode()),
        (2, "urn:page:2", "revisit", 3, b""),
        (3, "u", "response", None, b""),
        (-4, "u", "response", None, prose(0, 3_000).encode()),
    ]
    columns = (
        "page_id url record_type refers_to payload payload_bytes payload_digest status"
    )
    assert_rows(
        captures_df.select(columns.split()),
        [(*row, len(row[-1]), digest(row[-1]), "ok") for row in expected],
    )


@pytest.mark.parametrize(("least", "responses"), [(3, 1), (4, 300)])
def test_revisit_records_require_minimum_payload_size(
    spark, tmp_path, least, responses
):
    pages_df = make_df(spark, [(n, "u", "éa", 0) for n in range(300)], PAGE_SCHEMA)
    write_warc(pages_df, str(tmp_path / "warc"), min_revisit_bytes=least)
    records = [
        r
        for file in tmp_path.glob("warc/*.gz")
        for r in read_records(file.read_bytes())
    ]
    assert len({headers["warc-record-id"] for headers, _ in records}) == 300
    assert (
        sum(headers["warc-type"] == "response" for headers, _ in records) == responses
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(make_df(spark, [], PAGE_SCHEMA), str(tmp_path / "warc"))
    assert resolve_revisits(read_warc(spark, str(tmp_path / "warc"))).collect() == []


def make_response_record(name, block, **headers):
    base_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    }
    return serialize_record(
        base_headers
        | {f"WARC-{key}".replace("_", "-"): v for key, v in headers.items()},
        block,
    )


def make_segment_records(name, *blocks, total=None):
    length_headers = {
        len(blocks): {"Segment_Total_Length": total or sum(map(len, blocks))}
    }
    continuation_headers = {"Type": "continuation", "Segment_Origin_ID": name}
    return [make_response_record(name, blocks[0], Segment_Number=1)] + [
        make_response_record(
            f"{name}{n}",
            block,
            Segment_Number=n,
            **continuation_headers,
            **length_headers.get(n, {}),
        )
        for n, block in enumerate(blocks[1:], 2)
    ]


def test_corruption_is_reported_per_record(spark, tmp_path):
    # These synthetic records are deliberately duplicated, incomplete or corrupt.
    parts = (
        CHUNKED_HTTP_HEAD + b"A;ext=1\r",
        b"\n01234",
        b"56789\r\n0\r\nTrailer: x\r\n\r\n",
    )
    records = make_segment_records("whole", *parts) * 3 + make_segment_records(
        "short", *parts, total=5
    )
    records += (
        make_segment_records("headless", *parts)[1:]
        + make_segment_records("endless", *parts)[:2]
    )
    records += make_segment_records("gap", *parts)[::2]
    records += make_segment_records("forked", *parts) + make_segment_records(
        "forked", parts[0], b"\nother", parts[2]
    )
    records += [
        make_response_record("torn", CHUNKED_HTTP_HEAD + b"FF\r\nab"),
        make_response_record(
            "forged", b"".join(parts), Payload_Digest=f"sha1:{digest(b'')}"
        ),
        make_response_record("mute", b"HTTP/1.1 200"),
        make_response_record("orphan", b"", Type="revisit", Refers_To="gap"),
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]) + records[0][:-9])
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))

    captures_df = resolve_revisits(snapshot(read_warc(spark, str(tmp_path))))
    expected_errors = {
        "short": "wrong_length",
        "forked": "conflicting_segments",
        "torn": "bad_chunks",
    }
    expected_errors |= {
        "forged": "wrong_digest",
        "mute": "bad_http",
        "orphan": "missing_response",
    }
    expected_errors |= dict.fromkeys(["headless", "endless", "gap"], "missing_segment")
    assert_rows(
        captures_df.select("record_id", "status", "payload"),
        [("whole", "ok", b"0123456789"), (None, "damaged_archive", None)]
        + [(name, status, None) for name, status in expected_errors.items()],
    )
