"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator

Headers = dict[str, str]

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_MAX_BLOCK_BYTES = 2**31


class CorruptRecordError(ValueError):
    """Raised when a record cannot be parsed. The message is reported as its `status`."""


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(headers: Headers, block: bytes) -> bytes:
    """Serialize headers and a content block as a WARC record."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([head.encode(), block, b"\r\n\r\n"])


def read_records(archive: bytes) -> Iterator[tuple[Headers, bytes]]:
    """Yield `(headers, block)` per record in a plain or gzipped archive, lowercasing header names."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in stream:
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("no record starts here")
            headers, name = {}, ""
            while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
                if line[0] in " \t":
                    headers[name] += f" {line.strip()}"
                else:
                    name, _, value = line.partition(":")
                    headers[name := name.lower()] = value.strip()
            length = int(headers["content-length"])
            if (
                not 0 <= length < _MAX_BLOCK_BYTES
                or len(block := stream.read(length)) < length
            ):
                raise EOFError("the block is cut short")
            yield headers, block
    except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptRecordError("damaged_archive") from error


def build_http_head(length: int | None) -> bytes:
    """Build the HTTP status line and headers, using chunked encoding if `length` is None."""
    framing = (
        "Transfer-Encoding: chunked" if length is None else f"Content-Length: {length}"
    )
    lines = "HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", framing, "", ""
    return "\r\n".join(lines).encode()


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response, using chunked encoding if the payload exceeds `chunk_bytes`."""
    if len(payload) <= chunk_bytes:
        return build_http_head(len(payload)) + payload
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    encoded_chunks = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"".join([build_http_head(None), *encoded_chunks, b"0\r\n\r\n"])


def extract_http_payload(response: bytes) -> bytes:
    """Return the HTTP response body with chunk framing, extensions and trailers removed."""
    head_end = _HEAD_END.search(response)
    if not head_end:
        raise CorruptRecordError("bad_http")
    offset = head_end.end()
    if not _CHUNKED.search(response, 0, head_end.start()):
        return response[offset:]
    chunks = []
    while size_line := _CHUNK_SIZE.match(response, offset):
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        chunk_end = min(size_line.end() + size, len(response))
        if not (line_end := _LINE_END.match(response, chunk_end)):
            break
        chunks.append(response[size_line.end() : chunk_end])
        offset = line_end.end()
    raise CorruptRecordError("bad_chunks")
