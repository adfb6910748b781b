"""Build and parse WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"

# Extension header that holds the page ID from the source table.
PAGE_ID = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, malformed, or inconsistent with its digests or manifest."""


def record_id(*key_parts: object) -> str:
    """Return a deterministic record ID derived from the given values."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def encode_target_uri(url: str | None) -> str:
    """Percent-encode everything but visible ASCII characters in a URL to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def build_http_headers(payload_bytes: int) -> bytes:
    """Build the HTTP status line and headers for an HTML payload of the given size."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def extract_http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP response."""
    return block.partition(_BLANK_LINE)[2]


def build_compressed_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Build a gzipped record, adding the block's length and digest and omitting fields set to ``None``."""
    block_fields = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, **block_fields}.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), wbits=_GZIP_WBITS
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record in an uncompressed stream, validating its length and digest."""
    while version := stream.readline():
        lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
        fields = {
            name: value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        if (
            not version.startswith(b"WARC/")
            or not fields.get("Content-Length", "").isdigit()
        ):
            raise CorruptArchiveError(f"Expected a record, but found {version[:40]!r}")
        block = stream.read(int(fields["Content-Length"]))
        digest = format_digest(hashlib.sha1(block).digest())
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or fields.get("WARC-Block-Digest", digest) != digest
        ):
            raise CorruptArchiveError(
                f"Record {fields.get('WARC-Record-ID')} does not match its length or digest"
            )
        yield fields, block
