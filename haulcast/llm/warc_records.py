"""Encode and decode WARC 1.1 records (ISO 28500), compressed individually for random access."""

import gzip
import string
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
# Standard WARC profile for a revisit whose payload is identical to the original record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A record's WARC header fields and its content block."""

    fields: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP response body."""
        return self.block.partition(_BLANK_LINE)[2]


def encode_record(record: Record, compression_level: int) -> bytes:
    """Serialize the record as a single gzip member."""
    fields = {**record.fields, "Content-Length": len(record.block)}
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    content = b"".join([header.encode(), _BLANK_LINE, record.block, _BLANK_LINE])
    return gzip.compress(content, compression_level, mtime=0)


def decode_record(member: bytes) -> Record:
    """Parse a gzip member. Raises `ValueError` unless it contains exactly one complete record."""
    header, _, rest = gzip.decompress(member).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("Content-Length", -1))
    if not version.startswith("WARC/") or rest[length:] != _BLANK_LINE:
        raise ValueError("the bytes are not one whole WARC record")
    return Record(fields, rest[:length])


def http_headers(payload_bytes: int) -> bytes:
    """Build the HTTP status line and headers for an HTML payload of the given size."""
    lines = ("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8")
    return (
        "\r\n".join([*lines, f"Content-Length: {payload_bytes}"]).encode() + _BLANK_LINE
    )


def target_uri(url: str | None) -> str:
    """Format a URL as a header value, percent-encoding whitespace and non-ASCII characters."""
    return quote(url, safe=string.punctuation) if url else "about:blank"
