"""Encode and parse WARC records (ISO 28500)."""

import base64
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

HEADER_FIELD_PATTERN = re.compile(rb"(?:([!-9;-~]+):|[ \t])([^\r\n]*)\r\n")
"""Matches a ``name: value`` header line, or a continuation line starting with a space or tab."""


def base32(digest: bytes) -> str:
    """Encode a digest in Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting header fields whose value is None. Values must not contain line breaks."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines.append(f"Content-Length: {len(block)}")
    return b"".join(
        [VERSIONS[-1], "\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def read_header(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the header at the current stream position into fields keyed by lowercase name; return None if invalid."""
    if stream.read(len(VERSIONS[0])) not in VERSIONS:
        return None
    fields: dict[str, str] = {}
    name = ""
    while match := HEADER_FIELD_PATTERN.fullmatch(line := stream.readline()):
        value = match[2].strip().decode(errors="replace")
        if match[1]:
            name = match[1].decode().lower()
            fields[name] = value
        else:
            fields[name] = f"{fields.get(name, '')} {value}"
    return (
        fields
        if line == b"\r\n"
        and re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        else None
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and payload. For HTTP messages, the payload is the undecoded body."""
    while fields := read_header(stream):
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(
                f"record {fields.get('warc-record-id')} is not as long as its header says"
            )
        is_http = fields.get("content-type", "").startswith("application/http")
        yield fields, block.partition(BLANK_LINE)[2] if is_http else block
