"""Encode and parse WARC 1.1 records: header fields, a blank line, a block of Content-Length bytes and two CRLFs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


class Header(NamedTuple):
    """A record's raw header bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a complete WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + RECORD_END
    )


def read_header(stream: BinaryIO) -> Header | None:
    """Read the next header, skipping leading blank lines. Return None at the end of the stream."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"expected a WARC record, found {line[:40]!r}")
    raw, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
        raw += line
        if not line or len(raw) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("a record's header doesn't end")
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    length = fields.get("content-length", "")
    if not length.isdecimal() or len(length) > 18:
        raise CorruptArchiveError("a record has no valid Content-Length")
    return Header(bytes(raw + line), fields)


def read_block(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    """Yield the content block that follows a header in chunks, keeping memory use bounded for any record size."""
    remaining_bytes = int(header.fields["content-length"])
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, _CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("the archive ends inside a record")
        remaining_bytes -= len(chunk)
        yield chunk


def payload(header: Header, block: bytes) -> bytes:
    """Return the undecoded body of a captured HTTP message, or the whole block for other content types."""
    if header.fields.get("content-type", "").startswith("application/http"):
        return block.partition(b"\r\n\r\n")[2]
    return block
