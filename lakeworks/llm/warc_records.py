"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

BLANK_LINE = b"\r\n\r\n"

_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_CHUNK_LINE = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})")
_CHUNKED_ENCODING_HEADER = re.compile(
    rb"(?im)^transfer-encoding:[^\r\n]*chunked[ \t]*\r?$"
)

# (header fields keyed by lowercase name, content block, error code or None)
Record = tuple[dict[str, str], bytes, str | None]


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting ``None`` fields and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def parse_records(fragments: Iterable[bytes]) -> Iterator[Record]:
    """Yield records from an archive split on blank lines, buffering one record at a time.

    Bytes that do not start a record are flagged ``not_a_record``, and blocks that do not match
    their declared length are flagged ``wrong_length``. Parsing resumes at the next blank line.
    """
    fragments = iter(fragments)
    for header in fragments:
        if not header.strip():
            continue
        fields = _parse_header_fields(header.lstrip())
        if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
            yield fields, header, "not_a_record"
            continue
        content_length = int(fields["content-length"])
        block = bytearray()
        for fragment in fragments:
            block += fragment + BLANK_LINE
            # If the block ends in CRLF, the split occurs two bytes before the end of the block.
            if len(block) >= content_length + 2:
                break
        if len(block) - content_length in (2, 4):
            yield fields, bytes(block[:content_length]), None
        else:
            yield fields, bytes(block[:-4]), "wrong_length"


def _parse_header_fields(header: bytes) -> dict[str, str]:
    if not _VERSION_LINE.match(header):
        return {}
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked body, discarding extensions and trailers. Return ``None`` if malformed."""
    chunks, offset = [], 0
    while size_match := _CHUNK_LINE.match(body, offset):
        start = size_match.end()
        end = size_match.end() + int(size_match[1], 16)
        if start == end:
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[start:end])
        offset = end + 2
    return None


def parse_response(block: bytes) -> tuple[int | None, bytes | None]:
    """Return the status code and payload of an HTTP response, each ``None`` if unparseable.

    Content encodings such as gzip are part of the payload and are not decoded.
    """
    header, _, body = block.partition(BLANK_LINE)
    if not (status_match := _STATUS_LINE.match(header)):
        return None, None
    return int(status_match[1]), (
        decode_chunked(body) if _CHUNKED_ENCODING_HEADER.search(header) else body
    )
