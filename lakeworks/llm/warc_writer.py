"""Write web pages to WARC archives with payload deduplication."""

from __future__ import annotations

import base64
import gzip
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    md5,
    octet_length,
    sha1,
    struct,
    to_json,
    when,
)

from lakeworks.llm.documents import attach
from lakeworks.llm.warc_records import format_record, encode_chunked
from lakeworks.llm.words import iter_chunks, utf8
from lakeworks.sources.paths import change_suffixes
from lakeworks.workspace import materialize

PAGE_ID_FIELD = "Page-ID"

# Standard WARC profile URI for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RESPONSE_HEADERS = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings for WARC records and output files.

    Blocks larger than ``segment_bytes`` overflow into continuation records. ``chunk_bytes`` is the
    HTTP chunk size. Only payloads of at least ``min_revisit_bytes`` are deduplicated. Each file
    holds about ``file_megabytes`` of uncompressed payload.
    """

    segment_bytes: int = 16 * 2**10
    chunk_bytes: int = 4 * 2**10
    min_revisit_bytes: int = 1000
    file_megabytes: int = 512


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory.

    Output files are ``.warc.gz``, with one gzip member per record. Among pages with identical
    payloads, the one with the highest ID becomes a ``response`` and the rest become ``revisit``
    records that refer to it. Pages tied for the highest ID are all responses; null IDs sort lowest.

    Null HTML is written as an empty payload. The header for a null ID or URL is omitted, and
    whitespace and non-ASCII characters in URLs are percent-encoded. Duplicate rows produce duplicate
    records. ``captured_at`` must be in UTC. Deduplication groups digests rather than full payloads.
    """
    captures_df = pages_df.select(
        col("page_id").cast("bigint"),
        "url",
        sha1(utf8("html")).alias("digest"),
        utf8("html").alias("payload"),
    ).withColumn("record", md5(to_json(struct("page_id", "url", "digest"))))
    originals_df = (
        captures_df.filter(octet_length("payload") >= layout.min_revisit_bytes)
        .groupBy("digest")
        .agg(
            count("*").alias("n"), F.max(struct("page_id", "record")).alias("original")
        )
        .filter("n > 1")
        .drop("n")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    compressed_df = (
        attach(captures_df, materialize(originals_df, "original_pages"), ["digest"])
        .withColumn("original", when(is_revisit, col("original.record")))
        .mapInArrow(
            lambda batches: _compress_batches(batches, captured_at, layout),
            "members binary",
        )
    )
    # Spark's text writer preserves raw bytes, supports any file system and commits as usual.
    # The NUL line separator restores the trailing byte stripped by _compress_batches.
    writer = compressed_df.select(col("members").cast("string")).write
    writer.option("maxRecordsPerFile", layout.file_megabytes).text(
        output_dir, "none", lineSep="\0"
    )
    change_suffixes(pages_df.sparkSession, output_dir, ".txt", ".warc.gz")


def _compress_batches(
    batches: Iterator[pa.RecordBatch], captured_at: datetime, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    """Yield one row of gzip members per megabyte of payload, with the trailing NUL byte stripped.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is
    nonzero, an empty member is appended so that the stripped byte is always NUL.
    """
    for batch in batches:
        for row_offset, payloads in iter_chunks(batch["payload"]):
            pages = (
                batch.slice(row_offset, len(payloads))
                .drop_columns("payload")
                .to_pylist()
            )
            members = b"".join(
                gzip.compress(record, compresslevel=4, mtime=0)
                for page, payload in zip(pages, payloads)
                for record in _serialise_page_records(
                    page, payload, captured_at, layout
                )
            )
            if members[-1]:
                members += gzip.compress(b"", mtime=0)
            yield pa.record_batch({"members": [members[:-1]]})


def _build_record_urn(record_hash: str, segment_number: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.UUID(record_hash), str(segment_number)).urn}>"


def _serialise_page_records(
    page: dict, payload: bytes, captured_at: datetime, layout: ArchiveLayout
) -> Iterator[bytes]:
    def build_fields(record_type: str, segment_number: int = 1) -> dict[str, object]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": _build_record_urn(page["record"], segment_number),
            "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": page["url"]
            and quote(page["url"], safe=string.punctuation),
        }

    payload_fields = {
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"]:
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_urn(page["original"]),
        }
        yield format_record(
            build_fields("revisit") | revisit_fields | payload_fields, _RESPONSE_HEADERS
        )
        return

    block = _RESPONSE_HEADERS + encode_chunked(payload, layout.chunk_bytes)
    segment_bytes = layout.segment_bytes
    segment_fields = {"WARC-Segment-Number": 1 if len(block) > segment_bytes else None}
    yield format_record(
        build_fields("response") | segment_fields | payload_fields,
        block[:segment_bytes],
    )
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        segment_fields = {
            "WARC-Segment-Origin-ID": _build_record_urn(page["record"]),
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(
            build_fields("continuation", number) | segment_fields,
            block[start : start + segment_bytes],
        )
