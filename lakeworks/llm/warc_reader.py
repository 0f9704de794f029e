"""Read WARC archives, reassemble segmented records, and decode and verify payloads.

Each ``.warc.gz`` file is streamed by a single task, so it can be any size. An uncompressed ``.warc``
file is loaded fully into memory. Only segmented records are shuffled; segments may span files.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    min_by,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from lakeworks.llm.documents import attach
from lakeworks.llm.warc_records import BLANK_LINE, parse_records, parse_response
from lakeworks.llm.words import CHUNK_BYTES

_RAW_RECORD_SCHEMA = (
    "file string, fields map<string, string>, block binary, problem string"
)
_CONTENT_SCHEMA = (
    "http_status int, payload binary, payload_digest string, problem string"
)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all archives under a directory, returning one row per logical record.

    Output columns are ``file``, ``record_id``, ``record_type``, ``url``, ``refers_to``, ``fields``
    (all headers, keyed by lowercase name), ``n_segments``, ``http_status``, ``payload``,
    ``payload_digest`` (hex SHA-1) and ``problem``. Revisit records have no payload; see
    :func:`resolve_revisits`. For records without an HTTP response, the payload is the content block.

    No records are dropped. Corrupt records have a null payload and one of these ``problem`` codes:
    ``not_a_record``, ``wrong_length``, ``missing_segment``, ``conflicting_segments``,
    ``wrong_total_length``, ``bad_http`` or ``bad_chunks``. Records flagged ``wrong_digest`` keep
    their payload. Continuation records are deduplicated. A corrupt gzip stream fails the job.
    """
    raw_df = _read_raw_records(spark, input_dir)
    is_segment = _get_header_field("warc-segment-number").isNotNull()
    unsegmented_df = raw_df.where(~is_segment).withColumn("n_segments", lit(1))
    records_df = unsegmented_df.unionByName(
        _reassemble_segments(raw_df.where(is_segment))
    )
    return records_df.withColumn("content", _decode_content()).select(
        "file",
        _get_header_field("warc-record-id").alias("record_id"),
        _get_header_field("warc-type").alias("record_type"),
        _get_header_field("warc-target-uri").alias("url"),
        _get_header_field("warc-refers-to").alias("refers_to"),
        "fields",
        "n_segments",
        "content.http_status",
        "content.payload",
        "content.payload_digest",
        coalesce("problem", "content.problem").alias("problem"),
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record each revisit refers to.

    The struct is null for non-revisit records and when the referenced record is missing.
    ``records_df`` is scanned several times, so materialize it first.
    """
    is_revisit = col("refers_to").isNotNull()
    revisits_df = records_df.where(is_revisit)
    originals_df = (
        records_df.select(
            col("record_id").alias("refers_to"), struct(*columns).alias("original")
        )
        .join(revisits_df.select("refers_to").distinct(), "refers_to", "left_semi")
        .groupBy("refers_to")
        .agg(F.max("original").alias("original"))
    )
    resolved_df = attach(revisits_df, originals_df, ["refers_to"])
    return resolved_df.unionByName(
        records_df.where(~is_revisit), allowMissingColumns=True
    )


def _get_header_field(name: str) -> Column:
    return col("fields")[name]


def _read_raw_records(spark: SparkSession, input_dir: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_RAW_RECORD_SCHEMA))

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = (
            (file, fragment)
            for batch in batches
            for file, data in zip(batch["file"].to_pylist(), batch["data"])
            for fragment in data.as_py().split(BLANK_LINE)
        )
        rows, buffered_bytes = [], 0
        for file, file_fragments in itertools.groupby(fragments, lambda pair: pair[0]):
            for fields, block, error_code in parse_records(
                fragment for _, fragment in file_fragments
            ):
                rows.append((file, fields, block, error_code))
                buffered_bytes += len(block) + 100 * len(fields)
                if buffered_bytes >= CHUNK_BYTES:
                    yield to_record_batch(rows)
                    rows, buffered_bytes = [], 0
        yield to_record_batch(rows)

    def read_files(pattern: str, **options: object) -> DataFrame:
        text_df = spark.read.text(
            input_dir, pathGlobFilter=pattern, recursiveFileLookup=True, **options
        )
        data = col("value").cast("binary").alias("data")
        return text_df.select(col("_metadata.file_path").alias("file"), data)

    gzip_df = read_files("*.warc.gz", lineSep=BLANK_LINE.decode())
    return gzip_df.union(read_files("*.warc", wholetext=True)).mapInArrow(
        parse_batches, _RAW_RECORD_SCHEMA
    )


def _reassemble_segments(segments_df: DataFrame) -> DataFrame:
    """Group segments by origin ID, sort and validate them, and concatenate their blocks."""
    segment_number = _get_header_field("warc-segment-number").try_cast("int")
    origin_id = coalesce(
        _get_header_field("warc-segment-origin-id"), _get_header_field("warc-record-id")
    )
    segment = struct(
        segment_number.alias("number"), col("block").cast("string").alias("block")
    )
    grouped_df = segments_df.groupBy(origin_id.alias("origin")).agg(
        sort_array(collect_set(segment)).alias("parts"),
        min_by(struct("file", "fields"), struct(segment_number, "file")).alias("first"),
        F.max(_get_header_field("warc-segment-total-length").try_cast("bigint")).alias(
            "total_length"
        ),
        F.max("problem").alias("problem"),
        greatest(count_if(segment_number == 1), lit(1))
        .cast("int")
        .alias("times_stored"),
    )
    segment_numbers = col("parts.number")
    segment_count = size("parts")
    is_complete = (segment_numbers == sequence(lit(1), segment_count)) & col(
        "total_length"
    ).isNotNull()
    error_code = (
        when(
            size(array_distinct(segment_numbers)) < segment_count,
            "conflicting_segments",
        )
        .when(~is_complete, "missing_segment")
        .when(octet_length("block") != col("total_length"), "wrong_total_length")
    )
    assembled_df = grouped_df.withColumn(
        "block", array_join("parts.block", "").cast("binary")
    )
    return assembled_df.withColumn(
        "copy", explode(array_repeat(lit(0), "times_stored"))
    ).select(
        "first.*",
        "block",
        coalesce("problem", error_code).alias("problem"),
        segment_count.alias("n_segments"),
    )


def _decode_content() -> Column:
    spark_type = StructType.fromDDL(_CONTENT_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    def decode(
        blocks: pa.Array, record_types: pa.Array, is_http: pa.Array, digests: pa.Array
    ) -> pa.Array:
        metadata = zip(
            record_types.to_pylist(), is_http.to_pylist(), digests.to_pylist()
        )
        rows = [
            _decode_block(block.as_py(), *args) for block, args in zip(blocks, metadata)
        ]
        return pa.array(rows, arrow_type)

    return arrow_udf(decode, spark_type)(
        when(col("problem").isNull(), col("block")),
        _get_header_field("warc-type"),
        lower(_get_header_field("content-type")).startswith("application/http"),
        _get_header_field("warc-payload-digest"),
    )


def _parse_sha1_digest(digest: str | None) -> str | None:
    """Convert an algorithm-prefixed SHA-1 digest, in Base32 or hex, to plain hex."""
    match = re.fullmatch(
        r"sha-?1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", (digest or "").lower()
    )
    return match and (match[2] or base64.b32decode(match[1].upper()).hex())


def _decode_block(
    block: bytes | None, record_type: str | None, is_http: bool, digest: str | None
) -> tuple:
    if block is None:
        return None, None, None, None
    status = None
    payload = block
    expected_digest = _parse_sha1_digest(digest)
    has_http_response = is_http and record_type in ("response", "revisit")
    if has_http_response:
        status, payload = parse_response(block)
    if record_type == "revisit":
        return status, None, expected_digest, None
    if payload is None:
        return status, None, None, "bad_chunks" if status else "bad_http"
    actual_digest = hashlib.sha1(payload).hexdigest()
    is_mismatch = expected_digest not in (None, actual_digest) and (
        has_http_response or not is_http
    )
    return status, payload, actual_digest, "wrong_digest" if is_mismatch else None
