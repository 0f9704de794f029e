"""CSV readers that guard against misaligned columns and dropped records.

A file with multiline values is not splittable, so a single task parses it. If no value contains a
line break, ``multi_line=False`` lets Spark split a large file across tasks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    isnotnull,
    isnull,
    lit,
    regexp_count,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from lakeworks.functions.text import null_if_in
from lakeworks.operators.columns import union_batches, column
from lakeworks.sources.paths import read_file_head, escape_glob

# Common placeholders for missing values in exported data.
MISSING_MARKERS = ("", "NA", "N/A", "null")

# RFC 4180: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

RAGGED_RECORD_COLUMN = "ragged_record"

_MAX_HEADER_BYTES = 2**16
_HEADER_READER_THREADS = 16

# Spark replaces an empty field with nullValue, then converts anything equal to nullValue to null.
# Using Unicode noncharacters as nullValue preserves a quoted empty field as an empty string.
_UNICODE_NONCHARACTERS = "\uffff\ufffe"


def read_header_lines(
    spark: SparkSession, file_uris: Sequence[str]
) -> dict[str, tuple[str, str]]:
    """Map the URI of each non-empty file to its header line and line separator."""

    def match_header(uri: str) -> re.Match | None:
        head = read_file_head(spark, unquote(uri), _MAX_HEADER_BYTES).decode(
            "utf-8-sig", "replace"
        )
        return re.search(r"([^\r\n]+)(\r\n|\r|\n)", f"{head}\n")

    with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
        return {
            uri: match.groups()
            for uri, match in zip(file_uris, pool.map(match_header, file_uris))
            if match
        }


def _load(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None,
    multi_line: bool,
    **options,
) -> DataFrame:
    """Load CSV files, setting each file's line separator explicitly in multiline mode.

    With auto-detection, the parser would also normalize line breaks inside quoted values.
    """

    def read_files(paths: str | list[str], **extra_options: str) -> DataFrame:
        # Disable column pruning so the parser can validate each record's field count.
        parser_options = {
            "enforceSchema": False,
            "columnPruning": False,
            "multiLine": multi_line,
        }
        return spark.read.options(
            **CSV_DIALECT, **parser_options, **options, **extra_options
        ).csv(paths, schema)

    file_uris = spark.read.text(path).inputFiles() if multi_line else []
    if not file_uris:
        return read_files(path)
    paths_by_line_sep = defaultdict(list)
    for uri, (_, line_sep) in read_header_lines(spark, file_uris).items():
        paths_by_line_sep[line_sep].append(escape_glob(unquote(uri)))
    if len(paths_by_line_sep) < 2:
        return read_files(path, lineSep=next(iter(paths_by_line_sep), "\n"))
    return union_batches(
        read_files(paths, lineSep=sep, basePath=path)
        for sep, paths in paths_by_line_sep.items()
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV into typed columns, failing on a header, field count or type mismatch.

    An empty field is null and ``""`` is an empty string. If no schema is given, it is inferred in
    an extra pass.
    """
    strict_options = {
        "nullValue": _UNICODE_NONCHARACTERS,
        "mode": "FAILFAST",
        "inferSchema": schema is None,
    }
    return _load(spark, path, schema, multi_line, **strict_options)


def read_csv_as_text(
    spark: SparkSession,
    path: str,
    missing: Sequence[str] = MISSING_MARKERS,
    multi_line: bool = True,
) -> DataFrame:
    """Read every column as a string, converting the ``missing`` markers to null.

    If a record's field count differs from the header's, its raw text is stored in the extra column
    ``ragged_record``. Only its first field is guaranteed to be aligned, so the others are null.
    """
    column_names = (
        spark.read.options(**CSV_DIALECT, multiLine=multi_line).csv(path).columns
    )
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (*column_names, RAGGED_RECORD_COLUMN)
        ]
    )
    raw_df = _load(
        spark, path, schema, multi_line, columnNameOfCorruptRecord=RAGGED_RECORD_COLUMN
    )
    cleaned_cols = {name: null_if_in(column(name), missing) for name in column_names}
    aligned_cols = {
        name: when(isnull(RAGGED_RECORD_COLUMN), cleaned_cols[name])
        for name in column_names[1:]
    }
    return raw_df.withColumns(cleaned_cols | aligned_cols)


def ragged_record_reason(df: DataFrame) -> Column:
    """Classify :func:`read_csv_as_text` rows as ``too_few_fields``, ``too_many_fields`` or null."""
    unquoted = regexp_replace(RAGGED_RECORD_COLUMN, r'(?<![^,])(?:"[^"]*+")++', "")
    has_extra_fields = regexp_count(unquoted, lit(",")) >= len(df.columns) - 1
    reason = when(has_extra_fields, "too_many_fields").otherwise("too_few_fields")
    return when(isnotnull(RAGGED_RECORD_COLUMN), reason)
