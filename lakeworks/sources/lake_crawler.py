"""Discover the CSV and Parquet tables under a data lake root and register them in the catalog."""

from __future__ import annotations

import csv
import hashlib
import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, count, every, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from lakeworks.functions.numbers import SCIENTIFIC_NUMBER_PATTERN
from lakeworks.functions.text import is_full_match
from lakeworks.operators.columns import union_batches, column, create_empty_dataframe
from lakeworks.sinks.catalog import quoted, register_folder, register_view
from lakeworks.sources.crawler import MARKER_AND_TEMPORARY_FILES, globs_to_regex
from lakeworks.sources.csv_files import CSV_DIALECT, read_header_lines
from lakeworks.sources.paths import (
    list_child_names,
    is_folder,
    read_file_head,
    escape_glob,
)

CRAWL_RESULT_SCHEMA = (
    "table_name string, column_name string, file_format string, inferred_type string, "
    "is_partition boolean, value_count bigint"
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

# Candidate types for inference, narrowest first, with the pattern their values must match.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": SCIENTIFIC_NUMBER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": rf"{_DATE_PATTERN} \d\d:\d\d:\d\d\.\d{{6}}",
}
_TYPE_NAMES = dict.fromkeys(("byte", "short", "integer"), "long") | {
    "float": "double",
    "timestamp_ntz": "timestamp",
}
_CSV_OPTIONS = {name: str(value) for name, value in CSV_DIALECT.items()} | {
    "multiLine": "true"
}
_URI_SCHEME_PATTERN = "^[^/]*/+"
_FILE_PATH_HASH_SQL = (
    f"md5(regexp_replace(_metadata.file_path, '{_URI_SCHEME_PATTERN}', ''))"
)


class _Layout(NamedTuple):
    """A table's file format, reader options, physical schema and SQL expression per column."""

    file_format: str
    options: dict[str, str]
    stored: StructType
    columns: dict[str, str]


def crawl_lake(
    spark: SparkSession,
    root: str,
    prefix: str = "",
    exclude: Sequence[str] = MARKER_AND_TEMPORARY_FILES,
) -> DataFrame:
    """Register each directory under ``root`` as a table and return its column metadata.

    Tables are named ``<prefix><directory>``, and ``column=value`` subdirectories become partitions.
    Parquet columns keep their stored type. CSV and partition columns get the narrowest type that
    fits all their values. Files may have different columns, and those matching an ``exclude``
    pattern are skipped. Crawling again picks up new partitions and columns.
    """
    exclude_regex = globs_to_regex(exclude)
    result_dfs = [
        create_empty_dataframe(spark, StructType.fromDDL(CRAWL_RESULT_SCHEMA))
    ]
    for dir_name in list_child_names(spark, root):
        path = f"{root}/{dir_name}"
        if re.match(exclude_regex, dir_name) or not is_folder(spark, path):
            continue
        listing_df = spark.read.format("binaryFile").load(path)
        file_uris = [
            uri
            for uri in listing_df.inputFiles()
            if not re.match(exclude_regex, _file_name(uri))
        ]
        if file_uris and (layout := _infer_layout(spark, sorted(file_uris))).columns:
            partition_cols = listing_df.drop(
                "path", "modificationTime", "length", "content"
            ).columns
            table_name = prefix + re.sub(r"\W", "_", dir_name)
            metadata_df = _register_table(
                spark, table_name, path, layout, partition_cols, exclude_regex
            )
            result_dfs.append(metadata_df.withColumn("table_name", lit(dir_name)))
    return union_batches(result_dfs)


def _file_name(uri: str) -> str:
    return unquote(uri.rpartition("/")[2])


def _string_fields(names: Sequence[str]) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def _infer_layout(spark: SparkSession, file_uris: Sequence[str]) -> _Layout:
    if read_file_head(spark, unquote(file_uris[0]), 4) != b"PAR1":
        return _infer_csv_layout(spark, file_uris)
    paths = [escape_glob(unquote(uri)) for uri in file_uris]
    schema = spark.read.parquet(*paths, mergeSchema=True).schema
    return _Layout("parquet", {}, schema, {name: quoted(name) for name in schema.names})


def _infer_csv_layout(spark: SparkSession, file_uris: Sequence[str]) -> _Layout:
    """Infer a layout that maps positional CSV fields to column names.

    Files whose header is not a prefix of the widest header get their own column mapping.
    """
    header_lines = read_header_lines(spark, file_uris)
    hashes_by_header = defaultdict(list)
    for uri, (header, _) in header_lines.items():
        path_hash = hashlib.md5(
            re.sub(_URI_SCHEME_PATTERN, "", uri).encode()
        ).hexdigest()
        hashes_by_header[_parse_header(header)].append(f"'{path_hash}'")
    widest_header, *other_headers = sorted(
        hashes_by_header, key=lambda header: (-len(header), header)
    ) or [()]
    mismatched_headers = [
        header for header in other_headers if header != widest_header[: len(header)]
    ]

    def build_column_expr(name: str) -> str:
        def resolve_field(header: tuple[str, ...]) -> str:
            return f"_field_{header.index(name)}" if name in header else "string(NULL)"

        when_clauses = "".join(
            f"WHEN {_FILE_PATH_HASH_SQL} IN ({', '.join(hashes_by_header[header])}) THEN {resolve_field(header)} "
            for header in mismatched_headers
        )
        return (
            f"CASE {when_clauses}ELSE {resolve_field(widest_header)} END"
            if when_clauses
            else resolve_field(widest_header)
        )

    column_names = dict.fromkeys(
        name for header in (widest_header, *mismatched_headers) for name in header
    )
    physical_schema = StructType(
        _string_fields([f"_field_{index}" for index in range(len(widest_header))])
    )
    line_seps = {line_sep for _, line_sep in header_lines.values()}
    options = _CSV_OPTIONS | (
        {"lineSep": line_seps.pop()} if len(line_seps) == 1 else {}
    )
    return _Layout(
        "csv",
        options,
        physical_schema,
        {name: build_column_expr(name) for name in column_names},
    )


def _parse_header(header: str) -> tuple[str, ...]:
    """Parse a header line, appending the column index to empty or duplicate names."""
    names = []
    for index, name in enumerate(next(csv.reader([header]))):
        needs_suffix = name.lower() in ("", *map(str.lower, names))
        names.append(f"{name}_{index}" if needs_suffix else name)
    return tuple(names)


def _infer_narrowest_type(value: Column) -> Column:
    def all_match_type(data_type: str) -> Column:
        is_valid = (
            is_full_match(value, _TYPE_PATTERNS[data_type])
            & value.try_cast(data_type).isNotNull()
        )
        return every(when(value.isNotNull(), is_valid))

    return coalesce(
        *[when(all_match_type(name), name) for name in _TYPE_PATTERNS], lit("string")
    )


def _register_table(
    spark: SparkSession,
    table_name: str,
    path: str,
    layout: _Layout,
    partition_cols: Sequence[str],
    exclude_regex: str,
) -> DataFrame:
    """Register the raw files and a typed view over them, and return the column metadata.

    CSV and partition columns are registered as strings, then cast to types inferred by a full scan.
    """
    data_fields = [field for field in layout.stored if field.name not in partition_cols]
    raw_table = f"{table_name}_files"
    raw_schema = StructType([*data_fields, *_string_fields(partition_cols)])
    register_folder(
        spark,
        raw_table,
        path,
        layout.file_format,
        raw_schema,
        partition_cols,
        **layout.options,
    )

    column_exprs = layout.columns | {name: quoted(name) for name in partition_cols}
    untyped_df = register_view(
        spark, table_name, raw_table, column_exprs, exclude_regex
    )
    cols_to_infer = list(
        column_exprs if layout.file_format == "csv" else partition_cols
    )
    inferred_types, value_counts = untyped_df.agg(
        array(*[_infer_narrowest_type(column(name)) for name in cols_to_infer]),
        array(*[count(column(name)) for name in column_exprs]),
    ).first()
    cast_exprs = {
        name: f"try_cast({column_exprs[name]} AS {data_type})"
        for name, data_type in zip(cols_to_infer, inferred_types)
    }
    typed_df = register_view(
        spark, table_name, raw_table, column_exprs | cast_exprs, exclude_regex
    )

    type_names = [field.dataType.typeName() for field in typed_df.schema]
    column_metadata = {
        "column_name": typed_df.columns,
        "file_format": [layout.file_format] * len(type_names),
        "inferred_type": [
            _TYPE_NAMES.get(type_name, type_name) for type_name in type_names
        ],
        "is_partition": [name in partition_cols for name in typed_df.columns],
        "value_count": value_counts,
    }
    return spark.createDataFrame(pa.table(column_metadata))
