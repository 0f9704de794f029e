"""Schema inference and catalog registration for landed JSON Lines files."""

from __future__ import annotations

import fnmatch
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    desc,
    explode,
    from_json,
    lit,
    schema_of_variant,
    size,
    sort_array,
    try_element_at,
    when,
)

from lakeworks.functions.payloads import MISSING_JSON_TYPE, get_json_type
from lakeworks.operators.nested import parse_valid_json_objects
from lakeworks.sinks.catalog import quoted, register_folder, register_view
from lakeworks.workspace import materialize

logger = logging.getLogger(__name__)

MARKER_AND_TEMPORARY_FILES = ("_*", ".*", "*.tmp", "*.tmp.*", "*.done", "manifest*")
RAW_RECORD_COLUMN = "_record"

# Maps inferred types to catalog types. Nested and mixed-type fields use self-describing variants.
CATALOG_TYPES = {
    "long": "bigint",
    "double": "double",
    "string": "string",
    "boolean": "boolean",
    "struct": "variant",
    "array": "array<variant>",
    "choice": "variant",
}


def discover_fields(
    lines_df: DataFrame, text_column: str, partition_column: str
) -> DataFrame:
    """Profile every top-level field that is non-null in at least one valid JSON object.

    All lines are scanned without sampling, so even a field that occurs once is found. Mixed-type
    fields are inferred as ``choice``, except that ``long`` and ``double`` widen to ``double``.
    """
    parsed_df = parse_valid_json_objects(lines_df, text=text_column)
    entries = explode(col("document").cast("map<string,variant>"))
    fields_df = parsed_df.select(
        partition_column, col(text_column).alias("_line"), entries
    )
    raw_value = from_json("_line", "map<string,string>")[col("key")]
    types = col("types")
    inferred_type = (
        when(size(types) == 1, types[0])
        .when(types == lit(["double", "long"]), "double")
        .otherwise("choice")
    )
    first_column = f"first_{partition_column}"
    last_column = f"last_{partition_column}"
    return (
        fields_df.withColumn("type", _infer_value_type(col("value"), raw_value))
        .groupBy(col("key").alias("column_name"), "type")
        .agg(
            count("*").alias("n"),
            F.min(partition_column).alias(first_column),
            F.max(partition_column).alias(last_column),
        )
        .filter(col("type") != MISSING_JSON_TYPE)
        .groupBy("column_name")
        .agg(
            sort_array(collect_set("type")).alias("types"),
            F.sum("n").alias("value_count"),
            F.min(first_column).alias(first_column),
            F.max(last_column).alias(last_column),
        )
        .select(
            "column_name",
            inferred_type.alias("inferred_type"),
            "value_count",
            first_column,
            last_column,
        )
    )


def _infer_value_type(value: Column, raw_value: Column) -> Column:
    # Integers that overflow 64 bits are stored like fractional numbers, so check the raw text.
    overflows_long = (get_json_type(value) == "number") & (
        F.abs(value.try_cast("double")) >= 2.0**63
    )
    is_integer = (
        schema_of_variant(value) == "BIGINT"
    ) | overflows_long & raw_value.rlike(r"^-?\d+$")
    type_mapping = create_map(*map(lit, ("number", "double", "object", "struct")))
    json_type = get_json_type(value)
    return when(is_integer, "long").otherwise(
        coalesce(try_element_at(type_mapping, json_type), json_type)
    )


def globs_to_regex(patterns: Sequence[str]) -> str:
    """Build a regex for file names that match any of the glob patterns."""
    return "^(?:" + "|".join(map(fnmatch.translate, patterns)) + ")$"


def crawl_json_lines(
    spark: SparkSession,
    path: str,
    name: str,
    partition_column: str = "dt",
    exclude: Sequence[str] = MARKER_AND_TEMPORARY_FILES,
) -> DataFrame:
    """Infer and register the schema of date-partitioned JSON Lines, and return the field profile.

    Registers the partitioned table ``<name>_files`` and the view ``<name>_lines``, which omits
    files that match an ``exclude`` pattern. The view ``name`` has a typed column per field, plus
    the full record in the variant column ``_record``. Use ``_record`` to read fields whose names
    collide, case-insensitively, with a more frequent field or a partition column. Crawling again
    refreshes the table and both views.
    """
    exclude_regex = globs_to_regex(exclude)
    lines_df = spark.read.text(path).filter(
        ~col("_metadata.file_name").rlike(exclude_regex)
    )
    partition_date = (
        col(partition_column) if partition_column in lines_df.columns else lit(None)
    ).cast("date")
    dated_df = lines_df.withColumn(partition_column, partition_date).withColumnRenamed(
        "value", "_text"
    )
    profile_df = materialize(
        discover_fields(dated_df, "_text", partition_column), "crawled_fields"
    )

    partition_by = dated_df.drop("_text").columns
    register_folder(spark, f"{name}_files", path, "text", dated_df.schema, partition_by)
    passthrough_columns = {column: quoted(column) for column in dated_df.columns}
    register_view(
        spark, f"{name}_lines", f"{name}_files", passthrough_columns, exclude_regex
    )

    schema_ddl = _build_schema_ddl(profile_df, [RAW_RECORD_COLUMN, *partition_by])
    parse_expr = "from_json(_text, :fields)" if schema_ddl else "struct()"
    spark.sql(
        f"CREATE OR REPLACE VIEW IDENTIFIER(:name) AS "
        f"SELECT fields.*, try_parse_json(_text) AS {RAW_RECORD_COLUMN}, "
        f"{', '.join(map(quoted, partition_by))} "
        f"FROM (SELECT *, {parse_expr} AS fields FROM IDENTIFIER(:lines))",
        {"name": name, "lines": f"{name}_lines", "fields": schema_ddl},
    )
    return profile_df


def _build_schema_ddl(profile_df: DataFrame, reserved_names: Sequence[str]) -> str:
    """Build a DDL schema, most frequent field first, skipping reserved and duplicate names."""
    column_defs = []
    used_names = {"", "_corrupt_record", *map(str.lower, reserved_names)}
    for field in profile_df.orderBy(desc("value_count"), "column_name").collect():
        name = field.column_name
        if name.lower() in used_names:
            logger.warning(
                "the field %r is no column; read it from %s", name, RAW_RECORD_COLUMN
            )
        else:
            used_names.add(name.lower())
            column_defs.append(f"{quoted(name)} {CATALOG_TYPES[field.inferred_type]}")
    return ", ".join(column_defs)
