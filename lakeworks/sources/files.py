"""Readers for JSON, XML, text and columnar files."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring_index
from pyspark.sql.types import StructType

from lakeworks.operators.columns import column, create_empty_dataframe
from lakeworks.sources.csv_files import read_csv
from lakeworks.sources.folders import read_folder, estimate_read_tasks
from lakeworks.sources.paths import (
    day_partition_path,
    exists,
    list_hidden_files,
    is_folder,
    qualify_path,
)

MALFORMED_RECORD_COLUMN = "malformed_record"


def read_json_lines(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read JSON Lines with an explicit schema. A malformed line fails the job."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def read_text_files(
    spark: SparkSession,
    path: str,
    name_pattern: str = "*",
    file_system: fs.FileSystem | None = None,
) -> DataFrame:
    """Read each UTF-8 file under a directory as a row: ``file_name``, ``text``, ``byte_count``.

    Empty files and files whose name starts with a dot or an underscore are skipped.

    Directories on a mounted file system or in the given Arrow ``file_system``, such as an object
    store, are listed on the executors. Other paths fall back to Spark's reader, which keeps one
    entry per file on the driver. In both cases the task count scales with data size rather than
    file count.
    """
    if file_system is None and exists(spark, path) and is_folder(spark, path):
        scheme, _, local_path = qualify_path(spark, path).partition(":")
        if scheme == "file":
            file_system = fs.LocalFileSystem()
            path = local_path
    if file_system is not None:
        files_df = read_folder(spark, file_system, path, name_pattern)
    else:
        files_df = _read_whole_files(spark, path, name_pattern)
    return files_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("content").cast("string").alias("text"),
        col("length").alias("byte_count"),
    )


def _read_whole_files(spark: SparkSession, path: str, name_pattern: str) -> DataFrame:
    reader = spark.read.format("binaryFile")
    files_df = reader.load(path, pathGlobFilter=name_pattern, recursiveFileLookup=True)
    # Spark assumes an open cost of several MB per file, so each task gets only a few small files.
    sizes_df = files_df.select("length").coalesce(spark.sparkContext.defaultParallelism)
    file_count, total_bytes = sizes_df.agg(count("*"), F.sum("length")).first()
    return files_df.coalesce(estimate_read_tasks(spark, file_count, total_bytes or 0))


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``.json`` file as a row with its ``file_name`` and full content as ``payload``.

    Files that Spark normally skips are included: empty files have an empty payload, and hidden
    files (names starting with a dot or an underscore) have a null payload. Hidden directories are
    excluded because, by convention, they contain in-progress output.
    """

    def create_placeholder_rows(paths: list[str], payload: str | None) -> DataFrame:
        file_names = pa.array([path.rpartition("/")[2] for path in paths], pa.string())
        names_df = spark.createDataFrame(pa.table({"file_name": file_names}))
        return names_df.withColumn("payload", lit(payload).cast("string"))

    files_df = _read_whole_files(spark, path, "*.json")
    file_name = substring_index("path", "/", -1).alias("file_name")
    listing_df = create_placeholder_rows(list(map(unquote, files_df.inputFiles())), "")
    empty_files_df = listing_df.exceptAll(files_df.select(file_name, lit("")))
    hidden_files_df = create_placeholder_rows(
        list_hidden_files(spark, path, "*.json"), None
    )
    documents_df = files_df.select(
        file_name, col("content").cast("string").alias("payload")
    )
    return documents_df.union(empty_files_df).union(hidden_files_df)


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: str) -> DataFrame:
    """Read the ``row_tag`` elements of XML files. Attributes have a leading underscore.

    If a record is malformed or does not match the schema, its raw text is stored in the extra
    column ``malformed_record``.
    """
    reader = spark.read.schema(f"{schema}, {MALFORMED_RECORD_COLUMN} string").options(
        rowTag=row_tag,
        ignoreSurroundingSpaces=False,
        columnNameOfCorruptRecord=MALFORMED_RECORD_COLUMN,
        # The legacy parser handles records independently. The newer one drops the rest of the
        # file after a malformed record.
        useLegacyXMLParser=True,
    )
    return reader.format("xml").load(path)


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a table in schema column order, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return create_empty_dataframe(spark, schema)
    if file_format == "csv":
        df = read_csv(spark, path, schema)
    else:
        df = spark.read.schema(schema).format(file_format).load(path)
    return df.select(*map(column, schema.names))


def read_day_partitions(
    spark: SparkSession,
    root: str,
    schema: StructType,
    partition_column: str,
    days: Iterable[date | None],
) -> DataFrame:
    """Read the given days from a date-partitioned table, skipping missing partitions.

    Partition paths are built directly, so the cost is independent of the table's partition count.
    """
    partition_paths = [day_partition_path(root, partition_column, day) for day in days]
    existing_paths = [path for path in partition_paths if exists(spark, path)]
    if not existing_paths:
        return create_empty_dataframe(spark, schema)
    df = spark.read.schema(schema).option("basePath", root).parquet(*existing_paths)
    return df.select(*map(column, schema.names))


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
