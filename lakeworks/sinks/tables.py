"""Writers for full tables and individual date partitions."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit

from lakeworks.sources.csv_files import CSV_DIALECT
from lakeworks.sources.files import read_table_or_empty
from lakeworks.sources.paths import (
    list_child_names,
    day_partition_path,
    exists,
    qualify_path,
)

# Spark's text formats truncate timestamps to milliseconds by default.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_FORMAT_OPTIONS = {
    "csv": CSV_DIALECT | _MICROSECOND_TIMESTAMP_OPTIONS,
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
}

# Entries Spark creates in a table directory: data, partitions, markers, checksums and staging.
_TABLE_ENTRY_PATTERN = re.compile(
    r"part-.*|.+=.*|_SUCCESS|_temporary|\..+\.crc|\.spark-staging-.*"
)

# Prefix of an empty marker directory that records a table's lineage and is deleted with the table.
LINEAGE_MARKER_PREFIX = "_made_from_"


def build_overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Build a writer that overwrites the entire table at ``path``.

    Rows are not repartitioned, so each task may write to every partition. To guard against a
    wrong path, raises ``ValueError`` if ``path`` contains anything other than table files.
    """
    for name in list_child_names(df.sparkSession, path):
        if not (
            _TABLE_ENTRY_PATTERN.fullmatch(name)
            or name.startswith(LINEAGE_MARKER_PREFIX)
        ):
            raise ValueError(f"{path} holds {name}, which is not part of a table")
    writer = df.write.partitionBy(*partition_by).mode("overwrite")
    return writer.options(
        path=qualify_path(df.sparkSession, path), partitionOverwriteMode="static"
    )


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows to avoid small files while splitting skewed partitions across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    mode: str = "overwrite",
    **options: object,
) -> None:
    """Overwrite the table at ``path``, or append to it with ``mode="append"``.

    ``options`` are passed to the Spark writer, for example ``compression="gzip"``.
    """
    options = _FORMAT_OPTIONS.get(file_format, {}) | options
    rebalanced_df = rebalance_for_write(df, partition_by)
    if mode == "overwrite":
        build_overwrite_writer(rebalanced_df, path, partition_by).save(
            format=file_format, **options
        )
    else:
        rebalanced_df.write.save(path, file_format, mode, list(partition_by), **options)


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    write_table(df, path, partition_by, file_format)
    return read_table_or_empty(df.sparkSession, path, df.schema, file_format)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    writer = rebalance_for_write(df, partition_by).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, "overwrite", list(partition_by))


def distinct_days(df: DataFrame, day_column: str) -> set[date | None]:
    """Return the distinct dates in ``day_column``. Low cardinality makes them safe to collect."""
    return {day for (day,) in df.select(day_column).distinct().collect()}


def is_in_days(day_column: str, days: Collection[date | None]) -> Column:
    """Build a predicate that matches any of ``days``. ``None`` matches null dates."""
    # Pass dates as strings because PySpark cannot convert sentinel dates such as 0001-01-01.
    date_literals = [
        lit(day.isoformat()).cast("date") for day in sorted(filter(None, days))
    ]
    predicate = col(day_column).isin(date_literals)
    return predicate | col(day_column).isNull() if None in days else predicate


def replace_days(
    df: DataFrame, path: str, day_column: str, days: Collection[date | None]
) -> None:
    """Overwrite the given date partitions with the matching rows of ``df``.

    Unlike :func:`overwrite_partitions`, this truncates requested partitions that have no rows in
    ``df``. ``df`` must not read from ``path``, so that an interrupted call can be safely retried.
    """
    filtered_df = df.filter(is_in_days(day_column, days))
    existing_days = {
        day
        for day in days
        if exists(df.sparkSession, day_partition_path(path, day_column, day))
    }
    overwrite_partitions(filtered_df, path, [day_column])
    days_to_truncate = (
        existing_days - distinct_days(filtered_df, day_column) if existing_days else ()
    )
    for day in days_to_truncate:
        write_table(
            df.drop(day_column).filter(lit(False)),
            day_partition_path(path, day_column, day),
        )


def land_json_lines(df: DataFrame, root: str, day: date, batch_id: str) -> DataFrame:
    """Write a batch as JSON Lines under ``dt=YYYY-MM-DD`` and read it back.

    The path is derived from the batch ID rather than the current time, so reruns are idempotent.
    """
    return overwrite_table(
        df,
        f"{day_partition_path(root, 'dt', day)}/batch={batch_id}",
        file_format="json",
    )
