"""Storage layout and backfills for power readings in the data lake."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_date

from lakeworks.functions.numbers import nan_to_null
from lakeworks.functions.times import date_partition_columns
from lakeworks.operators.columns import union_batches
from lakeworks.plans.telemetry import READINGS_SQL
from lakeworks.sinks.layout import read_with_row_numbers, write_time_sorted
from lakeworks.sinks.tables import replace_days, overwrite_table, write_table
from lakeworks.sources.files import days_between, read_table_or_empty
from lakeworks.sources.tables import read_table
from lakeworks.workspace import new_temp_path


def _with_reading_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("reading_date", col("reading_ts").cast("date"))


def _aggregate_daily_readings(readings: DataFrame, *keys: str) -> DataFrame:
    return readings.groupBy(*keys, "reading_date").agg(
        count("*").alias("reading_count"),
        F.sum(nan_to_null(col("power_kw"))).alias("total_power_kw"),
    )


def scan_readings_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = 2026,
    month: int = 1,
    file_formats: Sequence[str] = ("parquet", "orc"),
) -> DataFrame:
    """Write readings partitioned by year/month/day and return a month's daily totals per format.

    The date comes from the partition columns, so the scan reads one column of one month's files.
    """
    output = output or new_temp_path(spark, "readings_by_day")
    partition_columns = date_partition_columns(col("reading_ts"))
    readings = read_table(spark, data_dir, "power_readings").withColumns(
        partition_columns
    )

    def write_in_format(file_format: str) -> DataFrame:
        df = overwrite_table(
            readings, f"{output}/{file_format}", list(partition_columns), file_format
        )
        return df.withColumn("file_format", lit(file_format))

    all_readings = union_batches(map(write_in_format, file_formats))
    month_readings = all_readings.filter(
        (col("year") == year) & (col("month") == month)
    )
    return _aggregate_daily_readings(
        month_readings.withColumn("reading_date", make_date(*partition_columns)),
        "file_format",
    )


SCAN_READINGS_MONTH_SQL = f"""
SELECT unnest(['parquet', 'orc']) AS file_format, * FROM (
    SELECT reading_ts::DATE AS reading_date, count(*) AS reading_count,
        sum(power_kw) AS total_power_kw
    FROM ({READINGS_SQL}) WHERE strftime(reading_ts, '%Y-%m') = '2026-01' GROUP BY ALL
)
"""


def backfill_days(
    readings: DataFrame, table_path: str, start_date: date, end_date: date
) -> None:
    """Rebuild a range of daily partitions from raw readings, excluding null, NaN or negative power.

    The backfill is idempotent and leaves other partitions untouched.
    """
    valid_readings = _with_reading_date(readings).filter(
        nan_to_null(col("power_kw")) >= 0
    )
    replace_days(
        valid_readings, table_path, "reading_date", days_between(start_date, end_date)
    )


def backfill_daily_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start_date: date = date(2026, 1, 1),
    end_date: date = date(2026, 1, 7),
    num_runs: int = 2,
) -> DataFrame:
    """Write daily partitions, backfill a date range ``num_runs`` times and return daily totals."""
    output = output or new_temp_path(spark, "daily_readings")
    readings = read_table(spark, data_dir, "power_readings")
    write_table(_with_reading_date(readings), output, ["reading_date"])
    for _ in range(num_runs):
        backfill_days(readings, output, start_date, end_date)
    return _aggregate_daily_readings(
        read_table_or_empty(spark, output, _with_reading_date(readings).schema)
    )


BACKFILL_DAILY_READINGS_SQL = f"""
SELECT reading_ts::DATE AS reading_date, count(*) AS reading_count, sum(power_kw) AS total_power_kw
FROM ({READINGS_SQL})
WHERE power_kw >= 0 OR (reading_date BETWEEN '2026-01-01' AND '2026-01-07') IS NOT TRUE
GROUP BY ALL
"""


def sort_readings_by_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write readings sorted by time for efficient range scans and return them with row numbers."""
    output = output or new_temp_path(spark, "sorted_readings")
    readings = read_table(spark, data_dir, "power_readings")
    write_time_sorted(readings, output, "reading_ts", ["reading_id"])
    return read_with_row_numbers(spark, output).drop("temp_c")


SORT_READINGS_BY_TIME_SQL = """
SELECT * EXCLUDE (temp_c), row_number() OVER (ORDER BY reading_ts, reading_id) AS row_position
FROM power_readings
"""
