"""Fleet-level reports on power readings.

A single high-frequency meter can skew the data, so readings are aggregated per asset before
they are joined to the assets table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

from lakeworks.functions.numbers import exact_mean, exact_sum
from lakeworks.operators.columns import replace_nans_with_nulls
from lakeworks.operators.ranking import top_n_rows
from lakeworks.operators.sessions import find_gaps
from lakeworks.sources.tables import query_tables, read_table

REPORTING_INTERVAL = timedelta(hours=3)
ASSET_TYPES = ("pump", "blower", "boiler", "crane", "rectifier")


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the power readings and replace NaN values with nulls."""
    return replace_nans_with_nulls(read_table(spark, data_dir, "power_readings"))


READINGS_SQL = """
SELECT * REPLACE (nullif(power_kw, 'NaN') AS power_kw, nullif(temp_c, 'NaN') AS temp_c)
FROM power_readings
"""


def aggregate_power_by_asset(readings: DataFrame) -> DataFrame:
    """Compute reading counts and total, mean and peak power per asset.

    With partial aggregation, each task shuffles only one row per asset.
    """
    power = col("power_kw")
    return (
        replace_nans_with_nulls(readings)
        .groupBy("asset_id")
        .agg(
            count("*").alias("reading_count"),
            count(power).alias("power_count"),
            exact_sum(power).alias("total_power_kw"),
            exact_mean(power).alias("avg_power_kw"),
            F.max(power).alias("max_power_kw"),
        )
    )


def asset_power_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and total, mean and peak power per asset, including unregistered assets."""
    return aggregate_power_by_asset(read_table(spark, data_dir, "power_readings"))


ASSET_POWER_TOTALS_SQL = f"""
SELECT asset_id, count(*) AS reading_count, count(power_kw) AS power_count,
    sum(power_kw) AS total_power_kw, avg(power_kw) AS avg_power_kw, max(power_kw) AS max_power_kw
FROM ({READINGS_SQL}) GROUP BY asset_id
"""

TOP_CONSUMERS_QUERY = """
FROM asset_power JOIN assets USING (asset_id)
|> EXTEND rank() OVER (PARTITION BY facility ORDER BY avg_power_kw DESC) AS place
|> WHERE place <= :places
|> SELECT facility, asset_id, round(avg_power_kw, 2) AS avg_power_kw, bigint(place) AS facility_rank
|> ORDER BY facility, facility_rank, asset_id
"""


def rank_consumers(
    readings: DataFrame,
    assets: DataFrame,
    places: int = 3,
    question: str = TOP_CONSUMERS_QUERY,
) -> DataFrame:
    """Return the assets with the highest mean power in each facility, including ties.

    Ranking uses the unrounded mean. ``question`` can be any SQL query over ``power_readings``,
    ``assets`` and ``asset_power`` (the output of :func:`aggregate_power_by_asset`).
    """
    tables = {
        "power_readings": readings,
        "assets": assets,
        "asset_power": aggregate_power_by_asset(readings),
    }
    return query_tables(question, tables, places=places)


def top_power_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three assets by mean power in each facility, including ties."""
    readings = read_table(spark, data_dir, "power_readings")
    return rank_consumers(readings, read_table(spark, data_dir, "assets"))


TOP_POWER_CONSUMERS_SQL = f"""
WITH means AS (
    SELECT facility, asset_id, avg(power_kw::DECIMAL(24, 6))::DECIMAL(24, 10) AS mean
    FROM ({READINGS_SQL}) JOIN assets USING (asset_id) GROUP BY ALL
)
SELECT facility, asset_id, round(mean, 2)::DOUBLE AS avg_power_kw, (
    SELECT 1 + count(rival.mean) FROM means rival
    WHERE rival.facility IS NOT DISTINCT FROM own.facility
        AND (rival.mean > own.mean OR own.mean IS NULL)) AS facility_rank
FROM means own WHERE facility_rank <= 3
"""

GAP_COUNT_QUERY = """
FROM reading_gaps
|> AGGREGATE count(*) AS gap_count GROUP BY asset_id
|> WHERE gap_count >= :min_gaps
|> ORDER BY gap_count DESC, asset_id
"""


def count_gaps(
    readings: DataFrame,
    max_pause: timedelta = REPORTING_INTERVAL,
    min_gaps: int = 5,
    question: str = GAP_COUNT_QUERY,
) -> DataFrame:
    """Return assets with at least ``min_gaps`` gaps longer than ``max_pause``, most gaps first.

    An outage counts as one gap regardless of its length. ``question`` can be any SQL query over
    ``power_readings`` and ``reading_gaps``, which has the columns ``asset_id``, ``gap_start``,
    ``gap_end`` and ``gap_hours``.
    """
    gaps = find_gaps(readings, ["asset_id"], "reading_ts", max_pause)
    tables = {"power_readings": readings, "reading_gaps": gaps}
    return query_tables(question, tables, min_gaps=min_gaps)


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets with five or more gaps longer than the three-hour reporting interval."""
    return count_gaps(read_table(spark, data_dir, "power_readings"))


READING_GAPS_SQL = """
SELECT asset_id, reading_ts AS gap_start,
    lead(reading_ts) OVER (PARTITION BY asset_id ORDER BY reading_ts) AS gap_end,
    date_diff('microsecond', gap_start, gap_end) / 3.6e9 AS gap_hours
FROM power_readings QUALIFY gap_hours > 3
"""

TELEMETRY_GAPS_SQL = f"""
SELECT asset_id, count(*) AS gap_count FROM ({READING_GAPS_SQL}) GROUP BY ALL HAVING gap_count >= 5
"""


def top_peak_readings(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the fleet's highest power readings, breaking ties by earliest arrival."""
    non_null_readings = clean_readings(spark, data_dir).dropna(subset=["power_kw"])
    peaks = top_n_rows(
        non_null_readings, [desc("power_kw"), asc("reading_id")], limit, "peak_no"
    )
    return peaks.select("peak_no", "reading_id", "asset_id", "reading_ts", "power_kw")


TOP_PEAK_READINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY power_kw DESC, reading_id) AS peak_no, * EXCLUDE (temp_c)
FROM ({READINGS_SQL}) WHERE power_kw IS NOT NULL QUALIFY peak_no <= 10
"""


def pivot_facility_power(
    spark: SparkSession, data_dir: str, asset_types: Sequence[str] = ASSET_TYPES
) -> DataFrame:
    """Pivot mean power per reading into one row per facility and one column per asset type."""
    assets = read_table(spark, data_dir, "assets").dropna(subset=["facility"])
    return (
        asset_power_totals(spark, data_dir)
        .join(assets, "asset_id")
        .groupBy("facility")
        .pivot("asset_type", list(asset_types))
        .agg(try_divide(F.sum("total_power_kw"), F.sum("power_count")))
    )


PIVOT_FACILITY_POWER_SQL = f"""
SELECT facility,
    {", ".join(f"avg(power_kw) FILTER (asset_type = '{kind}') AS {kind}" for kind in ASSET_TYPES)}
FROM ({READINGS_SQL}) JOIN assets USING (asset_id) WHERE facility IS NOT NULL GROUP BY facility
"""


def profile_readings_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily reading counts with approximate distinct assets and power percentiles.

    The asset count is typically within 1%, and a percentile is within 0.1% of its true rank.
    """
    reading_date = col("reading_ts").cast("date").alias("reading_date")
    # Hash the IDs because the HLL sketch ignores empty strings.
    asset_hash = when(col("asset_id").isNotNull(), xxhash64("asset_id"))
    percentiles = (50, 95, 99)
    profile = (
        clean_readings(spark, data_dir)
        .dropna(subset=["reading_ts"])
        .groupBy(reading_date)
        .agg(
            count("*").alias("reading_count"),
            count_if(col("power_kw").isNull()).alias("null_power_count"),
            hll_sketch_estimate(hll_sketch_agg(asset_hash, 14)).alias("asset_count"),
            percentile_approx("power_kw", [p / 100 for p in percentiles], 1000).alias(
                "power"
            ),
        )
    )
    percentile_cols = {
        f"p{p}_power_kw": col("power")[i] for i, p in enumerate(percentiles)
    }
    return profile.withColumns(percentile_cols).drop("power")
