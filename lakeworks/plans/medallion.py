"""Medallion pipeline that promotes maintenance logs through the bronze, silver and gold zones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from lakeworks.functions.numbers import money_sum
from lakeworks.functions.text import null_if_in
from lakeworks.operators.columns import union_batches, require_columns
from lakeworks.plans import EXTRACT_TIME, format_run_name
from lakeworks.plans.maintenance import (
    CLEAN_LOGS_SQL,
    FACILITY_SUMMARY_SQL,
    clean_logs,
    summarize_facilities,
)
from lakeworks.quality import rules
from lakeworks.quality.gates import promote_if_valid
from lakeworks.sinks.tables import overwrite_table
from lakeworks.sinks.versioned import VersionedTable
from lakeworks.sources.csv_files import MISSING_MARKERS
from lakeworks.sources.tables import read_checked_table, table_schema
from lakeworks.workspace import new_temp_path


def silver_rules() -> list[rules.Rule]:
    """Return the data quality rules that cleaned logs must pass to be published to silver."""
    return [
        rules.unique("log_id"),
        rules.complete("asset_id"),
        rules.complete("event_ts"),
    ]


def gold_rules() -> list[rules.Rule]:
    """Return the reconciliation rules: every silver log is counted in gold or has no facility."""
    count_columns = ["gold_events", "unplaced_logs", "silver_rows"]
    gold_count, unmatched_count, silver_count = map(col, count_columns)
    return [
        rules.no_violations(
            "events_reconcile",
            count_columns,
            gold_count + unmatched_count != silver_count,
        )
    ]


def promote_export(
    raw_df: DataFrame, assets: DataFrame, root: str, batch: str
) -> DataFrame:
    """Promote a full export through the quality gates and return a summary of each zone.

    Bronze and quarantine retain every batch. Silver and gold are each built from the previous
    zone's stored data and staged under ``gates`` with their rule results and alerts. A candidate is
    published only if it passes validation; otherwise it stays staged and readers continue to see
    the last valid version. Rerunning a batch overwrites its output.
    """
    spark = raw_df.sparkSession
    require_columns(
        raw_df, table_schema("maintenance_logs_raw").names, "the maintenance export"
    )
    bronze_df = overwrite_table(raw_df, f"{root}/bronze/batch={batch}")
    missing_id_df = bronze_df.filter(
        null_if_in(col("log_id"), MISSING_MARKERS).isNull()
    )
    rejected_df = missing_id_df.withColumn("reasons", lit("missing_log_id"))
    zones = {
        "bronze": bronze_df,
        "quarantine": overwrite_table(rejected_df, f"{root}/quarantine/batch={batch}"),
    }

    silver_table = VersionedTable(spark, f"{root}/silver")
    gate_path = f"{root}/gates/silver/batch={batch}"
    candidate_df = overwrite_table(clean_logs(bronze_df), f"{gate_path}/candidate")
    if promote_if_valid(candidate_df, silver_rules(), silver_table, gate_path):
        zones["silver"] = silver_table.read()
        gold_table = VersionedTable(spark, f"{root}/gold")
        gate_path = f"{root}/gates/gold/batch={batch}"
        candidate_df = overwrite_table(
            summarize_facilities(zones["silver"], assets), f"{gate_path}/candidate"
        )
        reconciliation_df = overwrite_table(
            _reconcile(zones["silver"], candidate_df, assets),
            f"{gate_path}/reconciliation",
        )
        if promote_if_valid(
            candidate_df, gold_rules(), gold_table, gate_path, reconciliation_df
        ):
            zones["gold"] = gold_table.read()
    return _summarize_zones(zones)


def _total(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def _reconcile(
    silver_df: DataFrame, gold_df: DataFrame, assets: DataFrame
) -> DataFrame:
    log_counts = silver_df.groupBy("asset_id").count().join(assets, "asset_id", "left")
    unmatched_count = when(col("facility").isNull(), col("count"))
    return union_batches([log_counts, gold_df.select("total_events")]).agg(
        _total("count").alias("silver_rows"),
        _total(unmatched_count).alias("unplaced_logs"),
        _total("total_events").alias("gold_events"),
    )


def _summarize_zones(published_zones: dict[str, DataFrame]) -> DataFrame:
    cost_columns = {"silver": "cost_usd", "gold": "total_cost_usd"}
    empty_df = published_zones["bronze"].filter(lit(False))

    def summarize_zone(zone: str) -> DataFrame:
        zone_df = published_zones.get(zone, empty_df)
        has_cost = zone in published_zones and zone in cost_columns
        total_cost = (
            money_sum(col(cost_columns[zone]), if_none=0.0) if has_cost else lit(None)
        )
        event_count = (
            _total("total_events") if "total_events" in zone_df.columns else count("*")
        )
        return zone_df.agg(
            lit(zone).alias("lake_zone"),
            lit(zone in published_zones).alias("published"),
            count("*").alias("row_count"),
            event_count.alias("event_count"),
            total_cost.cast("double").alias("cost_usd"),
        )

    return union_batches(
        map(summarize_zone, ("bronze", "quarantine", "silver", "gold"))
    )


def medallion_maintenance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Run the medallion pipeline on the maintenance export and return a summary of each zone."""
    return promote_export(
        read_checked_table(spark, data_dir, "maintenance_logs_raw"),
        read_checked_table(spark, data_dir, "assets"),
        output or new_temp_path(spark, "maintenance_zones"),
        batch=format_run_name(run_time),
    )


MEDALLION_MAINTENANCE_SQL = f"""
WITH silver AS ({CLEAN_LOGS_SQL}), gold AS ({FACILITY_SUMMARY_SQL}), gate AS (
    SELECT least(count(asset_id), count(event_ts)) * 100 > count(*) * 95 AS ok FROM silver
)
SELECT 'bronze' AS lake_zone, true AS published, count(*) AS row_count, count(*) AS event_count,
    NULL::DOUBLE AS cost_usd
FROM maintenance_logs_raw
UNION ALL SELECT 'quarantine', true, count(*), count(*), NULL FROM maintenance_logs_raw
WHERE coalesce(log_id, '') IN ('', 'NA', 'N/A', 'null')
UNION ALL SELECT 'silver', (FROM gate), count(*), count(*),
    CASE WHEN (FROM gate) THEN round(coalesce(sum(cost_usd::DECIMAL(24, 6)), 0), 2)::DOUBLE END
FROM silver WHERE (FROM gate)
UNION ALL SELECT 'gold', (FROM gate), count(*), coalesce(sum(total_events), 0)::BIGINT,
    CASE WHEN (FROM gate) THEN coalesce(sum(total_cost_usd::DECIMAL(24, 2)), 0)::DOUBLE END
FROM gold WHERE (FROM gate)
"""
