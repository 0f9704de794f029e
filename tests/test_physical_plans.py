"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from lakeworks.plans import (
    documents,
    messages,
    reading_storage,
    readings,
    sales,
    shipments,
    telemetry,
)
from tests.support import physical_plan


@pytest.fixture(autouse=True)
def large_tables(settings):
    """Disable automatic broadcast joins to simulate large tables, and avoid truncating plans."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def count_shuffles(plan):
    return len(re.findall(r"\bExchange (hash|range)partitioning", plan))


def test_bucketed_join_avoids_shuffle(spark, sample_data):
    plan = physical_plan(shipments.join_bucketed_orders(spark, sample_data))
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_monthly_scan_prunes_partitions_and_columns(spark, sample_data):
    plan = physical_plan(reading_storage.scan_readings_month(spark, sample_data))
    assert len(re.findall(r"PartitionFilters: \[[^\]]*\(month#\d+ = 1\)", plan)) == 2
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<power_kw:double>"] * 2


def test_enrich_readings_uses_broadcast_join_without_shuffle(spark, sample_data):
    plan = physical_plan(readings.enrich_readings(spark, sample_data))
    assert "BroadcastHashJoin" in plan and count_shuffles(plan) == 0


def test_dedupe_readings_shuffles_once_without_map_side_aggregate_or_sort(
    spark, sample_data
):
    plan = physical_plan(readings.dedupe_readings(spark, sample_data))
    assert count_shuffles(plan) == 1 and not re.search(
        "Aggregate|Sort", plan.partition("Exchange")[2]
    )


def test_top_peak_readings_avoids_global_sort(spark, sample_data):
    plan = physical_plan(telemetry.top_peak_readings(spark, sample_data))
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 0


@pytest.mark.parametrize(
    "report", [telemetry.top_power_consumers, sales.top_products_per_region]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_data, report):
    assert re.search(
        r"WindowGroupLimit .* Partial", physical_plan(report(spark, sample_data))
    )


def test_daily_sales_trend_prunes_unused_columns(spark, sample_data):
    plan = physical_plan(sales.daily_sales_trend(spark, sample_data))
    assert "email" not in plan and "product" not in plan


def test_json_payload_is_parsed_once(spark, sample_data):
    assert (
        physical_plan(messages.resolve_power_choice(spark, sample_data)).count(
            "parseJson"
        )
        == 1
    )


def test_chunk_documents_runs_in_jvm_without_keyed_shuffle(spark, sample_data):
    plan = physical_plan(documents.chunk_documents(spark, sample_data))
    assert (
        count_shuffles(plan) == 0 and "Python" not in plan and plan.count("split(") == 1
    )
