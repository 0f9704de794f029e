"""Tests for facility job edge cases, job orchestration and the CLI."""

from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from lakeworks import cli
from lakeworks.operators.columns import MissingColumnsError
from lakeworks.plans import (
    customers,
    facility_jobs,
    maintenance,
    orders,
    telemetry,
    work_orders,
)
from lakeworks.sinks.versioned import VersionedTable
from lakeworks.sources.api_client import ApiResponse
from lakeworks.sources.csv_files import read_csv_as_text
from lakeworks.sources.tables import SCHEMAS, read_table, table_path
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_files,
    physical_plan,
    rows,
    run_sql,
    table,
    write_files,
)

TIME = "2026-01-02 07:05:09"
EXPORT_HEADER = "log_id,asset_id,event_ts,status,labor_hours,cost_usd,technician"


def make_raw_logs(spark, *logs):
    return table(spark, SCHEMAS["maintenance_logs_raw"], list(logs))


def test_deduplication_ranks_missing_timestamps_first_and_unparseable_last(spark):
    revisions = [("1", "timed", TIME), ("1", "undated", "N/A")]
    revisions += [("2", "timed", TIME), ("2", "unreadable", "?")]
    deduplicated_df = maintenance.clean_logs(make_raw_logs(spark, *revisions))
    assert_rows(
        deduplicated_df.select("log_id", "asset_id"), [("1", "UNDATED"), ("2", "TIMED")]
    )


@pytest.mark.parametrize(
    "log", [("1", "a", "soon"), ("1", "a", " "), ("1", "a", TIME, "op", "2.5 hrs.")]
)
def test_strict_cleaning_fails_on_unparseable_values(spark, log):
    with pytest.raises(PySparkException, match="unreadable"):
        maintenance.clean_logs(make_raw_logs(spark, log), strict=True).collect()


def test_strict_cleaning_accepts_missing_values(spark):
    raw_df = make_raw_logs(
        spark, ("1", "a", "NA", "op", None, ""), ("1", "a", "", "op", " \t", "\u2003")
    )
    cleaned_df = maintenance.clean_logs(raw_df, strict=True)
    assert rows(cleaned_df) == [("1", "A", None, "operational", None, None, None)]


def test_ragged_records_are_quarantined_and_fail_strict_cleaning(spark, folder):
    # The malformed records are synthetic test data.
    short_record = 'L4,"a,\r\nb,c,d,e,f,g"'
    long_record = "L5,a,,op,1,$1,204.50,Kim"
    records = [EXPORT_HEADER, f"L4,a,{TIME},op,1,2,Kim", short_record, long_record, ""]
    write_files(folder, {"in/a.csv": "\r\n".join(records)})
    cleaned_df = maintenance.clean_export(
        spark, f"{folder}/in", staging=f"{folder}/out"
    )
    assert rows(cleaned_df.select("log_id", "cost_usd")) == [("L4", 2.0)]
    quarantined_df = spark.read.parquet(f"{folder}/out/outcome=quarantined")
    assert_rows(
        quarantined_df.select("log_id", "ragged_record", "reasons"),
        [
            ("L4", short_record, "too_few_fields"),
            ("L5", long_record, "too_many_fields"),
        ],
    )
    with pytest.raises(ValueError, match="2 ragged"):
        maintenance.clean_export(spark, f"{folder}/in", strict=True)


def test_single_export_file_is_cleaned_in_parallel(spark, folder, settings):
    settings({"spark.sql.files.maxPartitionBytes": "8k"})
    records = [EXPORT_HEADER, *[f"L{n},a,{TIME},op,1,2,Kim" for n in range(1000)]]
    write_files(folder, {"a.csv": "\r\n".join(records)})
    assert read_csv_as_text(spark, folder, multi_line=False).rdd.getNumPartitions() > 3
    assert maintenance.clean_export(spark, folder, multi_line=False).count() == 1000
    assert "RoundRobinPartitioning" in physical_plan(
        maintenance.clean_export(spark, folder)
    )


def test_every_response_file_is_accepted_or_quarantined(spark, folder):
    bodies = {"1.json": "", "a b/2.json": "{}", "a b/_3.json": "{}", "_SUCCESS": ""}
    write_files(f"{folder}/in", bodies)
    work_orders.load_work_orders(spark, f"{folder}/in", f"{folder}/out")
    assert_rows(
        spark.read.parquet(f"{folder}/out").select("file_name", "reasons"),
        [("1.json", "malformed"), ("2.json", None), ("_3.json", "not_read")],
    )


def test_job_quarantines_malformed_payloads_and_reruns_on_changed_inputs(
    spark, data_with, folder
):
    job = facility_jobs.CLEANING_JOBS[1]
    for results in ("{}", "{},{}"):
        fetched_at = datetime(2026, 1, 1)
        body = f'{{"results":[{results}]}}'
        data_dir = data_with(
            work_order_payloads=[(1, fetched_at, body), (2, fetched_at, body[:-1])]
        )
        assert facility_jobs.run_jobs(spark, data_dir, folder, [job]) == [job.name]
    assert spark.read.parquet(f"{folder}/{job.name}").count() == 2
    quarantined_df = spark.read.parquet(
        f"{folder}/quarantine/{job.name}/outcome=quarantined"
    )
    assert rows(quarantined_df.select("payload_id", "payload")) == [(2, body[:-1])]


def test_malformed_response_body_is_quarantined_in_full(spark, folder):
    valid_body = '{"results": [\n  {"work_order": {"id": "WO-1"}, "parts": null}\n]}'
    # The second body is intentionally truncated.
    write_files(folder, {"in/good.json": valid_body, "in/cut.json": valid_body[:-2]})
    loaded_df = work_orders.load_work_orders(spark, f"{folder}/in", f"{folder}/out")
    assert rows(loaded_df) == [("WO-1", None, None, None, None, None, 0, 0.0)]
    quarantined_df = spark.read.parquet(f"{folder}/out/outcome=quarantined")
    assert rows(quarantined_df.select("file_name", "payload")) == [
        ("cut.json", valid_body[:-2])
    ]


def test_fractional_quantity_is_not_truncated(spark):
    body = '{"results":[{"parts":[{"qty":2.5,"unit_cost":10}]}]}'
    flattened_df = work_orders.flatten_payloads(
        table(spark, "payload string", [(body,)])
    )
    assert flattened_df.first().parts_total_cost == 25


def test_consumers_are_ranked_by_exact_unrounded_mean(spark):
    power_by_asset = {
        "A": [5.004],
        "B": [5.001],
        "C": [0.1, 0.2],
        "D": [0.15],
        "E": [0.1],
    }
    readings = [
        (asset, power) for asset, values in power_by_asset.items() for power in values
    ]
    ranked_df = telemetry.rank_consumers(
        table(spark, "asset_id string, power_kw double", readings),
        table(
            spark,
            "asset_id string, facility string",
            [(asset, None) for asset in power_by_asset],
        ),
    )
    expected = [("A", 5.0, 1), ("B", 5.0, 2), ("C", 0.15, 3), ("D", 0.15, 3)]
    assert rows(ranked_df.drop("facility")) == expected


def test_means_differing_at_thirteenth_decimal_place_do_not_tie(spark):
    readings = [("A", 1.0000000000001), ("B", 1.0000000000002)]
    ranked_df = telemetry.rank_consumers(
        table(spark, "asset_id string, power_kw double", readings),
        table(spark, "asset_id string, facility string", [("A", "F"), ("B", "F")]),
    )
    assert rows(ranked_df) == [("F", "B", 1.0, 1), ("F", "A", 1.0, 2)]


def test_custom_sql_on_raw_tables_matches_default_results(spark, sample_data):
    readings_df, assets_df = (
        read_table(spark, sample_data, n) for n in ("power_readings", "assets")
    )
    top_consumers_sql = """
        SELECT facility, asset_id, round(mean, 2), bigint(place) FROM (
            SELECT *, rank() OVER (PARTITION BY facility ORDER BY mean DESC) AS place
            FROM assets NATURAL JOIN (
                SELECT asset_id, double(avg(power_kw::DECIMAL(18, 6))) AS mean
                FROM power_readings GROUP BY asset_id))
        WHERE place <= :places ORDER BY 1, 4, 2
    """
    gap_counts_sql = """
        SELECT asset_id, count_if(next_ts - reading_ts > INTERVAL 3 HOURS) AS gaps FROM (
            SELECT *, lead(reading_ts) OVER (PARTITION BY asset_id ORDER BY reading_ts) AS next_ts
            FROM power_readings)
        GROUP BY asset_id HAVING gaps >= :min_gaps ORDER BY gaps DESC, asset_id
    """
    consumers = rows(telemetry.rank_consumers(readings_df, assets_df))
    assert (
        rows(
            telemetry.rank_consumers(readings_df, assets_df, question=top_consumers_sql)
        )
        == consumers
        != []
    )
    gaps = rows(telemetry.count_gaps(readings_df))
    assert (
        rows(telemetry.count_gaps(readings_df, question=gap_counts_sql)) == gaps != []
    )


def test_count_gaps_requires_five_gaps_and_sorts_descending(spark):
    readings = [
        (asset, datetime(2026, 1, 1) + timedelta(hours=4 * step))
        for asset, gap_count in {"four": 4, "five": 5, "six": 6}.items()
        for step in range(gap_count + 1)
    ]
    readings_df = table(spark, "asset_id string, reading_ts timestamp_ntz", readings)
    assert rows(telemetry.count_gaps(readings_df)) == [("six", 6), ("five", 5)]
    custom_sql = "SELECT sum(gap_hours) FROM reading_gaps"
    assert rows(telemetry.count_gaps(readings_df, question=custom_sql)) == [(60.0,)]


def test_approximate_daily_profile_is_within_error_bounds(spark, data_dir):
    sql = f"""
        SELECT reading_ts::DATE, count(DISTINCT asset_id), list(power_kw)
        FROM ({telemetry.READINGS_SQL}) WHERE reading_ts IS NOT NULL GROUP BY 1 ORDER BY 1
    """
    profile = sorted(rows(telemetry.profile_readings_approx(spark, data_dir)))
    for estimate, (day, asset_count, power_values) in zip(
        profile, run_sql(sql, data_dir)[1], strict=True
    ):
        assert estimate[:3] == (day, len(power_values), power_values.count(None))
        assert abs(estimate[3] - asset_count) <= max(2, 0.05 * asset_count)
        values = sorted(power for power in power_values if power is not None)
        for value, quantile in zip(estimate[4:], (0.5, 0.95, 0.99)):
            assert value in (values or [None])
            rank = quantile * len(values)
            tolerance = 0.01 * len(values) + 1
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank - tolerance <= rank <= max_rank + tolerance


def test_resumed_run_skips_completed_jobs_and_writes_correct_results(
    spark, data_dir, folder
):
    job_names = [job.name for job in facility_jobs.FACILITY_JOBS]
    facility_jobs.run_jobs(spark, data_dir, folder, facility_jobs.CLEANING_JOBS)
    write_files(
        folder, {"telemetry_gaps/part-0.parquet": "left behind by a stopped job"}
    )
    assert facility_jobs.run_jobs(spark, data_dir, folder) == job_names[2:]
    output_files = data_files(folder)
    assert facility_jobs.run_jobs(spark, data_dir, folder) == []
    assert data_files(folder) == output_files
    for name, sql in {
        "clean_maintenance_logs": maintenance.CLEAN_LOGS_SQL,
        "flatten_work_orders": work_orders.FLAT_WORK_ORDERS_SQL,
        "facility_summary": maintenance.FACILITY_SUMMARY_SQL,
        "telemetry_gaps": telemetry.TELEMETRY_GAPS_SQL,
    }.items():
        assert_matches_sql(spark.read.parquet(f"{folder}/{name}"), sql, data_dir)


def test_failed_job_blocks_downstream_jobs_and_fails_run(spark, sample_data, folder):
    input_tables = {
        name for job in facility_jobs.FACILITY_JOBS for name in job.inputs
    } & set(SCHEMAS)
    for name in input_tables:
        without_technician_df = read_table(spark, sample_data, name).drop("technician")
        without_technician_df.write.parquet(table_path(f"{folder}/in", name))
    with pytest.raises(facility_jobs.JobsFailed) as exc_info:
        facility_jobs.run_jobs(spark, f"{folder}/in", f"{folder}/out")
    assert (
        exc_info.value.message
        == "unfinished jobs: clean_maintenance_logs, facility_summary"
    )
    assert isinstance(exc_info.value.exceptions[0], MissingColumnsError)
    assert data_files(f"{folder}/out/telemetry_gaps")


@pytest.mark.parametrize(
    ("job", "open_table"),
    [
        (customers.merge_customer_changes, customers.customer_table),
        (orders.update_delete_orders, VersionedTable),
    ],
)
def test_rerun_does_not_expose_stale_table_state(
    spark, sample_data, folder, job, open_table
):
    for _ in range(2):
        job(spark, sample_data, folder)
    versioned_table = open_table(spark, folder)
    assert versioned_table.next_version() == 3
    assert_rows(versioned_table.read(2), versioned_table.read(1))


def test_cli_lists_and_runs_reports(spark, sample_data, folder, capsys):
    cli.main(["list"])
    assert "telemetry_gaps" in capsys.readouterr().out
    cli.main(["report", "telemetry_gaps", sample_data, "--result", folder])
    assert_matches_sql(
        spark.read.parquet(folder), telemetry.TELEMETRY_GAPS_SQL, sample_data
    )
    cli.main(["sql", sample_data, "SELECT count(*) > 0 AS any_assets FROM assets"])
    assert "true" in capsys.readouterr().out


def test_cli_passes_settings_and_reports_errors(spark, sample_data, folder):
    cli.main(
        [
            "report",
            "top_peak_readings",
            sample_data,
            "--set",
            "count=3",
            "--result",
            folder,
        ]
    )
    assert spark.read.parquet(folder).count() == 3
    with pytest.raises(SystemExit, match="no setting size"):
        cli.main(["report", "top_peak_readings", sample_data, "--set", "size=3"])
    with pytest.raises(SystemExit, match="PATH_NOT_FOUND"):
        cli.main(["report", "top_peak_readings", f"{folder}/nowhere"])


@pytest.mark.parametrize("style", ["page", "cursor"])
def test_cli_exits_with_error_on_feed_failure(spark, folder, monkeypatch, style):
    failing_client = SimpleNamespace(send=lambda request: ApiResponse(403))
    monkeypatch.setattr(cli, "HttpClient", lambda *args: failing_client)
    # The token is a dummy value.
    monkeypatch.setenv(cli.TOKEN_VARIABLE, "made-up-token")
    with pytest.raises(SystemExit, match="feed a failed at page 1: status 403"):
        options = ["--feed", "a", "--run-time", "2026-01-15", "--style", style]
        cli.main(["ingest-api", "unused", folder, *options])


def test_cli_cleans_csv_export(spark, folder):
    header = "technician,log_id,asset_id,event_ts,status,labor_hours,cost_usd\n"
    write_files(
        folder, {"in/a.csv": header + '"Kim, ""K""\nnights",1,a,,OFF,2 h,"$1,200"\n'}
    )
    cli.main(["clean-logs", f"{folder}/in", f"{folder}/out", "--strict"])
    cleaned_rows = rows(spark.read.parquet(f"{folder}/out"))
    assert cleaned_rows == [
        ("1", "A", None, "offline", 2.0, 1200.0, 'Kim, "K"\nnights')
    ]
