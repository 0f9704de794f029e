from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, when

from lakeworks.operators.columns import MissingColumnsError
from lakeworks.plans import medallion, messages, order_quality
from lakeworks.quality import rules
from lakeworks.quality.checks import compare_tables
from lakeworks.quality.gates import promote_daily_batches
from lakeworks.sinks.versioned import VersionedTable
from lakeworks.sources.tables import SCHEMAS
from tests.support import assert_rows, rows, table

FIRST, SECOND = date(2026, 1, 1), date(2026, 1, 2)
NOW = datetime(2026, 1, 15)


def get_rule_results(df, rule_set):
    report = rules.evaluate_rules(df, rule_set).collect()
    return {row.rule_name: (row.metric, row.passed) for row in report}


@pytest.mark.parametrize(("present", "passed"), [(95, False), (96, True)])
def test_completeness_must_exceed_threshold(spark, present, passed):
    df = spark.range(100).select(when(col("id") < present, "").alias("x"))
    assert get_rule_results(df, [rules.complete("x")]) == {
        "x_complete": (present / 100, passed)
    }


def test_each_rule_type_reports_metric_and_status(spark):
    records = [
        (1, "ok", 5.0, datetime(2026, 1, 14)),
        (1, "ok\n", None),
        (2, None, 11.0),
    ]
    df = table(spark, "id int, s string, n double, at timestamp_ntz", records)
    rule_set = [
        rules.unique("id"),
        rules.unique("id", "s"),
        rules.allowed("s", ["ok"]),
        rules.matches("s", "o."),
        rules.in_range("n_small", "n", 0, 10),
        rules.no_violations("n_negative", ["n"], col("n") < 0),
        rules.fresh("at", NOW),
    ]
    assert get_rule_results(df, rule_set) == {
        "id_unique": (2 / 3, False),
        "id_s_unique": (1, True),
        "s_allowed": (1 / 3, False),
        "s_pattern": (0.5, False),
        "n_small": (0.5, False),
        "n_negative": (1, True),
        "at_fresh": (24, False),
    }


def test_rules_fail_on_missing_column_or_empty_input(spark):
    rule_set = [rules.complete("absent"), rules.unique("absent")]
    assert set(get_rule_results(spark.range(3), rule_set).values()) == {(None, False)}
    assert get_rule_results(spark.range(0), [rules.unique("id")]) == {
        "id_unique": (None, False)
    }


def test_quarantined_batch_is_promoted_after_correction(spark, folder):
    def promote(run_id, records):
        df = table(spark, "id int, day date", records)
        return promote_daily_batches(df, "day", [rules.unique("id")], folder, run_id)

    assert_rows(
        promote("first", [(1, FIRST), (2, SECOND), (2, SECOND)]),
        [(FIRST, True, "", 1, 0), (SECOND, False, "id_unique", 0, 2)],
    )
    assert_rows(promote("corrected", [(2, SECOND)]), [(SECOND, True, "", 1, 0)])
    (alert,) = spark.read.parquet(f"{folder}/alerts").collect()
    assert (alert.run, alert.message) == (
        "first",
        "load 2026-01-02 blocked by id_unique",
    )
    assert_rows(spark.read.parquet(f"{folder}/promoted"), [(1, FIRST), (2, SECOND)])


def test_rule_evaluation_error_blocks_only_affected_batch(spark, folder):
    loads = table(spark, "total string, day date", [("5", FIRST), ("five", SECOND)])
    rule_set = [
        rules.in_range("small", "total", highest=9),
        rules.no_violations("negative", ["total"], col("total").cast("int") < 0),
    ]
    assert_rows(
        promote_daily_batches(loads.checkpoint(), "day", rule_set, folder, "only"),
        [(FIRST, True, "", 1, 0), (SECOND, False, "small,negative", 0, 1)],
    )
    assert rows(spark.read.parquet(f"{folder}/alerts").select("day")) == [(SECOND,)]


def test_empty_rule_set_raises_instead_of_using_defaults(spark, sample_data):
    with pytest.raises(ValueError, match="at least one rule"):
        order_quality.check_order_rules(spark, sample_data, rule_set=[])


def test_table_comparison(spark):
    schema = "id int, total double, name string"
    shared = [(None, None, None), (1, 100.0, "a")]
    expected = table(
        spark, schema, [*shared, (2, 5.0, "b"), (3, 1.0, "c"), (4, 1.0, "d")]
    )
    actual = table(
        spark, schema, [*shared, (1, 100.021, "a"), (2, 5.03, "B"), (3, None, "c")]
    )
    report = compare_tables(
        actual.withColumn("extra", lit(1)), expected, ["id"], ["total"]
    )
    counts = {"missing_rows": 1, "extra_rows": 1, "total": 2, "name": 1}
    assert_rows(report, [(check, count, False) for check, count in counts.items()])
    assert (
        compare_tables(expected, expected, ["id"], ["total"])
        .filter("NOT passed")
        .isEmpty()
    )
    with pytest.raises(MissingColumnsError, match="name"):
        compare_tables(actual.drop("name"), expected, ["id"])


def test_table_comparison_detects_mismatch_with_duplicate_keys(spark):
    actual, expected = (
        table(spark, "id int, v string", [(1, v), (1, "z")]) for v in "ab"
    )
    assert not compare_tables(actual, expected, ["id"]).filter("NOT passed").isEmpty()


def test_quarantined_messages_retain_payload_and_all_failure_reasons(spark, folder):
    # The invalid payloads are synthetic test data.
    payloads = [
        '{"asset_id":"A","ts":"2026-01-02T07:05:09","kw":0}',
        '{"power_kw":"-1"}',
        "{",
    ]
    records = [(n, "A", NOW, payload) for n, payload in enumerate(payloads)]
    df = table(spark, SCHEMAS["sensor_messages"], records)
    valid, quarantined = messages.validate_messages(df, folder)
    assert rows(valid) == [(0, NOW, "A", datetime(2026, 1, 2, 7, 5, 9), 0.0, None)]
    assert_rows(
        quarantined.select("payload", "reasons"),
        [(payloads[1], "missing_asset,bad_ts,negative_power"), ("{", "malformed")],
    )


def test_metric_history_upserts_by_load_date(spark, folder):
    history = VersionedTable(spark, folder)
    for records in ([(FIRST, None), (SECOND, None)], [(SECOND, ""), (SECOND, None)]):
        df = table(spark, "load_date date, email string", records)
        order_quality.record_email_metrics(df, history)
    assert_rows(history.read(), [(FIRST, 1, 1.0), (SECOND, 2, 0.5)])


@pytest.mark.parametrize(
    ("report", "failing"),
    [
        (order_quality.reconcile_orders, "NOT balanced"),
        (order_quality.order_quality_trend, "breached"),
    ],
)
def test_each_failed_load_alerts_once_across_reruns(
    spark, awkward_data, folder, report, failing
):
    report(spark, awkward_data, folder)
    failed_dates = rows(
        report(spark, awkward_data, folder).filter(failing).select("load_date")
    )
    assert failed_dates
    assert_rows(
        spark.read.parquet(f"{folder}/alerts").select("load_date"), failed_dates
    )


def test_invalid_export_is_not_promoted_to_silver_or_gold(spark, folder):
    assets = table(spark, SCHEMAS["assets"], [("A", "MAIN")])

    def promote(batch_id, ts, cost):
        logs = [("1", "a", ts, "off", "1", cost), ("2", "unknown", ts), ("NA", "a", ts)]
        raw = table(spark, SCHEMAS["maintenance_logs_raw"], logs)
        return medallion.promote_export(raw, assets, folder, batch_id)

    upstream_layers = [("bronze", True, 3, 3, None), ("quarantine", True, 1, 1, None)]
    assert_rows(
        promote("good", "2026-01-02 07:05:09", "$5"),
        [*upstream_layers, ("silver", True, 2, 2, 5.0), ("gold", True, 1, 1, 5.0)],
    )
    assert_rows(
        promote("bad", "see ticket", "$9"),
        [*upstream_layers, ("silver", False, 0, 0, None), ("gold", False, 0, 0, None)],
    )
    assert rows(VersionedTable(spark, f"{folder}/gold").read()) == [
        ("MAIN", 1, 5.0, 1.0, 1.0)
    ]
    gate_path = f"{folder}/gates/silver/batch=bad"
    assert spark.read.parquet(f"{gate_path}/candidate").count() == 2
    (alert,) = spark.read.parquet(f"{gate_path}/alerts").collect()
    assert alert.rule_name == "event_ts_complete"
