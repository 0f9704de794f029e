"""Small test cases with expected results computed by hand, independently of any SQL."""

import math
from datetime import date, datetime

from pyspark.sql.functions import lit

from lakeworks.governance.access import build_secure_view
from lakeworks.ml.drift import compute_psi
from lakeworks.operators.calendar import totals_by_period
from lakeworks.operators.changes import ChangeFeed
from lakeworks.operators.nested import with_json_object
from lakeworks.plans import access, api, maintenance, orders, telemetry
from lakeworks.quality.checks import count_orphans, measure_agreement
from lakeworks.retrieval.corpus import dedupe_documents
from lakeworks.session import ALLOW_DUPLICATE_KEYS_SETTING
from lakeworks.sources.tables import SCHEMAS
from tests.support import assert_rows, rows, table


def day(day_of_month):
    return date(2026, 1, day_of_month)


def at(day_of_month):
    return datetime(2026, 1, day_of_month)


def test_facility_summary(spark):
    logs = [
        ("A", "offline", 1.0, 10.005),
        ("A", "degraded", None, None),
        ("B", "operational", 2.001, 0.1),
        ("C", "offline", None, None),
        ("homeless", "offline", 9.0, 9.0),
        ("unknown", "offline", 9.0, 9.0),
    ]
    assets = [
        ("A", "WEST"),
        ("B", "WEST"),
        ("C", "EAST"),
        ("homeless", None),
        ("idle", "NORTH"),
    ]
    summary = maintenance.summarize_facilities(
        table(
            spark,
            "asset_id string, status string, labor_hours double, cost_usd double",
            logs,
        ),
        table(spark, "asset_id string, facility string", assets),
    )
    assert rows(summary) == [
        ("EAST", 1, 0.0, None, 1.0),
        ("WEST", 3, 10.11, 1.501, 0.333),
    ]


def test_publishes_latest_valid_order_per_customer(spark, folder):
    versions = [
        (1, 7, 5.0, "2026-01-01 10:00:00", at(1), " Ann@X.org "),
        (2, 7, 6.0, "2026-01-02", at(2)),
        (2, 7, 0.0, "2026-01-02", at(3)),
        (3, 8, 1.0, "2026-01-04", at(4)),
        (4, 8, 2.0, "soon", at(4)),
    ]
    table(spark, SCHEMAS["orders_raw"], versions).createOrReplaceTempView(
        "worked_orders"
    )
    published = orders.publish_latest_orders(
        spark, "worked example", "worked_orders", folder
    )
    assert_rows(
        published.select("customer_id", "order_id", "email", "order_date"),
        [(7, 1, "ann@x.org", day(1)), (8, 4, None, None)],
    )


def test_api_records_are_cleaned_and_deduplicated(spark):
    records = [
        ("f", 2, 0, 0, "later@x.org", "9"),
        ("f", 1, 5, 0, "\tFirst@X.org ", " 0 "),
        ("f", 1, 6, None, "no-id@x.org", "1"),
        ("g", 1, 0, 0, " ", "1,5"),
    ]
    schema = (
        "feed string, page_no int, position int, id bigint, email string, amount string"
    )
    assert_rows(
        api.clean_records(table(spark, schema, records), at(15)),
        [("f", 0, "first@x.org", 0.0, at(15)), ("g", 0, None, None, at(15))],
    )


def test_cell_access_requires_row_region_and_tag_grants(spark):
    grants = [("lead", grant_type, "north") for grant_type in ("rows", "cells")]
    grants += [
        ("lead", "rows", "south"),
        ("lead", "tag", "pii"),
        ("spy", "cells", "north"),
    ]
    grants += [("clerk", grant_type, "north") for grant_type in ("rows", "cells")]
    people = [(1, "north", "a", "b"), (2, "south", "c", "d"), (3, None, "e", "f")]
    view = build_secure_view(
        table(spark, "id int, region string, note string, secret string", people),
        table(spark, SCHEMAS["access_grants"], grants),
        "region",
        ["id"],
        {"note": None, "secret": "pii"},
    )
    assert_rows(
        view, [("lead", 1, "a", "b"), ("lead", 2, None, None), ("clerk", 1, "a", None)]
    )


def test_history_skips_out_of_order_change(spark):
    changes = [(1, 1, "I", day(1)), (1, 3, "U", day(2)), (1, 2, "U", day(3))]
    changes += [(1, 4, "D", day(4)), (1, 5, "I", day(6))]
    feed = table(spark, "id int, seq int, op string, loaded date", changes)
    history = ChangeFeed(("id",), "seq", "op").history(feed, "loaded")
    assert_rows(
        history.select("seq", "valid_from", "valid_to"),
        [(1, day(1), day(2)), (3, day(2), day(4)), (5, day(6), None)],
    )


def test_count_orphans(spark):
    child = table(spark, "k int", [(1,), (2,), (2,), (3,), (None,)])
    parent = table(spark, "k int", [(1,), (1,), (None,)])
    assert rows(count_orphans(child, parent, ["k"])) == [(4, 3, 2, False)]


def test_measure_agreement(spark):
    source_df = table(
        spark, "k int, v string", [(1, "a"), (1, "A"), (1, None), (2, "b"), (3, "c")]
    )
    reference_df = table(
        spark, "k int, v string", [(1, "a"), (2, "b"), (3, None), (4, "d")]
    )
    assert rows(measure_agreement(source_df, reference_df, ["k"], "v", by=[])) == [
        (4, 2, 0.5)
    ]


def test_population_stability_index(spark):
    counts = [
        ("moved", 0, 3, 0),
        ("moved", 1, 0, 3),
        ("steady", 0, 2, 2),
        ("new", 1, 0, 1),
    ]
    binned = table(spark, "k string, bin int, base int, current int", counts)
    # With additive smoothing of 0.5 per bin, the proportions shift from (7/8, 1/8) to (1/8, 7/8).
    assert_rows(
        compute_psi(binned, ["k"], bins=2),
        [
            ("moved", 3, 3, 1.5 * math.log(7)),
            ("steady", 2, 2, 0.0),
            ("new", 0, 1, None),
        ],
    )


def test_totals_by_period(spark):
    sales = [(day(1), 0.1), (day(31), 0.2), (date(2026, 2, 1), None), (None, 5.0)]
    totals = totals_by_period(
        table(spark, "d date, v double", sales), "d", "v", ["month", "year"]
    )
    months = [(day(1), 2, 0.3), (date(2026, 2, 1), 1, None), (None, 1, 5.0)]
    years = [(day(1), 3, 0.3), (None, 1, 5.0)]
    assert_rows(
        totals, [("month", *row) for row in months] + [("year", *row) for row in years]
    )


def test_dedupe_documents_normalizes_case_and_whitespace(spark):
    texts = [
        (3, "a b", "x"),
        (2, " A\n\tB", "y"),
        (4, "ab", "z"),
        (1, " ", "z"),
        (0, None, "z"),
    ]
    corpus = table(spark, "doc_id int, text string, source string", texts)
    assert_rows(dedupe_documents(corpus, ["source"]), [(2, "y", 2), (4, "z", 1)])


def test_power_pivot_averages_over_readings_not_assets(spark, data_with):
    readings = [
        ("A", 1.0),
        ("A", 2.0),
        ("B", 9.0),
        ("B", None),
        ("C", 1.23456789e-9),
        ("D", 5.0),
    ]
    data_dir = data_with(
        assets=[
            ("A", "F", "pump"),
            ("B", "F", "pump"),
            ("C", "F", "crane"),
            ("D", None, "pump"),
        ],
        power_readings=[
            (n, asset, None, power) for n, (asset, power) in enumerate(readings)
        ],
    )
    pivot = telemetry.pivot_facility_power(spark, data_dir)
    assert rows(pivot) == [("F", 4.0, None, None, 1.23456789e-9, None)]


def test_access_audits(spark, data_with):
    read_event = (1, 7, at(1), "analyst", "read", "gold.sales", "allowed")
    log = [
        read_event,
        read_event,
        (2, 7, at(2), "analyst", "write", "gold.sales", "denied"),
    ]
    log += [(3, 7, at(15), "analyst", "read", "bronze.raw", "allowed")]
    data_dir = data_with(access_log=log, access_grants=[("analyst", "zone", "gold")])
    audit = access.audit_dataset_access(spark, data_dir)
    assert rows(audit) == [("gold.sales", 7, 2, 1, 0, 0, 1, at(1), at(2))]
    ungranted = access.audit_ungranted_access(spark, data_dir)
    assert rows(ungranted.select("event_id", "lake_zone")) == [(3, "bronze")]


def test_json_parsing_preserves_session_duplicate_keys_setting(spark, settings):
    settings({ALLOW_DUPLICATE_KEYS_SETTING: "false"})
    with_json_object(spark.range(1).select(lit("{}").alias("payload")))
    assert spark.conf.get(ALLOW_DUPLICATE_KEYS_SETTING) == "false"
