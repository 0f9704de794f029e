"""Streaming jobs match batch results across incremental loads, late data and batch retries."""

import random
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakeworks.plans import customers, live_telemetry, messages, orders
from lakeworks.sinks import merged, tables
from lakeworks.sources.tables import SCHEMAS
from lakeworks.streaming import closed_windows, dedupe, delivery, upserts
from lakeworks.streaming.files import (
    run_available_now,
    read_file_stream,
    output_table_path,
)
from lakeworks.streaming.ingest import append_stream, ingest_files, replay_stream
from lakeworks.streaming.watermarks import aggregate_windows, dedupe_within_watermark
from tests.support import assert_rows, data_files, rows, table


def at(hours):
    return datetime(2026, 3, 8) + timedelta(hours=hours)


@pytest.fixture
def root(folder):
    return f"{folder}/job"


@pytest.fixture
def deliver(spark, folder):
    """Write raw table rows as one file in the landing directory and return a stream over it."""

    def land_rows(table_name, new_rows):
        table(spark, SCHEMAS[table_name], new_rows).coalesce(1).write.parquet(
            f"{folder}/in", "append"
        )
        return read_file_stream(spark, f"{folder}/in", SCHEMAS[table_name])

    return land_rows


@pytest.fixture
def with_one_stop(monkeypatch):
    """Run a job with a failure injected after a given step, before the commit, then retry it."""

    def fail_and_retry(job, module, step_name, replacement=None):
        original = getattr(module, step_name)

        def fail_after_step(*args):
            (replacement or original)(*args)
            raise RuntimeError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(module, step_name, fail_after_step)
            job()
        job()

    return fail_and_retry


def test_each_file_is_ingested_exactly_once(spark, deliver, root):
    run_available_now(ingest_files(deliver("power_readings", [(1,)]), root, 1, at(1)))
    stream = deliver("power_readings", [(2,)])
    for run_no in (2, 3):
        run_available_now(ingest_files(stream, root, run_no, at(run_no)))
    bronze = spark.read.parquet(output_table_path(root))
    metadata_df = bronze.select("reading_id", "run_no", "ingested_at")
    assert_rows(metadata_df, [(1, 1, at(1)), (2, 2, at(2))])
    assert bronze.select("source_file").distinct().count() == 2


def test_replay_does_not_affect_original_consumer(spark, deliver, root):
    stream = deliver("sensor_messages", [(n, "A", at(n)) for n in (1, 2, 2)])
    run_available_now(append_stream(stream, f"{root}/first"))
    files_before = data_files(f"{root}/first")
    run_available_now(
        replay_stream(stream, f"{root}/replay", "arrived_at", since=at(2))
    )
    assert (
        rows(spark.read.parquet(output_table_path(f"{root}/replay")))
        == [(2, "A", at(2), None)] * 2
    )
    assert data_files(f"{root}/first") == files_before


def test_delivery_limits_batch_size_without_data_loss(
    spark, deliver, folder, root, with_one_stop
):
    # The truncated payload is synthetic test data.
    deliver("sensor_messages", [(1, "A", at(0), '{"kw":5}'), (2, "A", at(0), '{"kw":')])
    deliver(
        "sensor_messages",
        [(1, "A", at(0), '{"kw":5}'), (3, "A", at(30), '{"power_kw":1.5}')],
    )

    def run_job():
        run_available_now(
            messages.deliver_readings(
                spark, f"{folder}/in", root, delivery.BufferSettings(max_bytes=1)
            )
        )

    with_one_stop(run_job, delivery, "overwrite_partitions")
    assert_rows(
        spark.read.parquet(f"{root}/delivered").select(
            "message_id", "power_kw", "dt", "batch_id"
        ),
        [
            (1, 5.0, at(0).date(), 0),
            (1, 5.0, at(0).date(), 1),
            (3, 1.5, at(30).date(), 1),
        ],
    )
    assert rows(spark.read.parquet(f"{root}/dead_letters")) == [
        (2, "A", at(0), '{"kw":', 0)
    ]


def test_duplicates_are_dropped_regardless_of_lateness(
    spark, deliver, root, with_one_stop
):
    old = (None, "A", at(0), "x")
    new = (2, "A", at(9000), "x")
    late = (3, "A", at(1), None)
    keys = ["message_id"]
    run_available_now(
        dedupe.write_deduplicated(
            deliver("sensor_messages", [old, old, new]), root, keys, "arrived_at"
        )
    )
    job = dedupe.write_deduplicated(
        deliver("sensor_messages", [old, new, late]), root, keys, "arrived_at"
    )
    with_one_stop(lambda: run_available_now(job), dedupe, "overwrite_partitions")
    assert_rows(
        spark.read.parquet(output_table_path(root)).drop("dt", "batch_id"),
        [old, new, late],
    )


def test_late_change_does_not_undo_delete(spark, deliver, root):
    target_table = customers.customer_table(spark, root)
    target_table.replace(
        table(spark, SCHEMAS["customers_raw"], [(3, 1, "I"), (4, 4, "I")])
    )
    first_batch = [(5, 1, "D"), (6, 2, "D"), (7, 3, "U")]
    for changes in (first_batch, [(1, 1, "I"), (8, 2, "I"), (2, 3, "I")]):
        run_available_now(
            upserts.merge_stream(deliver("customers_raw", changes), target_table)
        )
    active_contacts = customers.get_customer_contacts(target_table)
    assert_rows(
        active_contacts.select("customer_id", "change_id"), [(2, 8), (3, 7), (4, 4)]
    )


@pytest.mark.parametrize("last_step", ["write_table", "make_folder"])
def test_retried_batch_is_not_double_counted(
    spark, deliver, root, with_one_stop, last_step
):
    aggregates = live_telemetry.facility_power(spark, root)
    assets = table(spark, SCHEMAS["assets"], [("A", "MAIN")])
    first_batch = [(1, "A", at(2.5), 1.0), (2, "A", at(900), None)]
    run_available_now(
        aggregates.maintain(deliver("power_readings", first_batch), assets)
    )
    job = aggregates.maintain(deliver("power_readings", [(3, "A", at(0), 4.0)]), assets)
    with_one_stop(lambda: run_available_now(job), merged, last_step)
    assert_rows(
        aggregates.read(),
        [("MAIN", at(0), 2, 2.5, 4.0), ("MAIN", at(900), 1, None, None)],
    )


def test_late_readings_split_and_retract_alerts(spark, deliver, root, with_one_stop):
    alerts = live_telemetry.gap_alerts(spark, root)

    def build_job(*hours):
        return alerts.maintain(
            deliver("power_readings", [(0, "A", at(hour)) for hour in hours])
        )

    def make_gap_rows(*intervals):
        return [
            ("A", at(start), at(end), float(end - start)) for start, end in intervals
        ]

    run_available_now(build_job(0, 6, 20))
    assert_rows(alerts.read(), make_gap_rows((0, 6), (6, 20)))
    late_data_job = build_job(3, 12, 24)
    with_one_stop(lambda: run_available_now(late_data_job), merged, "make_folder")
    assert_rows(alerts.read(), make_gap_rows((6, 12), (12, 20), (20, 24)))
    run_available_now(build_job(-4, 1, 11, 22))
    assert_rows(alerts.read(), make_gap_rows((-4, 0), (6, 11), (12, 20)))


def test_gap_alerts_cache_batch_as_one_row_per_week(spark, deliver, root, monkeypatch):
    stream = deliver(
        "power_readings", [(0, "A", at(24 + 3 * n)) for n in range(112) if n != 70]
    )
    original_persist = type(stream).persist
    cached_row_counts = []

    def persist_and_count(df):
        cached_row_counts.append(original_persist(df).count())
        return df

    monkeypatch.setattr(type(stream), "persist", persist_and_count)
    alerts = live_telemetry.gap_alerts(spark, root)
    run_available_now(alerts.maintain(stream))
    assert_rows(alerts.read(), [("A", at(231), at(237), 6.0)])
    assert cached_row_counts == [2]


def test_gap_alerts_read_each_stored_row_once_per_batch(
    spark, deliver, root, stored_reads
):
    alerts = live_telemetry.gap_alerts(spark, root)
    read_counts = []
    for hour in (0, 10, 5):
        stored_reads.value = 0
        run_available_now(
            alerts.maintain(deliver("power_readings", [(0, "A", at(hour))]))
        )
        read_counts.append(stored_reads.value)
    # Each batch writes one row for the week and one row to the week index.
    assert read_counts == [0, 2, 4]
    assert_rows(alerts.read(), [("A", at(0), at(5), 5.0), ("A", at(5), at(10), 5.0)])


def test_gap_alerts_ignore_nulls_duplicates_and_empty_batches(spark, deliver, root):
    alerts = live_telemetry.gap_alerts(spark, root)
    invalid_rows = [(1, None, at(2)), (2, "A", None)]
    for batch in (
        invalid_rows,
        [(3, "A", at(0))] * 2,
        [],
        [*invalid_rows, (3, "A", at(400))],
    ):
        run_available_now(alerts.maintain(deliver("power_readings", batch)))
    assert_rows(alerts.read(), [("A", at(0), at(400), 400.0)])


def test_gap_alerts_match_full_recompute_for_overlapping_batches(spark, deliver, root):
    alerts = live_telemetry.gap_alerts(spark, root)
    rng = random.Random(5)
    hours_by_asset = {count: set() for count in (1, 3, 40, 200, 500)}
    for _ in range(3):
        batch = [
            (count, rng.randrange(1600) / 2)
            for count in hours_by_asset
            for _ in range(count)
        ]
        run_available_now(
            alerts.maintain(
                deliver("power_readings", [(0, f"{n}", at(h)) for n, h in batch])
            )
        )
        for count, hour in batch:
            hours_by_asset[count].add(hour)
        intervals = [
            (f"{n}", *pair)
            for n, hours in hours_by_asset.items()
            for pair in pairwise(sorted(hours))
        ]
        assert_rows(
            alerts.read(),
            [(n, at(a), at(b), b - a) for n, a, b in intervals if b - a > 3],
        )


def test_out_of_order_reading_does_not_overwrite_newer_features(spark, deliver, root):
    features = live_telemetry.serving_features(spark, root)
    first_batch = [(2, "A", at(5), 2.0, None), (3, "A", at(6), None, 1.0)]
    for readings in (
        first_batch,
        [(1, "A", at(5), 1.0), (8, "A", at(4), 8.0), (9, "A", at(11), 9.0)],
    ):
        run_available_now(
            features.maintain(deliver("power_readings", readings), until=at(10))
        )
    assert rows(features.read(as_of=at(10))) == [("A", at(5), 2.0, None, 5.0)]


def test_interrupted_upsert_recovers_without_data_loss(
    spark, deliver, folder, root, with_one_stop
):
    def make_order(order_id, total, day, hour):
        return (
            order_id,
            1,
            total,
            f"2026-01-0{day}",
            at(hour),
            *[None] * 4,
            date(2026, 1, 9),
        )

    def run_upsert():
        orders.upsert_new_loads(spark, f"{folder}/in", root)

    def truncate_affected_partitions(df, path, column, days):
        tables.replace_days(df.limit(0), path, column, days)

    initial_orders = [
        make_order(1, 5.0, 1, 1),
        make_order(2, 6.0, 1, 1),
        make_order(3, 0.0, 2, 5),
    ]
    deliver("orders_raw", [*initial_orders, make_order(4, 1.0, 4, 1)])
    run_upsert()
    unaffected_partition = Path(output_table_path(root)) / "order_date=2026-01-04"
    files_before = data_files(unaffected_partition)
    deliver("orders_raw", [make_order(1, 7.0, 3, 2), make_order(3, 9.0, 2, 4)])
    with_one_stop(run_upsert, upserts, "replace_days", truncate_affected_partitions)
    run_upsert()
    clean_orders = orders.read_clean_orders(spark, root)
    assert_rows(
        clean_orders.select("order_id", "order_total", F.day("order_date")),
        [(1, 7.0, 3), (2, 6.0, 1), (4, 1.0, 4)],
    )
    assert data_files(unaffected_partition) == files_before


def test_window_is_emitted_after_watermark_passes(spark, deliver, root):
    duration = timedelta(hours=3)
    delay = timedelta(hours=4)
    for hours in ([2.5, 5], [1, 8], [0.5]):
        stream = deliver("power_readings", [(0, "A", at(hour)) for hour in hours])
        agg_exprs = [F.count("*").alias("n")]
        windows = aggregate_windows(
            stream, ["asset_id"], "reading_ts", duration, delay, agg_exprs
        )
        run_available_now(append_stream(windows, root))
    assert rows(spark.read.parquet(output_table_path(root))) == [("A", at(0), 2)]


def test_duplicates_within_watermark_delay_are_dropped(spark, deliver, root):
    for ids in ([1, 1], [1, 2]):
        stream = deliver("sensor_messages", [(n, "A", at(n)) for n in ids])
        deduped = dedupe_within_watermark(
            stream, ["message_id"], "arrived_at", timedelta(hours=5)
        )
        run_available_now(append_stream(deduped, root))
    assert_rows(
        spark.read.parquet(output_table_path(root)).select("message_id"), [(1,), (2,)]
    )


def test_stateful_stream_recovers_when_target_is_loaded_just_before_start(
    spark, deliver, root, with_one_stop
):
    target_table = customers.customer_table(spark, root)
    changes = deliver("customers_raw", [(2, 2, "I", at(0))] * 2)
    deduped = dedupe_within_watermark(
        changes, ["change_id"], "updated_at", timedelta(hours=1)
    )
    job = upserts.merge_stream(deduped, target_table)
    target_table.replace(table(spark, SCHEMAS["customers_raw"], [(1, 1, "I")]))
    with_one_stop(lambda: run_available_now(job), merged, "make_folder")
    assert_rows(
        customers.get_customer_contacts(target_table).select("customer_id"),
        [(1,), (2,)],
    )


@contextmanager
def unreadable(folders):
    """Temporarily corrupt the data files in the given folders so that reading them fails."""
    contents = {
        file: file.read_bytes() for folder in folders for file in folder.rglob("part-*")
    }
    assert contents
    for file in contents:
        file.write_bytes(b"spoiled for the test")
    yield
    assert set(contents) == {
        file for folder in folders for file in folder.rglob("part-*")
    }
    for file, content in contents.items():
        file.write_bytes(content)


def test_gap_alerts_access_only_affected_week_partitions(spark, deliver, root):
    alerts = live_telemetry.gap_alerts(spark, root)
    week_hours = 7 * 24
    run_available_now(
        alerts.maintain(
            deliver("power_readings", [(0, "A", at(n * week_hours)) for n in range(40)])
        )
    )
    partitions = sorted(Path(root).glob("_part=*"))
    with unreadable(partitions[:19] + partitions[22:]):
        late_rows = [(0, "A", at(20 * week_hours - 5)), (0, "new", at(20 * week_hours))]
        run_available_now(alerts.maintain(deliver("power_readings", late_rows)))
    gap_counts = alerts.read().groupBy("gap_hours").count()
    assert_rows(gap_counts, [(168.0, 38), (163.0, 1), (5.0, 1)])


def test_upsert_reads_only_affected_date_partitions(spark, deliver, folder, root):
    def load_orders(*versions):
        deliver(
            "orders_raw",
            [(n, 1, 1.0, f"{at(24 * day)}", at(day)) for n, day in versions],
        )
        orders.upsert_new_loads(spark, f"{folder}/in", root)

    load_orders(*[(n, n) for n in range(40)])
    partitions = sorted(Path(output_table_path(root)).glob("order_date=*"))
    with unreadable(partitions[:7] + partitions[8:]):
        load_orders((7, 50), (99, 50))
    clean_orders = orders.read_clean_orders(spark, root)
    assert clean_orders.count() == 41 and clean_orders.filter(
        "order_id = 7"
    ).first().updated_at == at(50)


def test_closed_windows_are_immutable_and_late_rows_are_retained(
    spark, deliver, root, with_one_stop
):
    duration = timedelta(hours=3)
    delay = timedelta(hours=2)
    schema_and_columns = (
        SCHEMAS["power_readings"],
        "asset_id",
        "reading_ts",
        "power_kw",
    )
    windows = closed_windows.ClosedWindows(
        spark, root, *schema_and_columns, duration, delay
    )

    def build_job(*readings):
        return windows.maintain(deliver("power_readings", [(0, *r) for r in readings]))

    run_available_now(
        build_job(("A", at(0), 1.0), ("A", at(4.9), None), (None, at(99), 1.0))
    )
    assert windows.closed().isEmpty()
    second_job = build_job(("A", at(2), 3.0), ("B", at(5), 7.0))
    with_one_stop(
        lambda: run_available_now(second_job), closed_windows, "overwrite_partitions"
    )
    emitted_files = data_files(f"{root}/table=closed")
    run_available_now(
        build_job(("A", at(1), 9.0), ("B", at(3), 1.0), ("B", at(8), 0.0))
    )

    assert emitted_files.items() < data_files(f"{root}/table=closed").items()
    assert_rows(
        windows.closed(),
        [
            ("A", at(0), 2, 2.0, 3.0),
            ("A", at(3), 1, None, None),
            ("B", at(3), 2, 4.0, 7.0),
        ],
    )
    assert rows(windows.late_rows()) == [(0, "A", at(1), 9.0, None, at(0))]
