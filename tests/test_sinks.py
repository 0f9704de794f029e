from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, pmod, timestamp_add, when, zeroifnull

from lakeworks import workspace
from lakeworks.functions.times import timestamp_ntz_literal
from lakeworks.sinks import catalog, layout, merged, tables
from lakeworks.sinks.merged import MergedTable
from lakeworks.sinks.versioned import VersionedTable
from lakeworks.sources.files import read_table_or_empty
from tests.support import (
    assert_rows,
    with_read_counter,
    data_files,
    rows,
    table,
    write_files,
)

DAYS = [date(2026, 1, n) for n in (1, 2, 3)]


@pytest.fixture
def daily(spark):
    return table(spark, "n int, day date", [*enumerate(DAYS), (9, None)])


def test_overwrite_table_replaces_all_partitions_even_in_dynamic_mode(
    daily, folder, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    tables.overwrite_table(daily, folder, ["day"])
    assert rows(tables.overwrite_table(daily.filter("n = 1"), folder, ["day"])) == [
        (1, DAYS[1])
    ]


def test_write_table_rejects_path_with_unrelated_files(daily, folder):
    write_files(folder, {"notes.txt": "keep"})
    for path in (folder, f"{folder}/notes.txt"):
        with pytest.raises(ValueError, match="not part of a table"):
            tables.write_table(daily, path)
    assert Path(folder, "notes.txt").read_text() == "keep"


def test_write_table_supports_append_and_compression(spark, daily, folder):
    for _ in range(2):
        tables.write_table(daily, folder, ["day"], mode="append", compression="gzip")
    assert spark.read.parquet(folder).count() == 8
    assert all(name.endswith(".gz.parquet") for name in data_files(folder))


def test_replace_days_overwrites_or_clears_only_listed_partitions(spark, daily, folder):
    tables.write_table(daily, folder, ["day"])
    files_before = data_files(f"{folder}/day={DAYS[0]}")
    corrected = table(spark, "n int, day date", [(50, DAYS[1]), (60, DAYS[0])])
    for _ in range(2):
        tables.replace_days(corrected, folder, "day", [DAYS[1], DAYS[2], None])
        assert_rows(
            read_table_or_empty(spark, folder, daily.schema),
            [(0, DAYS[0]), (50, DAYS[1])],
        )
    assert data_files(f"{folder}/day={DAYS[0]}") == files_before


def test_skewed_partition_is_written_by_multiple_tasks(spark, folder, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    df = spark.range(0, 90_000, numPartitions=16).withColumn("hot", col("id") > 10)
    tables.write_table(df, folder, ["hot"])
    assert len(data_files(f"{folder}/hot=true")) > 3
    assert len(data_files(f"{folder}/hot=false")) == 1


def test_create_table_as_is_idempotent(spark, daily, folder):
    name = workspace.unique_name("daily")
    catalog.create_table_as(daily, name, folder, ["day"])
    assert_rows(catalog.create_table_as(daily, name, folder, ["day"]), daily)
    assert all(name.endswith(".snappy.parquet") for name in data_files(folder))


def test_register_folder_handles_special_characters_in_partition_column(
    spark, daily, folder
):
    df = daily.withColumnRenamed("day", "load-day")
    name = workspace.unique_name("loads")
    df.write.partitionBy("load-day").parquet(folder, mode="overwrite")
    registered = catalog.register_folder(
        spark, name, folder, "parquet", df.schema, ["load-day"]
    )
    assert_rows(registered, df)


def test_register_folder_does_not_replace_managed_table(spark, daily, folder):
    name = workspace.unique_name("managed")
    daily.write.saveAsTable(name)
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_folder(spark, name, folder, "parquet", daily.schema)
    assert spark.table(name).count() == 4


@pytest.fixture
def sorted_table(spark, folder, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    minute = when(col("id") > 5, pmod(F.hash("id"), lit(5000)))
    ts = timestamp_add("MINUTE", minute, timestamp_ntz_literal(datetime(2026, 1, 1)))
    layout.write_time_sorted(
        spark.range(8000).withColumn("at", ts), folder, "at", ["id"]
    )
    return folder


def test_sorted_files_do_not_overlap(spark, sorted_table):
    parts = [
        pq.read_table(Path(sorted_table) / name)
        for name in sorted(data_files(sorted_table))
    ]
    sort_keys = [
        (r["at"] or datetime.max, r["id"]) for part in parts for r in part.to_pylist()
    ]
    assert len(parts) > 1 and all(a < b for a, b in pairwise(sort_keys))
    positions = layout.read_with_row_numbers(spark, sorted_table).select(
        "row_position", "id"
    )
    assert_rows(
        positions, [(row_number, key[1]) for row_number, key in enumerate(sort_keys, 1)]
    )


def test_read_time_range_uses_data_skipping_on_sorted_table(spark, sorted_table):
    start = datetime(2026, 1, 2)
    end = start + timedelta(hours=1)
    result = layout.read_time_range(spark, sorted_table, "at", start, end)
    all_rows = rows(spark.read.parquet(sorted_table).select("id", "at"))
    assert_rows(result, [(n, ts) for n, ts in all_rows if ts and start <= ts < end])
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < len(all_rows) / 3


def test_compaction_targets_file_size_and_preserves_rows(spark, folder):
    day = when(pmod("id", lit(50)) > 0, DAYS[0])
    df = spark.range(0, 6000, numPartitions=12).select(
        md5(col("id").cast("string")), day
    )
    df = df.toDF("text", "day")
    source = f"{folder}/small"
    target = f"{folder}/large"
    df.write.partitionBy("day").parquet(source)
    files_before = data_files(source)
    report = layout.compact_files(
        spark, source, target, df.schema, "day", target_bytes=60_000
    )
    assert_rows(report, [(DAYS[0], 5880, 12, 3), (None, 120, 12, 1)])
    assert_rows(read_table_or_empty(spark, target, df.schema), df)
    assert data_files(source) == files_before


def test_compaction_rejects_overlapping_source_and_target(spark, folder):
    with pytest.raises(ValueError, match="overlap"):
        layout.compact_files(spark, f"{folder}/table", folder, "day date", "day")


def add_up(df):
    return df.groupBy("k").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize("few_changes", [True, False])
def test_merge_compacts_batches_and_keeps_old_versions(
    spark, folder, monkeypatch, few_changes
):
    monkeypatch.setattr(merged, "fits_in_broadcast", lambda df: few_changes)
    sink = MergedTable(spark, folder, ["k"], add_up, max_folders=2)
    batch = table(spark, "k string, n bigint", [("a", 1)])
    for version in (0, 1, 1, 2, 3, 2, 4):
        sink.merge(batch, version)
    assert [rows(sink.read(n)) for n in range(5)] == [[("a", n + 1)] for n in range(5)]
    assert [len(sink.read(n).inputFiles()) for n in range(5)] == [1, 2, 1, 2, 1]


def test_similarly_sized_batches_are_read_once(spark, folder, stored_reads):
    sink = MergedTable(spark, folder, ["k"], add_up, zeroifnull("k") % 2)
    for batch in (
        [(None, 1), (1, 1), (2, 1), (4, None)],
        [],
        [(None, 2), (2, 2), (2, 2)],
    ):
        sink.merge(table(spark, "k bigint, n bigint", batch))
    assert_rows(sink.read(), [(None, 3), (1, 1), (2, 5), (4, None)])
    assert stored_reads.value == 6


@pytest.mark.parametrize(("few_changes", "folded"), [(True, 2), (False, 10_001)])
def test_small_batch_merges_matching_keys_or_falls_back_to_partition(
    spark, folder, monkeypatch, few_changes, folded
):
    def make_sink(combine):
        return MergedTable(spark, folder, ["k"], combine, col("k") % 2)

    monkeypatch.setattr(merged, "fits_in_broadcast", lambda df: few_changes)
    make_sink(add_up).merge(spark.range(20_000).selectExpr("id AS k", "id AS n"))
    make_sink(add_up).merge(table(spark, "k bigint, n bigint", [(1, 1)]))
    reads = spark.sparkContext.accumulator(0)
    totals = make_sink(lambda df: add_up(with_read_counter(df, reads))).read()
    assert sorted(rows(totals)) == [(k, k + (k == 1)) for k in range(20_000)]
    assert reads.value == folded


def test_small_batches_do_not_rewrite_large_or_unaffected_partitions(spark, folder):
    sink = MergedTable(spark, folder, ["k"], add_up, col("k") % 2, max_folders=3)
    sink.merge(spark.range(100_000).selectExpr("id AS k", "id AS n"))
    files_before = data_files(folder)
    for _ in range(12):
        sink.merge(table(spark, "k bigint, n bigint", [(1, 1)]))
    new_files = [name for name in data_files(folder) if name not in files_before]
    assert all(name.startswith("_part=1/") for name in new_files)
    assert (
        sum(pq.read_metadata(Path(folder, name)).num_rows for name in new_files) == 12
    )
    odd_keys = sink.read(parts=[1])
    assert (
        rows(odd_keys.filter("k < 3")) == [(1, 13)] and len(odd_keys.inputFiles()) <= 3
    )


def test_batch_without_commit_marker_is_ignored(spark, folder, monkeypatch):
    sink = MergedTable(spark, folder, ["k"], add_up)
    with pytest.raises(FileNotFoundError):
        sink.read()
    sink.merge(table(spark, "k string, n bigint", [("a", 1)]))
    with monkeypatch.context() as patch:
        patch.setattr(merged, "make_folder", lambda *args: None)
        sink.merge(table(spark, "k string, n bigint", [("a", 5), ("b", 5)]))
    assert sink.next_version() == 1 and rows(sink.read()) == [("a", 1)]
    assert sink.merge(sink.read()) == 1 and rows(sink.read()) == [("a", 2)]


def test_uncommitted_version_is_ignored_and_overwritten_on_retry(spark, folder):
    sink = VersionedTable(spark, folder)
    replacement = spark.range(2)
    with pytest.raises(FileNotFoundError):
        sink.read()
    sink.replace(spark.range(1))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    tables.write_table(replacement, f"{folder}/v0000000001.full", **no_success_marker)
    assert sink.next_version() == 1 and sink.read().count() == 1
    assert sink.replace(replacement) == 1 and sink.read().count() == 2


def test_merge_rejects_schema_mismatch(spark, folder):
    sink = MergedTable(spark, folder, ["k"], add_up)
    sink.merge(table(spark, "k string, n bigint", [("a", 1)]))
    with pytest.raises(ValueError, match="differ in the columns"):
        sink.merge(table(spark, "k string, n double", [("a", 0.5)]))
    assert rows(sink.read()) == [("a", 1)]


def test_temp_path_is_under_configured_checkpoint_dir(spark):
    assert workspace.new_temp_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
