import json
from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from lakeworks.operators.columns import MissingColumnsError
from lakeworks.plans import documents, messages
from lakeworks.sinks.tables import land_json_lines, overwrite_table, write_table
from lakeworks.sources import csv_files, files
from lakeworks.sources.crawler import crawl_json_lines
from lakeworks.sources.evolution import conform_to_schema
from lakeworks.sources.lake_crawler import crawl_lake
from lakeworks.sources.tables import query_tables, read_checked_table
from lakeworks.workspace import unique_name
from tests.support import assert_rows, data_files, rows, table, write_files


def test_csv_round_trip_preserves_values(spark, folder):
    texts = [None, "", " ", "NA", 'a,"b"\r\nc\\', "\tÜ😀 ", "#", "x" * 50_000]
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123_456)
    schema = "text string, n double, at timestamp_ntz, day date"
    df = table(
        spark,
        schema,
        [(text, 0.1, timestamp, date(2026, 1, 1)) for text in texts] + [()],
    )
    assert_rows(overwrite_table(df, folder, file_format="csv"), df)
    assert_rows(csv_files.read_csv(spark, folder, schema), df)


def test_csv_as_text_matches_null_markers_exactly(spark, folder):
    write_files(folder, {"a.csv": 'id,note\r\n007,NA\r\nN/A,null\r\n"", na\r\n'})
    df = csv_files.read_csv_as_text(spark, folder)
    assert rows(df.select("id", "note")) == [("007", None), (None, None), (None, " na")]


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_csv_preserves_quoted_newlines_with_crlf_or_lf(spark, folder, line_end):
    records = ["a,b", '"x\r\ny","\r"', '"p\nq","z\r\n"', "plain,last", "none,"]
    write_files(folder, {"a.csv": line_end.join([*records, ""])})
    expected = [("x\r\ny", "\r"), ("p\nq", "z\r\n"), ("plain", "last"), ("none", None)]
    assert rows(csv_files.read_csv(spark, folder, "a string, b string")) == expected
    assert rows(csv_files.read_csv_as_text(spark, folder).select("a", "b")) == expected


def test_read_csv_infers_schema(spark, folder):
    write_files(folder, {"a.csv": "id,kw,name\n1,2.5,pump\n2,,\n"})
    df = csv_files.read_csv(spark, folder)
    assert df.dtypes == [("id", "int"), ("kw", "double"), ("name", "string")]
    assert rows(df) == [(1, 2.5, "pump"), (2, None, None)]


@pytest.mark.parametrize(
    "content", ["b,a\n1,2\n", "a,b\n1,x\n", "a,b\n1\n", "a,b\n1,2,3\n"]
)
def test_read_csv_fails_on_schema_mismatch(spark, folder, content):
    write_files(folder, {"a.csv": content})
    with pytest.raises(Py4JJavaError):
        csv_files.read_csv(spark, folder, "a int, b int").collect()


def test_read_checked_table_rejects_missing_required_column(spark, folder):
    table(spark, "asset_id string", [("A",)]).write.parquet(f"{folder}/assets.parquet")
    with pytest.raises(MissingColumnsError, match="facility"):
        read_checked_table(spark, folder, "assets")


def test_query_tables_runs_parameterized_sql(spark):
    sql = "WITH big AS (SELECT * FROM numbers WHERE id >= :floor) SELECT sum(id) FROM big;"
    assert rows(query_tables(sql, {"numbers": spark.range(5)}, floor=3)) == [(7,)]


def test_query_tables_preserves_session_views_and_caches(spark):
    spark.range(1).createOrReplaceTempView("numbers")
    cached = spark.range(7).cache()
    views = spark.sql("SHOW VIEWS").collect()
    result = query_tables(
        "SELECT count(*) FROM numbers -- all", {"numbers": cached, "b": cached}
    )
    assert rows(result) == [(7,)] and spark.table("numbers").count() == 1
    assert spark.sql("SHOW VIEWS").collect() == views and cached.storageLevel.useMemory
    cached.unpersist()


def test_reads_whole_documents_recursively(spark, folder):
    write_files(
        folder, {"1.txt": "\ufeff a\r\n", "x=1/deep/-2.txt": "é", "notes.md": "other"}
    )
    assert_rows(
        documents.read_numbered_documents(spark, folder),
        [(1, "1.txt", "\ufeff a\r\n", 7), (-2, "-2.txt", "é", 2)],
    )


@pytest.mark.parametrize("wildcard", ["", "/*"])
def test_small_text_files_use_at_most_one_partition_per_core(spark, folder, wildcard):
    cores = spark.sparkContext.defaultParallelism
    write_files(folder, {f"{n % 3}/{n}.txt": "x" for n in range(100 * cores)})
    texts = files.read_text_files(spark, folder + wildcard)
    assert texts.rdd.getNumPartitions() <= cores
    assert_rows(texts, [(f"{n}.txt", "x", 1) for n in range(100 * cores)])


def test_small_json_documents_use_at_most_one_partition_per_core(spark, folder):
    cores = spark.sparkContext.defaultParallelism
    write_files(folder, {f"{n}.json": "{}" for n in range(100 * cores)})
    partition_ids = rows(
        files.read_json_documents(spark, folder).select(spark_partition_id())
    )
    assert len(partition_ids) == 100 * cores and len(set(partition_ids)) <= cores


@pytest.mark.parametrize("pattern", ["*", "[^b]*.{txt,gz}"])
def test_executor_file_listing_matches_spark(spark, folder, pattern):
    names = [
        "a %20+é.txt",
        "b.txt",
        "c.gz",
        "d.txt/e/f.txt",
        "_k=1/g.txt",
        "_h=2.txt",
        "i.txt2",
    ]
    hidden = [".j.txt", "_k.txt", "_temporary/l.txt", ".m/n.txt", "o.txt._COPYING_"]
    write_files(folder, {name: name for name in names + hidden} | {"empty.txt": ""})
    binary_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    expected = rows(
        binary_df.selectExpr(
            "substring_index(path, '/', -1)", "string(content)", "length"
        )
    )
    subtree = fs.SubTreeFileSystem(str(Path(folder).parent), fs.LocalFileSystem())
    for path, file_system in ((folder, None), (Path(folder).name, subtree)):
        texts = files.read_text_files(spark, path, pattern, file_system)
        assert not set(texts.inputFiles()) & set(binary_df.inputFiles())
        assert_rows(texts, expected)


def test_read_day_partitions_scans_only_requested_partitions(spark, folder):
    df = table(
        spark,
        "n int, day date",
        [(n, date(2026, 1, n)) for n in (1, 2, 4)] + [(0, None)],
    )
    write_table(df, folder, ["day"])
    write_files(
        folder,
        {"other=1/part-0.parquet": "listing or opening this would fail the read"},
    )

    def read_days(days):
        return files.read_day_partitions(spark, folder, df.schema, "day", days)

    selected_df = read_days(files.days_between(date(2026, 1, 2), date(2026, 1, 4)))
    assert_rows(selected_df, [(2, date(2026, 1, 2)), (4, date(2026, 1, 4))])
    assert rows(read_days([None])) == [(0, None)]
    empty_df = read_days([date(2030, 1, 1)])
    assert empty_df.isEmpty() and empty_df.columns == df.columns


def test_crawler_registers_table_and_updates_it_on_recrawl(spark, folder):
    day1 = date(2026, 1, 1)
    day2 = date(2026, 1, 2)
    table_name = unique_name("crawled")
    initial_files = {
        f"dt={day1}/a.jsonl": '{"n":1,"mixed":1,"empty":null}\n{"n":2,"mixed":"x"}\n',
        f"dt={day1}/b.jsonl.tmp": '{"unfinished":1}',
        f"dt={day1}/_SUCCESS": "",
    }
    write_files(folder, initial_files)
    columns_df = crawl_json_lines(spark, folder, table_name)
    assert_rows(
        columns_df, [("mixed", "choice", 2, day1, day1), ("n", "long", 2, day1, day1)]
    )
    assert_rows(spark.table(table_name).select("n", "dt"), [(1, day1), (2, day1)])

    new_files = {
        "a.json": '{"n":2.5,"device":{"x":1}}\n{"n":',
        "manifest.json": '{"files":1}',
    }
    write_files(f"{folder}/dt={day2}", new_files)
    types = dict(
        rows(
            crawl_json_lines(spark, folder, table_name).select(
                "column_name", "inferred_type"
            )
        )
    )
    assert types == {"n": "double", "mixed": "choice", "device": "struct"}
    assert rows(spark.table(table_name).agg(F.sum("n"), F.max("dt"))) == [(5.5, day2)]


def test_schema_versions_are_read_as_one_table_without_rewriting(spark, folder):
    lines = {
        "whole_kw": '{"message_id":1,"payload":{"asset_id":"A","ts":"2026-01-02T07:05:09","kw":5}}',
        "with_device": '{"message_id":2,"payload":{"power_kw":"1.5","device":{"firmware":"3.10"}}}',
    }
    write_files(folder, lines)
    root = f"{folder}/table"
    messages.append_versioned_batch(spark, f"{folder}/whole_kw", "whole_kw", root, "1")
    old_files = data_files(root)
    messages.append_versioned_batch(
        spark, f"{folder}/with_device", "with_device", root, "2"
    )
    assert old_files.items() < data_files(root).items()
    assert ("kw", "bigint") in spark.read.parquet(
        str(Path(root) / "layout=whole_kw")
    ).dtypes
    assert_rows(
        messages.read_versioned_batches(spark, root),
        [
            (1, "A", datetime(2026, 1, 2, 7, 5, 9), 5.0, None, None),
            (2, None, None, 1.5, None, "3.10"),
        ],
    )


def test_conform_to_schema_evolves_nested_struct_fields(spark):
    batch = table(
        spark, "id int, s struct<b: int, gone: int>", [(1, (2, 3)), (4, None)]
    )
    target_schema = StructType.fromDDL(
        "s struct<added: int, b: double>, key bigint, moved int"
    )
    conformed = conform_to_schema(
        batch, target_schema, {"id": "key", "s.gone": "moved", "id.x": "moved"}
    )
    assert rows(conformed) == [((None, 2.0), 1, 3), (None, 4, None)]


def test_crawler_discovers_batch_partitions_nested_under_dates(spark, folder):
    land_json_lines(spark.range(2), folder, date(2026, 1, 1), "first")
    table_name = unique_name("landed")
    crawl_json_lines(spark, folder, table_name)
    assert_rows(
        spark.table(table_name).select("id", "batch"), [(0, "first"), (1, "first")]
    )


def test_all_crawled_fields_are_queryable(spark, folder):
    edge_case_json = (
        '{"@timestamp":"t","kw/h":2,"kw":3,"KW":4,"dt":5,"big":1000000000000000000.0}'
    )
    wide_json = json.dumps(
        {f"f{n}": n for n in range(10_001)} | {"kw": 6, "huge": 10**40}
    )
    write_files(folder, {"dt=2026-01-01/a.json": f"{edge_case_json}\n{wide_json}"})
    table_name = unique_name("wide")
    types = dict(
        rows(
            crawl_json_lines(spark, folder, table_name).select(
                "column_name", "inferred_type"
            )
        )
    )
    assert len(types) == 10_008 and (types["big"], types["huge"]) == ("double", "long")
    fields = [
        "`@timestamp`",
        "`kw/h`",
        "kw",
        "_record:KW::int",
        "_record:dt::int",
        "f9999",
    ]
    assert_rows(
        spark.table(table_name).selectExpr(*fields),
        [("t", 2, 3, 4, 5, None), (None, None, 6, None, None, 9999)],
    )


def test_lake_crawler_discovers_new_partitions_and_columns_on_recrawl(spark, folder):
    def crawl():
        return crawl_lake(spark, folder, prefix)

    prefix = unique_name("lake")
    day1 = date(2026, 1, 1)
    day2 = date(2026, 1, 2)
    spark.range(2).write.parquet(f"{folder}/meters/site=7")
    sales_csv = (
        "id,price,at,odd\n1,2,2026-01-01 00:00:00.000000,2026-02-30\n2,1e3,, 5\n"
    )
    ignored_files = dict.fromkeys(
        ["meters/site=7/half.tmp", "_scratch/a.csv", "manifest.csv"], "x\n1"
    )
    write_files(folder, {f"sales/day={day1}/a.csv": sales_csv} | ignored_files)
    assert_rows(
        crawl(),
        [
            ("meters", "id", "parquet", "long", False, 2),
            ("meters", "site", "parquet", "long", True, 2),
            ("sales", "id", "csv", "long", False, 2),
            ("sales", "price", "csv", "double", False, 2),
            ("sales", "at", "csv", "timestamp", False, 1),
            ("sales", "odd", "csv", "string", False, 2),
            ("sales", "day", "csv", "date", True, 2),
        ],
    )

    spark.range(1).withColumn("kw", lit(0.5)).write.parquet(f"{folder}/meters/site=x")
    write_files(folder, {f"sales/day={day2}/a.csv": "note,id\nnew,3\n"})
    assert crawl().count() == 9
    assert_rows(
        spark.table(f"{prefix}meters"), [(0, None, "7"), (1, None, "7"), (0, 0.5, "x")]
    )
    assert_rows(
        spark.table(f"{prefix}sales").select("id", "price", "note", "day"),
        [(1, 2.0, None, day1), (2, 1000.0, None, day1), (3, None, "new", day2)],
    )
