from collections import deque
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, floor, least, lit, sqrt

from lakeworks.operators import columns, dedupe, graphs, joins, nested, ranking
from lakeworks.operators.changes import ChangeFeed, delete_rows, update_rows
from lakeworks.operators.dedupe import dedupe_by_key, dedupe_by_sequence
from lakeworks.operators.transforms import (
    Lookback,
    transform_group_streams,
    transform_groups,
    transform_records,
)
from tests.support import assert_rows, physical_plan, rows, table


def test_dedupe_keeps_entire_first_or_last_row(spark):
    df = table(
        spark,
        "k string, n int, v string",
        [(None, 1, "a"), (None, 2, None), ("x", 3, "c")],
    )
    assert_rows(
        dedupe_by_key(df, ["k"], ["n"], "first"), [(None, 1, "a"), ("x", 3, "c")]
    )
    last = dedupe_by_key(df, ["k"], ["n"], "last", count_as="copies")
    assert_rows(last, [(None, 2, None, 2), ("x", 3, "c", 1)])


def test_dedupe_breaks_ties_by_remaining_columns(spark):
    df = table(
        spark,
        "k int, n int, v string",
        [(1, 5, "Ａ"), (1, 5, "😀"), (1, 5, None), (1, 6)],
    )
    assert rows(dedupe_by_key(df, ["k"], [-col("n")])) == [(1, 5, "😀")]


@pytest.mark.parametrize(
    ("keep", "kept"),
    [("first", [(1, 1.0), (5, 5.0)]), ("last", [(3, None), (6, None)])],
)
@pytest.mark.parametrize(
    ("hot_samples", "max_hot_keys", "steps"),
    [
        (9, 9, ["Window"]),
        (3, 9, ["Window", "partial_count"]),
        (3, 1, ["partial_count"]),
    ],
)
def test_rare_copies_dedupe_is_consistent_across_hot_key_thresholds(
    spark, monkeypatch, keep, kept, hot_samples, max_hot_keys, steps
):
    monkeypatch.setattr(dedupe, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(dedupe, "HOT_SAMPLES", hot_samples)
    monkeypatch.setattr(dedupe, "MAX_HOT_KEYS", max_hot_keys)
    null_keys = [(None, 2, 2.0), (None, 3, None), (None, 1, 1.0)]
    duplicates = [("a", 4, 4.0), ("a", 4, 4.0), ("A", 4, 0.0)]
    null_sequences = [("b", 6, None), ("b", None, 7.0), ("b", 5, 5.0), ("", None, 8.0)]
    df = table(
        spark, "k string, n int, v double", null_keys + duplicates + null_sequences
    )
    expected = [(None, *kept[0], 3), ("b", *kept[1], 3), ("", None, None, 1)]
    expected += [("a", 4, 4.0, 2), ("A", 4, 0.0, 1)]
    deduped = dedupe_by_sequence(df, ["k"], "n", keep, "copies", rare_copies=True)
    assert [
        step for step in ("Window", "partial_count") if step in physical_plan(deduped)
    ] == steps
    assert_rows(deduped, expected)
    assert_rows(dedupe_by_sequence(df, ["k"], "n", keep, "copies"), expected)


def test_rare_copies_dedupe_handles_empty_input(spark):
    empty = table(spark, "k int, n int", [])
    assert rows(dedupe_by_sequence(empty, ["k"], "n", rare_copies=True)) == []


@pytest.mark.parametrize(("size", "tasks"), [(1_000, 10), (3_000, 30)])
def test_sort_partition_count_scales_with_rows_excluding_hot_keys(
    spark, monkeypatch, size, tasks
):
    monkeypatch.setattr(dedupe, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(dedupe, "ROWS_PER_SORT", 100)
    df = spark.range(-500, size).selectExpr("greatest(id, -1) AS k", "id AS n")
    deduped = dedupe_by_sequence(df, ["k"], "n", rare_copies=True)
    assert f", {tasks}), REPARTITION_BY_NUM" in physical_plan(deduped)
    assert_rows(deduped, [(k, k) for k in range(-1, size)])


@pytest.mark.parametrize(
    ("method", "places"),
    [("row_number", [1, 2, 3]), ("rank", [1, 2, 2]), ("dense_rank", [1, 2, 2, 3])],
)
def test_top_n_handles_ties_by_ranking_method(spark, method, places):
    df = table(spark, "k int, v int", [(1, value) for value in (100, 90, 90, 80, 70)])
    top = ranking.top_n_per_group(df, ["k"], [desc("v")], 3, "place", method)
    assert sorted(row.place for row in top.collect()) == places


@pytest.mark.parametrize(
    ("how", "sides"),
    [
        ("inner", {"both"}),
        ("left", {"both", "left_only"}),
        ("right", {"both", "right_only"}),
        ("full", {"both", "left_only", "right_only"}),
    ],
)
def test_join_indicator(spark, how, sides):
    left = table(spark, "k int", [(1,), (None,)])
    right = table(spark, "k int", [(1,), (None,)])
    joined = joins.join_with_indicator(left, right, ["k"], how)
    assert {row.match_side for row in joined.collect()} == sides


def test_invalid_cast_returns_null_or_raises_in_strict_mode(spark):
    df = table(spark, "n string", [("1",), ("x",), (None,)])
    assert rows(columns.cast_columns(df, {"n": "int"})) == [(1,), (None,), (None,)]
    with pytest.raises(PySparkException, match="unreadable n: x"):
        columns.cast_columns(df, {"n": "int"}, strict=True).collect()


def test_union_batches_aligns_columns_by_name(spark):
    old = table(spark, "a int", [(1,), (1,)])
    new = table(spark, "b int, a int", [(2, 3)])
    assert rows(columns.union_batches([old, new])) == [(1, None), (1, None), (3, 2)]


def test_flatten_structs_is_recursive(spark):
    schema = "id int, `a.b` struct<c: struct<d: int>, e: array<int>>"
    flat = nested.flatten_structs(
        table(spark, schema, [(1, ((2,), [3])), (4, None)]), "/"
    )
    assert flat.columns == ["id", "a.b/c/d", "a.b/e"]
    assert rows(flat) == [(1, 2, [3]), (4, None, None)]


def test_flatten_structs_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="a_b"):
        nested.flatten_structs(table(spark, "a_b int, a struct<b: int>", []))


def test_explode_drops_empty_and_null_arrays_unless_outer(spark):
    df = table(spark, "items array<int>", [([7, 8],), ([],), (None,)])
    for outer, count in ((False, 2), (True, 4)):
        assert (
            nested.explode_array(df, col("items"), "at", "item", outer).count() == count
        )


def test_delete_and_update_skip_rows_with_null_condition(spark):
    df = table(spark, "a int, b int", [(1, 2), (None, 3), (0, 4)])
    assert rows(delete_rows(df, col("a") > 0)) == [(None, 3), (0, 4)]
    swapped = update_rows(df, {"a": col("b"), "b": col("a")}, col("a") > 0)
    assert rows(swapped) == [(2, 1), (None, 3), (0, 4)]


def test_change_feed_replay_reproduces_target_snapshot(spark):
    feed = ChangeFeed(("k",), "n", "op")
    before = table(spark, "k int, v string", [(1, "same"), (2, "old"), (3, "gone")])
    after = table(spark, "k int, v string", [(1, "same"), (2, None), (4, "new")])
    changes = feed.between(before, after, 1)
    assert_rows(changes.select("k", "op"), [(2, "U"), (3, "D"), (4, "U")])
    all_changes = feed.between(before.limit(0), before, 0).unionByName(changes)
    assert_rows(feed.current(all_changes).select("k", "v"), after)


@pytest.mark.parametrize("max_links_in_one_row", [3, 512])
def test_follow_links_returns_all_reachable_nodes(spark, max_links_in_one_row):
    def make_chain(group, length, last_target):
        targets = [*map(str, range(1, length)), last_target]
        return [(group, str(n), node) for n, node in enumerate(targets)] + [
            (group, "lost", "1")
        ]

    chains = {
        "ends": (11, None),
        "loops": (9, "4"),
        "dangles": (8, "gone"),
        "short": (2, "0"),
    }
    links = [
        link for group, spec in chains.items() for link in make_chain(group, *spec)
    ]
    df = table(
        spark,
        "chain string, node string, next string",
        [*links, ("headless", "5", None)],
    )
    expected = [
        (group, str(n)) for group, (length, _) in chains.items() for n in range(length)
    ]
    reachable = graphs.follow_links(df, "chain", "0", max_links_in_one_row)
    assert_rows(reachable, [*expected, ("dangles", "gone"), ("headless", "0")])


def test_shortest_paths_match_breadth_first_search(spark):
    rng = Random(3)
    edges = [(n, n + 1) for n in range(20)] + [(5, 5)]
    edges += [(rng.randrange(15, 40), rng.randrange(15, 40)) for _ in range(35)]
    expected = []
    for source in range(40):
        hops, queue = {source: 0}, deque([source])
        while queue:
            node = queue.popleft()
            for target in {b for a, b in edges if a == node} - set(hops):
                hops[target] = hops[node] + 1
                queue.append(target)
        expected += [(source, target, count) for target, count in hops.items() if count]
    assert_rows(
        graphs.shortest_paths(table(spark, "source int, target int", edges)), expected
    )


def test_transform_records_preserves_large_nullable_integers(spark):
    df = table(spark, "id bigint", [(2**60 + 1,), (None,)]).coalesce(1)
    assert rows(transform_records(df, lambda batch: batch, "id bigint")) == rows(df)


@pytest.mark.parametrize(
    "transform",
    [
        lambda batch: batch.assign(extra=1),
        lambda batch: batch.rename(columns={"id": "other"}),
        lambda batch: batch.assign(id="text"),
        lambda batch: batch.assign(id=0.5),
    ],
    ids=["extra column", "missing column", "text", "fraction"],
)
def test_transform_records_rejects_schema_mismatch(spark, transform):
    with pytest.raises(PySparkException, match="not fit the schema"):
        transform_records(spark.range(1), transform, "id bigint").collect()


def test_transform_records_rejects_integers_in_timestamp_column(spark):
    with pytest.raises(PySparkException, match="not fit the schema"):
        transform_records(
            spark.range(1), lambda batch: batch, "id timestamp_ntz"
        ).collect()


def test_transform_groups_sorts_each_group(spark):
    df = table(spark, "k string, n bigint", [("a", 3), ("a", 1), ("a", 2), ("b", 9)])
    args = (df, ["k"], ["n"], lambda group: group.tail(1), "k string, n bigint")
    assert_rows(transform_groups(*args), [("a", 3), ("b", 9)])


def test_transform_group_streams_processes_large_groups_in_batches(spark):
    def add_running_total(batches):
        offset = 0
        for batch in batches:
            yield batch.assign(total=batch["id"].cumsum() + offset, seen=len(batch))
            offset += batch["id"].sum()

    df = spark.range(-50, 5_000_001).withColumn("k", least("id", lit(0)))
    schema = "id bigint, k bigint, total bigint, seen bigint"
    result = transform_group_streams(df, ["k"], ["id"], add_running_total, schema)
    is_correct = expr("total = if(id < 0, id, id * (id + 1) div 2)")
    assert rows(result.agg(count_if(is_correct), F.max("seen"))) == [
        (5_000_051, 10_000)
    ]


def test_transform_groups_splits_skewed_group_with_lookback(spark):
    def add_rolling_sum(group):
        return group.assign(
            total=group["id"].rolling(3, min_periods=1).sum(), seen=len(group)
        )

    df = spark.range(2000).withColumn("k", lit(1))
    schema = "id bigint, k int, total double, seen bigint"
    result = transform_groups(
        df, ["k"], ["id"], add_rolling_sum, schema, Lookback(2)
    ).collect()
    assert {r.id: r.total for r in result} == {
        n: max(3 * n - 3, n) for n in range(2000)
    }
    assert len(result) == 2000 and max(r.seen for r in result) < 200


def test_transform_groups_preserves_groups_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    df = spark.range(200).withColumn("k", floor(sqrt("id")))

    def count_rows(group):
        return group.head(1).assign(id=len(group))

    result = transform_groups(df, ["k"], ["id"], count_rows, "k bigint, id bigint")
    assert_rows(result, df.groupBy("k").count())
