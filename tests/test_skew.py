"""Skew-aware operators match native Spark results and distribute hot keys across tasks."""

from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    dense_rank,
    floor,
    lag,
    last,
    lead,
    lit,
    pmod,
    rank,
    row_number,
    spark_partition_id,
)

from lakeworks.operators import calendar, joins, ranking, sessions, skew, windows
from lakeworks.operators.segments import SEGMENT_COL, Segments
from tests.support import assert_rows, physical_plan, rows, table

START = datetime(2026, 1, 1)
ORDER_COLUMNS = ["at", "id"]


@pytest.fixture(scope="module")
def series(spark):
    """Time series with two hot keys (one null), many tied timestamps and a long run of nulls."""
    rng = Random(1)

    def make_row(row_id):
        key = rng.choice(["hot", "hot", None, f"cold{rng.randrange(60)}"])
        minute = rng.choice([500, rng.randrange(20_000)])
        value = (
            None if 2_000 < minute < 12_000 else rng.choice([1.0, 1.0, 2.5, -4.0, None])
        )
        return row_id, key, START + timedelta(minutes=minute), value

    schema = "id bigint, key string, at timestamp_ntz, value double"
    return table(spark, schema, [make_row(row_id) for row_id in range(3000)])


@pytest.fixture(params=[["key"], []], ids=["by key", "whole table"])
def keys(request):
    return request.param


def test_largest_segment_is_under_five_percent_of_rows(series):
    segments = Segments(series, ["key"], ORDER_COLUMNS)
    max_size = (
        segments.rows.groupBy("key", SEGMENT_COL).count().agg(F.max("count")).first()[0]
    )
    assert max_size < 0.05 * series.count()


def test_adjacent_rows_match_lag_and_lead(series, keys):
    window = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    result = windows.with_adjacent_rows(series, keys, ORDER_COLUMNS, ["id", "value"])
    assert_rows(
        result.select("id", "previous.id", "next.value"),
        series.select("id", lag("id").over(window), lead("value").over(window)),
    )


def test_forward_fill(series, keys):
    expected_col = last("value", True).over(
        Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    )
    assert_rows(
        windows.forward_fill(series, keys, ORDER_COLUMNS, "value", "x"),
        series.select("*", expected_col),
    )


def test_running_sum(series, keys):
    expected_col = F.sum("value").over(
        Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    )
    assert_rows(
        windows.running_sum(series, keys, ORDER_COLUMNS, "value", "x"),
        series.select("*", expected_col),
    )


@pytest.mark.parametrize("length", [1, 7, 120])
def test_moving_average(series, length):
    window = (
        Window.partitionBy("key").orderBy(*ORDER_COLUMNS).rowsBetween(1 - length, 0)
    )
    result = windows.moving_average(
        series, ["key"], ORDER_COLUMNS, "value", "x", length
    )
    assert_rows(result, series.select("*", avg("value").over(window)))


@pytest.mark.parametrize("by", ["value", "at"])
def test_rank_rows_handles_ties_across_segments(series, keys, by):
    window = Window.partitionBy(*keys)
    expected_df = series.select(
        "*",
        row_number().over(window.orderBy(by, "id")),
        rank().over(window.orderBy(by)),
        dense_rank().over(window.orderBy(by)),
    )
    assert_rows(ranking.rank_rows(series, keys, [by], ["id"]), expected_df)


def test_unskewed_window_plan_has_one_shuffle_and_no_join(spark):
    uniform_df = spark.range(5000).withColumn("key", floor(col("id") / 2))
    plan = physical_plan(
        windows.with_adjacent_rows(uniform_df, ["key"], ["id"], ["id"])
    )
    assert "Join" not in plan and plan.count("Exchange") == 1


@pytest.fixture(scope="module")
def names(spark):
    records = [
        ("hot", "first"),
        ("hot", "second"),
        (None, "nobody"),
        ("cold1", "one"),
        ("x", "idle"),
    ]
    return table(spark, "key string, name string", records)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join(series, names, how, null_safe):
    join_condition = (
        series.key.eqNullSafe(names.key) if null_safe else series.key == names.key
    )
    expected_df = series.join(names, join_condition, how).drop(names.key)
    assert_rows(joins.salted_join(series, names, ["key"], how, null_safe), expected_df)


def test_salted_join_distributes_hot_key_across_partitions(spark, names, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(0, 8000, numPartitions=16).select(lit("hot").alias("key"))
    joined = joins.salted_join(skewed_df, names, ["key"])
    assert (
        max(count for _, count in rows(joined.groupBy(spark_partition_id()).count()))
        <= 8000
    )


def test_salted_join_rejects_full_outer_join(series, names):
    with pytest.raises(ValueError, match="cannot be salted"):
        joins.salted_join(series, names, ["key"], "full")


def test_lookup_join_broadcasts_only_below_threshold(series, names, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    broadcast_result = joins.lookup_join(series, names, ["key"])
    sort_merge_result = joins.lookup_join(
        series, names, ["key"], max_broadcast_bytes=100
    )
    assert "SortMergeJoin" not in physical_plan(broadcast_result)
    assert "SortMergeJoin" in physical_plan(sort_merge_result)
    assert_rows(broadcast_result, sort_merge_result)


def test_as_of_join_matches_brute_force(spark, series):
    history = rows(series)
    event_rows = [
        (n, key, ts + timedelta(minutes=n % 3 - 1)) for n, key, ts, _ in history
    ]
    event_rows = [*event_rows[:300], (-1, "hot", None), (-2, "unknown", START)]

    def build_expected_row(event_id, key, event_ts):
        candidates = [
            (t, n, v)
            for n, k, t, v in history
            if key and event_ts and k == key and t <= event_ts
        ]
        matched_ts, matched_id, value = max(candidates, default=(None, None, None))
        return event_id, key, event_ts, matched_id, matched_ts, value

    events = table(
        spark, "event bigint, key string, happened timestamp_ntz", event_rows
    )
    joined = joins.as_of_join(events, series, ["key"], "happened", "at")
    assert_rows(joined, [build_expected_row(*event) for event in event_rows])


def test_as_of_join_on_non_nullable_columns(spark):
    history = spark.range(0, 4000, 2).select(lit(1).alias("key"), col("id").alias("at"))
    events = spark.range(1, 4000, 80).select(lit(1).alias("key"), "id")
    joined = joins.as_of_join(events, history, ["key"], "id", "at")
    assert_rows(joined, [(1, n, n - 1) for n in range(1, 4000, 80)])


def test_find_gaps_threshold_is_exclusive(spark):
    offsets = [0, 3 * 3600, 6 * 3600 + 1, 6 * 3600 + 1, 18 * 3600 + 1]
    df = table(
        spark,
        "key int, at timestamp_ntz",
        [(1, START + timedelta(0, s)) for s in offsets],
    )
    gaps = sessions.find_gaps(df, ["key"], "at", timedelta(hours=3))
    assert_rows(gaps.select("gap_hours"), [(3 + 1 / 3600,), (12.0,)])


def test_gap_equal_to_timeout_continues_session(spark):
    times = [START + timedelta(minutes=minute) for minute in (0, 30, 61, 61)]
    df = table(
        spark, "id int, at timestamp_ntz, user int", [(*e, 1) for e in enumerate(times)]
    )
    timeout = timedelta(minutes=30)
    flags = sessions.flag_session_starts(df, ["user"], "at", "id", timeout)
    assert_rows(
        flags.select("id", "new_session_flag"), [(0, 0), (1, 0), (2, 1), (3, 0)]
    )
    assert_rows(
        sessions.sessionize(df, ["user"], "at", timeout),
        [(1, 1, times[0], times[1], 2), (1, 2, times[2], times[2], 2)],
    )


def test_rows_on_same_day_have_same_rolling_total(spark):
    amounts = [
        (date(2026, 1, 1), 1.0),
        (date(2026, 1, 1), 2.0),
        (date(2026, 1, 8), 4.0),
    ]
    df = table(spark, "day date, amount double", amounts)
    for days, totals in {
        None: [3.0, 3.0, 7.0],
        7: [3.0, 3.0, 4.0],
        8: [3.0, 3.0, 7.0],
    }.items():
        result = calendar.with_rolling_totals(df, [], "day", "amount", days)
        assert_rows(result.select("span_total"), [(total,) for total in totals])


def test_frequent_values_include_null_keys_in_denominator(spark):
    values = [7] * 30 + [8] * 19 + [None] * 300 + list(range(100, 751))
    df = table(spark, "key int", [(value,) for value in values])
    assert_rows(skew.find_frequent_values(df, "key", 0.02), [(7, 0.03)])


def test_plan_stays_small_with_thousands_of_segment_boundaries(spark, settings):
    settings({"spark.sql.shuffle.partitions": "600"})
    df = spark.range(200_000).withColumn("value", pmod(F.hash("id"), lit(50)))
    ranked = ranking.rank_rows(df, [], ["value"], ["id"])
    assert len(physical_plan(ranked)) < 50_000
    assert rows(ranked.agg(count_distinct("row_no"), F.max("rank_no_gaps"))) == [
        (200_000, 50)
    ]
