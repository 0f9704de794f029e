"""Streaming gap detection. Late-arriving rows can shorten, split or retract gap alerts."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_min,
    array_prepend,
    arrays_zip,
    bool_and,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    lead,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from lakeworks.functions.times import elapsed_hours, interval_literal, time_bucket_index
from lakeworks.operators.dedupe import dedupe_by_sequence
from lakeworks.operators.sessions import compute_active_spans
from lakeworks.sinks.merged import MergedTable
from lakeworks.streaming.upserts import for_each_version


@dataclass(frozen=True)
class GapAlerts:
    """Track gaps longer than ``max_pause`` between consecutive events for each ``key``.

    The table is partitioned by ``period``. Each partition has one row per key, holding its active
    spans and the alerts that start in that period. An index table lists each key's periods, so a
    batch reads only the affected periods and their neighbours, regardless of history size.
    """

    spark: SparkSession
    root: str
    key: str
    time: str
    max_pause: timedelta
    period: timedelta = timedelta(weeks=1)

    def maintain(self, stream: DataFrame) -> DataStreamWriter:
        """Build a writer that updates the alerts, ignoring rows with a null key or timestamp."""
        events = stream.select(self.key, self.time).dropna()
        return for_each_version(events, self._table, self._apply)

    def read(self) -> DataFrame:
        """Return the current alerts: the key, ``gap_start``, ``gap_end`` and ``gap_hours``."""
        return self._table.read().select(self.key, inline("alerts"))

    @property
    def _row_key(self) -> list[str]:
        return [self.key, "period"]

    @property
    def _table(self) -> MergedTable:
        def get_latest_records(df: DataFrame) -> DataFrame:
            return dedupe_by_sequence(df, self._row_key, "version")

        return MergedTable(
            self.spark, self.root, self._row_key, get_latest_records, col("period")
        )

    @property
    def _directory(self) -> MergedTable:
        def merge_periods(df: DataFrame) -> DataFrame:
            periods = sort_array(array_distinct(flatten(collect_set("periods"))))
            return df.groupBy(self.key).agg(periods.alias("periods"))

        return MergedTable(
            self.spark, f"{self.root}/directory", [self.key], merge_periods
        )

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        with ExitStack() as cleanup:
            new_df = self._spans_by_period(batch_df).persist()
            cleanup.callback(new_df.unpersist)
            spans_df, affected_df = new_df.withColumn(
                "is_context", lit(False)
            ), new_df.drop("spans")
            # Update the index first: a write invalidates all cached data read from its path.
            self._directory.merge(
                affected_df.withColumn("periods", array("period")), version
            )
            if version:
                neighbours_df = self._with_neighbours(
                    affected_df, version - 1
                ).persist()
                cleanup.callback(neighbours_df.unpersist)
                stored_df = self._stored_around(neighbours_df, version - 1)
                spans_df = self._by_period(spans_df.unionByName(stored_df)).agg(
                    flatten(collect_list("spans")).alias("spans"),
                    bool_and("is_context").alias("is_context"),
                )
            self._table.merge(self._rows(spans_df, version), version)

    def _spans_by_period(self, batch_df: DataFrame) -> DataFrame:
        """Collect spans into one row per key and period, with at most one per ``max_pause``."""
        bucketed_df = batch_df.withColumn(
            "period", time_bucket_index(col(self.time), self.period)
        )
        spans_df = compute_active_spans(
            bucketed_df, self._row_key, self.time, self.max_pause
        )
        spans_agg = collect_list(struct("span_start", "span_end")).alias("spans")
        return self._by_period(spans_df).agg(spans_agg).select(*self._row_key, "spans")

    def _by_period(self, df: DataFrame) -> GroupedData:
        # Spark sorts rows for collect_list; grouping by a hash first avoids comparing long keys.
        return df.repartition(self.key).groupBy(
            xxhash64(*self._row_key), *self._row_key
        )

    def _with_neighbours(self, df: DataFrame, version: int) -> DataFrame:
        """Add each row's previous and next stored period, if any, as ``before`` and ``after``."""
        period = col("period")
        prev_period = array_max(F.filter("periods", lambda other: other < period))
        next_period = array_min(F.filter("periods", lambda other: other > period))
        joined_df = df.join(self._directory.read(version), self.key, "left")
        return joined_df.select(
            *df.columns, prev_period.alias("before"), next_period.alias("after")
        )

    def _stored_around(self, neighbours_df: DataFrame, version: int) -> DataFrame:
        """Read the stored spans for each key's affected periods and their neighbours.

        A period needed only as a successor is flagged ``is_context``: it provides the end of a
        gap but is not updated.
        """
        roles = posexplode(array("after", "period", "before")).alias("role", "period")
        exploded_df = neighbours_df.select(self.key, roles).dropna()
        periods = [
            period for (period,) in exploded_df.select("period").distinct().collect()
        ]
        lookup_df = exploded_df.groupBy(self._row_key).agg(
            (F.max("role") == 0).alias("is_context")
        )
        stored_df = self._table.read(version, periods).join(lookup_df, self._row_key)
        return stored_df.select(*self._row_key, "spans", "is_context")

    def _rows(self, spans_df: DataFrame, version: int) -> DataFrame:
        """Build the rows to upsert from all spans in their periods and the following periods."""
        # With starts and ends sorted independently, no span covers an end-to-next-start interval.
        bounds = {
            f"{side}s": sort_array(f"spans.span_{side}") for side in ("start", "end")
        }
        starts = col("starts")
        ends = col("ends")
        inner_gaps = col("inner")
        first_start = element_at(starts, 1)
        last_end = element_at(ends, -1)
        next_start = lead(first_start).over(
            Window.partitionBy(self.key).orderBy("period")
        )
        spans = arrays_zip(
            array_prepend(inner_gaps["gap_end"], first_start).alias("span_start"),
            array_append(inner_gaps["gap_start"], last_end).alias("span_end"),
        )
        trailing_gap = self._alerts(array(last_end), array("next_first"))
        return (
            spans_df.withColumns(bounds)
            .withColumn("next_first", next_start)
            .filter(~col("is_context"))
            .withColumn("inner", self._alerts(ends, F.slice(starts, 2, size(starts))))
            .select(
                *self._row_key,
                spans.alias("spans"),
                concat(inner_gaps, trailing_gap).alias("alerts"),
            )
            .withColumn("version", lit(version))
        )

    def _alerts(self, starts: Column, ends: Column) -> Column:
        """Zip ``starts`` and ``ends`` into gaps and return alerts for those over ``max_pause``."""

        def exceeds_max_pause(gap: Column) -> Column:
            return gap.gap_end - gap.gap_start > interval_literal(self.max_pause)

        def add_gap_hours(gap: Column) -> Column:
            return gap.withField("gap_hours", elapsed_hours(gap.gap_start, gap.gap_end))

        gaps = arrays_zip(starts.alias("gap_start"), ends.alias("gap_end"))
        return transform(F.filter(gaps, exceeds_max_pause), add_gap_hours)
