"""Window aggregates that are emitted once, when the watermark closes the window."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lakeworks.functions.numbers import nan_to_null
from lakeworks.functions.times import interval_literal, time_bucket_start
from lakeworks.operators.columns import union_batches
from lakeworks.sinks.tables import overwrite_partitions
from lakeworks.sources.files import read_table_or_empty
from lakeworks.streaming.files import for_each_batch

_AGGREGATE_SCHEMA = (
    "window_start timestamp_ntz, row_count bigint, value_count bigint, total double, peak double, "
    "latest timestamp_ntz"
)


@dataclass(frozen=True)
class ClosedWindows:
    """Count, mean and maximum of ``value`` per ``group`` and window, for rows matching ``schema``.

    After each micro-batch, the watermark is the maximum event ``time`` seen minus ``delay``.
    Windows ending at or before it are closed: their aggregates are appended to the ``closed``
    table and never updated. Rows that arrive for a closed window go to the ``late`` table, whereas
    Spark's built-in watermark would drop them silently.

    The only state is the ``open`` table, whose latest event time also determines the watermark.
    Micro-batches alternate between its two partitions, so a batch retried after a restart finds
    its input state intact and overwrites its own output.
    """

    spark: SparkSession
    root: str
    schema: str
    group: str
    time: str
    value: str
    width: timedelta
    delay: timedelta

    def maintain(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the tables, dropping rows with null group or time."""
        if self.delay < timedelta(0):
            raise ValueError("the delay must not be negative")
        valid_df = stream_df.select(self._row_schema.names).dropna(
            subset=[self.group, self.time]
        )
        windowed_df = valid_df.withColumn(
            "window_start", time_bucket_start(col(self.time), self.width)
        )
        return for_each_batch(windowed_df, self.root, self._apply)

    def closed(self) -> DataFrame:
        """Return ``row_count``, ``mean`` and ``peak`` for each closed window with on-time rows."""
        mean = try_divide("total", "value_count").alias("mean")
        closed_df = self._read_figures("table=closed")
        return closed_df.select(self.group, "window_start", "row_count", mean, "peak")

    def late_rows(self) -> DataFrame:
        """Return the rows that arrived after their window closed, with their ``window_start``."""
        schema = self._row_schema.add("window_start", "timestamp_ntz")
        return read_table_or_empty(self.spark, f"{self.root}/table=late", schema)

    @property
    def _row_schema(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _read_figures(self, subdir: str) -> DataFrame:
        schema = StructType(
            [self._row_schema[self.group], *StructType.fromDDL(_AGGREGATE_SCHEMA)]
        )
        return read_table_or_empty(self.spark, f"{self.root}/{subdir}", schema)

    def _is_closed(self, max_event_time: str | None) -> Column:
        watermark = lit(max_event_time).cast("timestamp_ntz") - interval_literal(
            self.delay
        )
        return (
            col("window_start") + interval_literal(self.width) <= watermark
        ).eqNullSafe(True)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        open_df = self._read_figures(f"table=open/batch_id={(batch_id + 1) % 2}")
        event_times_df = union_batches(
            [open_df.select("latest"), batch.select(self.time)]
        )
        previous_max_time, current_max_time = event_times_df.agg(
            F.max("latest").cast("string"),
            F.max(coalesce("latest", self.time)).cast("string"),
        ).first()

        is_late = self._is_closed(previous_max_time)
        value = nan_to_null(col(self.value))
        on_time_df = batch.filter(~is_late).select(
            self.group,
            "window_start",
            lit(1).alias("row_count"),
            value.isNotNull().cast("int").alias("value_count"),
            value.alias("total"),
            value.alias("peak"),
            col(self.time).alias("latest"),
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("row_count", "value_count", "total")
        ]
        max_exprs = [F.max(name).alias(name) for name in ("peak", "latest")]
        grouped = open_df.unionByName(on_time_df).groupBy(self.group, "window_start")
        window_status = when(self._is_closed(current_max_time), "closed").otherwise(
            "open"
        )
        table_dfs = [
            grouped.agg(*sum_exprs, *max_exprs).withColumn("table", window_status),
            batch.filter(is_late).withColumn("table", lit("late")),
        ]
        batch_partition = when(col("table") == "open", batch_id % 2).otherwise(batch_id)
        output_df = union_batches(table_dfs).withColumn("batch_id", batch_partition)
        overwrite_partitions(output_df, self.root, ["table", "batch_id"])
