"""Streaming window aggregates that include all late-arriving rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide
from pyspark.sql.streaming import DataStreamWriter

from lakeworks.functions.numbers import nan_to_null
from lakeworks.functions.times import time_bucket_index, time_bucket_start
from lakeworks.sinks.merged import MergedTable
from lakeworks.streaming.upserts import merge_stream


def _merge_partial_aggregates(figures: DataFrame, key: str) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("row_count", "value_count", "total")
    ]
    return figures.groupBy(key, "window_start").agg(
        *sum_exprs, F.max("peak").alias("peak")
    )


@dataclass(frozen=True)
class WindowAggregates:
    """Count, mean and maximum of ``value`` per sender ``group`` and tumbling window of ``time``.

    No watermark or state store is needed: each micro-batch is reduced to partial aggregates, which
    can be merged with the stored ones in any order. The table has one partition per ``period``.
    """

    spark: SparkSession
    root: str
    sender: str
    group: str
    time: str
    value: str
    width: timedelta
    period: timedelta = timedelta(weeks=1)

    @property
    def _table(self) -> MergedTable:
        keys = [self.group, "window_start"]
        partition_expr = time_bucket_index(col("window_start"), self.period)
        return MergedTable(
            self.spark,
            self.root,
            keys,
            partial(_merge_partial_aggregates, key=self.group),
            partition_expr,
        )

    def maintain(self, stream_df: DataFrame, senders_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the table. ``senders_df`` maps senders to groups.

        Each micro-batch is pre-aggregated by sender before the join to avoid skew from hot keys.
        """
        value = nan_to_null(col(self.value))
        partials_df = stream_df.dropna(subset=[self.sender, self.time]).select(
            self.sender,
            time_bucket_start(col(self.time), self.width).alias("window_start"),
            lit(1).alias("row_count"),
            value.isNotNull().cast("int").alias("value_count"),
            value.alias("total"),
            value.alias("peak"),
        )
        sender_groups_df = senders_df.select(self.sender, self.group).dropna()

        def aggregate_and_join_groups(batch_df: DataFrame) -> DataFrame:
            return _merge_partial_aggregates(batch_df, self.sender).join(
                sender_groups_df, self.sender
            )

        return merge_stream(partials_df, self._table, aggregate_and_join_groups)

    def read(self) -> DataFrame:
        """Return ``row_count``, ``mean`` and ``peak`` for each group and non-empty window."""
        mean = try_divide("total", "value_count").alias("mean")
        return self._table.read().select(
            self.group, "window_start", "row_count", mean, "peak"
        )
