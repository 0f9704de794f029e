"""Range partitioning of hot keys into ordered segments that can be processed in parallel.

Segment boundaries come from :func:`lakeworks.operators.skew.sample_for_split_planning`, which
bounds their count and size in bytes. Summaries have one row per segment, and their size is checked
before broadcasting unless the schema is fixed-width.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    explode,
    get,
    lead,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from lakeworks.operators.columns import column, with_column_evaluated_once
from lakeworks.operators.sizes import fits_in_broadcast, has_fixed_width
from lakeworks.operators.skew import SAMPLES_PER_SPLIT, sample_for_split_planning
from lakeworks.workspace import materialize

SEGMENT_COL = "_segment"


class Segments:
    """Ordered rows per key, with hot keys split into contiguous segments.

    A window over a hot key runs in a single task. To avoid this, operators compute within each
    segment, then get the state of the key's other segments from a one-row-per-segment summary.
    Boundaries follow the data distribution, so a one-second burst splits as evenly as steady load.

    ``order`` is ascending with nulls first and must be unique within a key. In ``rows``,
    ``SEGMENT_COL`` is null for unsplit keys. Otherwise it increases with the sort order, and no
    two keys share a segment ID. ``cut_rows`` contains only the rows of split keys.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str | Column],
        sample_from: DataFrame | None = None,
    ):
        """Plan segment boundaries and assign rows to segments.

        ``sample_from`` is a DataFrame that is cheaper to read and has roughly the same rows.
        """
        self._group = struct(lit(0).alias("_all"), *map(column, keys))
        self.keys = list(keys)
        self.order = [column(col) for col in order]
        self.position = struct(
            *[col.alias(f"_{i}") for i, col in enumerate(self.order)]
        )
        self._cuts, self._most_cuts = self._plan_cuts(
            df if sample_from is None else sample_from
        )
        self.rows = self._place(df, "left")
        self.cut_rows = self._place(df, "inner")

    def _plan_cuts(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Return the segment boundaries per hot key and the maximum boundary count of any key.

        Each row holds a key's sorted boundaries (``_cuts``) and first segment ID (``_first``).
        """
        sample_df = sample_for_split_planning(
            df.select(self._group.alias("_group"), self.position.alias("at"))
        )
        key_window = Window.partitionBy("_group").orderBy("at")
        boundaries_df = (
            sample_df.withColumn("place", row_number().over(key_window))
            .filter(F.col("place") % SAMPLES_PER_SPLIT == 0)
            .groupBy("_group")
            .agg(sort_array(collect_set("at")).alias("_cuts"))
        )
        # Arrow rejects a null struct whose fields are non-nullable.
        nullable_type = boundaries_df.schema["_cuts"].dataType.toNullable()
        boundaries = boundaries_df.withColumn(
            "_cuts", F.col("_cuts").cast(nullable_type)
        ).toArrow()
        boundary_counts = [
            len(key_boundaries) for key_boundaries in boundaries["_cuts"]
        ]
        first_segment_ids = [0, *accumulate(count + 1 for count in boundary_counts)][
            :-1
        ]
        boundaries = boundaries.append_column(
            "_first", pa.array(first_segment_ids, pa.int32())
        )
        return df.sparkSession.createDataFrame(boundaries), max(
            boundary_counts, default=0
        )

    def _place(self, df: DataFrame, how: str) -> DataFrame:
        """Assign each row to a segment by binary search over its key's boundaries."""
        joined_df = df.join(broadcast(self._cuts), self._group == F.col("_group"), how)
        joined_df = joined_df.withColumns(
            {"_position": self.position, "_passed": lit(0)}
        )
        offset = F.col("_passed")
        for power in reversed(range(self._most_cuts.bit_length())):
            boundary_reached = get("_cuts", offset + (2**power - 1)) <= F.col(
                "_position"
            )
            joined_df = joined_df.withColumn(
                "_passed", offset + when(boundary_reached, 2**power).otherwise(0)
            )
        segmented_df = with_column_evaluated_once(
            joined_df, SEGMENT_COL, F.col("_first") + offset
        )
        return segmented_df.select(*map(column, df.columns), SEGMENT_COL)

    @property
    def within(self) -> WindowSpec:
        """Ordered window over the rows of one segment."""
        return Window.partitionBy(*self.keys, SEGMENT_COL).orderBy(*self.order)

    @property
    def so_far(self) -> WindowSpec:
        """Cumulative window from the start of the segment through the current row."""
        return self.within.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def across(self) -> WindowSpec:
        """Window over the summary rows of one key, ordered by segment ID."""
        return Window.partitionBy(*self.keys).orderBy(SEGMENT_COL)

    @property
    def earlier(self) -> WindowSpec:
        """Window over the summary rows of the same key's preceding segments."""
        return self.across.rowsBetween(Window.unboundedPreceding, -1)

    def summarize(self, *agg_exprs: Column) -> DataFrame:
        """Aggregate the hot keys to one row per segment."""
        return self.cut_rows.groupBy(*self.keys, SEGMENT_COL).agg(*agg_exprs)

    @staticmethod
    def attach(df: DataFrame, summary_df: DataFrame, **exprs: Column) -> DataFrame:
        """Join values computed on the summary to each segment's rows. Unsplit keys get nulls."""
        value_cols = [expr.alias(name) for name, expr in exprs.items()]
        lookup_df = summary_df.select(SEGMENT_COL, *value_cols)
        if not has_fixed_width(lookup_df.schema):
            lookup_df = materialize(lookup_df, "segment_summaries")
        if has_fixed_width(lookup_df.schema) or fits_in_broadcast(lookup_df):
            lookup_df = broadcast(lookup_df)
        return df.join(lookup_df, SEGMENT_COL, "left").drop(SEGMENT_COL)

    def with_lead_in(
        self, num_rows: int, flag_col: str, condition: Column | None = None
    ) -> DataFrame:
        """Return ``rows`` with the ``num_rows`` rows preceding each segment replicated into it.

        With ``condition``, only matching rows are counted and replicated, with no lookback limit.
        ``flag_col`` is true for the replicated rows.
        """
        eligible_df = (
            self.cut_rows if condition is None else self.cut_rows.filter(condition)
        )
        reverse_window = Window.partitionBy(SEGMENT_COL).orderBy(self.position.desc())
        tail_df = eligible_df.withColumn("_back", row_number().over(reverse_window))
        tail_df = tail_df.filter(F.col("_back") <= num_rows)
        # Replicate a row into each later segment until ``num_rows`` newer rows supersede it.
        key_window = Window.partitionBy("_first").orderBy(*self.order)
        last_segment = coalesce(
            lead(SEGMENT_COL, num_rows).over(key_window),
            F.col("_first") + size("_cuts"),
        )
        replicated_df = (
            tail_df.join(broadcast(self._cuts), self._group == F.col("_group"))
            .withColumn("_last", last_segment)
            .filter(F.col("_last") > F.col(SEGMENT_COL))
            .withColumn(SEGMENT_COL, explode(sequence(F.col(SEGMENT_COL) + 1, "_last")))
            .select(*map(column, self.rows.columns), lit(True).alias(flag_col))
        )
        return self.rows.withColumn(flag_col, lit(False)).unionByName(replicated_df)
