"""Change data capture (CDC), row-level updates and SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, lit, struct, when

from lakeworks.operators.dedupe import latest_per_key


@dataclass(frozen=True)
class ChangeFeed:
    """A CDC feed in which each record is either a full-row upsert or a delete for a key.

    The change with the highest ``sequence`` takes precedence regardless of arrival order. Stored
    tables must retain deletes as tombstones, or a late-arriving older change would restore the row.
    """

    keys: tuple[str, ...]
    sequence: str
    operation: str
    delete_code: str = "D"

    @property
    def is_live(self) -> Column:
        """A predicate that is true for changes other than deletes."""
        return ~col(self.operation).eqNullSafe(self.delete_code)

    def deciding(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change per key, including tombstones."""
        return latest_per_key(changes_df, self.keys, [self.sequence])

    def current(self, changes_df: DataFrame) -> DataFrame:
        """Return the current snapshot: the latest change per key, excluding deleted keys."""
        return self.deciding(changes_df).filter(self.is_live)

    def between(
        self, before_df: DataFrame, after_df: DataFrame, sequence: int
    ) -> DataFrame:
        """Diff two snapshots into change records, all with the given sequence number."""
        values = struct(*[name for name in after_df.columns if name not in self.keys])
        old_df, new_df = (
            df.select(*self.keys, values.alias(name))
            for df, name in ((before_df, "_old"), (after_df, "_new"))
        )
        operation = when(col("_new").isNull(), self.delete_code).otherwise("U")
        return (
            new_df.join(old_df, list(self.keys), "full")
            .filter(~col("_new").eqNullSafe(col("_old")))
            .select(*self.keys, "_new.*", operation.alias(self.operation))
            .withColumn(self.sequence, lit(sequence).cast("bigint"))
        )

    def with_merge_action(self, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        """Return non-deleted rows after a merge, marked ``inserted``, ``updated`` or ``unchanged``."""
        previous_df = before_df.filter(self.is_live).select(
            *self.keys, col(self.sequence).alias("_was")
        )
        action = (
            when(col("_was").isNull(), "inserted")
            .when(col("_was") == col(self.sequence), "unchanged")
            .otherwise("updated")
        )
        joined_df = after_df.filter(self.is_live).join(
            previous_df, list(self.keys), "left"
        )
        return joined_df.select(*after_df.columns, action.alias("merge_action"))

    def history(self, changes_df: DataFrame, load_date_col: str) -> DataFrame:
        """Build SCD Type 2 history with inclusive ``valid_from`` and exclusive ``valid_to``.

        ``valid_to`` is null for the current version. A change loaded after a newer one is ignored.
        Changes are first deduplicated by key and load date to limit window partition size.
        """
        daily_df = latest_per_key(
            changes_df, [*self.keys, load_date_col], [self.sequence]
        )
        window = Window.partitionBy(*self.keys).orderBy("valid_from")
        return (
            daily_df.withColumnRenamed(load_date_col, "valid_from")
            .withColumn("_newest", F.max(self.sequence).over(window))
            .filter(col(self.sequence) == col("_newest"))
            .withColumn("valid_to", lead("valid_from").over(window))
            .filter(self.is_live)
            .drop("_newest")
        )


def snapshots_as_of(history_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the :meth:`ChangeFeed.history` rows that were valid on each ``as_of_date``."""
    as_of = col("as_of_date")
    is_current = col("valid_to").isNull()
    return (
        history_df.filter(col("valid_from") <= max(dates))
        .filter(is_current | (col("valid_to") > min(dates)))
        .select(explode(lit(list(dates))).alias("as_of_date"), "*")
        .filter((col("valid_from") <= as_of) & (is_current | (as_of < col("valid_to"))))
        .drop("valid_from", "valid_to")
    )


def delete_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows that match ``condition``. Rows where it evaluates to null are kept."""
    return df.filter(~condition.eqNullSafe(True))


def update_rows(
    df: DataFrame, assignments: Mapping[str, Column], condition: Column
) -> DataFrame:
    """Update rows that match ``condition``, evaluating all assignments against the original row."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )
