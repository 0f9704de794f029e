"""Shared feature definitions that prevent training-serving skew."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lakeworks.functions.times import elapsed_hours
from lakeworks.operators.columns import replace_nans_with_nulls
from lakeworks.operators.dedupe import latest_per_key
from lakeworks.operators.joins import as_of_join

FEATURE_TIME = "feature_ts"


@dataclass(frozen=True)
class FeatureSet:
    """Timestamped feature ``values`` for an ``entity``.

    Rows missing a ``required`` value are dropped. Lookups use the latest row, with timestamp ties
    broken by the highest ``sequence``.
    """

    entity: str
    time: str
    sequence: str
    values: tuple[str, ...]
    required: tuple[str, ...] = ()

    def rows(self, source_df: DataFrame) -> DataFrame:
        """Extract valid feature rows from a batch or streaming DataFrame."""
        selected_df = replace_nans_with_nulls(
            source_df.select(self.entity, self.time, self.sequence, *self.values)
        )
        valid_df = selected_df.dropna(subset=[self.entity, self.time, *self.required])
        return valid_df.withColumnRenamed(self.time, FEATURE_TIME)

    def latest(self, features_df: DataFrame) -> DataFrame:
        """Return the latest feature row per entity for serving."""
        return latest_per_key(features_df, [self.entity], [FEATURE_TIME, self.sequence])

    def at_events(
        self, events_df: DataFrame, features_df: DataFrame, time_col: str
    ) -> DataFrame:
        """Join point-in-time features to events for training, without leaking future values."""
        joined_df = as_of_join(
            events_df, features_df, [self.entity], time_col, FEATURE_TIME, self.sequence
        )
        return self.with_age(joined_df, col(time_col))

    def with_age(self, features_df: DataFrame, as_of_time: Column) -> DataFrame:
        """Build model input: add ``feature_age_hours`` at ``as_of_time`` and drop the sequence."""
        age_hours = elapsed_hours(col(FEATURE_TIME), as_of_time)
        return features_df.drop(self.sequence).withColumn(
            "feature_age_hours", age_hours
        )
