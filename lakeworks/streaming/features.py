"""Feature tables for serving, updated from a stream."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from lakeworks.functions.times import timestamp_ntz_literal
from lakeworks.ml.features import FEATURE_TIME, FeatureSet
from lakeworks.sinks.merged import MergedTable
from lakeworks.streaming.upserts import merge_stream


@dataclass(frozen=True)
class LatestFeatures:
    """The latest features for each entity. Out-of-order rows never overwrite newer ones."""

    spark: SparkSession
    root: str
    features: FeatureSet

    @property
    def _table(self) -> MergedTable:
        return MergedTable(
            self.spark, self.root, [self.features.entity], self.features.latest
        )

    def maintain(
        self, stream_df: DataFrame, until: datetime | None = None
    ) -> DataStreamWriter:
        """Return a stream writer that upserts features, ignoring timestamps after ``until``."""
        features_df = self.features.rows(stream_df)
        if until is not None:
            features_df = features_df.filter(
                col(FEATURE_TIME) <= timestamp_ntz_literal(until)
            )
        return merge_stream(features_df, self._table)

    def read(self, as_of: datetime) -> DataFrame:
        """Return one row per entity, including the feature age at ``as_of``."""
        return self.features.with_age(self._table.read(), timestamp_ntz_literal(as_of))
