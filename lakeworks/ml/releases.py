"""A registry that validates linear models before promotion and tracks their data lineage."""

from __future__ import annotations

import hashlib
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, format_string
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeworks.ml.regression import LinearModel
from lakeworks.quality.monitoring import record_alerts
from lakeworks.sinks.tables import overwrite_table
from lakeworks.sinks.versioned import VersionedTable

_CANDIDATE_SCHEMA = (
    "name string, model struct<intercept: double, weights: map<string, double>, "
    "train_rows: bigint>, test_rows bigint, mae double, rmse double, source string, data string"
)


@dataclass(frozen=True)
class CandidateModel:
    """A fitted model with holdout metrics and lineage to its raw ``source`` and prepared ``data``.

    The ``data`` directory name must change whenever its contents change.
    """

    name: str
    model: LinearModel
    test_rows: int
    mae: float | None
    rmse: float | None
    source: str
    data: str

    @property
    def identity(self) -> str:
        """A deterministic ID derived from the model name, data path and feature names."""
        hash_input = repr((self.data, sorted(self.model.weights)))
        return f"{self.name}_{hashlib.sha256(hash_input.encode()).hexdigest()[:16]}"


@dataclass(frozen=True)
class ModelRegistry:
    """A file-based registry of model ``candidates``, their ``alerts`` and the ``live`` model."""

    spark: SparkSession
    root: str

    def submit(self, candidate: CandidateModel, max_rmse: float) -> bool:
        """Register a candidate and promote it if its RMSE is non-null and at most ``max_rmse``.

        Otherwise, record an alert and leave the live model unchanged. Submission is idempotent.
        """
        schema = StructType.fromDDL(_CANDIDATE_SCHEMA)
        partition_dir = f"id={candidate.identity}"
        arrow_table = pa.Table.from_pylist([asdict(candidate)], to_arrow_schema(schema))
        candidate_df = overwrite_table(
            self.spark.createDataFrame(arrow_table, schema),
            f"{self.root}/candidates/{partition_dir}",
        )

        rejected_df = candidate_df.where(~(col("rmse") <= max_rmse).eqNullSafe(True))
        message = format_string("model %s rejected with an RMSE of %s", "name", "rmse")
        if record_alerts(rejected_df, message, f"{self.root}/alerts/{partition_dir}"):
            return False
        if not (live_model := self.live()) or live_model.identity != candidate.identity:
            self._releases.replace(candidate_df)
        return True

    def live(self) -> CandidateModel | None:
        """Return the most recently promoted model, or ``None`` if there is none."""
        if not self._releases.next_version():
            return None
        fields = self._releases.read().first().asDict(recursive=True)
        return CandidateModel(**fields | {"model": LinearModel(**fields["model"])})

    @property
    def _releases(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/live")
