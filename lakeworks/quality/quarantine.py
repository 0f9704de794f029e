"""Quarantine invalid rows with their failure reasons, so that nothing is silently dropped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from lakeworks.sinks.tables import build_overwrite_writer
from lakeworks.sources.files import read_table_or_empty

REASONS_COL = "reasons"


class QuarantineResult(NamedTuple):
    """The stored accepted and quarantined rows. Each input row appears in exactly one of them."""

    accepted: DataFrame
    quarantined: DataFrame


def build_failure_reasons(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def quarantine_rows(
    df: DataFrame,
    reasons: Column,
    root: str,
    accepted: Sequence[str],
    quarantined: Sequence[str],
) -> QuarantineResult:
    """Store rows without reasons in ``outcome=accepted`` and the others in ``outcome=quarantined``.

    Each side keeps only the columns named for it, and the quarantine also has ``reasons``. One job
    writes both, so the input is read and parsed once and the sides cannot disagree.
    """
    with_reasons = df.withColumn(REASONS_COL, coalesce(reasons, lit("")))
    outcome = when(col(REASONS_COL) == "", "accepted").otherwise("quarantined")
    cols_by_partition = {
        "accepted": list(accepted),
        "quarantined": [*quarantined, REASONS_COL],
    }

    def null_if_excluded(name: str) -> Column:
        partitions = [
            partition for partition, cols in cols_by_partition.items() if name in cols
        ]
        return when(outcome.isin(partitions), col(name)).alias(name)

    output_cols = dict.fromkeys(
        name for cols in cols_by_partition.values() for name in cols
    )
    output_df = with_reasons.select(
        *map(null_if_excluded, output_cols), outcome.alias("outcome")
    )
    build_overwrite_writer(output_df, root, ["outcome"]).save(format="parquet")
    return QuarantineResult(
        *(
            read_table_or_empty(
                df.sparkSession,
                f"{root}/outcome={partition}",
                with_reasons.select(*cols).schema,
            )
            for partition, cols in cols_by_partition.items()
        )
    )
