"""Build a size-limited sample of labelled texts for training a classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from lakeworks.llm.documents import attach, or_empty
from lakeworks.workspace import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size in bytes for a training sample."""

    documents: int
    text_bytes: int


def labelled_sample(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample distinct, untruncated texts with a boolean ``label`` and a random sort key ``draw``.

    ``labels`` has columns ``doc_id`` and ``label`` (0 or 1). Null ids and labels are dropped, and
    conflicting labels for the same id or text resolve to 1. Sampling is deterministic.
    """
    labels_by_id = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id")
    labels_by_id = labels_by_id.agg(
        (F.max(col("label").cast("int")) > 0).alias("label")
    )
    matched_labels = labels_by_id.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("doc_id")).limit(limits.documents), "sample_ids"
    )

    texts = documents.select("doc_id", or_empty("text").alias("text"))
    labelled = attach(texts, sampled_labels, ["doc_id"], "inner")
    deduplicated = labelled.groupBy("text").agg(F.max("label").alias("label"))
    sampling_cols = {"draw": xxhash64("text"), "size": octet_length("text")}
    sample = materialize(deduplicated.withColumns(sampling_cols), "labelled_sample")

    sizes = sample.select("draw", "size").toArrow().sort_by("draw")
    n_within_limit = np.count_nonzero(
        np.cumsum(sizes["size"].to_numpy()) <= limits.text_bytes
    )
    if n_within_limit < len(sizes):
        sample = sample.filter(col("draw") < sizes["draw"][n_within_limit].as_py())
    return sample.drop("size")
