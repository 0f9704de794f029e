"""Build a training mix from a raw corpus: ``spark-submit corpus_pipeline.py DATA OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
labels and the benchmark, and processes the full output of the previous stage. Stage outputs are
materialized as Parquet in the shared directory, so losing an executor recomputes at most the
current stage.

All stages except the last preserve their input columns. Null, empty and duplicate rows are handled
as documented by each stage's operator in :mod:`lakeworks.llm`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from lakeworks.llm import queries
from lakeworks.llm.decontamination import drop_contaminated
from lakeworks.llm.mixing import mix_documents
from lakeworks.llm.simhash import drop_near_duplicates
from lakeworks.llm.suffix_dedup import remove_repeats
from lakeworks.llm.toxicity import drop_toxic
from lakeworks.session import build_session
from lakeworks.workspace import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts get the lowest score."""
    return drop_toxic(
        docs,
        queries.train_toxicity_model(spark, docs, sf_dir),
        queries.DECISION_THRESHOLD,
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group. All texts without words form a single group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, recompute ``n_chars``, and drop documents that lose all their words."""
    return remove_repeats(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, queries.read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows according to the mix and add ``copy_no``. Texts without words are dropped."""
    return mix_documents(docs, queries.MIX_CONFIG)


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", reject_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into a training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
