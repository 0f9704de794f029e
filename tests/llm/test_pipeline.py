"""Tests for the corpus pipeline and the edge-case guarantees shared by all operators."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, regexp_count

import corpus_pipeline
from lakeworks.llm import documents as document_joins
from lakeworks.llm import queries
from lakeworks.llm.decontamination import find_contamination
from lakeworks.llm.simhash import find_near_duplicates
from lakeworks.workspace import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows

DOCUMENT_REPORTS = [
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.rule_verdicts,
    queries.toxicity_scores,
    queries.source_mix,
    queries.quality_scores,
    queries.language_model_scores,
    queries.document_token_counts,
    queries.near_duplicate_groups,
]


def make_modified_data_folder(spark, sample_data, folder, transform):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{sample_data}/{name}.parquet")
        transform(name, df).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_data, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    return make_modified_data_folder(
        spark, sample_data, folder, lambda _, df: df.limit(0)
    )


@pytest.fixture(scope="module")
def odd_corpus(spark, sample_data, tmp_path_factory):
    def add_edge_cases(name, df):
        nulls_df = spark.range(2).select(
            [lit(None).cast(t).alias(c) for c, t in df.dtypes]
        )
        df = df.union(df.limit(5)).union(nulls_df)
        if name == "documents":
            edge_cases = [
                *enumerate(EDGE_CASE_TEXTS, 1000),
                (None, "no id"),
                (7, "an id used twice"),
            ]
            df = df.unionByName(documents(spark, edge_cases), allowMissingColumns=True)
        return with_conflicting_columns(df)

    return make_modified_data_folder(
        spark, sample_data, tmp_path_factory.mktemp("odd"), add_edge_cases
    )


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("report", DOCUMENT_REPORTS)
def test_reports_return_non_null_metrics_for_each_input_row(
    spark, request, report, corpus
):
    data_dir = request.getfixturevalue(corpus)
    result = materialize(report(spark, data_dir), "report")
    assert_rows(
        result.select("doc_id"),
        queries.read_documents(spark, data_dir).select("doc_id"),
    )
    metrics_df = result.drop("doc_id", "text", "source", "component_id")
    assert metrics_df.dropna().count() == result.count()


def test_each_stage_takes_effect_and_preserves_input_columns(spark, odd_corpus):
    stage_dfs = [queries.read_documents(spark, odd_corpus)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], odd_corpus), name))
    raw, non_toxic, doc_deduped, passage_deduped, decontaminated, mixed = stage_dfs

    assert all(df.dtypes == raw.dtypes for df in stage_dfs[:-1])
    assert mixed.columns == [*raw.columns, "copy_no"]
    passthrough_values = {
        row[-len(CONFLICTING_COLUMN_NAMES) - 1 : -1] for row in rows(mixed)
    }
    assert passthrough_values == {tuple(CONFLICTING_COLUMN_NAMES)}

    is_toxic = regexp_count("text", lit("idiot|moron|loser|stupid")) > 2
    assert raw.filter(is_toxic).count() > 0 == non_toxic.filter(is_toxic).count()
    assert non_toxic.count() > 0.8 * raw.count()
    component_ids = (
        find_near_duplicates(non_toxic).select("component_id").dropna().distinct()
    )
    assert_rows(doc_deduped.select("doc_id").dropna().distinct(), component_ids)
    lengths = [
        df.agg(F.sum(length("text"))).first()[0]
        for df in (non_toxic, doc_deduped, passage_deduped)
    ]
    assert lengths[0] > lengths[1] > lengths[2]
    assert passage_deduped.filter("n_chars != length(text)").isEmpty()
    contamination = find_contamination(
        passage_deduped, queries.read_benchmark(spark, odd_corpus)
    )
    assert_rows(
        decontaminated.select("doc_id"),
        contamination.filter("n_hit = 0").select("doc_id"),
    )
    assert decontaminated.count() < passage_deduped.count() < mixed.count()


def test_pipeline_output_is_unchanged_with_broadcast_joins_disabled(
    spark, odd_corpus, settings, monkeypatch
):
    expected = rows(corpus_pipeline.run(spark, odd_corpus))
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(document_joins, "MAX_BROADCAST_BYTES", -1)
    assert_rows(corpus_pipeline.run(spark, odd_corpus), expected)


def test_empty_corpus_produces_empty_mix(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
