"""Queries that run each operator on a full table in a data directory, using production settings.

Each ``..._SQL`` constant is a DuckDB reference query. The tests compare it with the Spark result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from lakeworks.llm.decontamination import Benchmark, find_contamination
from lakeworks.llm.language_model import score_documents
from lakeworks.llm.mixing import MixConfig, plan_mix
from lakeworks.llm.ngram_counts import train_language_model
from lakeworks.llm.quality_classifier import fit_quality_model
from lakeworks.llm.quality_rules import apply_thresholds
from lakeworks.llm.simhash import find_near_duplicates
from lakeworks.llm.suffix_dedup import find_repeats
from lakeworks.llm.token_counts import Tokenizer, count_tokens
from lakeworks.llm.toxicity import ToxicityModel, fit_toxicity_model
from lakeworks.llm.warc_reader import read_archives, resolve_revisits
from lakeworks.llm.warc_writer import PAGE_ID_FIELD, write_archives
from lakeworks.operators.skew import repartition_small_scan
from lakeworks.plans import EXTRACT_TIME
from lakeworks.sources.tables import table_path
from lakeworks.workspace import materialize, new_temp_path

MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_copies=2)
DECISION_THRESHOLD = 0.3
CONTEXT_TOKENS = 4096
TOKENIZER_FILE = "piece_bpe_32k.model"
TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning it if there are too few files to use all cores."""
    return repartition_small_scan(spark.read.parquet(table_path(data_dir, "documents")))


def read_benchmark(spark: SparkSession, data_dir: str) -> Benchmark:
    """Read the benchmark items that must be excluded from training data."""
    return Benchmark(spark.read.parquet(table_path(data_dir, "benchmark")))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.filter(~held_out).select("doc_id", col(label_col).alias("label"))


def _predict_holdout(
    documents: DataFrame, held_out: Column, score: Column
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence."""
    return find_repeats(read_documents(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it matches."""
    matches = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS content
    FROM texts, widths WHERE NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i USING (content) WHERE i.is_item AND NOT d.is_item
), found AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
"""


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and list the records."""
    output = output or new_temp_path(spark, "archives")
    write_archives(
        spark.read.parquet(table_path(data_dir, "pages")), output, EXTRACT_TIME
    )
    listing = read_archives(spark, output).select(
        col("fields")[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    listing = materialize(listing, "archive_listing")
    return resolve_revisits(listing, "page_id", "payload_bytes").select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on every document, returning the results and their metrics.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    evaluated = apply_thresholds(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(["length", "repeated_words"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def _is_toxicity_holdout() -> Column:
    return _in_fold(2, of=4)


def train_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the documents, holding out the labels of a quarter of them."""
    return fit_toxicity_model(
        documents,
        _read_training_labels(spark, data_dir, "toxic", _is_toxicity_holdout()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    documents = read_documents(spark, data_dir)
    model = train_toxicity_model(spark, documents, data_dir)
    return _predict_holdout(documents, _is_toxicity_holdout(), model.score("text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    plan = plan_mix(read_documents(spark, data_dir), MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a fifth of the labels from training."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        documents, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _predict_holdout(documents, held_out, model.score("text"))


def language_model_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every document with a trigram model, holding out a seventh of them from training."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    output = output or new_temp_path(spark, "language_model")
    model = train_language_model(documents.filter(~held_out), output)
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Count the tokens in every document and flag documents that exceed the context window.

    Pass a persistent ``cache`` directory so later runs can reuse this run's counts.
    """
    vocabulary = vocabulary or os.path.join(
        os.environ[TOKENIZER_FOLDER_VARIABLE], TOKENIZER_FILE
    )
    cache = cache or new_temp_path(spark, "token_cache")
    counts = count_tokens(
        read_documents(spark, data_dir), Tokenizer.from_file(vocabulary), cache
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))
