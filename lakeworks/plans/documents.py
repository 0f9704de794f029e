"""Prepare documents, notes and conversations for retrieval and fine-tuning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    concat,
    count,
    isnotnull,
    lit,
    substring_index,
    when,
)

from lakeworks.governance.access import select_grants
from lakeworks.ml.finetuning import export_conversations, read_examples
from lakeworks.operators.joins import LeftSidedJoin, lookup_join
from lakeworks.operators.nested import explode_array
from lakeworks.operators.skew import repartition_small_scan
from lakeworks.plans.customers import (
    CURRENT_CUSTOMERS_SQL,
    get_current_customers,
    customers_sql,
)
from lakeworks.plans.privacy import redacted_sql
from lakeworks.retrieval.corpus import (
    dedupe_documents,
    has_words,
    split_passages,
    normalized_text_hash,
)
from lakeworks.retrieval.embedding import (
    DEFAULT_MODEL,
    EmbeddingModel,
    WordCountModel,
    embed_passages,
)
from lakeworks.retrieval.index import PassageIndex
from lakeworks.sinks.tables import overwrite_table
from lakeworks.sources.files import read_text_files
from lakeworks.sources.tables import read_table
from lakeworks.workspace import materialize, new_temp_path

SEARCH_MODEL = WordCountModel()


def _corpus(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    documents_df = read_table(spark, data_dir, "documents")
    return repartition_small_scan(documents_df.select("doc_id", *columns, "text"))


def read_numbered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``<doc_id>.txt`` files in ``folder``, one row per file."""
    doc_id = substring_index("file_name", ".", 1).try_cast("bigint").alias("doc_id")
    return read_text_files(spark, folder, "*.txt").select(doc_id, "*")


def dedupe_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated documents, each with its copy count."""
    return dedupe_documents(_corpus(spark, data_dir, "source"), ["source"])


_WORDS_SQL = r"regexp_extract_all(text, '[^ \t\n\v\f\r]+')"

DEDUPE_CORPUS_SQL = f"""
SELECT min(doc_id) AS doc_id, first(source ORDER BY doc_id) AS source, count(*) AS copy_count
FROM documents WHERE len({_WORDS_SQL}) > 0 GROUP BY lower(array_to_string({_WORDS_SQL}, ' '))
"""


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into overlapping passages to preserve context at chunk boundaries."""
    return split_passages(_corpus(spark, data_dir))


def passages_sql(documents: str) -> str:
    """Build SQL that splits the ``text`` column of a query into one row per passage."""
    return f"""
SELECT * EXCLUDE (text, words, passage), passage.* FROM (
    SELECT *, unnest([
        struct_pack(chunk_no := start // 160,
            chunk_text := array_to_string(words[start + 1 : start + 200], ' '),
            word_count := least(200, len(words) - start))
        FOR start IN range(0, greatest(len(words) - 40, 1), 160)]) AS passage
    FROM (SELECT *, {_WORDS_SQL} AS words FROM ({documents})) WHERE len(words) > 0
)
"""


CHUNK_DOCUMENTS_SQL = passages_sql("SELECT doc_id, text FROM documents")


def embed_chunks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: EmbeddingModel = DEFAULT_MODEL,
) -> DataFrame:
    """Write an embedding for each document passage, along with the model name."""
    embeddings_df = embed_passages(chunk_documents(spark, data_dir), model)
    output_df = embeddings_df.select(
        "doc_id", "chunk_no", lit(model.name).alias("model"), "embedding"
    )
    return overwrite_table(output_df, output or new_temp_path(spark, "passage_vectors"))


def build_knowledge_base(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: EmbeddingModel = DEFAULT_MODEL,
) -> DataFrame:
    """Deduplicate, redact, chunk and embed documents into a stored index with source metadata."""
    corpus_df = _corpus(spark, data_dir, "source")
    index = PassageIndex(
        spark, output or new_temp_path(spark, "knowledge_base"), model=model
    )
    # Use one scan for both deduplication and change detection. The hashes are computed from
    # unredacted text, so cache them instead of writing them to the shared workspace.
    text_hash = when(has_words("text"), normalized_text_hash("text")).alias("wording")
    hashes_df = corpus_df.select(
        "doc_id", text_hash, index.digest(corpus_df).alias("digest")
    ).persist()
    try:
        ids_df, join_type = _plan_dedupe_join(hashes_df)
        has_id = isnotnull("doc_id")
        deduped_df = lookup_join(
            corpus_df.filter(has_id), ids_df, ["doc_id"], join_type
        )
        index.refresh(
            deduped_df,
            hashes_df.filter(has_id).join(ids_df, "doc_id", join_type).drop("wording"),
        )
    finally:
        hashes_df.unpersist()
    return index.passages().select(
        "doc_id", "chunk_no", "source", "chunk_text", "embedding"
    )


def _plan_dedupe_join(hashes_df: DataFrame) -> tuple[DataFrame, LeftSidedJoin]:
    """Return the IDs to keep or to drop, whichever set is estimated smaller, and the join type."""
    retained_ids_df = dedupe_documents(hashes_df, [], wording="wording").select(
        "doc_id"
    )
    doc_count, distinct_count = hashes_df.agg(
        count("*"), approx_count_distinct("wording")
    ).first()
    if 2 * distinct_count <= doc_count:
        return materialize(retained_ids_df, "distinct_documents"), "left_semi"
    dropped_ids_df = hashes_df.select("doc_id").join(
        retained_ids_df, "doc_id", "left_anti"
    )
    return materialize(dropped_ids_df, "dropped_documents"), "left_anti"


_DISTINCT_DOCUMENTS_SQL = (
    f"FROM documents SEMI JOIN ({DEDUPE_CORPUS_SQL}) USING (doc_id)"
)

KNOWLEDGE_BASE_PASSAGES_SQL = f"""
SELECT doc_id, chunk_no, source, chunk_text
FROM ({passages_sql(redacted_sql(_DISTINCT_DOCUMENTS_SQL))})
"""


def search_knowledge_base(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: EmbeddingModel = SEARCH_MODEL,
    hits: int = 5,
) -> DataFrame:
    """Retrieve the top passages per benchmark question and principal, from granted sources only."""
    output = output or new_temp_path(spark, "knowledge_base")
    build_knowledge_base(spark, data_dir, output, model)
    questions_df = read_table(spark, data_dir, "benchmark").withColumnRenamed(
        "item_id", "question_id"
    )
    grants_df = select_grants(
        read_table(spark, data_dir, "access_grants"), "collection", "source"
    )
    source_grants_df = grants_df.withColumn("source", concat(lit("src"), "source"))
    results_df = PassageIndex(spark, output, model=model).search(
        questions_df, source_grants_df, "source", hits
    )
    passage_cols = ["doc_id", "chunk_no", "source", "chunk_text"]
    item_id = col("question_id").alias("item_id")
    return results_df.select(
        "principal", item_id, "hit_no", *passage_cols, "similarity"
    )


def refresh_embeddings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: EmbeddingModel = DEFAULT_MODEL,
    indexed_before: date = date(2025, 12, 1),
) -> DataFrame:
    """Incrementally refresh the customer notes index.

    If the index does not exist, it is first built from the notes loaded before ``indexed_before``.
    Returns the refresh action and the number of passages embedded for each customer.
    """

    def get_current_notes(df: DataFrame) -> DataFrame:
        return get_current_customers(df, "notes").withColumnRenamed("notes", "text")

    changes_df = read_table(spark, data_dir, "customers_raw")
    index = PassageIndex(
        spark, output or new_temp_path(spark, "notes_index"), "customer_id", model
    )
    if not index.exists():
        index.refresh(
            get_current_notes(changes_df.filter(col("load_date") < indexed_before))
        )
    return index.changes(index.refresh(get_current_notes(changes_df)))


REFRESH_EMBEDDINGS_SQL = f"""
WITH was AS (FROM ({customers_sql("load_date < '2025-12-01'")}) WHERE notes IS NOT NULL),
now AS (SELECT customer_id, notes AS text FROM ({CURRENT_CUSTOMERS_SQL}) WHERE notes IS NOT NULL),
sizes AS (
    SELECT customer_id, count(*) AS n FROM ({passages_sql(redacted_sql("FROM now"))}) GROUP BY 1
)
SELECT customer_id,
    CASE WHEN notes IS NULL THEN 'added' WHEN text IS NULL THEN 'deleted'
        WHEN notes = text THEN 'unchanged' ELSE 'changed' END AS refresh_action,
    coalesce(n, 0) AS chunk_count, if(notes = text, 0, chunk_count) AS embedded_count
FROM was FULL JOIN now USING (customer_id) LEFT JOIN sizes USING (customer_id)
"""


def export_finetune_jsonl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the conversations as fine-tuning examples and return the exported messages."""
    output = output or new_temp_path(spark, "finetune_examples")
    export_conversations(read_table(spark, data_dir, "conversations"), output)
    examples_df = read_examples(spark, output)
    messages_df = explode_array(examples_df, col("messages"), "message_no", "message")
    return messages_df.select("conv_id", "message_no", "message.*")


EXPORT_FINETUNE_JSONL_SQL = """
SELECT conv_id, row_number() OVER (PARTITION BY conv_id ORDER BY turn, role, text) - 1
        AS message_no,
    role, text AS content
FROM (SELECT DISTINCT * FROM conversations WHERE COLUMNS(*) IS NOT NULL)
"""
