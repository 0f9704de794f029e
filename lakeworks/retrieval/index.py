"""A persistent, incrementally refreshed index of redacted passages and their embeddings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from lakeworks.functions.text import split_words
from lakeworks.governance.sensitive import redact
from lakeworks.operators.columns import union_batches
from lakeworks.operators.dedupe import latest_per_key
from lakeworks.operators.joins import lookup_join
from lakeworks.retrieval.corpus import split_passages
from lakeworks.retrieval.embedding import DEFAULT_MODEL, EmbeddingModel, embed_passages
from lakeworks.retrieval.search import nearest_permitted_vectors
from lakeworks.retrieval.vectors import is_valid_vector
from lakeworks.sinks.merged import MergedTable
from lakeworks.workspace import materialize


@dataclass(frozen=True)
class PassageIndex:
    """A passage index over documents with a unique ``key``, a ``text`` and optional metadata.

    Metadata columns, such as a source for access control, are copied to each passage. Documents
    with no words and deleted documents are each tracked by a placeholder row with no passage.

    Change detection uses digests of the unredacted documents, which would let a reader confirm a
    guess at a redacted value. They are therefore stored outside the index, at the ``ledger`` path
    (default ``<root>.restricted``). Restrict it like the raw documents; search does not need it.
    """

    spark: SparkSession
    root: str
    key: str = "doc_id"
    model: EmbeddingModel = DEFAULT_MODEL
    ledger: str | None = None

    def exists(self) -> bool:
        """Return whether the index has been built."""
        return self._table.next_version() > 0

    def passages(self) -> DataFrame:
        """Return the current passages with their embeddings."""
        return (
            self._table.read()
            .filter(isnotnull("chunk_no"))
            .drop("embedded_in", "is_deleted")
        )

    def search(
        self,
        questions: DataFrame,
        permissions: DataFrame,
        scope_column: str,
        count: int,
        places: int = 6,
    ) -> DataFrame:
        """Return the top ``count`` accessible passages for each principal and question.

        Questions have a ``question_id`` and a ``text``, which is embedded with the index's model
        without chunking. ``permissions`` holds distinct pairs of ``principal`` and a value of the
        passages' ``scope_column``. Hits are ranked by ``similarity``, rounded to ``places``
        decimals, then by key and ``chunk_no``.
        """
        passage_keys = [self.key, "chunk_no"]
        is_valid = is_valid_vector(col("embedding"), self.model.dimensions)
        non_empty_questions = questions.filter(split_words(col("text")).isNotNull())
        question_vectors = materialize(
            embed_passages(non_empty_questions, self.model, "text"), "questions"
        ).filter(is_valid)
        passages = self.passages()
        vectors = passages.filter(is_valid).select(
            struct(*passage_keys).alias("vec_id"),
            col(scope_column).alias("collection"),
            "embedding",
        )
        grants = permissions.withColumnRenamed(scope_column, "collection")
        hits = nearest_permitted_vectors(
            question_vectors, vectors, grants, count, places
        )
        hits = materialize(hits.select("*", "vec_id.*").drop("vec_id"), "hits")
        return lookup_join(passages.drop("embedding"), hits, passage_keys, "inner")

    def digest(self, documents: DataFrame) -> Column:
        """Hash each document with the model name for change detection; null if the text is null."""
        content = concat(to_json(struct(*documents.drop("text").columns)), "text")
        return unhex(sha2(concat(lit(self.model.name), content), 256))

    def refresh(
        self, documents: DataFrame, digests: DataFrame | None = None
    ) -> int | None:
        """Sync the index to a full document snapshot. Return the new version, or None if unchanged.

        Only new and changed documents are redacted, chunked, embedded and written. Readers see the
        old index until the new one is complete. To save a scan, pass each document's key and
        precomputed :meth:`digest` as ``digests``.
        """
        version = self._table.next_version()
        source_docs = documents.dropna(subset=["text"])
        if digests is None:
            digests = source_docs.select(
                self.key, self.digest(source_docs).alias("digest")
            )
        full_index = self._embed(source_docs, version)
        is_initial_load = not (version and self._ledger.next_version())
        if is_initial_load or full_index.dtypes != self._table.read(parts=[]).dtypes:
            self._note(digests, version)
            return self._table.replace(full_index)

        # A digest is valid only for the version it was recorded with, so a failure between the
        # ledger write and the index write cannot corrupt change detection in later refreshes.
        indexed = self._documents(version - 1)
        stored_digests = indexed.join(
            self._ledger.read(), [self.key, "embedded_in"], "left"
        )
        compared = stored_digests.withColumnRenamed("digest", "known").join(
            digests, self.key, "full"
        )
        mismatched = compared.filter(~(col("known") == col("digest")).eqNullSafe(True))
        changes = self._note(mismatched.select(self.key, "digest"), version)
        if changes.isEmpty():
            return None
        upserts = lookup_join(
            source_docs, changes.select(self.key), [self.key], "left_semi"
        )
        deletes = changes.filter(isnull("digest")).select(self.key, "embedded_in")
        batches = [
            self._embed(upserts, version),
            deletes.withColumn("is_deleted", lit(True)),
        ]
        return self._table.merge(union_batches(batches))

    def changes(self, version: int | None) -> DataFrame:
        """Report, from stored data, how the refresh returning ``version`` affected each document."""
        end_version = self._table.next_version() - 1 if version is None else version
        base_version = end_version if version is None else version - 1
        is_new = col("embedded_in") > base_version
        is_passage = isnotnull("chunk_no")
        current_rows = self._table.read(end_version).filter("NOT is_deleted")
        current_docs = current_rows.groupBy(self.key, is_new.alias("is_new")).agg(
            count_if(is_passage).alias("chunk_count"),
            count_if(is_passage & is_new).alias("embedded_count"),
        )
        previous_docs = self._documents(max(base_version, 0)).filter(
            lit(base_version >= 0)
        )
        action = (
            when(isnull("embedded_in"), "added")
            .when(isnull("is_new"), "deleted")
            .when(col("is_new"), "changed")
            .otherwise("unchanged")
        )
        count_columns = ["chunk_count", "embedded_count"]
        report = previous_docs.join(current_docs, self.key, "full").fillna(
            0, count_columns
        )
        return report.select(self.key, action.alias("refresh_action"), *count_columns)

    @property
    def _table(self) -> MergedTable:
        def keep_latest_version(df: DataFrame) -> DataFrame:
            rank = F.rank().over(
                Window.partitionBy(self.key).orderBy(desc("embedded_in"))
            )
            return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")

        return MergedTable(self.spark, self.root, [self.key], keep_latest_version)

    @property
    def _ledger(self) -> MergedTable:
        path = self.ledger or f"{self.root.rstrip('/')}.restricted"
        keys = [self.key]
        return MergedTable(
            self.spark, path, keys, lambda df: latest_per_key(df, keys, ["entry"])
        )

    def _documents(self, version: int) -> DataFrame:
        first_chunks = self._table.read(version).filter(
            "NOT is_deleted AND coalesce(chunk_no, 0) = 0"
        )
        return first_chunks.select(self.key, "embedded_in")

    def _note(self, digests: DataFrame, version: int) -> DataFrame:
        """Upsert digests into the ledger and return them as stored. Null marks a deletion."""
        ledger_version = self._ledger.next_version()
        version_columns = {"embedded_in": lit(version), "entry": lit(ledger_version)}
        self._ledger.merge(digests.withColumns(version_columns))
        return self._ledger.read().filter(col("entry") == ledger_version)

    def _embed(self, documents: DataFrame, version: int) -> DataFrame:
        passages = split_passages(redact(documents, "text"), keep_empty=True)
        embedded = embed_passages(
            passages.drop("redaction_count", "word_count"), self.model
        )
        return embedded.withColumns(
            {"embedded_in": lit(version), "is_deleted": lit(False)}
        )
