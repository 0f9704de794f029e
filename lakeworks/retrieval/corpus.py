"""Deduplicate documents and chunk them into passages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    greatest,
    isnotnull,
    lit,
    lower,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from lakeworks.functions.text import WORD_SEPARATORS, collapse_spaces, split_words
from lakeworks.operators.columns import with_column_evaluated_once
from lakeworks.operators.dedupe import dedupe_by_key
from lakeworks.operators.nested import explode_array

PASSAGE_WORDS = 200
OVERLAP_WORDS = 40


def has_words(text_col: str) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return col(text_col).rlike(f"[^{WORD_SEPARATORS}]")


def normalized_text_hash(text_col: str) -> Column:
    """Return the SHA-256 digest of the text after lowercasing it and collapsing whitespace."""
    return unhex(sha2(collapse_spaces(lower(text_col)), 256))


def dedupe_documents(
    documents: DataFrame,
    columns: Sequence[str],
    key: str = "doc_id",
    text_col: str = "text",
    wording: str | None = None,
) -> DataFrame:
    """Deduplicate by text, returning the lowest ``key``, that row's ``columns`` and ``copy_count``.

    Case and whitespace are normalized, and blank documents are dropped. Texts are compared by
    SHA-256 digest, so the text itself is shuffled only if it is in ``columns``. ``wording`` can
    name a column of precomputed digests (null for blank documents) to use instead of ``text_col``.
    """
    digest = col(wording) if wording else normalized_text_hash(text_col)
    non_blank = documents.filter(isnotnull(wording) if wording else has_words(text_col))
    digests = non_blank.select(key, *columns, digest.alias("_digest"))
    return dedupe_by_key(digests, ["_digest"], [key], "first", "copy_count").drop(
        "_digest"
    )


def split_passages(
    documents: DataFrame,
    text_col: str = "text",
    size: int = PASSAGE_WORDS,
    overlap: int = OVERLAP_WORDS,
    keep_empty: bool = False,
) -> DataFrame:
    """Split documents into overlapping passages, one per row, without a shuffle.

    Replaces ``text_col`` with ``chunk_no``, ``chunk_text`` and ``word_count``. Chunking stops at
    the first passage that includes the document's last word. A blank document produces no rows,
    or one row with null passage columns if ``keep_empty`` is set.
    """
    if not 0 <= overlap < size:
        raise ValueError("the overlap must be smaller than the passage size")

    def build_passage(start: Column) -> Column:
        words = F.slice("_words", start, lit(size))
        return struct(
            array_join(words, " ").alias("chunk_text"),
            F.size(words).cast("bigint").alias("word_count"),
        )

    tokenized = with_column_evaluated_once(
        documents, "_words", split_words(col(text_col))
    ).drop(text_col)
    last_start = greatest(array_size("_words") - overlap, lit(1))
    starts = sequence(lit(1), last_start, lit(size - overlap))
    passages = when(col("_words").isNotNull(), transform(starts, build_passage))
    exploded = explode_array(tokenized, passages, "chunk_no", "_passage", keep_empty)
    return exploded.select(*documents.drop(text_col).columns, "chunk_no", "_passage.*")
