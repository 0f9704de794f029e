"""Token counting with a persistent cache, so each distinct text is tokenized only once across runs.

The cache is a Parquet table of counts keyed by content digest and partitioned by tokenizer
version. Only digests are grouped and joined to it, and a small batch does not shuffle the cache.
Texts are re-read only if there are cache misses.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field
from importlib import metadata
from pathlib import Path

import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, unhex

from lakeworks.llm.documents import (
    attach,
    get_min_key_per_group,
    key_columns,
    or_empty,
    select_documents_by_key,
)
from lakeworks.llm.words import map_texts
from lakeworks.sources.paths import list_child_names, is_complete
from lakeworks.workspace import materialize, unique_name

MAX_VOCABULARY_BYTES = 64 * 2**20

_LIBRARIES_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_SCHEMA = "digest binary, n_tokens bigint"

TokenCounter = Callable[[list[bytes]], list[int]]


@dataclass(frozen=True)
class Tokenizer:
    """A serialized vocabulary and the name of the library that loads it."""

    library: str
    vocabulary: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Load a local ``tokenizers`` ``.json`` or ``sentencepiece`` ``.model`` file.

        Its contents are broadcast to the executors when the job runs.
        """
        file = Path(path)
        if (
            file.suffix not in _LIBRARIES_BY_EXTENSION
            or file.stat().st_size > MAX_VOCABULARY_BYTES
        ):
            raise ValueError(
                f"{file} is not a .json or .model vocabulary of a plausible size"
            )
        return cls(_LIBRARIES_BY_EXTENSION[file.suffix], file.read_bytes())

    @property
    def version(self) -> str:
        """A digest of the vocabulary and the library's name and version."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.vocabulary).hexdigest()


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    normalise: Callable[[Column], Column] = or_empty,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` for each document.

    Sizes, digests and token counts are computed after ``normalise``. The default only replaces
    nulls with empty strings, since any further change could alter a count. No special tokens are
    added, and truncation and padding are disabled.

    New counts are appended to ``cache_dir`` before this returns. Each append writes its own
    directory, which is ignored until complete, so concurrent and interrupted runs are safe.
    """
    spark = documents.sparkSession
    partition_dir = f"{cache_dir}/tokenizer={tokenizer.version}"
    normalised = documents.select(
        "doc_id", or_empty(normalise(col("text"))).alias("text")
    )
    digests = normalised.select(
        *key_columns(),
        octet_length("text").cast("bigint").alias("n_bytes"),
        _digest("text").alias("digest"),
    )
    digests = materialize(digests, "content_digests")

    distinct = materialize(
        get_min_key_per_group(digests, "digest"), "distinct_contents"
    )
    cached_counts = attach(
        _read_cache(spark, partition_dir),
        distinct.select("digest"),
        ["digest"],
        "left_semi",
    )
    # Deduplicate, since concurrent runs may have cached the same digest.
    hits = materialize(
        cached_counts.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")), "hits"
    )
    counts = hits.withColumn("was_cached", lit(True))

    misses = materialize(
        attach(distinct, hits.select("digest"), ["digest"], "left_anti"), "misses"
    )
    if not misses.isEmpty():
        append_path = f"{partition_dir}/append={unique_name('counts')}"
        _encode(select_documents_by_key(normalised, misses), tokenizer).write.parquet(
            append_path
        )
        new_counts = spark.read.schema(_CACHE_SCHEMA).parquet(append_path)
        counts = counts.unionByName(new_counts.withColumn("was_cached", lit(False)))
    return attach(digests, counts, ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens", "was_cached"
    )


def _digest(text_column: str) -> Column:
    return unhex(sha2(text_column, 256))


def _read_cache(spark: SparkSession, partition_dir: str) -> DataFrame:
    append_paths = [
        f"{partition_dir}/{name}" for name in list_child_names(spark, partition_dir)
    ]
    complete_paths = [path for path in append_paths if is_complete(spark, path)]
    return spark.read.schema(_CACHE_SCHEMA).parquet(*complete_paths)


def _encode(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    vocabulary = texts.sparkSession.sparkContext.broadcast(tokenizer.vocabulary)
    make_counter = (
        _make_sentencepiece_counter
        if tokenizer.library == "sentencepiece"
        else _make_huggingface_counter
    )
    n_tokens = map_texts("text", lambda: make_counter(vocabulary.value), "bigint")
    return texts.select(_digest("text").alias("digest"), n_tokens.alias("n_tokens"))


def _make_sentencepiece_counter(vocabulary: bytes) -> TokenCounter:
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    return lambda texts: [len(model.encode(text)) for text in texts]


def _make_huggingface_counter(vocabulary: bytes) -> TokenCounter:
    model = tokenizers.Tokenizer.from_buffer(vocabulary)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [
        len(model.encode(text.decode(errors="replace"), add_special_tokens=False))
        for text in texts
    ]
