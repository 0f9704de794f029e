"""Build a :class:`lakeworks.llm.language_model.LanguageModel` from a corpus's n-gram counts.

One shuffle assigns vocabulary ids, most frequent tokens first so that the ids compress well. Each
n-gram order then takes one shuffle, from the highest down: a shard aggregates its n-grams, writes
its tables, and emits the suffix of each distinct n-gram to the next lower order, which yields the
Kneser-Ney continuation counts. Rare n-grams are not pruned.

Records are pre-aggregated on the map side and the shard count scales with the corpus size, so
neither skew from a common phrase nor a large corpus overloads a task.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, posexplode

from lakeworks.llm.arrays import value_counts, factorize_keys, reuse_freed_memory
from lakeworks.llm.hash_arrays import MappedHashTable, encode_table
from lakeworks.llm.language_model import (
    START_ID,
    LanguageModel,
    NGrams,
    distribute_folder,
    lag_within_text,
    tokenise,
)
from lakeworks.llm.packed_counts import (
    BLOCK_SCHEMA,
    combine_counts,
    pack_records,
    reduce_to_files,
    partition_records,
    repartition_files,
    sum_by_key,
)
from lakeworks.llm.words import iter_chunks, utf8
from lakeworks.sources.paths import make_folder
from lakeworks.workspace import unique_name

SHARD_TEXT_BYTES = 8 * 2**20

# Used when an order has too few n-grams to estimate its discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_COUNTING_CHUNK_BYTES = 5 * 2**20
_TOKENS_PER_LOOKUP = 2**14
# A token is frequent if its count exceeds the text bytes per shard divided by this value.
_BYTES_PER_FREQUENT_TOKEN = 48


def train_language_model(
    documents: DataFrame,
    folder: str,
    order: int = 3,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> LanguageModel:
    """Train a model and save it to a new folder. ``shard_text_bytes`` affects task size, not scores.

    All rows are counted, including duplicates. Null or empty text contributes only an end token.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = documents.sparkSession
    texts = documents.select(utf8("text").alias("text"))
    text_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0]
    # Executors store fetched folders by basename, so each basename must be unique.
    vocab_path, ngram_path = (
        f"{folder}/{unique_name(name)}" for name in ("vocabulary", "ngrams")
    )

    if text_bytes is None:
        for path in (vocab_path, ngram_path):
            make_folder(spark, path)
        model = LanguageModel(
            vocab_path, ngram_path, n_shards=1, n_tokens=0, n_types=0, discounts=[]
        )
    else:
        n_shards = math.ceil(text_bytes / shard_text_bytes)
        freq_threshold = text_bytes / n_shards / _BYTES_PER_FREQUENT_TOKEN
        n_tokens, n_types = _build_vocabulary(
            texts, vocab_path, n_shards, freq_threshold
        )
        ngram_blocks = _extract_ngrams(
            texts, distribute_folder(spark, vocab_path), order, n_shards
        )
        discounts = _build_ngram_tables(ngram_blocks, ngram_path, order, n_shards)
        model = LanguageModel(
            vocab_path, ngram_path, n_shards, n_tokens, n_types, discounts
        )
    model.save(spark, folder)
    return model


def estimate_discounts(counts_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate an order's three discounts from the number of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    n = dict(enumerate(counts_of_counts, 1))
    base = n[1] / (n[1] + 2 * n[2])
    discounts = [
        count - (count + 1) * base * n[count + 1] / n[count] for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _serialise_stats(stats: Sequence[int]) -> tuple[str, bytes]:
    return "tally", json.dumps({"figures": [int(value) for value in stats]}).encode()


def _sum_shard_stats(spark: SparkSession, folder: str) -> list[int]:
    shard_stats = spark.read.schema("figures array<bigint>").json(
        f"{folder}/part=tally"
    )
    totals = shard_stats.select(posexplode("figures")).groupBy("pos").sum("col")
    return [total for _, total in sorted(totals.collect())]


def _build_vocabulary(
    texts: DataFrame, folder: str, n_shards: int, freq_threshold: float
) -> list[int]:
    """Write each token's id and frequency, and return the total and distinct token counts."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        for batch in batches:
            chunk_counts = [
                value_counts(tokenise(chunk)[0])
                for _, chunk in iter_chunks(batch["text"])
            ]
            tokens, counts = map(np.concatenate, zip(*chunk_counts))
            unique_idx, totals = sum_by_key(tokens, counts.view(np.uint64))
            yield partition_records(
                np.stack([tokens[unique_idx], totals]), tokens[unique_idx] % n_shards
            )

    def assign_token_ids(
        shard: int, records: np.ndarray
    ) -> Iterator[tuple[str, bytes]]:
        unique_idx, counts = sum_by_key(*records)
        ranks = np.empty_like(counts)
        ranks[np.argsort(~counts, kind="stable")] = np.arange(len(counts))
        ids = (ranks * n_shards + shard + 1) * 2 + (counts > freq_threshold)
        yield "tokens", encode_table(
            shard, records[0, unique_idx], np.stack([ids, counts])
        )
        yield _serialise_stats([counts.sum(), len(counts)])

    reduce_to_files(
        texts.mapInArrow(count_tokens, BLOCK_SCHEMA), n_shards, assign_token_ids, folder
    )
    return _sum_shard_stats(texts.sparkSession, folder)


def _extract_ngrams(
    texts: DataFrame, get_vocab_path: Callable[[], Path], order: int, n_shards: int
) -> DataFrame:
    """Return blocks of highest-order n-gram records, each holding token ids followed by a count."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        vocabulary = MappedHashTable(get_vocab_path() / "part=tokens", 2, n_shards)
        for batch in batches:
            for _, chunk in iter_chunks(batch["text"], _COUNTING_CHUNK_BYTES):
                tokens, starts = tokenise(chunk)
                records = np.ones((order + 1, len(tokens)), np.uint64)
                lookup_batches = np.array_split(
                    tokens, len(tokens) // _TOKENS_PER_LOOKUP + 1
                )
                records[0] = np.concatenate(
                    [vocabulary.lookup(keys)[0] for keys in lookup_batches]
                )
                for lag in range(1, order):
                    records[lag] = lag_within_text(records[lag - 1], starts, START_ID)
                records = combine_counts(records, NGrams(records[:-1]).keys)
                yield partition_records(records, NGrams(records[:-1]).shards(n_shards))

    return texts.mapInArrow(count_ngrams, BLOCK_SCHEMA)


def _build_ngram_tables(
    blocks: DataFrame, folder: str, order: int, n_shards: int
) -> list[Sequence]:
    """Write the tables for every order and return their discounts, starting with order 1."""

    def get_ngram_shards(records: np.ndarray) -> np.ndarray:
        return NGrams(records[:-1]).shards(n_shards)

    def merge_context_stats(
        shard: int, records: np.ndarray
    ) -> Iterator[tuple[str, bytes]]:
        unique_idx, stats = sum_by_key(records[0], records[1:])
        yield "contexts", encode_table(shard, records[0, unique_idx], stats)

    spark = blocks.sparkSession
    order_paths = [f"{folder}/order_{n}" for n in range(1, order + 1)]
    for path in reversed(order_paths):
        reduce_to_files(blocks, n_shards, _build_shard_tables, path)
        if path != order_paths[0]:
            blocks = repartition_files(
                spark, [f"{path}/part=suffixes"], get_ngram_shards
            )

    partial_paths = [f"{path}/part=context_shares" for path in order_paths]
    by_context = repartition_files(
        spark, partial_paths, lambda records: records[0] % n_shards
    )
    reduce_to_files(by_context, n_shards, merge_context_stats, f"{folder}/spread")
    return [estimate_discounts(_sum_shard_stats(spark, path)) for path in order_paths]


def _build_shard_tables(shard: int, records: np.ndarray) -> Iterator[tuple[str, bytes]]:
    """Yield a shard's tables, partial statistics for contexts that span shards, and suffixes."""
    ngrams = NGrams(records[:-1])
    ngram_idx, counts = sum_by_key(ngrams.keys, records[-1])
    yield "counts", encode_table(shard, ngrams.keys[ngram_idx], counts[None])
    yield _serialise_stats(
        [np.count_nonzero(counts == count) for count in (1, 2, 3, 4)]
    )

    unique_idx, context_codes = factorize_keys(ngrams.contexts[ngram_idx])
    bins = 4 * context_codes + np.minimum(counts, 3).view(np.int64)
    stats = (
        np.bincount(bins, minlength=4 * len(unique_idx))
        .view(np.uint64)
        .reshape(-1, 4)
        .T
    )
    stats[0] = np.bincount(context_codes, counts)
    keys = ngrams.contexts[ngram_idx[unique_idx]]
    is_partial = ngrams.are_spread[ngram_idx[unique_idx]]
    is_stored = ~is_partial & (stats[0] > 1)
    yield "contexts", encode_table(shard, keys[is_stored], stats[:, is_stored])
    yield "context_shares", pack_records(
        np.vstack([keys[is_partial], stats[:, is_partial]])
    )

    if len(records) > 2:
        suffixes = np.vstack(
            [records[:-2].take(ngram_idx, axis=1), np.ones_like(counts)]
        )
        yield "suffixes", pack_records(
            combine_counts(suffixes, NGrams(suffixes[:-1]).keys)
        )
