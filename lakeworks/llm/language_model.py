"""Score texts with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Texts are split on ASCII whitespace, with ASCII letters lowercased. Each text is left-padded with
enough start tokens to fill a context and followed by one end token. The lowest order backs off to a
uniform distribution over the vocabulary plus one unknown token.

The model is a folder of :mod:`lakeworks.llm.hash_arrays` tables that workers memory-map, so scoring
needs no shuffle. It is built by :mod:`lakeworks.llm.ngram_counts`.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakeworks.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize_keys,
    lengths_to_offsets,
    reuse_freed_memory,
    find_run_boundaries,
    mix64,
)
from lakeworks.llm.hash_arrays import MappedHashTable
from lakeworks.llm.words import WordIndex, map_texts
from lakeworks.sources.paths import qualify_path

# The lowest bit of a token id flags a frequent token. Unknown tokens have id 0.
START_ID = np.uint64(1)

_END_HASH = np.uint64(2**64 - 1)
_SCORES_SCHEMA = (
    "struct<n_tokens: bigint, n_known: bigint, unigram_score: double, score: double>"
)


def tokenise(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the start offset of each text within it."""
    words = WordIndex(texts, lower=True)
    return (
        np.insert(words.hashes(), words.bounds[1:], _END_HASH),
        lengths_to_offsets(words.counts + 1)[:-1],
    )


def lag_within_text(
    values: np.ndarray, text_starts: np.ndarray, fill_value: object
) -> np.ndarray:
    """Lag ``values`` by one token, using ``fill_value`` at the start of each text."""
    shifted = np.roll(values, 1)
    shifted[text_starts] = fill_value
    return shifted


class NGrams:
    """Hash keys and shards for n-grams given as id arrays: the token, then its context in reverse.

    N-grams are sharded by context. This can only cause skew when every token in the context is
    frequent, so those n-grams are flagged in ``are_spread`` and sharded by their full key instead.
    """

    def __init__(self, ids: Sequence[np.ndarray]):
        self.contexts = np.full(len(ids[0]), GOLDEN_RATIO_64)
        self.are_spread = np.ones(len(ids[0]), bool)
        for context_ids in ids[1:]:
            self.contexts = mix64(self.contexts + context_ids)
            self.are_spread &= (context_ids.astype(np.uint8) & 1).view(bool)
        self.keys = mix64(self.contexts + ids[0])

    def shards(self, n_shards: int) -> np.ndarray:
        """Return the shard id of each n-gram."""
        return np.where(self.are_spread, self.keys, self.contexts) % n_shards


def distribute_folder(spark: SparkSession, folder: str) -> Callable[[], Path]:
    """Return a function that resolves a fully written shared folder to a worker-local path.

    Mounted folders are used in place. Remote folders are downloaded once per executor.
    """
    url = urlsplit(qualify_path(spark, folder))
    if url.scheme == "file":
        return lambda: Path(url.path).resolve(strict=True)
    spark.sparkContext.addFile(url.geturl(), recursive=True)
    return lambda: Path(SparkFiles.get(Path(url.path).name)).resolve(strict=True)


@dataclass(frozen=True)
class LanguageModel:
    """Table locations and metadata for a trained model.

    ``discounts`` holds the discounts for counts of 1, 2 and 3+ at each order, unigrams first.
    """

    vocabulary_folder: str
    ngram_folder: str
    n_shards: int
    n_tokens: int
    n_types: int
    discounts: Sequence[Sequence[float]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a trained model from ``folder``."""
        return cls(**json.loads(spark.read.text(f"{folder}/model").first()[0]))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model metadata as JSON for :meth:`load` to read."""
        metadata = spark.range(1, numPartitions=1).select(lit(json.dumps(vars(self))))
        metadata.write.text(f"{folder}/model")

    def scores(self, text: Column | str) -> Column:
        """Return a struct of the metrics in :func:`score_documents`, excluding perplexity."""
        spark = SparkSession.active()
        get_vocabulary_path = distribute_folder(spark, self.vocabulary_folder)
        get_ngram_path = distribute_folder(spark, self.ngram_folder)
        return map_texts(
            text,
            lambda: _Scorer(self, get_vocabulary_path(), get_ngram_path()).score,
            _SCORES_SCHEMA,
        )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per document, with the log10 probability of its full text as ``score``.

    The other columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``unigram_score`` (an add-one smoothed baseline) and per-token ``perplexity``. A null or empty
    text is scored as just the end token. A model trained on no documents scores everything 0.
    """
    scored = documents.select("doc_id", model.scores("text").alias("scores"))
    perplexity = F.pow(10.0, -col("scores.score") / col("scores.n_tokens"))
    return scored.select("doc_id", "scores.*", perplexity.alias("perplexity"))


class _Scorer:
    """Per-task scorer backed by the model's memory-mapped tables."""

    def __init__(self, model: LanguageModel, vocabulary: Path, ngram_folder: Path):
        def open_table(folder: Path, partition: str, n_fields: int) -> MappedHashTable:
            return MappedHashTable(
                folder / f"part={partition}", n_fields, model.n_shards
            )

        reuse_freed_memory()
        order_folders = [
            ngram_folder / f"order_{n}" for n in range(1, len(model.discounts) + 1)
        ]
        self._model = model
        self._vocabulary = open_table(vocabulary, "tokens", 2)
        self._counts = [open_table(folder, "counts", 1) for folder in order_folders]
        self._contexts = [open_table(folder, "contexts", 4) for folder in order_folders]
        self._spread_contexts = open_table(ngram_folder / "spread", "contexts", 4)

    def score(self, texts: Sequence[bytes]) -> list[tuple]:
        model = self._model
        tokens, starts = tokenise(texts)
        unique_idx, type_codes = factorize_keys(tokens)
        ids, frequencies = self._vocabulary.lookup(tokens[unique_idx])
        token_metrics = (
            np.ones(len(tokens), np.int64),
            (frequencies > 0).astype(np.int64)[type_codes],
            np.log10((frequencies + 1) / (model.n_tokens + model.n_types + 1))[
                type_codes
            ],
            np.log10(self._probabilities(ids, type_codes, starts)),
        )
        return list(
            zip(*(np.add.reduceat(values, starts).tolist() for values in token_metrics))
        )

    def _probabilities(
        self, ids: np.ndarray, type_codes: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Interpolate token probabilities from unigrams up, evaluating each distinct n-gram once.

        A context is known if and only if the next lower order matched it at the previous token.
        """
        if not self._model.n_tokens:
            return np.ones(len(type_codes))
        history = [ids[type_codes]]
        ngram_codes = type_codes
        probability, was_found = self._interpolate([ids], 1 / (self._model.n_types + 1))
        for _ in self._model.discounts[1:]:
            history.append(lag_within_text(history[-1], starts, START_ID))
            unique_idx, next_codes = factorize_keys(
                lag_within_text(ngram_codes + 1, starts, 0) * len(ids) + type_codes
            )
            known_idx = np.flatnonzero(
                lag_within_text(was_found[ngram_codes], starts, True)[unique_idx]
            )
            probability = probability[ngram_codes[unique_idx]]
            was_found = np.zeros(len(unique_idx), bool)
            ngrams = [row[unique_idx[known_idx]] for row in history]
            probability[known_idx], was_found[known_idx] = self._interpolate(
                ngrams, probability[known_idx]
            )
            ngram_codes = next_codes
        return probability[ngram_codes]

    def _interpolate(
        self, ids: Sequence[np.ndarray], lower_order_prob: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return probabilities and a seen-in-training mask for n-grams with known contexts."""
        order_idx, ngrams = len(ids) - 1, NGrams(ids)
        discounts = np.array([0, *self._model.discounts[order_idx]])
        shards = ngrams.shards(self._model.n_shards)
        counts = (
            self._counts[order_idx].lookup(ngrams.keys, shards).view(np.int64).ravel()
        )

        # Equal contexts occur in runs, so look up each run once. The statistics are the total count
        # and the number of distinct continuations with counts of 1, 2 and 3+.
        run_bounds = find_run_boundaries(ngrams.contexts)
        contexts = ngrams.contexts[run_bounds[:-1]]
        are_spread = ngrams.are_spread[run_bounds[:-1]]
        total, discount_mass = np.empty((2, len(contexts)))
        for is_spread, table in (
            (False, self._contexts[order_idx]),
            (True, self._spread_contexts),
        ):
            indices = np.flatnonzero(are_spread == is_spread)
            total[indices], *n_continuations = table.lookup(contexts[indices])
            discount_mass[indices] = sum(
                map(np.multiply, discounts[1:], n_continuations)
            )
        # Most contexts are singletons, which are not stored because their statistics are implied.
        discount_mass = np.repeat(
            discount_mass + (total == 0) * discounts[1], np.diff(run_bounds)
        )
        total = np.repeat(np.maximum(total, 1), np.diff(run_bounds))
        return (
            counts
            - discounts.take(counts, mode="clip")
            + discount_mass * lower_order_prob
        ) / total, counts > 0
