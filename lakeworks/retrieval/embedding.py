"""Generate passage embeddings with a pluggable model."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

Encoder = Callable[[list[str]], np.ndarray]


class EmbeddingModel(Protocol):
    """A picklable model specification. ``name`` must change whenever its embeddings would."""

    name: str
    dimensions: int

    def load(self) -> Encoder:
        """Load the model, once per task. The encoder returns one row per text."""


@dataclass(frozen=True)
class HashedWordsModel:
    """The default offline model: L2-normalized word counts using signed feature hashing.

    Requires no files or network access. Captures lexical overlap, not semantic similarity.
    """

    dimensions: int = 64

    @property
    def name(self) -> str:
        return f"hashed-words-{self.dimensions}"

    def load(self) -> Encoder:
        return self._encode

    def _encode(self, texts: list[str]) -> np.ndarray:
        tokens = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        encoded = pc.list_flatten(tokens).dictionary_encode()
        words = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), ".,;:!?\"'()")
        hashes = pd.util.hash_array(
            words.to_numpy(zero_copy_only=False), categorize=False
        )
        buckets = (hashes % self.dimensions).astype(int)
        signs = np.where(hashes >> 63, -1.0, 1.0)
        vectors = _sum_token_weights(tokens, encoded, buckets, signs, self.dimensions)
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class WordCountModel:
    """Counts of lowercased words, bucketed by CRC-32 so that any system can reproduce them."""

    dimensions: int = 256

    @property
    def name(self) -> str:
        return f"word-counts-{self.dimensions}"

    def load(self) -> Encoder:
        return self._encode

    def _encode(self, texts: list[str]) -> np.ndarray:
        tokens = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        encoded = pc.list_flatten(tokens).dictionary_encode()
        words = encoded.dictionary.to_pylist()
        buckets = (
            np.array([zlib.crc32(word.lower().encode()) for word in words])
            % self.dimensions
        )
        is_word = np.array([word != "" for word in words])
        return _sum_token_weights(tokens, encoded, buckets, is_word, self.dimensions)


def _sum_token_weights(
    tokens: pa.ListArray,
    encoded: pa.DictionaryArray,
    buckets: np.ndarray,
    weights: np.ndarray,
    dim: int,
) -> np.ndarray:
    """Build one vector per token list by summing the token weights in each hash bucket."""
    word_idx = encoded.indices.to_numpy()
    row_idx = pc.list_parent_indices(tokens).to_numpy()
    return np.bincount(
        row_idx * dim + buckets[word_idx], weights[word_idx], len(tokens) * dim
    ).reshape(-1, dim)


DEFAULT_MODEL = HashedWordsModel()


def embed_passages(
    passages: DataFrame,
    model: EmbeddingModel = DEFAULT_MODEL,
    text_column: str = "chunk_text",
    batch_size: int = 1024,
) -> DataFrame:
    """Add an ``embedding`` column, which is null where the text is null.

    The job fails if the model returns vectors with the wrong dimensions or non-finite values.
    """

    @arrow_udf("array<float>")
    def embed(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = model.load()
        for texts in text_batches:
            non_null_texts = texts.drop_null().to_pylist()
            vectors = np.empty((len(non_null_texts), model.dimensions), np.float32)
            for start in range(0, len(non_null_texts), batch_size):
                batch = non_null_texts[start : start + batch_size]
                vectors[start : start + batch_size] = _checked(
                    encode(batch), len(batch), model
                )
            lengths = texts.is_valid().to_numpy(zero_copy_only=False) * model.dimensions
            offsets = pa.array(np.append(0, lengths.cumsum()), pa.int32())
            yield pa.ListArray.from_arrays(
                offsets, vectors.ravel(), mask=texts.is_null()
            )

    return passages.withColumn("embedding", embed(text_column))


def _checked(vectors: np.ndarray, num_texts: int, model: EmbeddingModel) -> np.ndarray:
    vectors = np.asarray(vectors, np.float32)
    if vectors.shape != (num_texts, model.dimensions) or not np.isfinite(vectors).all():
        raise ValueError(
            f"{model.name} must return {model.dimensions} finite values per text"
        )
    return vectors
