"""Validation of Spark vector columns and top-k similarity scoring for tiles of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    greatest,
)

MAX_SCORES_PER_BATCH = 4_000_000

# Floating-point error in a matrix product varies by position, so it is used only to select
# candidates. This margin covers that error but is small enough to distinguish near-duplicates.
_CANDIDATE_SCORE_MARGIN = 1e-13


def is_valid_vector(embedding: Column, dimensions: int) -> Column:
    """Check that a vector has the expected dimensions, only finite values and a nonzero norm."""
    max_abs = greatest(array_max(embedding), -array_min(embedding))
    # When the value is absent, array_contains returns null if and only if the array has a null.
    is_finite = ~array_contains(embedding, float("nan")) & (max_abs < float("inf"))
    return (array_size(embedding) == dimensions) & is_finite & (max_abs > 0)


def to_normalized_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of valid vectors to a matrix with L2-normalized rows."""
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def top_k_matches(
    questions: pa.Table, vectors: pa.Table, count: int, places: int | None = None
) -> pa.Table:
    """Return each question's ``count`` most similar vectors, breaking ties by lowest ``vec_id``.

    The result has ``question_id``, all vector columns except ``embedding``, and the cosine
    ``similarity``. Similarity is recomputed per pair, so identical pairs get identical scores in
    any tile. If ``places`` is set, it is rounded before ranking.
    """
    vectors = vectors.sort_by("vec_id")
    question_matrix = to_normalized_matrix(questions["embedding"])
    vector_matrix = to_normalized_matrix(vectors["embedding"])
    question_idx, vector_idx, similarity = top_k_pairs(
        question_matrix, vector_matrix, count, places
    )
    hits = vectors.drop_columns("embedding").take(vector_idx)
    hits = hits.add_column(
        0, "question_id", questions["question_id"].take(question_idx)
    )
    return hits.append_column("similarity", pa.array(similarity))


def top_k_pairs(
    questions: np.ndarray,
    vectors: np.ndarray,
    count: int,
    places: int | None = None,
    at_least: np.ndarray | None = None,
) -> tuple[np.ndarray, ...]:
    """Return the question indices, vector indices and similarities of the top matches.

    Like :func:`top_k_matches`, but takes matrices with L2-normalized rows. ``at_least`` sets a
    minimum score for each question.
    """
    batch_size = max(1, MAX_SCORES_PER_BATCH // len(vectors))
    k = min(count, len(vectors))
    results = []
    margin = _CANDIDATE_SCORE_MARGIN + (0 if places is None else 10.0**-places)
    for start in range(0, len(questions), batch_size):
        approx_scores = questions[start : start + batch_size] @ vectors.T
        threshold = np.partition(approx_scores, -k, axis=1)[:, -k, None] - margin
        if at_least is not None:
            threshold = np.maximum(
                threshold, at_least[start : start + batch_size, None]
            )
        question_idx, vector_idx = np.nonzero(approx_scores >= threshold)
        question_idx += start
        similarity = _pair_scores(questions, vectors, question_idx, vector_idx)
        if places is not None:
            similarity = np.floor(similarity * 10**places + 0.5) / 10**places
        results.append(filter_top_k_pairs(question_idx, vector_idx, similarity, count))
    return tuple(map(np.concatenate, zip(*results)))


def filter_top_k_pairs(
    question_idx: np.ndarray,
    vector_idx: np.ndarray,
    similarity: np.ndarray,
    count: int | np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Keep the top ``count`` pairs per question, breaking ties by lowest vector index."""
    order = np.lexsort((vector_idx, -similarity, question_idx))
    rank = np.arange(len(order)) - np.searchsorted(
        question_idx[order], question_idx[order]
    )
    top_idx = order[rank < np.broadcast_to(count, order.shape)[order]]
    return question_idx[top_idx], vector_idx[top_idx], similarity[top_idx]


def top_k_mask(
    questions: np.ndarray,
    vectors: np.ndarray,
    count: int,
    allowed_mask: np.ndarray | None = None,
) -> np.ndarray:
    """Return a boolean mask of each question's top ``count`` vectors within ``allowed_mask``.

    Ties are broken by lowest vector index. Only pairs near the cutoff are rescored individually.
    """
    approx_scores = questions @ vectors.T
    k = min(count, len(vectors))
    if allowed_mask is not None:
        np.putmask(approx_scores, ~allowed_mask, -np.inf)
    threshold = np.maximum(np.partition(approx_scores, -k, axis=1)[:, -k, None], -2)
    mask = approx_scores > threshold + _CANDIDATE_SCORE_MARGIN
    borderline_idx = np.flatnonzero(
        (approx_scores >= threshold - _CANDIDATE_SCORE_MARGIN) & ~mask
    )
    question_idx, vector_idx = np.divmod(borderline_idx, len(vectors))
    similarity = (
        _pair_scores(questions, vectors, question_idx, vector_idx)
        if len(borderline_idx)
        else np.empty(0)
    )
    remaining_slots = k - mask.sum(axis=1)
    mask[
        filter_top_k_pairs(
            question_idx, vector_idx, similarity, remaining_slots[question_idx]
        )[:2]
    ] = True
    return mask


def _pair_scores(
    questions: np.ndarray,
    vectors: np.ndarray,
    question_idx: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    batch_size = max(1, MAX_SCORES_PER_BATCH // questions.shape[1])
    slices = [
        slice(start, start + batch_size)
        for start in range(0, len(question_idx), batch_size)
    ]
    return np.concatenate(
        [
            (questions[question_idx[s]] * vectors[vector_idx[s]]).sum(axis=1)
            for s in slices
        ]
    )
