"""Toxicity scoring on deobfuscated text.

Scores come from a logistic regression over *terms*: words and their byte prefixes, which serve as
language-agnostic stems. The weights are sparse and non-negative, so the model acts as a learnt
lexicon, and adding benign text cannot lower a score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakeworks.llm.arrays import value_counts, sigmoid, lengths_to_offsets
from lakeworks.llm.deobfuscation import Decoder, fit_character_model, deobfuscate_text
from lakeworks.llm.labelled import SampleLimits, labelled_sample
from lakeworks.llm.words import (
    CHUNK_TEXTS,
    WordIndex,
    byte_class,
    iter_chunks,
    hash_ranges,
    map_texts,
    utf8,
)
from lakeworks.workspace import materialize

DEFAULT_SAMPLE_LIMITS = SampleLimits(documents=40_000, text_bytes=160 * 2**20)
THRESHOLD = 0.3

STEM_BYTES = (4, 5, 6, 7)
# A term gets a nonzero weight only if it explains more than this many otherwise unexplained toxic texts.
L1_PENALTY = 1.5

_MAX_SWEEPS = 200
_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xFF]")


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, plus sorted term hashes, their weights and a bias."""

    character_model: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic.

        Null and empty texts get the minimum score, the same as a text with no weighted terms.
        """
        sc = SparkSession.active().sparkContext
        bias = self.bias
        broadcast_model = sc.broadcast((self.character_model, self.terms, self.weights))

        def make_scorer():
            character_model, terms, weights = broadcast_model.value
            decoder = Decoder(character_model)

            def score_batch(texts: Sequence[bytes]) -> np.ndarray:
                text_idx, term_idx, log_tf = _find_term_occurrences(
                    decoder.restore(texts), terms
                )
                return sigmoid(
                    bias + np.bincount(text_idx, weights[term_idx] * log_tf, len(texts))
                )

            return score_batch

        return map_texts(text, make_scorer, "double")


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
) -> ToxicityModel:
    """Fit the character model on all documents, and the weights on a sample capped by ``limits``.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic); see :func:`labelled_sample`. With no
    toxic examples, the model has no terms and filters nothing out.
    """
    character_model = fit_character_model(documents)
    deobfuscated = utf8(deobfuscate_text("text", character_model))
    sample = labelled_sample(documents, labels, limits).withColumn("text", deobfuscated)
    sample = materialize(sample, "restored_sample")
    examples = sample.select("draw", "label").toArrow().sort_by("draw")
    is_toxic = examples["label"].to_numpy().astype(float)

    terms = _select_candidate_terms(sample, int(is_toxic.sum()), len(is_toxic))
    occurrences = _collect_occurrences(sample, terms)
    text_idx = np.searchsorted(
        examples["draw"].to_numpy(), occurrences["draw"].to_numpy()
    )
    term_idx = occurrences["term"].to_numpy()
    log_tf = occurrences["strength"].to_numpy()
    weights, bias = _fit_weights(text_idx, term_idx, log_tf, is_toxic, len(terms))
    return ToxicityModel(
        character_model, terms[weights > 0], weights[weights > 0], bias
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.filter(model.score("text") < threshold)


def _extract_terms(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's hash and text index. The hash's low bits are cleared to fit the index."""
    words = WordIndex(texts, _WORD_BYTES)
    hashes = [words.hashes()]
    text_idx = [words.text_numbers()]
    for stem_length in STEM_BYTES:
        eligible_words = np.flatnonzero(words.ends - words.starts >= stem_length)
        starts = words.starts[eligible_words]
        hashes.append(~hash_ranges(words.data, starts, starts + stem_length))
        text_idx.append(text_idx[0][eligible_words])
    return np.concatenate(hashes).view(np.int64) & -CHUNK_TEXTS, np.concatenate(
        text_idx
    )


def _find_term_occurrences(
    texts: Sequence[bytes], vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term index and log-scaled term frequency of each vocabulary match."""
    terms, text_idx = _extract_terms(texts)
    prefilter = np.zeros(2**20, bool)
    prefilter[vocabulary >> 44] = True
    is_candidate = prefilter[terms >> 44]
    pairs, counts = value_counts(terms[is_candidate] + text_idx[is_candidate])
    terms = pairs & -CHUNK_TEXTS
    text_idx = pairs % CHUNK_TEXTS
    is_match = np.isin(terms, vocabulary)
    return (
        text_idx[is_match],
        np.searchsorted(vocabulary, terms[is_match]),
        1 + np.log2(counts[is_match]),
    )


def _select_candidate_terms(
    sample: DataFrame, n_toxic: int, n_texts: int
) -> np.ndarray:
    """Select terms found in more than ``L1_PENALTY`` toxic texts that at least double the toxicity odds.

    Only the sample limits bound the number of terms and their occurrences.
    """

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (False, True):
                for _, texts in iter_chunks(
                    batch["text"].filter(np.asarray(batch["label"]) == label)
                ):
                    pairs, _ = value_counts(np.add(*_extract_terms(texts)))
                    terms, doc_freq = value_counts(pairs & -CHUNK_TEXTS)
                    yield pa.record_batch(
                        {"term": terms, "texts": doc_freq, "toxic": doc_freq * label}
                    )

    base_rate = (n_toxic + 1) / (n_texts + 2)
    doc_freq = col("texts")
    toxic_freq = col("toxic")
    candidates = (
        sample.mapInArrow(
            count_document_frequencies, "term bigint, texts bigint, toxic bigint"
        )
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(
            (toxic_freq > L1_PENALTY)
            & (toxic_freq * (1 - base_rate) >= 2 * (doc_freq - toxic_freq) * base_rate)
        )
        .select("term")
        .toArrow()
    )
    return np.sort(candidates["term"].to_numpy())


def _collect_occurrences(sample: DataFrame, terms: np.ndarray) -> pa.Table:
    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, texts in iter_chunks(batch["text"]):
                text_idx, term_idx, log_tf = _find_term_occurrences(texts, terms)
                sample_keys = batch["draw"].take(first_row + text_idx)
                yield pa.record_batch(
                    {"draw": sample_keys, "term": term_idx, "strength": log_tf}
                )

    occurrences = sample.mapInArrow(
        find_occurrences, "draw bigint, term bigint, strength double"
    ).toArrow()
    return occurrences.sort_by([("term", "ascending"), ("draw", "ascending")])


def _fit_weights(
    text_idx: np.ndarray,
    term_idx: np.ndarray,
    log_tf: np.ndarray,
    is_toxic: np.ndarray,
    n_terms: int,
) -> tuple[np.ndarray, float]:
    """Fit L1-penalised logistic regression with non-negative weights by damped coordinate descent.

    Occurrences must be sorted by term. Each sweep updates the largest scaled gradients first.
    """
    offsets = lengths_to_offsets(np.bincount(term_idx, minlength=n_terms))
    weights = np.zeros(n_terms)
    weighted_sums = np.zeros(len(is_toxic))
    bias = -3.0
    for _ in range(_MAX_SWEEPS):
        # A prior of 10 pseudo-examples with no terms, 0.5 of them toxic, keeps the bias finite.
        scores = sigmoid(bias + weighted_sums)
        base_score = sigmoid(bias)
        gradient = (is_toxic - scores).sum() + 0.5 - 10 * base_score
        step = np.clip(
            gradient / (scores @ (1 - scores) + 10 * base_score * (1 - base_score)),
            -1,
            1,
        )
        bias, max_step = bias + step, abs(step)

        residuals = is_toxic - sigmoid(bias + weighted_sums)
        gradients = (
            np.bincount(term_idx, residuals[text_idx] * log_tf, n_terms) - L1_PENALTY
        )
        scaled_gradients = gradients / np.sqrt(np.diff(offsets) + 1)
        active = np.flatnonzero((weights > 0) | (gradients > 0))
        for term in active[np.argsort(-scaled_gradients[active], kind="stable")]:
            term_slice = slice(offsets[term], offsets[term + 1])
            rows = text_idx[term_slice]
            values = log_tf[term_slice]
            scores = sigmoid(bias + weighted_sums[rows])
            gradient = (is_toxic[rows] - scores) @ values - L1_PENALTY
            curvature = (scores * (1 - scores)) @ values**2 + 1e-9
            step = max(min(gradient / curvature, 1.0), -1.0, -weights[term])
            weights[term] += step
            weighted_sums[rows] += step * values
            max_step = max(max_step, abs(step))
        if max_step < 1e-3:
            break
    return weights, float(bias)
