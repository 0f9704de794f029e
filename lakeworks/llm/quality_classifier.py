"""Text quality classifier using an SVM with Naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams. Each n-gram is scaled by its log-count ratio
between good and bad texts, and a linear model with hinge loss is fitted by dual coordinate descent
(Hsieh et al., 2008). Platt scaling converts the margin to a probability.

In addition to word n-grams, word *shape* n-grams distinguish all-caps text, symbol-heavy text and
repeated words from normal prose, even for out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from lakeworks.llm.arrays import value_counts, sigmoid, mix64, hash_windows
from lakeworks.llm.labelled import SampleLimits, labelled_sample
from lakeworks.llm.words import WordIndex, map_texts

DEFAULT_SAMPLE_LIMITS = SampleLimits(documents=12_000, text_bytes=40 * 2**20)

FEATURE_BITS = 20
WORD_ORDERS = (1, 2)
SHAPE_ORDERS = (1, 2, 3, 4, 5, 6)
SMOOTHING = 1.0
MARGIN_PENALTY = 10.0

_FOLDS = 4
_MAX_EPOCHS = 30
_TOLERANCE = 0.05
# The bias is learned as the weight of an extra feature with this constant value.
_BIAS_FEATURE = 0.3


def _byte_to_shape(byte: int) -> int:
    """Map a byte to its shape class: ``A`` or ``a`` for letters, ``0`` for digits, else itself."""
    character = chr(byte) if byte < 0x80 else "a"
    if character.isalpha():
        return ord("A" if character.isupper() else "a")
    return ord("0") if character.isdigit() else byte


_SHAPE_TABLE = np.array([_byte_to_shape(byte) for byte in range(256)], np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over binary n-gram features, scaled by ``ratios`` and L2-normalised."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> float:
        """Return the margin for a text's :func:`ngram_features`. Positive means good quality."""
        return (
            float(self.weights[features] @ _scale_features(features, self.ratios))
            + self.bias
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good. Null and empty texts use only the bias."""
        broadcast_params = SparkSession.active().sparkContext.broadcast(vars(self))

        def build_scorer():
            model = QualityModel(**broadcast_params.value)
            return lambda texts: sigmoid(
                np.array([*map(model.margin, ngram_features(texts))])
            )

        return map_texts(text, build_scorer, "double")


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
) -> QualityModel:
    """Fit a model on a sample capped by ``limits``, calibrating its margins to log odds.

    ``labels`` has ``doc_id`` and ``label`` (1 for good); see :func:`labelled_sample`. Spark extracts
    the n-grams; training runs on the driver, using about twice the sample's size in memory. If either
    class is missing, every score is the smoothed positive rate, which is 0.5 with no labels.
    """
    sample = labelled_sample(documents, labels, limits)
    features = map_texts("text", lambda: ngram_features, "array<int>").alias("features")
    table = sample.select("draw", "label", features).toArrow()
    order = np.argsort(table["draw"].to_numpy())
    rows = [row.values.to_numpy() for row in table["features"]]
    rows, is_good = [rows[i] for i in order], table["label"].to_numpy().astype(bool)[
        order
    ]

    # Calibrate on out-of-fold margins; in-sample margins would make the model overconfident.
    folds = np.arange(len(rows)) % _FOLDS
    margins = np.zeros(len(rows))
    for fold in range(_FOLDS if 0 < is_good.sum() < len(rows) else 0):
        fold_model = _fit_svm(
            [rows[i] for i in np.flatnonzero(folds != fold)], is_good[folds != fold]
        )
        margins[fold::_FOLDS] = [fold_model.margin(row) for row in rows[fold::_FOLDS]]
    slope, intercept = _fit_platt_scaling(margins, is_good)
    model = _fit_svm(rows, is_good)
    return QualityModel(
        model.ratios, model.weights * slope, model.bias * slope + intercept
    )


def ngram_features(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return the distinct hashed feature ids of each text's word and word-shape n-grams.

    A shape encodes a word's first and last byte classes and whether it repeats the previous word.
    """
    words = WordIndex(texts)
    hashes = words.hashes()
    text_ids = words.text_numbers()
    text_bytes = np.frombuffer(words.data, np.uint8)
    shapes = (
        _SHAPE_TABLE[text_bytes[words.starts]] << 9
        | _SHAPE_TABLE[text_bytes[words.ends - 1]] << 1
    )
    shapes[1:] |= (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])

    pair_arrays = []
    pair_dtype = np.min_scalar_type(len(texts) << FEATURE_BITS)
    for tokens, orders in ((hashes, WORD_ORDERS), (mix64(shapes), SHAPE_ORDERS)):
        for order in orders:
            feature_ids = (hash_windows(tokens, order) >> 64 - FEATURE_BITS).view(
                np.int64
            )
            first = text_ids[: len(feature_ids)]
            last = text_ids[order - 1 :]
            pair_arrays.append(
                (first << FEATURE_BITS | feature_ids)[first == last].astype(pair_dtype)
            )
    pairs, _ = value_counts(np.concatenate(pair_arrays))
    offsets = np.searchsorted(
        pairs >> FEATURE_BITS, np.arange(1, len(texts), dtype=pair_dtype)
    )
    return np.split((pairs % 2**FEATURE_BITS).astype(np.int32), offsets)


def _scale_features(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[features]
    return values / (np.sqrt(values @ values) or 1)


def _compute_log_count_ratios(
    rows: Sequence[np.ndarray], is_good: np.ndarray
) -> np.ndarray:
    """Compute log-count ratios, smoothed towards the class proportions so unseen n-grams get 0."""
    counts = np.zeros((2, 2**FEATURE_BITS))
    for features, label in zip(rows, is_good):
        counts[int(label), features] += 1
    class_proportions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_bad, log_good = np.log(
        counts / class_proportions + SMOOTHING / class_proportions.min()
    )
    return (log_good - log_bad).astype(np.float32)


def _fit_svm(rows: Sequence[np.ndarray], is_good: np.ndarray) -> QualityModel:
    """Fit a linear SVM by dual coordinate descent, clipping each dual to [0, ``MARGIN_PENALTY``].

    Most epochs visit only the support vectors. Convergence is checked on a full pass over all texts.
    """
    ratios = _compute_log_count_ratios(rows, is_good)
    weights = np.zeros_like(ratios)
    bias = 0.0
    duals = [0.0] * len(rows)
    rng, is_full_pass = np.random.default_rng(0), True
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(rows) if is_full_pass else np.flatnonzero(duals)):
            features = rows[i].astype(np.intp)
            sign = 1 if is_good[i] else -1
            values = _scale_features(features, ratios)
            gradient = sign * (float(weights[features] @ values) + bias) - 1
            optimum = duals[i] - gradient / (float(values @ values) + _BIAS_FEATURE**2)
            if step := min(max(optimum, 0.0), MARGIN_PENALTY) - duals[i]:
                duals[i] += step
                weights[features] += step * sign * values
                bias += step * sign * _BIAS_FEATURE**2
                max_step = max(max_step, abs(step))
        if is_full_pass and max_step < _TOLERANCE:
            break
        is_full_pass = max_step < _TOLERANCE
    return QualityModel(ratios, weights, bias)


def _fit_platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds, using damped Newton steps."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        scores = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * (scores * (1 - scores))) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - scores))
        coefficients += step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
