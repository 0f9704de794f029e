import random

import numpy as np
import pytest

from lakeworks.llm import quality_classifier
from lakeworks.llm.labelled import SampleLimits, labelled_sample
from lakeworks.llm.quality_classifier import fit_quality_model, ngram_features
from lakeworks.llm.queries import quality_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_stored_rows
from tests.support import assert_rows, data_folder, rows, table

LABELS_SCHEMA = "doc_id bigint, label int"


def test_held_out_accuracy(spark):
    data_dir = data_folder("sf0.01")
    scored_df = quality_scores(spark, data_dir).filter("held_out")
    predicted = dict(rows(scored_df.select("doc_id", "predicted")))
    labels = read_stored_rows(data_dir, "labels", "doc_id", "quality")
    positives, negatives = (
        [predicted[n] for n, q in labels if q == k and n in predicted] for k in (1, 0)
    )
    assert np.mean(positives) > 0.95 and np.mean(negatives) < 0.1


def test_classifies_by_word_order_alone(spark):
    rng = random.Random(12)
    phrases = ["order right", "right order"]
    texts = [f"{prose(rng, 9)} {phrases[n % 2]} {prose(rng, 9)}" for n in range(400)]
    corpus = documents(
        spark, list(enumerate([*texts, *EDGE_CASE_TEXTS, prose(rng, 300_000)]))
    )
    model = fit_quality_model(
        corpus, table(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(300)])
    )
    scores = dict(rows(corpus.select("doc_id", model.score("text"))))
    assert all(round(scores[n]) == n % 2 for n in range(300, 400))
    assert all(0 <= score <= 1 for score in scores.values())


def test_svm_converges_to_maximum_margin():
    examples = [np.array([1, 2]), np.array([1, 3]), np.array([4, 5]), np.array([4, 6])]
    model = quality_classifier._fit_svm(examples, np.array([True, True, False, False]))
    assert model.ratios[[1, 2, 4, 7]] == pytest.approx(np.log([3, 2, 1 / 3, 1]))
    assert [model.margin(row) for row in examples] == pytest.approx(
        [1, 1, -1, -1], abs=0.1
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [b"a b c", b"", b"c c d", b"d"]
    for text, features in zip(texts, ngram_features(texts)):
        assert np.array_equal(features, ngram_features([text])[0])


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1), (3, None)], 0.75)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    corpus = documents(spark, [(1, "a"), (2, None), (3, "b")])
    model = fit_quality_model(corpus, table(spark, LABELS_SCHEMA, labels))
    assert_rows(corpus.select(model.score("text")), [(score,)] * 3)


def test_labelled_sample_respects_limits_and_deduplicates_texts(spark):
    corpus = [(n, f"{min(n, 50):010}") for n in range(200)]
    labels = table(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(200)])

    def collect_sample(limits, partitions=3):
        return rows(
            labelled_sample(documents(spark, corpus, partitions), labels, limits)
        )

    assert len(collect_sample(SampleLimits(1000, 10_000))) == 51
    assert len(collect_sample(SampleLimits(1000, 205))) == 20
    assert len(sampled_rows := collect_sample(SampleLimits(30, 10_000))) <= 30
    assert sorted(sampled_rows) == sorted(
        collect_sample(SampleLimits(30, 10_000), partitions=5)
    )
