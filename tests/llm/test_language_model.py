import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakeworks.llm.arrays import argsort_keys
from lakeworks.llm.hash_arrays import MappedHashTable, encode_table
from lakeworks.llm.language_model import LanguageModel, score_documents
from lakeworks.llm.ngram_counts import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    train_language_model,
)
from lakeworks.llm.packed_counts import pack_records, unpack_records
from lakeworks.llm.queries import language_model_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split, read_stored_rows
from tests.support import assert_rows

START, END = " start", " end"


class ReferenceKneserNey:
    """Dictionary-based reference implementation of a Kneser-Ney language model."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.frequencies = Counter(ngram[-1] for ngram in counts.elements())
        for n in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = [
                0,
                *estimate_discounts([counts_of_counts[k] for k in (1, 2, 3, 4)]),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: sum(token_counts.values())
            for context, token_counts in self.followers.items()
        }
        self.freed = {
            context: sum(
                self.discounts[len(context) + 1][min(count, 3)]
                for count in token_counts.values()
            )
            for context, token_counts in self.followers.items()
        }

    def ngrams(self, text):
        tokens = [START] * (self.order - 1) + split(text, lower=True) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.frequencies) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.totals:
            return lower_order_prob
        count = self.followers[context].get(ngram[-1], 0)
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.freed[context] * lower_order_prob
        ) / self.totals[context]

    def figures(self, text):
        ngrams = self.ngrams(text)
        counts = [self.frequencies[ngram[-1]] for ngram in ngrams]
        smoothed_total = self.frequencies.total() + len(self.frequencies) + 1
        return (
            len(ngrams),
            sum(count > 0 for count in counts),
            sum(math.log10((count + 1) / smoothed_total) for count in counts),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def skewed_text(rng, n_words):
    return " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(n_words))


@pytest.mark.parametrize(
    ("order", "shard_text_bytes"), [(1, 4000), (3, 2000), (4, 2**20)]
)
def test_scores_match_reference_model(spark, folder, order, shard_text_bytes):
    rng = random.Random(9)
    texts = [skewed_text(rng, rng.randrange(60)) for _ in range(200)] + EDGE_CASE_TEXTS
    corpus = list(enumerate(texts))
    train_rows = [*corpus[50:], corpus[60]]
    train_language_model(documents(spark, train_rows), folder, order, shard_text_bytes)

    reference = ReferenceKneserNey([text for _, text in train_rows], order)
    scored_df = score_documents(
        documents(spark, corpus), LanguageModel.load(spark, folder)
    )
    assert_rows(
        scored_df.drop("perplexity"),
        [(n, *reference.figures(text)) for n, text in corpus],
    )
    for context in {ngram[:-1] for ngram in reference.ngrams(texts[0])}:
        total = sum(
            reference.probability((*context, token))
            for token in [*reference.frequencies, "?"]
        )
        assert total == pytest.approx(1)


def test_handles_multi_chunk_text_and_more_shards_than_distinct_words(spark, folder):
    corpus = [(1, "ab cd " * 400_000), (None, "cd ef")]
    model = train_language_model(
        documents(spark, corpus[:1]), folder, 2, shard_text_bytes=300_000
    )
    reference = ReferenceKneserNey([corpus[0][1]], 2)
    scored_df = score_documents(documents(spark, corpus), model)
    assert_rows(
        scored_df.drop("perplexity"),
        [(n, *reference.figures(text)) for n, text in corpus],
    )


def test_model_trained_on_empty_corpus_scores_zero(spark, folder):
    model = train_language_model(documents(spark, []), folder)
    assert_rows(
        score_documents(documents(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    for degenerate_counts in ([5, 0, 1, 1], [9, 1, 9, 1]):
        assert estimate_discounts(degenerate_counts) == FALLBACK_DISCOUNTS


@pytest.mark.parametrize("count", [0, 1, 300_000])
def test_packing_is_lossless(count):
    records = np.random.default_rng(0).integers(0, 2**64, (3, count), np.uint64)
    records[1], records[2] = 0, records[2] >> 47
    assert np.array_equal(unpack_records(pack_records(records) + b"\n"), records)


@pytest.mark.parametrize(
    ("lowest", "highest"), [(0, 2**44), (0, 2**14), (2**44 - 2**14, 2**44)], ids=str
)
def test_hash_table_lookup_handles_uniform_and_clustered_keys(
    tmp_path, lowest, highest
):
    rng = np.random.default_rng(0)
    keys = np.unique(rng.integers(lowest, highest, 3000, np.uint64)) << 20
    values = rng.integers(1, 9, (2, len(keys)), np.uint64)
    is_stored = (rng.random(len(keys)) < 0.5) & (keys % 3 != 1)
    for part_no, shard in enumerate((2, 0)):
        in_shard = is_stored & (keys % 3 == shard)
        (tmp_path / f"part-{part_no}").write_bytes(
            encode_table(shard, keys[in_shard], values[:, in_shard])
        )
    assert np.array_equal(
        MappedHashTable(tmp_path, 2, 3).lookup(keys), values * is_stored
    )


def test_hash_table_rejects_truncated_file(tmp_path):
    keys = np.arange(100, dtype=np.uint64) << 50
    (tmp_path / "part-0").write_bytes(encode_table(0, keys, keys[None])[:-8])
    with pytest.raises(OSError, match="cut off"):
        MappedHashTable(tmp_path, 1, 1)


def test_argsort_orders_keys_differing_only_in_low_bits():
    keys = np.random.default_rng(0).integers(0, 4, (2, 1000), np.uint64)
    keys = keys[0] << 62 | keys[1]
    assert np.array_equal(keys[argsort_keys(keys)], np.sort(keys))


def test_held_out_documents_are_excluded_from_training(spark, sample_data):
    corpus = read_stored_rows(sample_data, "documents", "doc_id", "text")
    held_out = {
        doc_id for doc_id, _ in corpus if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKneserNey(
        [text for doc_id, text in corpus if doc_id not in held_out], 3
    )
    columns = [
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ]
    assert_rows(
        language_model_scores(spark, sample_data).select(columns),
        [
            (n, n in held_out, reference.frequencies.total(), *reference.figures(text))
            for n, text in corpus
        ],
    )
