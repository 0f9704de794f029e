import random
import re
from collections import defaultdict

import pytest

from lakeworks.llm.queries import repeated_passages
from lakeworks.llm.suffix_dedup import PassageDedupConfig, find_repeats, remove_repeats
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, split, read_stored_rows
from tests.support import assert_rows, physical_plan


def brute_force(rows, min_words):
    """Return the indices of repeated words and of removed words, each keyed by document ID."""
    ngram_index = defaultdict(list)
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words = split(text)
        for start in range(len(words) - min_words + 1):
            ngram_index[tuple(words[start : start + min_words])].append((doc_id, start))
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in ngram_index.values():
        for rank, (doc_id, start) in enumerate(
            occurrences if len(occurrences) > 1 else []
        ):
            repeated[doc_id].update(range(start, start + min_words))
            removed[doc_id].update(range(start, start + min_words) if rank else ())
    return repeated, removed


def assert_matches_brute_force(result, rows, min_words):
    repeated, removed = brute_force(rows, min_words)
    texts, actual = dict(rows), result.collect()
    assert len(actual) == len(rows) and any(removed.values())
    for row in actual:
        words, removed_indices = split(texts[row.doc_id]), removed[row.doc_id]
        counts = (row.n_words, row.n_repeated_words, row.n_removed_words)
        assert counts == (len(words), len(repeated[row.doc_id]), len(removed_indices))
        assert split(row.text) == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        assert removed_indices or row.text == texts[row.doc_id]
        for span in row.removed_spans:
            passage = texts[row.doc_id][span.start : span.end]
            assert split(passage) == words[span.first_word : span.end_word]


@pytest.mark.parametrize(
    ("passages", "block_rows"),
    [
        (PassageDedupConfig(8, 3), 9999),
        (PassageDedupConfig(8, 1), 7),
        (PassageDedupConfig(5, 4), 50),
    ],
)
def test_dense_overlaps_match_brute_force_across_batch_sizes(
    spark, settings, passages, block_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(block_rows)})
    rng = random.Random(1)
    texts = [prose(rng, rng.randrange(90), vocabulary=3) for _ in range(50)]
    rows = list(enumerate([*texts, "ä " * 40, "ö\nü " * 30, *EDGE_CASE_TEXTS]))
    rows += [rows[3], rows[3], (None, texts[5])]
    result = find_repeats(documents(spark, rows), passages)
    assert_matches_brute_force(result, rows, passages.min_words)


def test_frequent_passage_and_very_long_text_match_brute_force(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "64"})
    rng = random.Random(2)
    shared, too_short = prose(rng, 60), prose(rng, 49)
    passages = [shared, too_short, ""] * 150
    texts = [
        f"a{n} {prose(rng, 20)} b{n} {passage} c{n}"
        for n, passage in enumerate(passages)
    ]
    rows = list(enumerate([*texts, f"{prose(rng, 250_000)}\n{shared}"]))
    assert_matches_brute_force(find_repeats(documents(spark, rows)), rows, 50)


def test_sample_corpus_matches_brute_force(spark, sample_data):
    rows = read_stored_rows(sample_data, "documents", "doc_id", "text")
    assert_matches_brute_force(repeated_passages(spark, sample_data), rows, 50)


def test_remove_repeats_preserves_formatting_and_drops_only_emptied_documents(spark):
    rows = [
        (1, "a b c", "s"),
        (2, "é\na b  c\n\nz", "t"),
        (3, "y a b c "),
        (4, "a b c"),
        (5, None),
    ]
    result = remove_repeats(documents(spark, rows), PassageDedupConfig(3, 2))
    assert_rows(
        result, [(1, "a b c", "s"), (2, "é\nz", "t"), (3, "y", None), (5, None, None)]
    )


def test_seeds_must_be_shorter_than_passages():
    with pytest.raises(ValueError, match="shorter"):
        PassageDedupConfig(min_words=10, seed_words=10)


@pytest.mark.parametrize("operator", [find_repeats, remove_repeats])
def test_texts_are_shuffled_once(spark, sample_data, settings, operator):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = operator(spark.read.parquet(f"{sample_data}/documents.parquet"))
    result.collect()
    assert re.search(
        r"ReusedExchange \[doc_id#\d+L, text_hash#\d+L, ", physical_plan(result)
    )
