import random
import re
from collections import Counter

from lakeworks.llm.quality_rules import Threshold, apply_thresholds
from lakeworks.llm.queries import rule_verdicts
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    split,
    read_stored_rows,
)
from tests.support import assert_rows, physical_plan, rows, table

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def brute_force(doc_id, text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeat_indices = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeat_indices),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(5)
    tokens = ["a ", "a ", "a ", "b ", "\n", "a\n", "#\r\n"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(80))) for _ in range(200)]
    long_text = prose(rng, 100_000)
    corpus = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "a " * 8,
                "a " * 9,
                f"{long_text} {long_text[:999]}",
            ]
        )
    )
    result = apply_thresholds(documents(spark, corpus))
    assert_rows(result.select(*METRIC_COLUMNS), [brute_force(*row) for row in corpus])


def test_each_violation_is_reported_by_rule_name(spark):
    # The low-quality texts are synthetic.
    sentences = [f"The word{n} of the thing{n} is here{n}" for n in range(12)]
    cases = {
        "": "\n".join(sentences),
        "length": sentences[0],
        "word_length": " ".join(f"the {n:030}" for n in range(20)),
        "symbols": " ### ".join(sentences),
        "capitals": " ".join(sentences).upper(),
        "stop_words": " ".join(f"word{n}" for n in range(30)),
        "repeated_words": " ".join(sentences[:3] * 2),
        "echoed_words": " ".join(
            f"{word} {word}" for word in " ".join(sentences).split()
        ),
        "duplicate_lines": "\nnext\n".join(sentences),
        "bullet_lines": "".join(f"• {sentence}\n" for sentence in sentences),
        "cut_off_lines": "...\n".join(sentences),
    }
    result = apply_thresholds(documents(spark, list(enumerate(cases.values()))))
    expected = [(n, name.split(), not name) for n, name in enumerate(cases)]
    assert_rows(result.select("doc_id", "failed_rules", "kept"), expected)


def test_custom_thresholds_are_inclusive_and_compile_to_a_projection(spark):
    corpus = table(
        spark, DOCUMENTS_SCHEMA, [(1, "a #"), (2, "# #"), (3, None)]
    ).checkpoint()
    result = apply_thresholds(
        corpus, [Threshold("few", "n_symbols", "n_words", at_most=0.5)]
    )
    assert not re.search("Exchange|Python|Generate|Aggregate", physical_plan(result))
    assert_rows(result.select("doc_id", "kept"), [(1, True), (2, False), (3, True)])
    assert apply_thresholds(corpus, []).filter("kept").count() == 3


def test_sample_corpus_filtering_matches_quality_labels(spark, sample_data):
    result = rule_verdicts(spark, sample_data)
    corpus = read_stored_rows(sample_data, "documents", "doc_id", "text")
    metrics = [brute_force(*row) for row in corpus]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in metrics]
    assert_rows(result.select(*METRIC_COLUMNS, "base_failed"), expected)

    passed_by_id = dict(rows(result.filter("NOT base_failed").select("doc_id", "kept")))
    labels = read_stored_rows(sample_data, "labels", "doc_id", "quality")
    assert all(
        passed_by_id[doc_id] == label
        for doc_id, label in labels
        if doc_id in passed_by_id
    )
