import random
import re

import pytest

from lakeworks.llm import queries
from lakeworks.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, lower_ascii, prose
from tests.support import assert_matches_sql, assert_rows, table

ITEMS_SCHEMA = "item_id bigint, text string"


def normalize_and_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force(text, items, window_words):
    words = normalize_and_tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = normalize_and_tokenize(item_text)
        width = min(window_words, len(item_words))
        windows = [
            item_words[i : i + width] for i in range(len(item_words) - width + 1)
        ]
        for i in range(len(words) - width + 1 if width else 0):
            if words[i : i + width] in windows:
                hit_positions.update(range(i, i + width))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        hit_positions,
    )


@pytest.mark.parametrize("max_window_bytes", [2**20, 300])
def test_matches_brute_force_with_single_or_multiple_automata(spark, max_window_bytes):
    rng = random.Random(3)
    items = [(n, prose(rng, rng.randrange(3, 9), vocabulary=4)) for n in range(12)]
    items += [(2, "École"), (None, "日本語"), (20, None), (21, "?!"), items[0]]
    texts = [prose(rng, rng.randrange(60), vocabulary=4) for _ in range(60)]
    texts = [text.replace("w1 ", "W1,\n ") for text in texts] + EDGE_CASE_TEXTS
    benchmark = Benchmark(
        table(spark, ITEMS_SCHEMA, items), ["text"], 4, max_window_bytes
    )

    rows = find_contamination(
        documents(spark, list(enumerate(texts))), benchmark
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        *expected, hit_positions = brute_force(text, items, 4)
        assert [row.n_words, row.n_hit, row.item_ids] == expected
        assert [span.first_word for span in row.spans] == sorted(
            hit_positions - {i + 1 for i in hit_positions}
        )
        for span in row.spans:
            span_words = normalize_and_tokenize(text[span.start : span.end])
            assert (
                span_words
                == normalize_and_tokenize(text)[span.first_word : span.end_word]
            )


def test_questions_and_answers_match_whole_words_within_one_document(spark):
    items_df = table(
        spark, "item_id string, question string, answer string", [("q", "a b", "c d")]
    )
    benchmark = Benchmark(items_df, ["question", "answer"])
    clean_rows = [
        (1, "xa b c dx", None),
        (2, "z a", None),
        (3, "b c", None),
        (None, None, None),
    ]
    contaminated_rows = [(4, "ü «x» A...B"), (5, "z " * 600_000 + "c-d")]
    corpus_df = documents(spark, clean_rows + contaminated_rows, partitions=1)
    assert_rows(drop_contaminated(corpus_df, benchmark), clean_rows)
    [span] = find_contamination(corpus_df, benchmark).filter("doc_id = 4").first().spans
    assert tuple(span) == (2, 4, 6, 11)


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), Benchmark(table(spark, ITEMS_SCHEMA, []))
    )
    assert_rows(result_df, [(1, 2, 0, [], [])])


def test_benchmark_overlap_matches_sql_on_sample_data(spark, sample_data):
    result_df = queries.benchmark_overlap(spark, sample_data)
    assert_matches_sql(result_df, queries.BENCHMARK_OVERLAP_SQL, sample_data)
    assert not result_df.filter("contaminated").isEmpty()
