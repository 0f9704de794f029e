"""Heuristic text quality filters, defined as thresholds and compiled into one Spark projection.

All rules are built-in expressions over the text column, so they need no shuffle and run no Python
on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lakeworks.llm.documents import WORD, or_empty

REPEAT_WINDOW_WORDS = 8

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by this are at from or have not
    der die und in den von zu das mit sich des für auf im ist dem nicht ein eine
    de la le et les des en un du une que est pour qui dans par sur au pas
    de la que el en y los se del las un por con una no su para es
""".split()


@dataclass(frozen=True)
class Threshold:
    """A rule that bounds the metric ``measure``, optionally divided by the metric ``per``.

    Bounds are inclusive. A ratio with a zero denominator always passes.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float = float("-inf")
    at_most: float = float("inf")


DEFAULT_THRESHOLDS = (
    Threshold("length", "n_words", at_least=20),
    Threshold("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    Threshold("symbols", "n_symbols", per="n_words", at_most=0.2),
    Threshold("capitals", "n_capitals", per="word_chars", at_most=0.4),
    Threshold("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Threshold("repeated_words", "n_repeat_words", per="n_words", at_most=0.3),
    Threshold("echoed_words", "n_echoed_words", per="n_words", at_most=0.3),
    Threshold("duplicate_lines", "n_dup_lines", per="n_lines", at_most=0.35),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Threshold("cut_off_lines", "n_cut_off_lines", per="n_lines", at_most=0.3),
)


def apply_thresholds(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return one row per document with ``doc_id`` and the fields of :func:`verdict`.

    All metrics are 0 for null or empty text, so it fails only rules that require a minimum count.
    """
    evaluated = documents.select(
        "doc_id", verdict("text", thresholds, stop_words).alias("verdict")
    )
    return evaluated.select("doc_id", "verdict.*")


def verdict(
    text: Column | str,
    thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return a struct of the text's metrics, the names of its ``failed_rules`` and a ``kept`` flag.

    Words are delimited by ASCII whitespace. Lines are split on ``\\n``, and blank lines are
    ignored.

    * ``n_words`` and ``word_chars`` (their total length in code points)
    * ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals`` and ``n_stop_words``
    * ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text
    * ``n_echoed_words``: words identical to the previous word
    * ``n_lines``, including ``n_dup_lines`` (duplicates of an earlier line), ``n_bullet_lines`` and
      ``n_cut_off_lines`` (ending in an ellipsis)
    """
    content = or_empty(text)
    parsed = struct(
        regexp_extract_all(content, lit(WORD), 0).alias("words"),
        F.filter(split(content, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )

    def evaluate_rules(metrics: Column) -> Column:
        violations = [
            when(_violates_rule(rule, metrics), rule.name) for rule in thresholds
        ]
        failed = array_compact(array(*violations).cast("array<string>"))
        return metrics.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    text_metrics = _bind_once(
        parsed,
        lambda x: _compute_text_metrics(content, x["words"], x["lines"], stop_words),
    )
    return _bind_once(text_metrics, evaluate_rules)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a loop."""
    return transform(array(value), lambda x: func(x))[0]


def _violates_rule(rule: Threshold, metrics: Column) -> Column:
    value = try_divide(metrics[rule.measure], metrics[rule.per] if rule.per else lit(1))
    return ~value.between(rule.at_least, rule.at_most)


def _compute_text_metrics(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    case_variants = sorted(
        {form for w in stop_words for form in (w, w.capitalize(), w.upper())}
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(case_variants))),
        "n_repeat_words": _count_repeated_words(words),
        "n_echoed_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•]\s"))
        ),
        "n_cut_off_lines": size(
            F.filter(lines, lambda line: line.rlike(r"(\.\.\.|…)\s*+\z"))
        ),
    }
    return struct(
        *[value.cast("bigint").alias(name) for name, value in metrics.items()]
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams to make duplicates adjacent.

    The sort is skipped when all n-gram hashes are distinct, which is true of most texts.
    """
    n_ngrams = size(words) - (REPEAT_WINDOW_WORDS - 1)
    starts = sequence(lit(1), n_ngrams)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW_WORDS)

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def has_adjacent_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        return sort_array(F.filter(sorted_ngrams, has_adjacent_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        def count_non_overlapping(start: Column, i: Column) -> Column:
            return least(get(repeat_starts, i + 1) - start, lit(REPEAT_WINDOW_WORDS))

        return aggregate(
            transform(repeat_starts, count_non_overlapping),
            lit(0),
            lambda acc, x: acc + x,
        )

    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    ngrams = transform(
        starts,
        lambda i: struct(concat_ws(" ", get_ngram(i)).alias("text"), i.alias("start")),
    )
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            _bind_once(
                _bind_once(sort_array(ngrams), find_repeat_starts), count_covered_words
            )
        )
    )
