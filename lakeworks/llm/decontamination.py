"""Detect benchmark questions and answers in documents with an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: ASCII letters are lowercased, and each
run of non-alphanumeric ASCII characters becomes one space. The automaton indexes every word n-gram
in the benchmark and scans each text in a single pass, without shuffling the text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from lakeworks.llm.documents import KEY, attach, key_columns, to_keyed_rows
from lakeworks.llm.words import (
    SPANS_SCHEMA,
    WordIndex,
    byte_class,
    map_texts,
    merge_ranges,
    utf8,
)
from lakeworks.workspace import materialize

_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xFF]")
_MATCH_SCHEMA = (
    f"struct<n_words: bigint, item_ids: array<string>, spans: {SPANS_SCHEMA}>"
)


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items with an ``item_id`` and text ``fields``, such as question and answer.

    Each field is matched on its n-grams of ``window_words`` words. Shorter fields are matched in
    full, and fields with no words are skipped. Rows with the same id form one item. Matches on an
    item with a null id still count as contamination, but the id is not reported.

    An automaton needs up to 50 bytes of memory per byte of n-gram text. If the estimated size of
    the n-grams exceeds ``max_window_bytes``, the benchmark is split into partitions of about that
    size. Each partition requires one scan of the documents; the result is unchanged.
    """

    items: DataFrame
    fields: Sequence[str] = ("text",)
    window_words: int = 10
    max_window_bytes: int = 4 * 2**20


def find_contamination(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return one row per document describing its overlap with the benchmark.

    The columns are ``doc_id``, ``n_words``, ``n_hit`` (words covered by a benchmark n-gram),
    ``item_ids`` as sorted strings, and the ``spans`` of the matched words in the original text.
    A null or empty text has no words and no matches.
    """
    n_hit = aggregate(
        "found.spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end_word"] - span["first_word"],
    )
    return _scan_documents(documents.select("doc_id", "text"), benchmark).select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), "found.item_ids", "found.spans"
    )


def drop_contaminated(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Drop documents that contain a benchmark n-gram, leaving the remaining rows unchanged."""
    return (
        _scan_documents(documents, benchmark)
        .filter(size("found.spans") == 0)
        .select("row.*")
    )


def _scan_documents(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return the keyed document rows with their benchmark matches in a ``found`` column."""
    first_partition, *other_partitions = _partition_benchmark(benchmark)
    rows = to_keyed_rows(documents)
    first_matches = _match_benchmark_partition(
        "row.text", first_partition, benchmark.window_words
    )
    if not other_partitions:
        return rows.withColumn("found", first_matches)

    def find_matches(partition: DataFrame) -> DataFrame:
        match_col = _match_benchmark_partition(
            "text", partition, benchmark.window_words
        )
        matches = documents.select(*key_columns(), inline(array(match_col)))
        return materialize(matches.filter(size("spans") > 0), "benchmark_hits")

    def merge_field(name: str) -> Column:
        first_values = col("found")[name]
        return sort_array(coalesce(concat(first_values, name), first_values))

    agg_exprs = [
        flatten(collect_set(name)).alias(name) for name in ("item_ids", "spans")
    ]
    other_matches = (
        reduce(DataFrame.unionByName, map(find_matches, other_partitions))
        .groupBy(KEY)
        .agg(*agg_exprs)
    )
    merged = struct(
        "found.n_words",
        array_distinct(merge_field("item_ids")).alias("item_ids"),
        aggregate(
            merge_field("spans"), array().cast(SPANS_SCHEMA), _append_or_merge_span
        ).alias("spans"),
    )
    rows = attach(rows, materialize(other_matches, "benchmark_hits"), KEY)
    return rows.withColumn("found", first_matches).withColumn("found", merged)


def _append_or_merge_span(spans: Column, span: Column) -> Column:
    """Append a span, or merge it into the last if overlapping or adjacent. Assumes sorted input."""
    last_span = try_element_at(spans, lit(-1))
    extended_span = last_span
    for name in ("end_word", "end"):
        extended_span = extended_span.withField(
            name, greatest(last_span[name], span[name])
        )
    merged = array_append(F.slice(spans, 1, size(spans) - 1), extended_span)
    can_merge = span["first_word"] <= last_span["end_word"]
    return when(can_merge, merged).otherwise(array_append(spans, span))


def _partition_benchmark(benchmark: Benchmark) -> list[DataFrame]:
    """Hash-partition the benchmark's (``item_id``, ``text``) rows based on its estimated size."""
    fields = explode(array(*map(utf8, benchmark.fields))).alias("text")
    texts = benchmark.items.select(col("item_id").cast("string"), fields).distinct()
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_partitions = math.ceil(
        text_bytes * benchmark.window_words / benchmark.max_window_bytes
    )
    partition_id = pmod(xxhash64("item_id", "text"), lit(n_partitions))
    return [texts.filter(partition_id == i) for i in range(n_partitions)]


def _match_benchmark_partition(
    text_col: str, partition: DataFrame, window_words: int
) -> Column:
    items = [(item_id, bytes(content)) for item_id, content in partition.collect()]
    broadcast_items = partition.sparkSession.sparkContext.broadcast(items)

    def build_matcher() -> Callable[[list[bytes]], list[tuple]]:
        automaton = _build_automaton(broadcast_items.value, window_words)
        return lambda texts: _find_matching_windows(automaton, texts)

    return map_texts(text_col, build_matcher, _MATCH_SCHEMA)


def _normalise_texts(texts: Sequence[bytes]) -> tuple[WordIndex, str, np.ndarray]:
    """Return the word index, the normalised text (one character per byte) and its space offsets."""
    words = WordIndex(texts, _WORD_BYTES, lower=True)
    normalised, space_offsets = words.spaced()
    return words, normalised.decode("latin-1"), space_offsets


def _build_automaton(
    items: Sequence[tuple[str | None, bytes]], window_words: int
) -> ahocorasick.Automaton:
    """Build an automaton that maps each space-padded n-gram to its word count and item ids."""
    words, normalised, space_offsets = _normalise_texts([text for _, text in items])
    ids_by_ngram = defaultdict(set)
    for (item_id, _), first_word, end_word in zip(
        items, words.bounds, words.bounds[1:]
    ):
        if width := min(window_words, end_word - first_word):
            for start in range(first_word, end_word - width + 1):
                ids_by_ngram[
                    normalised[space_offsets[start] : space_offsets[start + width] + 1]
                ].add(item_id)
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in ids_by_ngram.items():
        automaton.add_word(ngram, (ngram.count(" ") - 1, frozenset(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _find_matching_windows(
    automaton: ahocorasick.Automaton, texts: Sequence[bytes]
) -> list[tuple]:
    words, normalised, space_offsets = _normalise_texts(texts)
    results = [(count, [], []) for count in words.counts.tolist()]
    if not len(automaton):
        return results
    for text_idx, (start, end) in enumerate(zip(words.bounds, words.bounds[1:])):
        if matches := list(
            automaton.iter(normalised[space_offsets[start] : space_offsets[end] + 1])
        ):
            end_offsets, payloads = zip(*matches)
            end_words = np.searchsorted(
                space_offsets[start : end + 1] - space_offsets[start], end_offsets
            )
            ranges = merge_ranges(
                (pos - width, pos)
                for pos, (width, _) in zip(end_words.tolist(), payloads)
            )
            item_ids = sorted(set().union(*{ids for _, ids in payloads}))
            results[text_idx] = (
                int(end - start),
                item_ids,
                words.spans(text_idx, ranges),
            )
    return results
