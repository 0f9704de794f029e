"""Passage-level deduplication with a sparse suffix array.

A *window* is a sequence of ``min_words`` words. Its minimiser, or *seed*, is the n-gram of
``seed_words`` words with the lowest hash. The seed depends only on the window's content, so equal
windows have it at the same offset, and adjacent windows usually share it. Only suffixes that start
at a seed are indexed: one in 18 at the default lengths. The steps are:

1. Sort the suffixes by seed, and drop those whose seed is unique.
2. Sort the remaining suffixes by their words, truncating each at the end of its last window.
3. Compare adjacent suffixes, and extend matches on both sides of the seed to full windows.
4. Remove the windows that duplicate an earlier occurrence.

The array is range-partitioned and compared in blocks to avoid skew: a passage shared by a third of
all documents is spread over many tasks. Matches that may cross a block boundary are resolved using
one row per block. Texts are shuffled once, for both steps 2 and 4, and nothing is broadcast. Words
are compared by hash: 64 bits for the seed, and 32 for each surrounding word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakeworks.llm.arrays import (
    factorize_keys,
    lengths_to_offsets,
    find_run_boundaries,
    mix64,
    hash_windows,
)
from lakeworks.llm.documents import KEY, key_columns, document_sort_key
from lakeworks.llm.words import SPANS_SCHEMA, WordIndex, iter_chunks, merge_ranges, utf8
from lakeworks.operators.columns import with_column_evaluated_once
from lakeworks.operators.joins import join_null_safe
from lakeworks.workspace import materialize

_KEY_SCHEMA = "doc_id bigint, text_hash bigint"
_SEED_SCHEMA = f"{_KEY_SCHEMA}, position int, seed bigint"
_SUFFIX_SCHEMA = f"{_SEED_SCHEMA}, words_after binary, words_before binary"
_MATCH_SCHEMA = f"{_KEY_SCHEMA}, first_word int, end_word int, is_copy boolean, seed bigint, open bigint"
_RESULT_SCHEMA = (
    "struct<new_text: string, n_words: bigint, n_repeated_words: bigint, n_removed_words: bigint, "
    f"removed_spans: {SPANS_SCHEMA}>"
)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Minimum duplicate passage length and seed length, both in words.

    Results do not depend on ``seed_words``. Shorter seeds are sparser but more often shared.
    """

    min_words: int = 50
    seed_words: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.seed_words < self.min_words:
            raise ValueError(
                "seeds must have at least one word and be shorter than passages"
            )

    @property
    def slack(self) -> int:
        """The number of words in a window outside its seed."""
        return self.min_words - self.seed_words


def find_repeats(
    documents: DataFrame, passages: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return one row per document, with duplicate passages removed from ``text``.

    Text is split on ASCII whitespace, and matching is case-sensitive. The output also has ``doc_id``
    and ``n_words``. ``n_repeated_words`` counts words in windows that occur anywhere else.
    ``n_removed_words`` and ``removed_spans`` cover words in windows that occur earlier, either in a
    document with a lower id or at a lower offset in the same document.

    Null and short texts are returned unchanged. Duplicate rows are treated as one document, so they
    do not match each other.
    """
    return _compute_dedup_results(
        documents.select(*key_columns(), "text"), passages
    ).select(
        "doc_id",
        coalesce("outcome.new_text", "text").alias("text"),
        "outcome.n_words",
        "outcome.n_repeated_words",
        "outcome.n_removed_words",
        "outcome.removed_spans",
    )


def remove_repeats(
    documents: DataFrame,
    passages: PassageDedupConfig = PassageDedupConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Deduplicate texts as in :func:`find_repeats`, dropping rows whose words were all removed.

    For modified rows, ``length_column`` is updated to the new character count.
    """
    passthrough = struct("*").withField("text", lit("")).alias("rest")
    results = _compute_dedup_results(
        documents.select(*key_columns(), "text", passthrough), passages
    )
    n_removed = col("outcome.n_removed_words")
    retained = results.where((n_removed == 0) | (n_removed < col("outcome.n_words")))
    row = col("rest").withField("text", coalesce("outcome.new_text", "text"))
    if length_column:
        length = F.length("outcome.new_text").cast(
            documents.schema[length_column].dataType
        )
        row = row.withField(length_column, coalesce(length, col("rest")[length_column]))
    return retained.select(row.alias("row")).select("row.*")


def _compute_dedup_results(
    documents: DataFrame, passages: PassageDedupConfig
) -> DataFrame:
    """Add the ``outcome`` struct. Both joins use the same full rows so Spark can reuse the shuffle."""

    def join_documents(other: DataFrame, how: str) -> DataFrame:
        return join_null_safe(documents, other.hint("shuffle_hash"), KEY, how)

    candidates = join_documents(
        _find_shared_seeds(documents, passages), "inner"
    ).withColumn("text", utf8("text"))
    suffixes = candidates.mapInArrow(
        lambda batches: _extract_suffixes(batches, passages), _SUFFIX_SCHEMA
    )
    matches = _sort_suffixes(suffixes, "seed", "words_after").mapInArrow(
        lambda blocks: _compare_blocks(blocks, passages), _MATCH_SCHEMA
    )
    ranges = collect_set(struct("first_word", "end_word", "is_copy")).alias("ranges")
    with_ranges = join_documents(
        _resolve_boundary_matches(matches).groupBy(KEY).agg(ranges), "left"
    )
    return with_column_evaluated_once(
        with_ranges, "outcome", _remove_duplicate_spans(utf8("text"), col("ranges"))
    )


def _sort_suffixes(suffixes: DataFrame, *leading_columns: str) -> DataFrame:
    """Sort suffixes globally, balancing partitions by row count rather than compressed size."""
    sort_columns = [*leading_columns, *KEY, "position"]
    n_partitions = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return suffixes.repartitionByRange(
        n_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)


def _choose_seeds(
    words: WordIndex, hashes: np.ndarray, passages: PassageDedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each seed's word offset, its hash, and the offsets of its first and last windows."""
    seeds = hash_windows(hashes, passages.seed_words)
    # Pack the position into the low bits so the sliding minimum also gives the leftmost argmin.
    minima = (seeds >> 32 << 32) | np.arange(len(seeds), dtype=np.uint64)
    covered = 1
    while covered <= passages.slack:
        step = min(covered, passages.slack + 1 - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step

    text_idx = words.text_numbers()
    window_starts = np.flatnonzero(
        text_idx[: len(minima)] == text_idx[passages.min_words - 1 :]
    )
    minimiser_positions = minima[window_starts].astype(np.uint32).astype(np.int64)
    bounds = find_run_boundaries(minimiser_positions)
    seed_starts = minimiser_positions[bounds[:-1]]
    return (
        seed_starts,
        seeds[seed_starts].view(np.int64),
        window_starts[bounds[:-1]],
        window_starts[bounds[1:] - 1],
    )


def _build_keyed_batch(
    batch: pa.RecordBatch, row_idx: np.ndarray, **columns: object
) -> pa.RecordBatch:
    """Build a batch from the key columns of the selected rows, followed by ``columns``."""
    return pa.record_batch({name: batch[name].take(row_idx) for name in KEY} | columns)


def _find_shared_seeds(documents: DataFrame, passages: PassageDedupConfig) -> DataFrame:
    """Return the ``positions`` of potentially duplicated seeds for each document that has any."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, chunk in iter_chunks(batch["text"]):
                words = WordIndex(chunk)
                seed_starts, seeds, _, _ = _choose_seeds(
                    words, words.hashes(), passages
                )
                text_idx = words.text_numbers()[seed_starts]
                positions = (seed_starts - words.bounds[text_idx]).astype(np.int32)
                yield _build_keyed_batch(
                    batch, first_row + text_idx, position=positions, seed=seeds
                )

    def drop_singleton_seeds(
        blocks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            # Keep the first and last rows, since they may have duplicates in adjacent blocks.
            is_same_seed = np.pad(
                np.diff(block["seed"].to_numpy()) == 0, 1, constant_values=True
            )
            yield block.filter(is_same_seed[:-1] | is_same_seed[1:])

    texts = documents.select(*KEY, utf8("text").alias("text"))
    seeds = materialize(texts.mapInArrow(extract_seeds, _SEED_SCHEMA), "seeds")
    shared_seeds = _sort_suffixes(seeds, "seed").mapInArrow(
        drop_singleton_seeds, _SEED_SCHEMA
    )
    return shared_seeds.groupBy(KEY).agg(collect_set("position").alias("positions"))


def _encode_word_sequences(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
) -> pa.Array:
    """Encode word code sequences as binary values, reading forwards or backwards from ``starts``."""
    offsets = lengths_to_offsets(lengths)
    relative_positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    values = codes[np.repeat(starts, lengths) + step * relative_positions]
    byte_offsets = (offsets * codes.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], passages: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each seed listed in ``positions`` with the words after and before it in its windows."""
    for batch in batches:
        for first_row, chunk in iter_chunks(batch["text"]):
            words = WordIndex(chunk)
            hashes = words.hashes()
            positions = batch["positions"].slice(first_row, len(chunk))
            candidate_starts = np.repeat(
                words.bounds[:-1], positions.value_lengths().to_numpy()
            )
            candidate_starts += positions.flatten().to_numpy()

            seed_columns = _choose_seeds(words, hashes, passages)
            is_candidate = np.isin(seed_columns[0], candidate_starts)
            seed_starts, seeds, first_window, last_window = (
                column[is_candidate] for column in seed_columns
            )
            text_idx = words.text_numbers()[seed_starts]
            codes = hashes.astype(np.uint32)
            n_after = passages.slack - (seed_starts - last_window)
            yield _build_keyed_batch(
                batch,
                first_row + text_idx,
                position=(seed_starts - words.bounds[text_idx]).astype(np.int32),
                seed=seeds,
                words_after=_encode_word_sequences(
                    codes, seed_starts + passages.seed_words, n_after, 1
                ),
                words_before=_encode_word_sequences(
                    codes, seed_starts - 1, seed_starts - first_window, -1
                ),
            )


def _to_padded_matrix(sequences: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word code sequences as rows of a zero-padded matrix, along with their lengths."""
    padded = np.array(sequences.to_pylist(), f"S{4 * width}")
    return (
        padded.view(np.uint32).reshape(-1, width),
        pc.binary_length(sequences).to_numpy() // 4,
    )


def _group_by_common_prefix(seeds: np.ndarray, sorted_codes: np.ndarray) -> np.ndarray:
    """Group sorted rows by common prefix, comparing each with the previous row word by word.

    Column k holds a group id shared by adjacent rows with the same seed and first k words.
    """
    matches_previous = np.column_stack(
        [seeds[1:] == seeds[:-1], sorted_codes[1:] == sorted_codes[:-1]]
    )
    group_ids = np.zeros((len(seeds), matches_previous.shape[1]), np.int64)
    np.cumsum(
        ~np.logical_and.accumulate(matches_previous, axis=1), axis=0, out=group_ids[1:]
    )
    return group_ids


def _hash_prefixes(matrix: np.ndarray, start_position: int) -> np.ndarray:
    """Return a matrix whose column k holds the hash of each row's first k words."""
    positions = np.arange(
        start_position, start_position + matrix.shape[1], dtype=np.uint64
    )
    return np.pad(
        np.cumsum(mix64(matrix + (positions << 32)), axis=1), ((0, 0), (1, 0))
    )


def _compute_corpus_ranks(block: pa.RecordBatch) -> np.ndarray:
    """Return each suffix's dense rank in corpus order. Duplicate rows share a rank."""
    ids = block["doc_id"]
    columns = [ids.is_null(), ids.fill_null(0), block["text_hash"], block["position"]]
    sort_keys = np.array([np.asarray(column, np.int64) for column in columns])
    order = np.lexsort(sort_keys[::-1])
    ranks = np.zeros(len(block), np.int64)
    ranks[order[1:]] = np.cumsum(np.diff(sort_keys[:, order]).any(axis=0))
    return ranks


def _compare_blocks(
    blocks: Iterator[pa.RecordBatch], passages: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        yield from _compare_block(block, passages)


def _compare_block(
    block: pa.RecordBatch, passages: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated word ranges and unresolved boundary windows of one suffix array block.

    Two windows are equal if their seeds match, as do all their words to the right and to the left.
    Left matches are found by comparing adjacent rows after sorting by ``words_before``.
    """
    seeds = block["seed"].to_numpy()
    positions = block["position"].to_numpy()
    slack, n_rows = passages.slack, len(block)
    after, n_after = _to_padded_matrix(block["words_after"], slack)
    before, n_before = _to_padded_matrix(block["words_before"], slack)
    right_groups = _group_by_common_prefix(seeds, after)
    left_order = np.lexsort([before.view(f"S{4 * slack}").ravel(), seeds])
    left_groups = np.empty_like(right_groups)
    left_groups[left_order] = _group_by_common_prefix(
        seeds[left_order], before[left_order]
    )

    seed_offsets = np.arange(slack + 1)
    row_idx, n_left = np.nonzero(
        (seed_offsets <= n_before[:, None]) & (slack - seed_offsets <= n_after[:, None])
    )
    n_right = slack - n_left
    starts = (positions[row_idx] - n_left).astype(np.int32)
    right_group = right_groups[row_idx, n_right]
    representatives, group_ids = factorize_keys(
        (n_left * n_rows + left_groups[row_idx, n_left]) * n_rows + right_group
    )
    ranks = _compute_corpus_ranks(block)[row_idx]
    min_rank = np.full(len(representatives), n_rows)
    max_rank = np.zeros(len(representatives), np.int64)
    np.minimum.at(min_rank, group_ids, ranks)
    np.maximum.at(max_rank, group_ids, ranks)
    is_duplicate = ranks > min_rank[group_ids]

    def build_match_batch(
        first: np.ndarray, last: np.ndarray, is_copy: bool, *boundary_key
    ) -> pa.RecordBatch:
        seed, context_hash = boundary_key or [pa.nulls(len(first), pa.int64())] * 2
        return _build_keyed_batch(
            block,
            row_idx[first],
            first_word=starts[first],
            end_word=starts[last] + passages.min_words,
            is_copy=np.full(len(first), is_copy),
            seed=seed,
            open=context_hash,
        )

    # A suffix's windows all overlap at its seed, and are ordered from right to left.
    for is_copy, mask in (
        (False, (max_rank > min_rank)[group_ids] & ~is_duplicate),
        (True, is_duplicate),
    ):
        windows = np.flatnonzero(mask)
        bounds = find_run_boundaries(row_idx[windows])
        yield build_match_batch(windows[bounds[1:] - 1], windows[bounds[:-1]], is_copy)

    boundary = np.flatnonzero(
        ~is_duplicate
        & ((right_group == 0) | (right_group == right_groups[-1, n_right]))
    )
    boundary = boundary[factorize_keys(group_ids[boundary])[0]]
    context_hash = (
        _hash_prefixes(before, 1)[row_idx, n_left]
        + _hash_prefixes(after, slack + 1)[row_idx, n_right]
    )
    yield build_match_batch(
        boundary,
        boundary,
        False,
        seeds[row_idx[boundary]],
        context_hash[boundary].view(np.int64),
    )


def _resolve_boundary_matches(matches: DataFrame) -> DataFrame:
    """Resolve matches at block boundaries by comparing the earliest occurrence from each block.

    Rows that are already resolved pass through unchanged, each in its own window partition.
    """
    is_unresolved = col("open").isNotNull()
    sort_key = struct(document_sort_key(), "first_word")
    window_spec = Window.partitionBy(
        "seed", coalesce("open", xxhash64(*KEY, "first_word"))
    )
    earliest = F.min(sort_key).over(window_spec)
    latest = F.max(sort_key).over(window_spec)
    resolved_flags = {
        "is_repeated": ~is_unresolved | (earliest < latest),
        "is_copy": col("is_copy") | is_unresolved & (sort_key > earliest),
    }
    return matches.withColumns(resolved_flags).where("is_repeated")


def _remove_duplicate_spans(text: Column, ranges: Column) -> Column:
    spark_type = DataType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, batch_ranges in batches:
            for first_row, chunk in iter_chunks(texts):
                words, chunk_ranges = (
                    WordIndex(chunk),
                    batch_ranges.slice(first_row, len(chunk)).to_pylist(),
                )
                results = [
                    _remove_spans_from_text(words, i, spans or [])
                    for i, spans in enumerate(chunk_ranges)
                ]
                yield pa.array(results, arrow_type)

    return arrow_udf(remove_spans, spark_type)(text, ranges)


def _remove_spans_from_text(
    words: WordIndex, text_idx: int, ranges: list[dict]
) -> tuple:
    """Remove each duplicate span and the whitespace after it, or before it if the span ends the text."""
    repeated = merge_ranges((r["first_word"], r["end_word"]) for r in ranges)
    removed = merge_ranges(
        (r["first_word"], r["end_word"]) for r in ranges if r["is_copy"]
    )
    n_words = int(words.counts[text_idx])
    new_text = None
    if removed:
        text_start = words.text_starts[text_idx]
        text_end = words.text_starts[text_idx + 1] - 1
        word_starts = np.append(
            words.starts[words.bounds[text_idx] : words.bounds[text_idx + 1]], text_end
        )
        offsets = [text_start, *word_starts[np.ravel(removed)], text_end]
        retained = b"".join(
            words.data[start:end] for start, end in zip(offsets[0::2], offsets[1::2])
        )
        new_text = (
            retained.rstrip() if removed[-1][1] == n_words else retained
        ).decode(errors="replace")
    n_repeated, n_removed = (
        sum(end - start for start, end in spans) for spans in (repeated, removed)
    )
    return new_text, n_words, n_repeated, n_removed, words.spans(text_idx, removed)
