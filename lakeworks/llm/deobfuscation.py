"""Restore obfuscated words, such as ``1d10t``, ``i d i o t`` or ``idiooot``.

Obfuscation is modelled as a noisy channel that replaces letters with homoglyphs, inserts separators
and repeats characters. Each byte therefore has several candidate decodings, each with a cost.
Viterbi decoding finds the path through this lattice that minimises the sum of those costs and the
negative log-likelihood under a character language model. All costs are in nats.

The model has a three-symbol context that resets at each word, so all paths converge after three
unambiguous bytes or one unambiguous word boundary. The *segments* between these points are
independent. Their paths are scored with vectorised operations, and a segment is skipped only if no
path costs less than the literal input. The result is the same as decoding the whole text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.arrays import lengths_to_offsets, find_run_boundaries
from lakeworks.llm.words import (
    NOT_SPACE,
    WordIndex,
    byte_class,
    iter_chunks,
    in_byte_class,
    map_texts,
    utf8,
)

# Common leetspeak characters and the letters each can represent.
HOMOGLYPHS = {
    b"0": b"o",
    b"1": b"il",
    b"2": b"z",
    b"3": b"e",
    b"4": b"a",
    b"5": b"s",
    b"6": b"g",
    b"7": b"t",
    b"8": b"b",
    b"9": b"g",
    b"@": b"a",
    b"$": b"s",
    b"!": b"i",
    b"|": b"il",
    b"+": b"t",
}

SUBSTITUTION_COST = 1.0
LITERAL_HOMOGLYPH_COST = 5.0
DOUBLING_COST = 6.0
ELONGATION_COST = 0.5
LETTER_SPACING_COST = 0.3
WORD_SPLIT_COST = 4.0

NGRAM_ORDER = 4
_SYMBOL_BITS = 5
_ALPHABET_SIZE = 2**_SYMBOL_BITS
_STATE_MASK = _ALPHABET_SIZE ** (NGRAM_ORDER - 1) - 1
_BOUNDARY_SYMBOL = 0
_EPSILON_SYMBOL = -1
_SEGMENT_CACHE_SIZE = 2**16
_MAX_CACHED_BYTES = 64
# Segments with more paths than this skip vectorised scoring and go straight to Viterbi decoding.
_MAX_SCORED_PATHS = 128
_SCORING_BATCH_SIZE = 2**13

# A lattice node combines a byte, a deletion cost and a literal cost (for not substituting a
# letter). None disables deletion or substitution, respectively.
_DELETION_COSTS = (
    None,
    WORD_SPLIT_COST,
    LETTER_SPACING_COST,
    DOUBLING_COST,
    ELONGATION_COST,
)
_SPLIT, _SPELLED_OUT, _DOUBLED, _STRETCHED = range(1, 5)
_LITERAL_COSTS = (None, 0.0, LITERAL_HOMOGLYPH_COST)
_PUNCTUATION, _INNOCENT, _SUSPECT = range(3)

_SEPARATOR = byte_class(rb"[\s.\-_*~]")
_VISIBLE_SEPARATOR = byte_class(rb"[.\-_*~]")
_HOMOGLYPH_BYTES = bytes(bytes([value]) in HOMOGLYPHS for value in range(256))
_DIGIT = byte_class(rb"[0-9]")
_LETTER = byte_class(rb"[a-z\x80-\xFF]")
_ASCII_LETTER = byte_class(rb"[a-z]")
# Other homoglyphs are treated as ordinary punctuation at the end of a word.
_OBFUSCATION_END_BYTES = byte_class(rb"[0-9@$]")
_LETTER_LIKE_BYTES = byte_class(rb"[a-z\x80-\xFF0-9@$!]")
_UTF8_CHAR_LENGTHS = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right")


def _byte_to_symbol(byte: int) -> int:
    """Map a-z to 1-26, non-ASCII bytes to 27-31, and all other bytes to the boundary symbol."""
    if byte >= 0x80:
        return 27 if byte >= 0xC0 else 28 + byte % 4
    return byte - ord("a") + 1 if _ASCII_LETTER[byte] else _BOUNDARY_SYMBOL


_SYMBOL_TABLE = bytes(map(_byte_to_symbol, range(256)))


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Fit a Witten-Bell smoothed character 4-gram model and return its negative log probabilities.

    The table has 32**4 entries regardless of corpus size. An empty corpus gives a uniform model.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_ALPHABET_SIZE**NGRAM_ORDER, np.int64)
        for batch in batches:
            for _, texts in iter_chunks(batch["text"]):
                symbols = _encode_symbols(b" ".join([*texts, b""]).lower())
                ngrams = [
                    symbols[i : len(symbols) - NGRAM_ORDER + 1 + i]
                    for i in range(NGRAM_ORDER)
                ]
                totals += np.bincount(_cells(ngrams), minlength=len(totals))
        nonzero_cells = np.flatnonzero(totals[1:]) + 1
        yield pa.record_batch({"cell": nonzero_cells, "count": totals[nonzero_cells]})

    texts = documents.select(utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(count_ngrams, "cell bigint, count bigint")
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_ALPHABET_SIZE**NGRAM_ORDER)
    counts[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

    probability = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE)
    for order in range(1, NGRAM_ORDER + 1):
        order_counts = counts.reshape(-1, *[_ALPHABET_SIZE] * order).sum(axis=0)
        n_types = np.maximum(np.count_nonzero(order_counts, axis=-1, keepdims=True), 1)
        probability = (order_counts + n_types * probability) / (
            order_counts.sum(axis=-1, keepdims=True) + n_types
        )
    neg_log_probs = -np.log(probability).astype(np.float32).ravel()
    neg_log_probs[_BOUNDARY_SYMBOL] = 0  # Consecutive boundaries count as one.
    return neg_log_probs


def deobfuscate_text(text: Column | str, character_model: np.ndarray) -> Column:
    """Return the most likely plain text, with ASCII lowercased. Null becomes an empty string."""
    broadcast_model = SparkSession.active().sparkContext.broadcast(character_model)

    def build_decoder():
        decoder = Decoder(broadcast_model.value)
        return lambda texts: [
            text.decode(errors="replace") for text in decoder.restore(texts)
        ]

    return map_texts(text, build_decoder, "string")


def _encode_symbols(data: bytes) -> np.ndarray:
    """Encode bytes as symbols, left-padded with boundaries so the first has a full context."""
    return np.frombuffer(
        bytes(NGRAM_ORDER - 1) + data.translate(_SYMBOL_TABLE), np.uint8
    )


def _cells(ngrams: Sequence[np.ndarray]) -> np.ndarray:
    """Return each n-gram's index in the model table, ignoring context before a word boundary."""
    cells = ngrams[0].astype(np.int32)
    for symbols in ngrams[1:-1]:
        cells = (cells << _SYMBOL_BITS | symbols) * (symbols != _BOUNDARY_SYMBOL)
    return cells << _SYMBOL_BITS | ngrams[-1]


def _build_candidates(
    observed: bytes, deletion_cost: float | None, literal_cost: float | None
) -> list[tuple[bytes, float]]:
    """Return the (decoding, cost) candidates for an observed byte, with the literal byte first."""
    candidates = [(observed, literal_cost or 0.0)]
    if literal_cost is not None:
        candidates += [
            (bytes([letter]), SUBSTITUTION_COST)
            for letter in HOMOGLYPHS.get(observed, b"")
        ]
    if deletion_cost is not None:
        candidates.append((b"", deletion_cost))
    return candidates


_CANDIDATES = [
    _build_candidates(bytes([value]), deletion_cost, literal_cost)
    for deletion_cost in _DELETION_COSTS
    for literal_cost in _LITERAL_COSTS
    for value in range(256)
]
_CANDIDATE_COUNTS = np.array([len(candidates) for candidates in _CANDIDATES])
_CANDIDATE_OFFSETS = lengths_to_offsets(_CANDIDATE_COUNTS)
_CANDIDATE_COSTS = np.array(
    [cost for candidates in _CANDIDATES for _, cost in candidates]
)
_CANDIDATE_SYMBOLS = np.array(
    [
        _SYMBOL_TABLE[decoded[0]] if decoded else _EPSILON_SYMBOL
        for candidates in _CANDIDATES
        for decoded, _ in candidates
    ],
    np.int8,
)


def _detect_letter_spacing(tokens: WordIndex) -> np.ndarray:
    """Return a mask of the separator bytes in runs of three or more single-character tokens."""
    values = np.frombuffer(tokens.data, np.uint8)
    second_char_pos = tokens.starts + _UTF8_CHAR_LENGTHS[values[tokens.starts]]
    is_single_char = (second_char_pos >= tokens.ends) | (
        values[second_char_pos] == ord("!")
    )
    joins_next = is_single_char & np.roll(is_single_char, -1)
    joins_next[tokens.bounds[1:][tokens.counts > 0] - 1] = False
    join_indices = np.flatnonzero(
        joins_next & (np.roll(joins_next, 1) | np.roll(joins_next, -1))
    )
    gap_edges = np.zeros(len(values), bool)
    gap_edges[tokens.ends[join_indices]] = gap_edges[
        tokens.starts[join_indices + 1]
    ] = True
    return np.logical_xor.accumulate(gap_edges)


def _get_deletion_cost_indices(
    data: bytes, spacing_mask: np.ndarray, word_breaks: np.ndarray
) -> np.ndarray:
    """Return each byte's index into ``_DELETION_COSTS``. ``word_breaks`` holds byte offsets."""
    values = np.frombuffer(data, np.uint8)
    cost_indices = in_byte_class(data, _SEPARATOR) * np.uint16(_SPLIT)
    cost_indices[spacing_mask] = _SPELLED_OUT

    # Within a word, a single character between two separators is enough to count as letter spacing.
    separators = np.flatnonzero(in_byte_class(data, _VISIBLE_SEPARATOR))
    word_idx = np.searchsorted(word_breaks, separators)
    encloses_char = (
        np.diff(separators) - 1 == _UTF8_CHAR_LENGTHS[values[separators[:-1] + 1]]
    )
    cost_indices[
        separators[
            np.isin(word_idx, word_idx[1:][encloses_char & (np.diff(word_idx) == 0)])
        ]
    ] = _SPELLED_OUT

    is_repeat = (values == np.roll(values, 1)) & (values < 0x80)
    repeat_pos = np.flatnonzero(is_repeat & in_byte_class(data, _LETTER_LIKE_BYTES))
    cost_indices[repeat_pos] = np.where(
        is_repeat[repeat_pos - 1] | is_repeat[repeat_pos + 1], _STRETCHED, _DOUBLED
    )
    return cost_indices


def _get_literal_cost_indices(
    data: bytes, spacing_mask: np.ndarray, word_breaks: np.ndarray
) -> np.ndarray:
    """Return each byte's index into ``_LITERAL_COSTS``. Keeping a number as is has no penalty."""
    homoglyph_pos = np.flatnonzero(in_byte_class(data, _HOMOGLYPH_BYTES))
    word_idx = np.searchsorted(word_breaks, homoglyph_pos)
    starts = word_breaks[word_idx - 1]
    ends = word_breaks[word_idx]

    def word_contains(
        positions: np.ndarray, search_from: np.ndarray = starts
    ) -> np.ndarray:
        return np.searchsorted(positions, search_from) < np.searchsorted(
            positions, ends
        )

    letters, digits = (
        np.flatnonzero(in_byte_class(data, table)) for table in (_LETTER, _DIGIT)
    )
    has_letters = word_contains(letters)
    is_number = (
        word_contains(digits)
        & ~has_letters
        & ~word_contains(np.flatnonzero(spacing_mask))
    )
    is_suspect = (
        word_contains(letters, homoglyph_pos)
        | in_byte_class(data, _OBFUSCATION_END_BYTES)[homoglyph_pos] & ~is_number
    )
    cost_indices = np.zeros(len(data), np.uint16)
    cost_indices[homoglyph_pos] = np.select(
        [is_suspect, has_letters], [_SUSPECT, _PUNCTUATION], _INNOCENT
    )
    return cost_indices


def _build_lattice_nodes(texts: Sequence[bytes]) -> tuple[WordIndex, np.ndarray]:
    """Return the lowercased word index and each byte's index into ``_CANDIDATES``."""
    tokens = WordIndex(texts, _LETTER_LIKE_BYTES, lower=True)
    data = tokens.data
    spacing_mask = _detect_letter_spacing(tokens)
    word_breaks = np.flatnonzero(~(in_byte_class(data, NOT_SPACE) | spacing_mask))
    cost_indices = _get_deletion_cost_indices(data, spacing_mask, word_breaks) * len(
        _LITERAL_COSTS
    )
    cost_indices += _get_literal_cost_indices(data, spacing_mask, word_breaks)
    # The padding spaces between and after the texts are always decoded literally.
    cost_indices[tokens.text_starts - 1] = cost_indices[tokens.text_starts[-1] :] = 0
    return tokens, cost_indices << 8 | np.frombuffer(data, np.uint8)


def _build_lattice(text: bytes) -> Iterator[list[tuple[bytes, float]]]:
    """Yield the (decoding, cost) candidates for each byte. An empty decoding is a deletion."""
    _, nodes = _build_lattice_nodes([text])
    return (_CANDIDATES[node] for node in nodes[1 : len(text) + 1].data)


class Decoder:
    """Deobfuscates texts using a model from :func:`fit_character_model`. Create one per task."""

    def __init__(self, character_model: np.ndarray):
        self._model = character_model
        self._decode_short = functools.lru_cache(_SEGMENT_CACHE_SIZE)(
            self._decode_stretch
        )

    def restore(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the most likely decoding of each text, with ASCII letters lowercased."""
        words, nodes = _build_lattice_nodes(texts)
        starts, ends, states = self._doubtful_stretches(words.data, nodes)
        text_indices = np.searchsorted(words.text_starts, starts, "right") - 1
        chunks_by_text = [[] for _ in texts]
        cursors = words.text_starts[:-1].tolist()
        for text_idx, start, end, state in zip(
            text_indices.data, starts.data, ends.data, states.data
        ):
            is_cacheable = end - start <= _MAX_CACHED_BYTES
            decode = self._decode_short if is_cacheable else self._decode_stretch
            decoded = decode(nodes[start:end].tobytes(), state)
            chunks_by_text[text_idx] += [words.data[cursors[text_idx] : start], decoded]
            cursors[text_idx] = end
        suffixes = (
            words.data[start:end] for start, end in zip(cursors, words.text_starts[1:])
        )
        return [
            b"".join([*chunks, suffix])[:-1]
            for chunks, suffix in zip(chunks_by_text, suffixes)
        ]

    def decode(self, text: bytes) -> bytes:
        """Decode a whole text byte by byte. Equivalent to :meth:`restore`, but much slower."""
        return self._viterbi([*_build_lattice(text), [(b" ", 0.0)]], _BOUNDARY_SYMBOL)[
            :-1
        ]

    def _decode_stretch(self, nodes: bytes, state: int) -> bytes:
        return self._viterbi(
            (_CANDIDATES[node] for node in memoryview(nodes).cast("H")), state
        )

    def _viterbi(
        self, lattice: Iterable[list[tuple[bytes, float]]], initial_state: int
    ) -> bytes:
        """Return the lowest-cost decoding. All paths must end in one state (n-gram context)."""
        neg_log_probs = self._model.data
        paths = {initial_state: (0.0, None)}
        for candidates in lattice:
            next_paths = {}
            for state, (path_cost, backpointer) in paths.items():
                for decoded, cost in candidates:
                    next_state = state
                    if decoded:
                        symbol = _SYMBOL_TABLE[decoded[0]]
                        cell = state << _SYMBOL_BITS | symbol
                        cost += neg_log_probs[cell]
                        next_state = cell & _STATE_MASK if symbol else _BOUNDARY_SYMBOL
                    cost += path_cost
                    if next_state not in next_paths or cost < next_paths[next_state][0]:
                        next_paths[next_state] = (cost, (backpointer, decoded))
            paths = next_paths

        [(_, backpointer)] = paths.values()
        reversed_output = []
        while backpointer:
            backpointer, decoded = backpointer
            reversed_output.append(decoded)
        return b"".join(reversed(reversed_output))

    def _doubtful_stretches(
        self, data: bytes, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte ranges and initial states of the segments that decoding may change."""
        branch_pos = np.flatnonzero(nodes > 0xFF)
        symbols = _encode_symbols(data).view(np.int8)

        # Collect the symbols after each branch point, until the next one or until paths converge.
        lookahead = []
        lengths = np.ones(len(branch_pos), np.int8)
        is_active, is_last = np.ones((2, len(branch_pos)), bool)
        for offset in range(1, NGRAM_ORDER):
            is_last &= ~(is_active & (nodes[offset:][branch_pos] > 0xFF))
            is_active &= is_last
            symbol = symbols[NGRAM_ORDER - 1 + offset :][branch_pos]
            lookahead.append(np.where(is_active, symbol, _EPSILON_SYMBOL))
            lengths += is_active
            is_active &= symbol != _BOUNDARY_SYMBOL

        first_idx = np.flatnonzero(np.roll(is_last, 1))
        last_idx = np.flatnonzero(is_last)
        starts = branch_pos[first_idx]
        ends = branch_pos[last_idx] + lengths[last_idx]
        nodes = nodes[branch_pos]
        states = (
            _cells([symbols[i:][starts] for i in range(NGRAM_ORDER)]) >> _SYMBOL_BITS
        )
        cumulative_log_paths = np.cumsum(np.log2(_CANDIDATE_COUNTS).take(nodes))[
            last_idx
        ]
        needs_decoding = np.diff(cumulative_log_paths, prepend=0) > np.log2(
            _MAX_SCORED_PATHS
        )
        segments_to_score = np.flatnonzero(~needs_decoding)
        for batch_start in range(0, len(segments_to_score), _SCORING_BATCH_SIZE):
            batch = segments_to_score[batch_start : batch_start + _SCORING_BATCH_SIZE]
            for improvable in self._beaten(
                nodes, lookahead, is_last, first_idx[batch], states[batch]
            ):
                needs_decoding[np.searchsorted(last_idx, improvable)] = True
        return starts[needs_decoding], ends[needs_decoding], states[needs_decoding]

    def _beaten(
        self,
        nodes: np.ndarray,
        lookahead: Sequence[np.ndarray],
        is_last: np.ndarray,
        branch_idx: np.ndarray,
        state: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the last branch indices of segments with a path cheaper than the literal one.

        All paths are enumerated from each segment's initial ``branch_idx`` and ``state``. A
        segment's paths stay contiguous in the arrays, with the literal path first.
        """
        cost = np.zeros(len(branch_idx))
        while len(branch_idx):
            node = nodes[branch_idx]
            counts = _CANDIDATE_COUNTS.take(node)
            parent = np.repeat(np.arange(len(branch_idx)), counts)
            shift = _CANDIDATE_OFFSETS.take(node) - lengths_to_offsets(counts)[:-1]
            candidate = np.arange(len(parent)) + shift[parent]
            branch_idx, state, cost = (
                branch_idx[parent],
                state[parent],
                cost[parent] + _CANDIDATE_COSTS[candidate],
            )
            for symbol in (
                _CANDIDATE_SYMBOLS[candidate],
                *(symbols[branch_idx] for symbols in lookahead),
            ):
                is_emitted = symbol != _EPSILON_SYMBOL
                cell = (state << _SYMBOL_BITS | symbol) * is_emitted
                cost += self._model.take(cell) * is_emitted
                state = (cell & _STATE_MASK) * (
                    symbol != _BOUNDARY_SYMBOL
                ) + state * ~is_emitted

            is_finished = is_last[branch_idx]
            finished = np.flatnonzero(is_finished)
            active = np.flatnonzero(~is_finished)
            last_idx = branch_idx[finished]
            total_cost = cost[finished]
            bounds = find_run_boundaries(last_idx)
            yield last_idx[
                total_cost < np.repeat(total_cost[bounds[:-1]], np.diff(bounds))
            ]
            branch_idx, state, cost = (
                branch_idx[active] + 1,
                state[active],
                cost[active],
            )
