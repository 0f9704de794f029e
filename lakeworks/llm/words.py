"""Vectorised word tokenisation using NumPy arrays over UTF-8 bytes.

Tasks split each Arrow batch into *chunks* of about one megabyte to limit memory use regardless of
batch size. Individual texts are never split: an oversized text gets its own chunk.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakeworks.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64
from lakeworks.llm.documents import or_empty

CHUNK_BYTES = 2**20
CHUNK_TEXTS = 2**12

# Word indices are zero-based, character offsets count code points in the original text, and end
# positions are exclusive.
SPANS_SCHEMA = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)

_LEADING_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` lookup table that maps matching bytes to 1 and others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def in_byte_class(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
    return np.frombuffer(data.translate(table), bool)


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes for use in tasks, treating null as empty."""
    return or_empty(text).cast("binary")


def iter_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(row_offset, chunk)`` for consecutive chunks of a :func:`utf8` column."""
    row_offset, chunk, chunk_bytes = 0, [], 0
    for value in texts:
        text = value.as_py()
        if chunk and (chunk_bytes + len(text) > max_bytes or len(chunk) == CHUNK_TEXTS):
            yield row_offset, chunk
            row_offset = row_offset + len(chunk)
            chunk = []
            chunk_bytes = 0
        chunk.append(text)
        chunk_bytes += len(text)
    if chunk:
        yield row_offset, chunk


def map_texts(
    text: Column | str,
    mapper_factory: Callable[[], Callable[[list[bytes]], Sequence]],
    result_type: str,
) -> Column:
    """Apply a function to a text column in chunks using an Arrow UDF.

    ``mapper_factory`` is called once per task and returns a function producing one value per text.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch in batches:
            for _, texts in iter_chunks(batch):
                yield pa.array(mapper(texts), arrow_type)

    return arrow_udf(evaluate, spark_type)(utf8(text))


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash per byte range. ``data`` needs 7 padding bytes after the last range."""
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    first_block = uint64_view[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_block + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        remaining_bytes = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LEADING_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]])
    return hashes


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open ranges and return them in ascending order."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


class WordIndex:
    """Byte offsets of the words (runs of word bytes) in a chunk, indexed across all its texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at ``data[text_starts[t]]`` and
    contains ``counts[t]`` words, starting at word ``bounds[t]``. ``lower`` lowercases ASCII only.
    """

    def __init__(
        self, texts: Sequence[bytes], word_bytes: bytes = NOT_SPACE, lower: bool = False
    ):
        data = b" ".join([b"", *texts, b" " * 7])
        self.data = data.lower() if lower else data
        self._inside = in_byte_class(self.data, word_bytes)
        word_boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words joined and surrounded by single spaces, and the offsets of the spaces."""
        buffer = np.frombuffer(self.data, np.uint8).copy()
        buffer[self.ends] = ord(" ")
        keep_mask = self._inside.copy()
        keep_mask[0] = keep_mask[self.ends] = True
        return buffer[keep_mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )

    def spans(self, text: int, ranges: Sequence[tuple[int, int]]) -> list[tuple]:
        """Convert word ranges in the text at index ``text`` to spans matching ``SPANS_SCHEMA``."""
        if not ranges:
            return []
        text_start, text_end = self.text_starts[text : text + 2]
        is_continuation_byte = (
            np.frombuffer(self.data, np.uint8)[text_start:text_end] >> 6 == 0b10
        )
        char_offsets = lengths_to_offsets(~is_continuation_byte)
        first_word, end_word = np.array(ranges).T
        start_char = char_offsets[
            self.starts[self.bounds[text] + first_word] - text_start
        ]
        end_char = char_offsets[
            self.ends[self.bounds[text] + end_word - 1] - text_start
        ]
        return list(
            zip(
                first_word.tolist(),
                end_word.tolist(),
                start_char.tolist(),
                end_char.tolist(),
            )
        )
