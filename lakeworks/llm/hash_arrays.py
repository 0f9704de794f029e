"""Read-only maps from 64-bit hashes to rows of counts, stored as memory-mapped sorted arrays.

The rows have low cardinality, so they are dictionary-encoded: a file stores each distinct row once,
and each entry in its sorted array is a hash whose low bits are replaced by the row index. Entries
are repeated as padding so that each sits at or just after its *bucket*, a position proportional to
its hash. A lookup therefore reads one memory location rather than twenty, and storage is under ten
bytes per key. Workers on a machine share the mapped pages and load only those they access.

A file starts with five 64-bit words (shard id, entry count, bucket count, row data size in words
and row index mask), followed by the entries and then the rows.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa

from lakeworks.llm.arrays import GOLDEN_RATIO_64, factorize_keys, mix64

_HEADER_WORDS = 5
_BUCKETS_PER_KEY = 1.2
_SEARCH_STEPS = (4, 2, 1)


def _hash_to_bucket(hashes: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    return ((hashes >> 32) * n_buckets >> 32).view(np.int64)


def encode_table(shard: int, keys: np.ndarray, values: np.ndarray) -> bytes:
    """Serialise a shard. ``keys`` must be unique, and ``values`` has shape (n_fields, n_keys)."""
    row_hashes = values[0]
    for field in values[1:]:
        row_hashes = mix64(row_hashes + GOLDEN_RATIO_64) + field
    unique_idx, row_ids = factorize_keys(np.ascontiguousarray(row_hashes))
    # Row 0 is all zeros and is the default for missing keys.
    rows = np.pad(values[:, unique_idx].T, ((1, 0), (0, 0)))
    row_mask = np.uint64(2 ** len(rows).bit_length() - 1)

    entries = np.sort(keys & ~row_mask | (row_ids + 1).view(np.uint64))
    n_buckets = int(len(entries) * _BUCKETS_PER_KEY) + 1
    shifts = np.maximum.accumulate(
        _hash_to_bucket(entries, n_buckets) - np.arange(len(entries))
    )
    entries = np.repeat(entries, np.diff(shifts, prepend=0) + 1)
    # Sentinels with the maximum hash value keep searches in bounds.
    sentinels = np.full(
        max(n_buckets - len(entries), 0) + sum(_SEARCH_STEPS) + 1, ~row_mask
    )
    header = [shard, len(entries) + len(sentinels), n_buckets, rows.size, row_mask]
    return b"".join([np.array(header, np.uint64), entries, sentinels, rows.tobytes()])


def _memory_map_file(path: Path) -> pa.Buffer:
    with pa.memory_map(str(path)) as file:
        return file.read_buffer()


def _read_header(file: pa.Buffer) -> np.ndarray:
    return np.frombuffer(file, np.int64, _HEADER_WORDS)


class MappedHashTable:
    """A hash table backed by a folder with one file per shard. Empty shards may have no file.

    All shards are addressed through one view that spans their mappings, so the number of array
    operations per lookup is independent of the shard count. Gaps between mappings are never read.
    """

    def __init__(self, folder: Path, n_fields: int, n_shards: int):
        empty_values = np.empty((n_fields, 0), np.uint64)
        files = [
            pa.py_buffer(encode_table(0, empty_values[0], empty_values))
        ] * n_shards
        for file in map(_memory_map_file, folder.glob("part-*")):
            files[_read_header(file)[0]] = file

        _, n_entries, n_buckets, row_words, row_masks = np.column_stack(
            [*map(_read_header, files)]
        )
        addresses, sizes = np.array([(file.address, file.size) for file in files]).T
        if any(sizes < 8 * (_HEADER_WORDS + n_entries + row_words)):
            raise OSError(f"a file in {folder} is cut off")
        offsets = addresses - addresses.min()
        buffer = pa.foreign_buffer(addresses.min(), (offsets + sizes).max(), files)

        self._words = np.frombuffer(buffer, np.uint64, buffer.size // 8)
        self._entries = offsets // 8 + _HEADER_WORDS
        self._rows = self._entries + n_entries
        self._n_homes = n_buckets.view(np.uint64)
        self._row_masks = row_masks.view(np.uint64)
        self._n_fields = n_fields

    def lookup(self, keys: np.ndarray, shards: np.ndarray | None = None) -> np.ndarray:
        """Return (n_fields, n_keys) values, 0 if missing. Shards default to ``keys % n_shards``."""
        shards = (keys % len(self._entries) if shards is None else shards).view(
            np.int64
        )
        row_masks = self._row_masks.take(shards)
        targets = keys & ~row_masks
        positions = self._entries.take(shards) + _hash_to_bucket(
            targets, self._n_homes.take(shards)
        )
        row_ids = self._first_at_least(targets, positions) ^ targets
        row_ids *= row_ids <= row_masks
        row_offsets = self._rows.take(shards) + row_ids.view(np.int64) * self._n_fields
        return self._words.take(row_offsets + np.arange(self._n_fields)[:, None])

    def _first_at_least(self, targets: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the first entry >= each target, searching forward from the given positions."""
        positions = self._advance(targets, positions)
        entries = self._words.take(positions)
        pending = np.flatnonzero(entries < targets)
        while len(pending):
            positions[pending] = self._advance(targets[pending], positions[pending] + 1)
            entries[pending] = self._words.take(positions[pending])
            pending = pending[entries[pending] < targets[pending]]
        return entries

    def _advance(self, targets: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Advance ``positions`` in place past smaller entries, using a bounded binary search."""
        for step in _SEARCH_STEPS:
            positions += step * (self._words[step - 1 :].take(positions) < targets)
        return positions
