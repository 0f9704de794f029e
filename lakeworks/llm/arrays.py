"""NumPy helpers for hashing and grouping inside a task."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# The glibc mallopt parameter IDs for M_TRIM_THRESHOLD and M_MMAP_THRESHOLD.
_TRIM_THRESHOLD, _MMAP_THRESHOLD = -1, -3


def reuse_freed_memory() -> None:
    """Let this worker retain up to 256 MB of freed memory instead of releasing it to the OS.

    Array operations constantly allocate and free megabytes, and every 4 KB page newly obtained
    from the OS causes a page fault.
    """
    if platform.libc_ver()[0] == "glibc":
        libc = ctypes.CDLL(None)
        libc.mallopt(_MMAP_THRESHOLD, 32 * 2**20)
        libc.mallopt(_TRIM_THRESHOLD, 256 * 2**20)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of ``width`` hashes, in order."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    boundaries = find_run_boundaries(sorted_values)
    return sorted_values[boundaries[:-1]], np.diff(boundaries)


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort non-negative 64-bit keys in ascending order.

    NumPy's ``sort`` is about three times as fast as ``argsort``, so each index is packed below the
    high bits of its key. The second sort only reorders keys that tie in those bits.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys.view(np.uint64) >> dropped_bits << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & 2**index_bits - 1).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")] if dropped_bits else order


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in ascending key order, and each element's group ID."""
    order = argsort_keys(keys)
    boundaries = find_run_boundaries(keys[order])
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.repeat(np.arange(len(boundaries) - 1), np.diff(boundaries))
    return order[boundaries[:-1]], group_ids


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label with its indices in ascending order. Labels must be non-negative."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    boundaries = find_run_boundaries(labels[order])
    for start, end in zip(boundaries[:-1], boundaries[1:]):
        yield int(labels[order[start]]), order[start:end]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))
