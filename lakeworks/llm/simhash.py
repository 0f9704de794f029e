"""Near-duplicate document detection with SimHash (Charikar, 2002).

Each text is hashed to a 64-bit fingerprint before any shuffle. Fingerprints are deduplicated before
the similarity search, so exact copies add no search cost. See :mod:`lakeworks.llm.vantage_trees`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakeworks.llm.components import connected_components
from lakeworks.llm.documents import (
    attach,
    get_min_key_per_group,
    key_columns,
    select_documents_by_key,
)
from lakeworks.llm.vantage_trees import SHARD_SIZE, build_similarity_edges
from lakeworks.llm.words import WordIndex, map_texts
from lakeworks.workspace import materialize

HASH_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Documents match if their Hamming distance is at most ``max_distance``.

    ``shard_size`` caps the number of fingerprints one task searches. It does not affect results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    shard_size: int = SHARD_SIZE


def fingerprint(
    text: Column | str, shingle_words: int = SimHashConfig.shingle_words
) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return map_texts(
        text, lambda: partial(_compute_fingerprints, width=shingle_words), "bigint"
    )


def find_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    ``component_id`` is the minimum id in the document's connected component, or null if all of its
    ids are null. Null and empty texts have fingerprint 0 and are matched like any other text.
    """
    return _cluster_documents(documents, config).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the lowest id."""
    canonical_keys = get_min_key_per_group(
        _cluster_documents(documents, config), "component"
    )
    return select_documents_by_key(
        documents, materialize(canonical_keys, "group_keepers")
    )


def _cluster_documents(documents: DataFrame, config: SimHashConfig) -> DataFrame:
    fingerprint_col = fingerprint("text", config.shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(*key_columns(), fingerprint_col), "fingerprints"
    )
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least_id")
    )
    distinct = materialize(distinct, "distinct_fingerprints")

    edges = build_similarity_edges(distinct, config.max_distance, config.shard_size)
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = attach(distinct, labels, ["fingerprint"])
    clustered = labelled.dropna(subset="component")
    component_ids = clustered.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    clustered = attach(
        clustered.drop("least_id"),
        materialize(component_ids, "component_ids"),
        ["component"],
    )
    singletons = labelled.filter(col("component").isNull()).selectExpr(
        "fingerprint", "fingerprint AS component", "least_id AS component_id"
    )
    return attach(
        fingerprints,
        materialize(clustered.unionByName(singletons), "groups"),
        ["fingerprint"],
    )


def _compute_fingerprints(texts: Sequence[bytes], width: int) -> np.ndarray:
    words = WordIndex(texts, lower=True)
    joined_words, space_offsets = words.spaced()
    text_idx = words.text_numbers()
    starts = np.arange(len(text_idx))
    text_ends = words.bounds[text_idx + 1]
    is_shingle_start = (starts + width <= text_ends) | (
        starts == words.bounds[text_idx]
    )
    ends = np.minimum(starts + width, text_ends)[is_shingle_start]
    starts, text_idx = starts[is_shingle_start], text_idx[is_shingle_start]

    shingle_slices = map(
        slice, (space_offsets[starts] + 1).tolist(), space_offsets[ends].tolist()
    )
    digests = map(
        xxhash.xxh64_intdigest,
        map(joined_words.__getitem__, shingle_slices),
        repeat(HASH_SEED),
    )
    hashes = np.fromiter(digests, "<u8", len(starts))

    # Building a histogram for each of the eight bytes is cheaper than counting 64 bits separately.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(text_idx * 256 + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(text_idx, minlength=len(texts))[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
