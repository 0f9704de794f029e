import random

import numpy as np
import pytest
import xxhash

from lakeworks.llm import vantage_trees
from lakeworks.llm.components import connected_components
from lakeworks.llm.queries import near_duplicate_groups
from lakeworks.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, split, read_stored_rows
from tests.support import assert_rows, rows, table


def reference_simhash(text):
    words = split(text, lower=True)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups_of(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


def close_pairs(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force(corpus):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in corpus}
    min_ids = {}
    for group in groups_of(
        fingerprints.values(), close_pairs(set(fingerprints.values()), 4)
    ):
        min_ids |= dict.fromkeys(
            group, min(n for n, fp in fingerprints.items() if fp in group)
        )
    return [
        (doc_id, fingerprints[doc_id], min_ids[fingerprints[doc_id]])
        for doc_id, _ in corpus
    ]


def clustered_fingerprints(rng):
    """Generate one dense cluster, plus chains with steps on both sides of the Hamming threshold."""

    def flip_bits(value, bits, count):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    values = [flip_bits(0, range(0, 64, 5), rng.randrange(7)) for _ in range(250)]
    for _ in range(60):
        values.append(rng.getrandbits(64))
        for _ in range(6):
            values.append(
                flip_bits(values[-1], range(64), rng.choice([1, 3, 4, 4, 5, 7]))
            )
    return sorted({value - (value >> 63 << 64) for value in values})


@pytest.mark.parametrize(
    ("max_distance", "shard_size"), [(4, 150), (1, 10_000), (7, 10_000)]
)
def test_vantage_tree_components_match_brute_force(spark, max_distance, shard_size):
    values = clustered_fingerprints(random.Random(7))
    df = table(spark, "fingerprint bigint", [(value,) for value in values])
    edges = vantage_trees.build_similarity_edges(
        df, max_distance, shard_size, leaf_pairs=16
    )
    assert groups_of(values, rows(edges)) == groups_of(
        values, close_pairs(values, max_distance)
    )


def test_vantage_tree_prunes_most_pairs():
    points = np.random.default_rng(0).integers(-(2**63), 2**63, 30_000)
    leaves = vantage_trees._iter_leaves(
        points, np.zeros(len(points), int), 2**21 - 1, 4, 2**12
    )
    assert (
        sum(len(left) * len(right) for left, right in leaves) < 0.02 * len(points) ** 2
    )


def test_connected_components_on_long_chain_and_large_star(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(5000, n) for n in range(1000, 1200)]
        + [(-1, -1)]
    )
    labels = rows(
        connected_components(table(spark, "node bigint, other bigint", edges))
    )
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes) and len({label for _, label in labels}) == 3
    assert groups_of(nodes, labels) == groups_of(nodes, edges)


def test_edge_case_and_near_duplicate_texts_match_brute_force(spark):
    rng = random.Random(8)
    base = prose(rng, 300)
    texts = [f"{base} {prose(rng, n % 9)}" for n in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "a b c d",
        "a b c d e",
        prose(rng, 20_000),
    ]
    corpus = [*enumerate(texts), (7, texts[7])]
    actual = rows(find_near_duplicates(documents(spark, corpus)))
    assert sorted(
        (n, value % 2**64, min_id) for n, value, min_id in actual
    ) == sorted(brute_force(corpus))


def test_keeps_one_row_per_near_duplicate_group(spark):
    corpus = [
        (2, "a b c", "s"),
        (1, "A b c", "t"),
        (1, "A b c", "t"),
        (1, "A b c", "u"),
    ]
    corpus += [(None, "a b c"), (None, "other"), (None, "other")]
    corpus += [(1, "same id"), (9, ""), (8, None)]
    assert_rows(
        drop_near_duplicates(documents(spark, corpus)),
        [
            (1, "A b c", "t"),
            (None, "other", None),
            (1, "same id", None),
            (8, None, None),
        ],
    )


def test_sample_corpus_matches_brute_force(spark, sample_data):
    expected = brute_force(read_stored_rows(sample_data, "documents", "doc_id", "text"))
    expected_hex = [
        (doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected
    ]
    assert_rows(near_duplicate_groups(spark, sample_data), expected_hex)
