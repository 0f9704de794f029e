import random
import re

import pytest
from pyspark.sql.functions import avg

from lakeworks.llm.mixing import MixConfig, mix_documents, plan_mix
from lakeworks.llm.queries import MIX_CONFIG, source_mix
from tests.llm.corpus import documents, split, read_stored_rows
from tests.support import assert_rows, physical_plan, rows


def reference_targets(sizes):
    """Allocate the budget by weight, redistributing the excess from sources over their cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        over_cap = [source for source in shares if shares[source] > 2 * sizes[source]]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(plan_df, corpus):
    doc_sizes = {}
    for _, text, source in corpus:
        doc_sizes.setdefault(source, []).append(len(split(text)))
    targets = reference_targets(
        {source: sum(sizes) for source, sizes in doc_sizes.items()}
    )
    plan_rows = plan_df.collect()
    assert len(plan_rows) == len(corpus)
    for source, sizes in doc_sizes.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert all(row.target == pytest.approx(targets[source]) for row in source_rows)
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert {row.source_size for row in source_rows} == {sum(sizes)}
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(sizes) / 2 + 1e-6
        )


def test_mix_meets_source_targets_regardless_of_row_order(spark):
    rng = random.Random(6)
    sources = ["hot"] * 6 + ["B", "a", "é", "", None, "z", "z"]
    corpus = [(n, "w " * rng.randrange(90), rng.choice(sources)) for n in range(1500)]
    corpus += [(None, None, "void"), (2000, "", "void"), (2001, "w " * 20_000, "a")]
    plan_df = plan_mix(documents(spark, corpus), MIX_CONFIG)
    assert_meets_targets(plan_df, corpus)
    assert_rows(
        plan_mix(documents(spark, corpus[::-1], partitions=7), MIX_CONFIG), plan_df
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(plan_df)
    )

    mixed_df = mix_documents(documents(spark, corpus), MIX_CONFIG).select(
        "doc_id", "copy_no"
    )
    copies = rows(plan_df.select("doc_id", "copies"))
    assert_rows(
        mixed_df, [(doc_id, n + 1) for doc_id, count in copies for n in range(count)]
    )


def test_sampling_rate_matches_inclusion_probability(spark):
    corpus = [(n, "w " * (1 + 2 * (n % 2)), "s") for n in range(12_000)] + [
        (-1, "w", "unnamed")
    ]
    config = MixConfig({"s": 1}, budget=1.25, priority=lambda size: size)
    plan_df = plan_mix(documents(spark, corpus), config)
    by_size = (
        plan_df.where("source = 's'")
        .groupBy("size")
        .agg(avg("inclusion"), avg("copies"))
    )
    for size, inclusion, copies in rows(by_size):
        assert inclusion == pytest.approx(size / 10, abs=1e-3)
        assert copies == pytest.approx(1 + inclusion, abs=0.015)
    assert_rows(plan_df.where("doc_id = -1").select("target", "copies"), [(0.0, 0)])


def test_targets_are_capped_when_budget_exceeds_source_caps(spark):
    plan_df = plan_mix(
        documents(spark, [(1, "a b", "s"), (2, "c", "t")]), MixConfig([1], budget=9)
    )
    assert_rows(plan_df.select("doc_id", "target", "taken"), [(1, 4.0, 4), (2, 2.0, 2)])


def test_sample_corpus_meets_targets(spark, sample_data):
    corpus = read_stored_rows(sample_data, "documents", "doc_id", "text", "source")
    assert_meets_targets(source_mix(spark, sample_data), corpus)


@pytest.mark.parametrize("weights", [[], {"s": -1}])
def test_rejects_empty_or_negative_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights)
