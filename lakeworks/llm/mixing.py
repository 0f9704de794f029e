"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 1.4 times its size contributes one full copy of every document, plus a
sample for the remaining 0.4. Each document has its own inclusion probability and is ranked by the
odds of a uniform random number divided by the odds of that probability. The lowest ranks form the
sample. The sample size is fixed in advance and, like the targets, is measured in words.

Only built-in expressions are used, and no text is shuffled. For a source of n documents, the cutoff
rank is found by searching about √n buckets and then the roughly √n ranks in one bucket, so no
task sorts a large source. The unpartitioned windows contain only one row per source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log1p,
    posexplode,
    regexp_count,
    row_number,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lakeworks.llm.documents import WORD, attach, or_empty
from lakeworks.workspace import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing. Document size is measured in words.

    ``weights`` maps sources to weights; unlisted sources get 0. A plain sequence is assigned
    cyclically to the sources in code point order, with the null source last. A total of ``budget``
    times the corpus size is allocated by weight. Each source is capped at ``max_copies`` times its
    size, and any excess is redistributed. A document's sampling probability is proportional to
    ``priority(size)``, which must be positive; the default slightly downweights short fragments.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    priority: Callable[[Column], Column] = log1p
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_copies) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of copies of each document in the mix. Requires a ``source`` column.

    Returns one row per document: ``doc_id``, ``source``, ``size``, the source's ``source_size`` and
    ``target``, the ``inclusion`` probability, ``copies``, and ``taken`` (words contributed).

    Each source is within half a document of its target. Sampling depends only on the seed and the
    row values. Null is treated as a regular source, documents without words are never selected,
    and duplicate rows are either all sampled or all skipped.
    """
    sizes = materialize(
        _measure_documents(documents, config, "doc_id"), "document_sizes"
    )
    planned = _with_copy_counts(sizes, _build_source_plans(sizes, config))
    selected_words = (col("copies") * col("size")).alias("taken")
    return planned.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "inclusion",
        "copies",
        selected_words,
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix described by :func:`plan_mix`: one row per copy, with a 1-based ``copy_no``.

    An existing ``copy_no`` column is overwritten.
    """
    plans = _build_source_plans(
        materialize(_measure_documents(documents, config), "document_sizes"), config
    )
    planned = _with_copy_counts(
        _measure_documents(documents, config, struct("*").alias("row")), plans
    )
    exploded = planned.select("row", posexplode(array_repeat(lit(0), "copies")))
    numbered_row = col("row").withField("copy_no", col("pos") + 1)
    return exploded.select(numbered_row.alias("row")).select("row.*")


def _measure_documents(
    documents: DataFrame, config: MixConfig, *extra_cols: Column | str
) -> DataFrame:
    random_bits = shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 12)
    sizes = documents.select(
        *extra_cols,
        col("source").cast("string").alias("source"),
        regexp_count(or_empty("text"), lit(WORD)).cast("bigint").alias("size"),
        ((random_bits + 0.5) / 2.0**52).alias("draw"),
    )
    return sizes.withColumn("priority", config.priority(col("size")))


def _get_source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    source = col("source")
    if isinstance(weights, Mapping):
        cases = [
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return coalesce(*cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return lit([float(value) for value in weights])[source_index % len(weights)]


def _allocate_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget across sources by weighted water-filling.

    Sources reach their caps in a known order. Each source gives a candidate level (words per unit
    of weight) by assuming that exactly the preceding sources are capped. The maximum is the true level.
    """
    weight = col("weight")
    cap = col("source_size") * config.max_copies
    by_capacity = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    preceding_rows = by_capacity.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = by_capacity.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def subtract_preceding(total: Column, value: Column) -> Column:
        return total - coalesce(F.sum(value).over(preceding_rows), lit(0))

    words_left = subtract_preceding(
        F.sum("source_size").over(all_rows) * float(config.budget), cap
    )
    weight_left = subtract_preceding(F.sum(weight).over(all_rows), weight)
    level = coalesce(F.max("level").over(all_rows), lit(0.0))
    return (
        sources.withColumn("weight", _get_source_weight(config.weights))
        .withColumn("level", when(weight > 0, try_divide(words_left, weight_left)))
        .withColumn("target", least(cap.cast("double"), level * weight))
    )


def _build_source_plans(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the target, number of full copies and sampling parameters for each source."""
    # Sum as decimal so the result does not depend on the order in which partial sums are merged.
    mass = F.sum((col("size") * col("priority")).cast("decimal(38, 9)")).cast("double")
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        mass.alias("mass"),
        ceil(sqrt(count("*"))).alias("buckets"),
    )
    whole_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    sample_words = col("target") - whole_copies * col("source_size")
    quotas = _allocate_source_targets(sources, config).select(
        "source",
        "source_size",
        "target",
        "buckets",
        whole_copies.alias("whole_copies"),
        sample_words.alias("sample_words"),
        coalesce(try_divide(sample_words, "mass"), lit(0.0)).alias(
            "inclusion_per_priority"
        ),
    )
    quotas = materialize(quotas, "source_quotas")
    cutoffs = materialize(
        _compute_rank_cutoffs(_with_ranks(sizes.filter("size > 0"), quotas)),
        "source_cutoffs",
    )
    return attach(quotas, cutoffs, ["source"])


def _with_ranks(sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add ``inclusion`` and the Pareto ``rank``, storing the odds ratio q as q / (1 + q).

    This preserves the ordering and bounds the rank between 0 (inclusion probability 1) and 1.
    """
    inclusion = col("inclusion")
    draw = col("draw")
    odds_numerator = draw * (1 - inclusion)
    odds_denominator = (1 - draw) * inclusion
    uncapped = col("priority") * col("inclusion_per_priority")
    return (
        attach(sizes, quotas, ["source"])
        .withColumn("inclusion", least(uncapped, lit(1.0)))
        .withColumn("rank", odds_numerator / (odds_numerator + odds_denominator))
    )


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find the ``cutoff`` rank that fills each source's sample quota, and whether it is inclusive.

    The cutoff is inclusive if at least half of the words at that rank fit in the remaining quota.
    """

    def find_cutoff_group(df: DataFrame, order_col: str) -> DataFrame:
        """Return the group that exhausts ``sample_words``, with the quota remaining before it."""
        totals = df.groupBy("source", "sample_words", order_col).agg(
            F.sum("size").alias("size")
        )
        prior_words = F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("size")
        remaining = totals.withColumn("sample_words", col("sample_words") - prior_words)
        return remaining.filter("0 < sample_words AND sample_words <= size")

    bucketed = ranked.withColumn("bucket", floor(col("rank") * col("buckets")))
    last_buckets = materialize(
        find_cutoff_group(bucketed, "bucket").drop("size"), "last_buckets"
    )
    candidates = attach(
        bucketed.drop("sample_words"), last_buckets, ["source", "bucket"], "inner"
    )
    return find_cutoff_group(candidates, "rank").select(
        "source",
        col("rank").alias("cutoff"),
        (2 * col("sample_words") >= col("size")).alias("takes_cutoff"),
    )


def _with_copy_counts(sizes: DataFrame, plans: DataFrame) -> DataFrame:
    rank, cutoff = col("rank"), col("cutoff")
    sampled = when(
        (rank < cutoff) | (rank == cutoff) & col("takes_cutoff"), 1
    ).otherwise(0)
    copies = when(col("size") > 0, col("whole_copies") + sampled).otherwise(0)
    return _with_ranks(sizes, plans).withColumn("copies", copies.cast("int"))
