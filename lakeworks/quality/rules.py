"""Define declarative data-quality rules and evaluate them into a single report."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from operator import ge, gt, lt
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    every,
    inline,
    lit,
    some,
    struct,
    try_divide,
    when,
)

from lakeworks.functions.numbers import fraction_where
from lakeworks.functions.text import is_full_match
from lakeworks.functions.times import elapsed_hours, timestamp_ntz_literal
from lakeworks.operators.columns import union_batches

_COMPARISONS = {"above": gt, "at_least": ge, "below": lt}


@dataclass(frozen=True, eq=False)
class Rule:
    """A rule that compares an aggregate ``metric`` over ``columns`` with a threshold."""

    name: str
    columns: tuple[str, ...]
    metric: Column
    threshold: float = 1.0
    must_be: Literal["above", "at_least", "below"] = "at_least"
    counts_distinct: bool = False

    def passes(self, metric: Column) -> Column:
        """Return whether ``metric`` satisfies the threshold. A null metric always fails."""
        return coalesce(_COMPARISONS[self.must_be](metric, self.threshold), lit(False))


def complete(column: str, threshold: float = 0.95) -> Rule:
    """Require the fraction of non-null values to be strictly above ``threshold``."""
    non_null_fraction = fraction_where(col(column).isNotNull())
    return Rule(f"{column}_complete", (column,), non_null_fraction, threshold, "above")


def unique(*columns: str) -> Rule:
    """Require ``columns`` to form a unique key."""
    metric = try_divide(count_distinct(struct(*columns)), count("*"))
    return Rule(f"{'_'.join(columns)}_unique", columns, metric, counts_distinct=True)


def allowed(column: str, values: Collection[object]) -> Rule:
    """Require every value in ``column`` to be one of ``values``. Nulls are not allowed."""
    return Rule(
        f"{column}_allowed", (column,), fraction_where(col(column).isin(*values))
    )


def in_range(
    name: str, column: str, lowest: float = float("-inf"), highest: float = float("inf")
) -> Rule:
    """Require every non-null value to be a number within the inclusive bounds."""
    numeric_value = col(column).try_cast("double")
    return _non_null_values_rule(name, column, numeric_value.between(lowest, highest))


def matches(column: str, pattern: str) -> Rule:
    """Require every non-null string to fully match a regular expression."""
    return _non_null_values_rule(
        f"{column}_pattern", column, is_full_match(col(column), pattern)
    )


def _non_null_values_rule(name: str, column: str, condition: Column) -> Rule:
    return Rule(name, (column,), try_divide(count_if(condition), count(column)))


def no_violations(name: str, columns: Sequence[str], violation: Column) -> Rule:
    """Require that no row matches ``violation``. Rows where it evaluates to null pass."""
    return Rule(name, tuple(columns), fraction_where(~violation.eqNullSafe(True)))


def fresh(column: str, as_of: datetime, max_age_hours: float = 24) -> Rule:
    """Require the latest timestamp to be strictly less than ``max_age_hours`` old at ``as_of``."""
    age = elapsed_hours(F.max(column), timestamp_ntz_literal(as_of))
    return Rule(f"{column}_fresh", (column,), age, max_age_hours, "below")


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``rule_name``, ``metric``, ``threshold`` and ``passed`` for each rule and group.

    A rule that cannot be evaluated, due to a missing column or empty input, fails with a null
    metric. All rules share one scan, except distinct counts: each gets its own scan so that only
    its key is shuffled.
    """
    if not rules or len({rule.name for rule in rules}) != len(rules):
        raise ValueError("give at least one rule, and give each its own name")
    rule_groups = [[rule for rule in rules if not rule.counts_distinct]]
    rule_groups += [[rule] for rule in rules if rule.counts_distinct]
    return union_batches(
        _evaluate_in_single_pass(df, group, by) for group in rule_groups if group
    )


def _evaluate_in_single_pass(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str]
) -> DataFrame:
    def build_result_struct(rule: Rule) -> Column:
        metric = (
            rule.metric if set(rule.columns) <= set(df.columns) else F.max(lit(None))
        )
        return struct(
            lit(rule.name).alias("rule_name"),
            metric.cast("double").alias("metric"),
            lit(float(rule.threshold)).alias("threshold"),
            rule.passes(metric).alias("passed"),
        )

    results = df.groupBy(*by).agg(
        array(*map(build_result_struct, rules)).alias("_results")
    )
    return results.select(*by, inline("_results"))


def summarize_rule_results(
    report: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's overall ``passed`` and comma-separated ``failed_rules`` in rule order."""
    failures = [
        when(some((col("rule_name") == rule.name) & ~col("passed")), rule.name)
        for rule in rules
    ]
    return report.groupBy(*by).agg(
        every("passed").alias("passed"), concat_ws(",", *failures).alias("failed_rules")
    )
