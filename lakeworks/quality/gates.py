"""Fail-closed quality gates: a batch is promoted only if it passes every rule."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit

from lakeworks.operators.columns import union_batches
from lakeworks.quality.monitoring import record_alerts
from lakeworks.quality.rules import Rule, summarize_rule_results, evaluate_rules
from lakeworks.sinks.tables import (
    distinct_days,
    is_in_days,
    replace_days,
    overwrite_table,
)
from lakeworks.sinks.versioned import VersionedTable
from lakeworks.sources.files import read_table_or_empty
from lakeworks.workspace import materialize

# SQLSTATE prefixes for invalid values, type mismatches and errors raised by an expression.
_DATA_ERROR_SQLSTATE_PREFIXES = ("22", "42K09", "P0001")


def promote_if_valid(
    candidate: DataFrame,
    rules: Sequence[Rule],
    target: VersionedTable,
    gate_dir: str,
    audit_df: DataFrame | None = None,
) -> bool:
    """Publish a staged ``candidate`` as the target's next version if it passes every rule.

    Rules run against ``audit_df`` (such as a reconciliation report) if given, otherwise against the
    candidate. ``rule_results`` and ``alerts`` are written under ``gate_dir``. On failure, both the
    candidate and the target are left unchanged. Returns whether the candidate was published.
    """
    df_to_validate = candidate if audit_df is None else audit_df
    report = overwrite_table(
        evaluate_rules(df_to_validate, rules), f"{gate_dir}/rule_results"
    )
    message = format_string("promotion blocked by rule %s", "rule_name")
    failure_count = record_alerts(
        report.filter(~col("passed")), message, f"{gate_dir}/alerts"
    )
    if not failure_count:
        target.replace(candidate)
    return not failure_count


def promote_daily_batches(
    df: DataFrame, date_col: str, rules: Sequence[Rule], root: str, run_id: str
) -> DataFrame:
    """Validate each day's rows independently and write them to ``promoted`` or ``quarantined``.

    Returns each day's outcome and its row count in both tables. Days absent from ``df`` are left
    unchanged. A reprocessed day appears only in the table for its latest outcome. Rule results and
    alerts are partitioned by ``run_id``. If a rule's expression raises an error on a value, only
    the day containing that value is blocked.
    """
    results_path = f"{root}/rule_results/run={run_id}"
    try:
        report = overwrite_table(evaluate_rules(df, rules, [date_col]), results_path)
    except PySparkException as error:
        days = list(distinct_days(df, date_col)) if _is_data_error(error) else []
        if not days:
            raise
        partial_reports = (
            part
            for rule in rules
            for part in _evaluate_with_bisection(df, date_col, rule, days)
        )
        report = overwrite_table(union_batches(partial_reports), results_path)
    summary = summarize_rule_results(report, rules, [date_col])
    message = format_string(
        "load %s blocked by %s", col(date_col).cast("string"), "failed_rules"
    )
    record_alerts(
        summary.filter(~col("passed")), message, f"{root}/alerts/run={run_id}"
    )

    # Safe to collect: the summary has only one row per calendar day.
    passed_by_day = dict(summary.select(date_col, "passed").collect())
    result = summary.withColumnRenamed("passed", "promoted")
    for outcome, is_promoted in (("promoted", True), ("quarantined", False)):
        days = [day for day, passed in passed_by_day.items() if passed == is_promoted]
        replace_days(
            df.filter(is_in_days(date_col, days)),
            f"{root}/{outcome}",
            date_col,
            passed_by_day,
        )
        stored = read_table_or_empty(df.sparkSession, f"{root}/{outcome}", df.schema)
        counts = stored.groupBy(date_col).agg(count("*").alias(f"{outcome}_rows"))
        result = result.join(counts, date_col, "left")
    return result.fillna(0)


def _is_data_error(error: PySparkException) -> bool:
    return (error.getSqlState() or "").startswith(_DATA_ERROR_SQLSTATE_PREFIXES)


def _evaluate_with_bisection(
    df: DataFrame, date_col: str, rule: Rule, days: Sequence[date | None]
) -> Iterator[DataFrame]:
    """Evaluate a rule, bisecting ``days`` on data errors. Days that raise get a null metric."""
    batch = df.filter(is_in_days(date_col, days))
    try:
        yield materialize(evaluate_rules(batch, [rule], [date_col]), "rule_results")
    except PySparkException as error:
        if not _is_data_error(error):
            raise
        if len(days) == 1:
            yield evaluate_rules(
                batch, [replace(rule, metric=F.max(lit(None)))], [date_col]
            )
        else:
            for half in (days[0::2], days[1::2]):
                yield from _evaluate_with_bisection(df, date_col, rule, half)
