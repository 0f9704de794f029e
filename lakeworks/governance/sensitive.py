"""Detection and redaction of PII, credentials and card numbers in text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    inline,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    when,
)

from lakeworks.operators.columns import with_column_evaluated_once
from lakeworks.quality.quarantine import quarantine_rows
from lakeworks.sinks.tables import overwrite_table

# ASCII-only word boundaries. Java's \b also treats accented letters as word characters.
_START = r"(?<![A-Za-z0-9_])"
_END = r"(?![A-Za-z0-9_])"

# Email matches are anchored to the start of a run of these characters or the end of the previous
# match. This keeps the search linear; otherwise a long word would be rescanned from every letter.
_EMAIL_LOCAL_CHAR_PATTERN = r"[\p{L}0-9._+-]"

# The regex for each type of sensitive data, in redaction order.
SENSITIVE_PATTERNS = {
    "secret": r'(?i)(token|password|secret|api_key) ?= ?"[^"]+"',
    "email": rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR_PATTERN})){_EMAIL_LOCAL_CHAR_PATTERN}++@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}",
    "phone": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "ssn": _START + r"\d{3}-\d{2}-\d{4}" + _END,
    "card": _START + r"\d{16}" + _END,
    "ipv4": _START + r"\d{1,3}(\.\d{1,3}){3}" + _END,
}

# Each prefilter occurs in every match of its full pattern and is much cheaper to search for.
_PREFILTER_PATTERNS = {
    SENSITIVE_PATTERNS["secret"]: '= ?"',
    SENSITIVE_PATTERNS["email"]: "@",
    SENSITIVE_PATTERNS["ssn"]: r"-\d\d-",
    SENSITIVE_PATTERNS["card"]: r"\d\d\d\d\d",
    SENSITIVE_PATTERNS["ipv4"]: r"\.\d",
}


def count_matches(text: Column, pattern: str) -> Column:
    """Count non-overlapping matches, returning 0 for null text."""
    passes_prefilter = text.rlike(_PREFILTER_PATTERNS.get(pattern, ""))
    return (
        when(passes_prefilter, regexp_count(text, lit(pattern)))
        .otherwise(0)
        .cast("bigint")
    )


def redact(
    df: DataFrame, text_column: str, patterns: Mapping[str, str] = SENSITIVE_PATTERNS
) -> DataFrame:
    """Replace each match with a placeholder such as ``[EMAIL]``, and add ``redaction_count``.

    Patterns are applied to ``text_column`` in order, each to the output of the previous one.
    """
    redacted_df = df.withColumn("redaction_count", lit(0))
    for finding_type, pattern in patterns.items():
        redacted_text = regexp_replace(
            text_column, pattern, f"[{finding_type.upper()}]"
        )
        redacted_df = redacted_df.withColumn(
            "_found", count_matches(col(text_column), pattern)
        ).withColumns(
            {
                text_column: when(col("_found") > 0, redacted_text).otherwise(
                    col(text_column)
                ),
                "redaction_count": col("redaction_count") + col("_found"),
            }
        )
    return redacted_df.drop("_found")


def scan_and_quarantine(
    records: DataFrame,
    keys: Sequence[str],
    text_column: str,
    output_dir: str,
    patterns: Mapping[str, str] = SENSITIVE_PATTERNS,
) -> DataFrame:
    """Quarantine records that contain sensitive data, accept the rest, and return the findings.

    The stored findings contain ``finding_type`` and ``match_count`` per record, never the matched
    values. Each pattern is applied independently to the full text.
    """
    match_counts = [
        struct(
            lit(finding_type).alias("finding_type"),
            count_matches(col(text_column), pattern).alias("match_count"),
        )
        for finding_type, pattern in patterns.items()
    ]
    scanned_df = with_column_evaluated_once(
        records, "findings", array(*match_counts)
    ).withColumn(
        "findings", F.filter("findings", lambda finding: finding["match_count"] > 0)
    )
    result = quarantine_rows(
        scanned_df,
        array_join("findings.finding_type", ","),
        f"{output_dir}/records",
        accepted=records.columns,
        quarantined=[*records.columns, "findings"],
    )
    return overwrite_table(
        result.quarantined.select(*keys, inline("findings")), f"{output_dir}/findings"
    )
