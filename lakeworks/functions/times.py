"""Helpers for ``timestamp_ntz`` values. Results are independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    day,
    expr,
    floor,
    lit,
    month,
    regexp_extract,
    timestamp_add,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

from lakeworks.functions.text import is_full_match

SQL_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Timestamp formats found in exports. Slash-separated dates are month-first.
MIXED_FORMATS = (SQL_FORMAT, ISO_FORMAT, "MM/dd/yyyy HH:mm", "dd-MMM-yyyy HH:mm")

_UNIX_EPOCH = datetime(1970, 1, 1)

# Spark would accept year 0000, which exports use as a placeholder and Python cannot represent.
_YEAR = r"(?!0000)\d{4}"
_TWO_DIGIT_FIELDS = ("MM", "dd", "HH", "mm", "ss")
_FIELD_PATTERNS = {"yyyy": _YEAR, "MMM": "[A-Za-z]{3}"} | dict.fromkeys(
    _TWO_DIGIT_FIELDS, r"\d\d"
)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would depend on the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Build a microsecond-precision interval literal, comparable with a timestamp difference."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_ntz_literal(_UNIX_EPOCH)
    )


def from_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to a ``timestamp``."""
    return timestamp_seconds(
        (timestamp - timestamp_ntz_literal(_UNIX_EPOCH)).cast("decimal(20,6)")
    )


def parse_timestamp(text: Column, formats: Sequence[str] = MIXED_FORMATS) -> Column:
    """Parse a timestamp using the first format that succeeds, or return null."""
    # Each failed parse throws a costly Java exception; the regex pre-check avoids most of them.
    attempts = [
        when(
            is_full_match(text, _format_to_regex(fmt)), _try_parse_timestamp(text, fmt)
        )
        for fmt in formats
    ]
    return coalesce(*attempts)


def _try_parse_timestamp(text: Column, time_format: str) -> Column:
    if time_format in (SQL_FORMAT, ISO_FORMAT):
        return text.try_cast("timestamp_ntz")
    # Spark's only non-throwing parser for other formats is time-zone-aware, so parse as UTC.
    return to_utc_ntz(try_to_timestamp(concat(text, lit("Z")), lit(f"{time_format}X")))


def _format_to_regex(time_format: str) -> str:
    """Build a regex that matches every string in the given datetime format."""

    def token_to_regex(token: re.Match) -> str:
        if token["quoted"]:
            return re.escape(token["quoted"])
        if token["letter"]:
            return _FIELD_PATTERNS.get(token[0], ".*")
        return {"[": "(?:", "]": ")?"}.get(token[0], re.escape(token[0]))

    return re.sub(
        r"'(?P<quoted>[^']+)'|(?P<letter>[A-Za-z])(?P=letter)*|.",
        token_to_regex,
        time_format,
    )


def leading_date(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, or return null if it is missing or invalid."""
    return regexp_extract(text, rf"\A{_YEAR}-\d\d-\d\d", 0).try_cast("date")


def elapsed_hours(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(20,6)").cast("double") / 3600


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from year 1."""
    seconds = (timestamp - timestamp_ntz_literal(datetime.min)).cast("bigint")
    return floor(seconds / _to_whole_seconds(width))


def time_bucket_start(timestamp: Column, width: timedelta) -> Column:
    """Return the start of the timestamp's fixed-width bucket."""
    seconds = time_bucket_index(timestamp, width) * _to_whole_seconds(width)
    return timestamp_add("SECOND", seconds, timestamp_ntz_literal(datetime.min))


def _to_whole_seconds(width: timedelta) -> int:
    if width < timedelta(seconds=1):
        raise ValueError(f"a slot must be at least one second wide, not {width}")
    return width // timedelta(seconds=1)


def date_partition_columns(timestamp: Column) -> dict[str, Column]:
    """Derive the ``year``, ``month`` and ``day`` partition columns from a timestamp."""
    partition_date = timestamp.cast("date")
    return {
        "year": year(partition_date),
        "month": month(partition_date),
        "day": day(partition_date),
    }
