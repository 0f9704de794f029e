"""Text normalization and tokenization."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    trim,
    when,
)

# U+3000, the ideographic space, is the highest whitespace code point.
UNICODE_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Space, tab, line feed, vertical tab, form feed and carriage return separate words.
WORD_SEPARATORS = " \t\n\v\f\r"

# The regex for each equipment status. The first match wins.
STATUS_PATTERNS = {
    "operational": "^(op|operational)$",
    "degraded": "^degrad",
    "offline": "off",
}
UNKNOWN_STATUS = "unknown"


def null_if_in(text: Column, null_values: Iterable[str]) -> Column:
    """Replace text that exactly matches one of ``null_values`` with null."""
    return when(~text.isin(*null_values), text)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only U+0020."""
    return btrim(text, lit(UNICODE_WHITE_SPACE))


def normalize_email(
    text: Column, strip: Literal["spaces", "white_space"] = "spaces"
) -> Column:
    """Trim and lowercase an email address."""
    return lower({"spaces": trim, "white_space": strip_white_space}[strip](text))


def normalize_status(text: Column) -> Column:
    """Map free-form text such as ``OFF-LINE`` or ``O.P.`` to a canonical equipment status."""
    letters = regexp_replace(lower(text), "[^a-z]+", "")
    matches = [
        when(letters.rlike(pattern), status)
        for status, pattern in STATUS_PATTERNS.items()
    ]
    return coalesce(*matches, lit(UNKNOWN_STATUS))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire text, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def collapse_spaces(text: Column) -> Column:
    """Collapse each run of word separators to a single space and trim the result."""
    # Single spaces need no replacement. Skipping them is several times faster on ordinary prose.
    separator_pattern = (
        f"[{WORD_SEPARATORS}]{{2,}}|[{WORD_SEPARATORS.replace(' ', '')}]"
    )
    return trim(regexp_replace(text, separator_pattern, " "))


def split_words(text: Column) -> Column:
    """Split the text into an array of words, or return null if it has none."""
    return split(empty_to_null(collapse_spaces(text)), " ")
