"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row text_hash score size draw rank priority target copies fingerprint component digest seed "
    "positions ranges outcome found spans item_ids n_words n_tokens label verdict deliveries a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "ÉCOLE École   naïve 日本語 😀 İ \x00 a b",
    "<s> </s> <|endoftext|> ▁",
    "y" * 5000,
]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from tuples of document ID, text and optional source."""
    return table(spark, DOCUMENTS_SCHEMA, rows).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CONFLICTING_COLUMN_NAMES``, with its name as the value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def prose(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a string of ``n_words`` random words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def split(text: str | None, lower: bool = False) -> list[str]:
    """Tokenize on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text) if lower else text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return (text or "").encode().lower().decode()


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
