"""Export and read conversations as fine-tuning examples in JSON Lines format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, sort_array, struct, transform

from lakeworks.sinks.tables import write_table
from lakeworks.sources.files import read_json_lines

EXAMPLE_SCHEMA = "conv_id bigint, messages array<struct<role: string, content: string>>"

_TURN_ORDER = ("turn", "role", "text")


def export_conversations(turns_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON line per conversation, dropping turns with null fields.

    Turns are deduplicated before the shuffle. Each conversation is a single line, so its distinct
    turns must fit in memory for both the writing task and any reader.
    """

    def to_message(turn: Column) -> Column:
        return struct(turn["role"].alias("role"), turn["text"].alias("content"))

    valid_df = turns_df.select("conv_id", *_TURN_ORDER).dropna()
    sorted_turns = sort_array(collect_set(struct(*_TURN_ORDER)))
    examples_df = valid_df.groupBy("conv_id").agg(
        transform(sorted_turns, to_message).alias("messages")
    )
    write_table(examples_df, path, file_format="json")


def read_examples(spark: SparkSession, path: str) -> DataFrame:
    """Read exported examples as rows of ``conv_id`` and ``messages``."""
    return read_json_lines(spark, path, EXAMPLE_SCHEMA)
