"""Row size estimation for deciding whether a DataFrame can be broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, zeroifnull
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from lakeworks.operators.columns import column

MAX_BROADCAST_BYTES = 64 * 2**20
NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def has_fixed_width(data_type: DataType) -> bool:
    """Return whether the type has a fixed byte width, checking struct fields recursively."""
    if isinstance(data_type, StructType):
        return all(has_fixed_width(field.dataType) for field in data_type)
    return not isinstance(data_type, (StringType, BinaryType, *NESTED_TYPES))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    byte_lengths = [
        zeroifnull(octet_length(column(field.name).cast("string")))
        for field in df.schema
        if isinstance(field.dataType, (StringType, BinaryType, *NESTED_TYPES))
    ]
    return sum(byte_lengths, start=lit(8 * (len(df.columns) + 1)).cast("bigint"))


def fits_in_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the in-memory size of ``df``, estimated in one scan, is within ``max_bytes``.

    Spark's own estimate is based on file sizes, so it can be far too low for compressed data.
    """
    return (df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0) <= max_bytes
