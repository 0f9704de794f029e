"""Identifier masking and tokenization for non-production copies that remain joinable."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    repeat,
    right,
    sha2,
    unhex,
    when,
)

# The block size of SHA-256 and the two padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


@dataclass(frozen=True)
class MaskingPolicy:
    """Columns to keep, tokenize or mask. Mappings are from source to output column name.

    Columns not listed in the policy are dropped.
    """

    keep: Sequence[str] = ()
    tokenize: Mapping[str, str] = field(default_factory=dict)
    mask: Mapping[str, str] = field(default_factory=dict)


def mask_all_but_last(text: Column, visible_chars: int = 4) -> Column:
    """Mask all but the last ``visible_chars`` characters, or all of a text no longer than that."""
    suffix_length = when(length(text) > visible_chars, visible_chars).otherwise(0)
    return concat(
        repeat(lit("*"), length(text) - suffix_length), right(text, suffix_length)
    )


def hmac_token(spark: SparkSession, value: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of the value cast to a string. Nulls are preserved.

    The key is passed as data rather than as a literal, so it does not appear in query plans or
    event logs.
    """
    if not secret:
        raise ValueError("tokens need a secret")
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK_BYTES, b"\0")

    def xor_key(pad: int) -> Column:
        return spark.createDataFrame(
            pa.table({"key": [bytes(b ^ pad for b in key)]})
        ).scalar()

    inner_hash = sha2(
        concat(xor_key(_INNER_PAD), value.cast("string").cast("binary")), 256
    )
    return sha2(concat(xor_key(_OUTER_PAD), unhex(inner_hash)), 256)


def mask_columns(df: DataFrame, policy: MaskingPolicy, secret: str) -> DataFrame:
    """Apply the masking policy to ``df``. Equal values get the same token across tables."""
    token_columns = [
        hmac_token(df.sparkSession, col(name), secret).alias(output_name)
        for name, output_name in policy.tokenize.items()
    ]
    masked_columns = [
        mask_all_but_last(col(name)).alias(output_name)
        for name, output_name in policy.mask.items()
    ]
    return df.select(*policy.keep, *token_columns, *masked_columns)
