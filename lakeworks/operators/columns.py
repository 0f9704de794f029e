"""DataFrame-level helpers for column names, type casts and null handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from lakeworks.functions.numbers import nan_to_null


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def column(name: str | Column) -> Column:
    """Reference a column by its exact name, including dots. Column inputs are returned as is."""
    return col("`" + name.replace("`", "``") + "`") if isinstance(name, str) else name


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> DataFrame:
    """Return ``df`` if it has all the named columns, else raise :class:`MissingColumnsError`."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )
    return df


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how often it is referenced.

    The optimizer inlines a regular column's expression into every filter on it. Wrapping the
    expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*map(str.lower, df.columns))


def replace_nans_with_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return df.withColumns({name: nan_to_null(column(name)) for name in float_cols})


def fail_on_parse_error(raw: Column, parsed: Column, name: str) -> Column:
    """Return ``parsed``, failing the job if a non-null ``raw`` value could not be parsed."""
    message = concat(lit(f"unreadable {name}: "), raw.cast("string"))
    return coalesce(parsed, when(raw.isNotNull(), raise_error(message)))


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast columns by name. Invalid values become null, or raise an error if ``strict``."""
    casts = {
        name: column(name).try_cast(data_type) for name, data_type in types.items()
    }
    if strict:
        casts = {
            name: fail_on_parse_error(column(name), cast, name)
            for name, cast in casts.items()
        }
    return df.withColumns(casts)


def fill_nulls(
    df: DataFrame, fallbacks: Mapping[str, Sequence[Column | object]]
) -> DataFrame:
    """Fill nulls in each named column with its first non-null fallback expression or literal."""
    return df.withColumns(
        {
            name: coalesce(column(name), *map(lit, values))
            for name, values in fallbacks.items()
        }
    )


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).filter(lit(False)).select(*null_cols)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )
