"""Create and register tables and views in the Spark catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from lakeworks.sinks.tables import rebalance_for_write, build_overwrite_writer
from lakeworks.sources.paths import qualify_path


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def register_folder(
    spark: SparkSession,
    name: str,
    path: str,
    file_format: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Create or replace an external table over existing files without modifying them."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; replacing it would lose its data"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    options["path"] = qualify_path(spark, path)
    sql_params = {f"option_{i}": value for i, value in enumerate(options.values())}
    options_sql = ", ".join(
        f"`{option}` = :{param}" for option, param in zip(options, sql_params)
    )
    partition_sql = ", ".join(map(quoted, partition_by))
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) USING {file_format} "
        f"OPTIONS ({options_sql}) "
        + (f"PARTITIONED BY ({partition_sql})" if partition_sql else ""),
        {"name": name} | sql_params,
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def register_view(
    spark: SparkSession,
    name: str,
    source_table: str,
    column_exprs: Mapping[str, str],
    exclude_pattern: str,
) -> DataFrame:
    """Create or replace a view over an external table, using a SQL expression for each column.

    Unlike a table, a view can skip files: those whose name matches the regular expression
    ``exclude_pattern`` are never opened.
    """
    select_sql = ", ".join(
        f"{expr} AS {quoted(column)}" for column, expr in column_exprs.items()
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW IDENTIFIER(:name) AS SELECT {select_sql} "
        "FROM IDENTIFIER(:files) WHERE NOT _metadata.file_name RLIKE :excluded",
        {"name": name, "files": source_table, "excluded": exclude_pattern},
    )
    return spark.table(name)


def create_table_as(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: Sequence[str] = (),
    codec: str = "snappy",
) -> DataFrame:
    """Save ``df`` as a compressed Parquet table in the catalog, overwriting any existing table."""
    writer = build_overwrite_writer(
        rebalance_for_write(df, partition_by), path, partition_by
    )
    writer.saveAsTable(name, "parquet", compression=codec)
    return df.sparkSession.table(name)


def write_bucketed(
    df: DataFrame, name: str, path: str, key: str, num_buckets: int
) -> DataFrame:
    """Save ``df`` as a catalog table bucketed by ``key`` into ``num_buckets`` buckets.

    Tables with the same number of buckets are joined and aggregated on the key without a shuffle.
    A bucket is normally one file; an oversized bucket is written by several tasks.
    """
    bucketed_df = df.withColumn("_bucket", pmod(F.hash(key), lit(num_buckets)))
    rebalanced_df = rebalance_for_write(bucketed_df, ["_bucket"]).drop("_bucket")
    build_overwrite_writer(rebalanced_df, path).bucketBy(num_buckets, key).sortBy(
        key
    ).saveAsTable(name, "parquet")
    return df.sparkSession.table(name)
