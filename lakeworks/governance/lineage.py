"""Row-level and dataset-level lineage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    md5,
    struct,
    to_json,
    unix_micros,
    xxhash64,
)

from lakeworks.functions.times import timestamp_ntz_literal
from lakeworks.operators.graphs import shortest_paths
from lakeworks.operators.joins import lookup_join, salted_join


def add_lineage_columns(
    file_source_df: DataFrame, run_no: int, ingested_at: datetime
) -> DataFrame:
    """Add the run number, given ingestion time and source file. The system clock is not used."""
    return file_source_df.withColumns(
        {
            "run_no": lit(run_no),
            "ingested_at": timestamp_ntz_literal(ingested_at),
            "source_file": col("_metadata.file_name"),
        }
    )


def direct_feeds(access_log: DataFrame) -> DataFrame:
    """Return lineage edges where a ``run_id`` read ``source`` and wrote a different ``target``.

    Reads and writes are deduplicated by run and dataset first, so the join yields no duplicates.
    """
    events = access_log.filter(col("outcome") == "allowed").dropna(
        subset=["run_id", "dataset"]
    )

    def select_accessed_datasets(action: str, alias: str) -> DataFrame:
        action_events = events.filter(col("event_name") == action)
        return action_events.select("run_id", col("dataset").alias(alias)).distinct()

    reads = select_accessed_datasets("read", "source")
    writes = select_accessed_datasets("write", "target")
    edges = salted_join(reads, writes, ["run_id"], sample_from=events)
    return edges.filter(col("source") != col("target"))


def find_upstream_datasets(edges: DataFrame) -> DataFrame:
    """Return all upstream datasets of each dataset, with minimum hop count and an origin flag."""
    derived_datasets = edges.select(
        col("target").alias("source"), lit(True).alias("_fed")
    ).distinct()
    return lookup_join(shortest_paths(edges), derived_datasets, ["source"]).select(
        col("target").alias("dataset"),
        col("source").alias("upstream_dataset"),
        "hops",
        col("_fed").isNull().alias("is_origin"),
    )


def compute_table_digest(df: DataFrame) -> str:
    """Compute an order-independent digest of a table's rows."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20,0)")
    return df.agg(md5(concat_ws(" ", count("*"), F.sum(row_hash)))).first()[0]


def compute_file_metadata_digest(spark: SparkSession, path: str) -> str:
    """Compute a digest of file paths, sizes and modification times without opening the files."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return compute_table_digest(
        files.select("path", "length", unix_micros("modificationTime"))
    )
