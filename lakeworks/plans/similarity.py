"""Similarity search over stored embeddings. The ``label`` column identifies the collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeworks.governance.access import select_grants
from lakeworks.retrieval.approximate import find_approximate_neighbours
from lakeworks.retrieval.search import nearest_permitted_vectors
from lakeworks.retrieval.vectors import is_valid_vector
from lakeworks.sources.tables import read_table

DIMENSIONS = 64


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows whose ``embedding`` is valid for similarity search."""
    return df.filter(is_valid_vector(col("embedding"), DIMENSIONS))


def search_authorized_vectors(
    queries: DataFrame, data_dir: str, top_k: int = 5
) -> DataFrame:
    """Return the ``top_k`` nearest vectors per role and query from authorized collections."""
    spark = queries.sparkSession
    vectors = filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    grants = read_table(spark, data_dir, "access_grants")
    neighbours = nearest_permitted_vectors(
        filter_valid_vectors(queries),
        vectors.withColumn("collection", col("label").cast("string")),
        select_grants(grants, "collection", "collection"),
        top_k,
    )
    return neighbours.select(
        "principal", "question_id", "hit_no", "vec_id", "similarity"
    )


def retrieve_similar_approx(
    spark: SparkSession, data_dir: str, top_k: int = 5
) -> DataFrame:
    """Find approximate nearest neighbours for each stored vector without comparing all pairs."""
    return find_approximate_neighbours(
        filter_valid_vectors(read_table(spark, data_dir, "embeddings")), top_k
    )
