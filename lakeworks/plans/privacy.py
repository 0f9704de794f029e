"""PII detection, redaction, masking and access control."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lakeworks.governance.access import (
    build_secure_view,
    tag_columns,
    build_tag_based_view,
)
from lakeworks.governance.masking import MaskingPolicy, mask_columns
from lakeworks.governance.sensitive import redact, scan_and_quarantine
from lakeworks.operators.skew import repartition_small_scan
from lakeworks.plans.customers import CURRENT_CUSTOMERS_SQL, read_customers
from lakeworks.sinks.tables import overwrite_table, write_table
from lakeworks.sources.tables import read_table
from lakeworks.workspace import new_temp_path

SECRET_VARIABLE = "LAKEWORKS_MASKING_SECRET"

_TOKEN_COLUMNS = {"customer_id": "customer_token", "email": "email_token"}
CUSTOMER_POLICY = MaskingPolicy(
    keep=("change_id", "sales_region"),
    tokenize=_TOKEN_COLUMNS,
    mask={"ssn": "ssn_masked"},
)
_ORDER_FACT_COLUMNS = (
    "order_total",
    "order_ts",
    "updated_at",
    "status",
    "sales_region",
    "product",
)
ORDER_POLICY = MaskingPolicy(
    keep=("order_id", *_ORDER_FACT_COLUMNS, "load_date"), tokenize=_TOKEN_COLUMNS
)

CUSTOMER_TAGS = {
    "sales_region": "public",
    "full_name": "contact",
    "email": "contact",
    "ssn": "pii",
}

# Plain versions of the sensitive-data regexes, for use in the SQL queries.
_SENSITIVE_DATA_PATTERNS = {
    "secret": r'(?i)(token|password|secret|api_key) ?= ?"[^"]+"',
    "email": r"[\p{L}0-9._+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "phone": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "ssn": r"\b\d{3}-\d{2}-\d{4}\b",
    "card": r"\b\d{16}\b",
    "ipv4": r"\b\d{1,3}(\.\d{1,3}){3}\b",
}


def detect_sensitive_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scan documents and customer notes, quarantine sensitive records and return the findings."""

    def read_text_records(
        table_name: str, key_column: str, text_column: str
    ) -> DataFrame:
        return read_table(spark, data_dir, table_name).select(
            lit(table_name).alias("source_table"),
            col(key_column).alias("record_id"),
            col(text_column).alias("text"),
        )

    documents = repartition_small_scan(read_text_records("documents", "doc_id", "text"))
    notes = read_text_records("customers_raw", "change_id", "notes").distinct()
    output = output or new_temp_path(spark, "sensitive_scan")
    keys = ["source_table", "record_id"]
    return scan_and_quarantine(documents.unionByName(notes), keys, "text", output)


DETECT_SENSITIVE_DATA_SQL = """
WITH texts AS (
    SELECT 'documents' AS source_table, doc_id AS record_id, text FROM documents
    UNION SELECT 'customers_raw', change_id, notes FROM customers_raw
)
""" + " UNION ALL ".join(
    f"""
SELECT source_table, record_id, '{finding_type}' AS finding_type,
    len(regexp_extract_all(text, '{pattern}')) AS match_count
FROM texts WHERE match_count > 0
""" for finding_type, pattern in _SENSITIVE_DATA_PATTERNS.items()
)


def redact_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace sensitive data with placeholders so the documents can be used for model training."""
    documents = repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return redact(documents, "text").withColumnRenamed("text", "redacted_text")


def redacted_sql(source_query: str) -> str:
    """Build SQL that redacts a query's ``text`` column and adds ``redaction_count``."""
    sql = f"SELECT *, 0 AS redaction_count FROM ({source_query})"
    for finding_type, pattern in _SENSITIVE_DATA_PATTERNS.items():
        sql = f"""
SELECT * REPLACE (
    redaction_count + coalesce(len(regexp_extract_all(text, '{pattern}')), 0) AS redaction_count,
    regexp_replace(text, '{pattern}', '[{finding_type.upper()}]', 'g') AS text)
FROM ({sql})
"""
    return sql


REDACT_DOCUMENTS_SQL = f"""
SELECT doc_id, text AS redacted_text, redaction_count FROM ({redacted_sql("FROM documents")})
"""


def mask_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Write masked copies of customers and orders, then count order rows per customer token.

    ``secret`` defaults to the ``LAKEWORKS_MASKING_SECRET`` environment variable.
    """
    secret = secret or os.environ.get(SECRET_VARIABLE)
    if not secret:
        raise ValueError(f"pass a secret or set {SECRET_VARIABLE}")
    output = output or new_temp_path(spark, "masked_copies")
    customers = read_customers(
        spark, data_dir, "change_id", "email", "ssn", "sales_region"
    )
    orders = read_table(spark, data_dir, "orders_raw")
    customers = overwrite_table(
        mask_columns(customers, CUSTOMER_POLICY, secret), f"{output}/customers"
    )
    orders = overwrite_table(
        mask_columns(orders, ORDER_POLICY, secret), f"{output}/orders"
    )
    order_counts = orders.groupBy("customer_token").agg(count("*").alias("order_rows"))
    customers_with_counts = customers.join(
        order_counts, "customer_token", "left"
    ).fillna(0, ["order_rows"])
    return customers_with_counts.select(
        "change_id",
        "customer_token",
        "email_token",
        "ssn_masked",
        "sales_region",
        "order_rows",
    )


def secure_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply row- and cell-level security to customers per role, nulling unauthorized cells."""
    return build_secure_view(
        read_customers(spark, data_dir, "sales_region", "email", "ssn"),
        read_table(spark, data_dir, "access_grants"),
        scope="sales_region",
        open_columns=["customer_id", "sales_region"],
        guarded_columns={"email": None, "ssn": "pii"},
    )


_PRINCIPAL_GRANTS_SQL = """
SELECT principal, list(grant_value) FILTER (grant_kind = 'rows') AS regions,
    list(grant_value) FILTER (grant_kind = 'cells') AS cells,
    list(grant_value) FILTER (grant_kind = 'tag') AS tags
FROM access_grants GROUP BY principal
"""

SECURE_CUSTOMER_VIEW_SQL = f"""
SELECT principal, customer_id, sales_region,
    CASE WHEN list_contains(cells, sales_region) THEN email END AS email,
    CASE WHEN list_contains(cells, sales_region) AND list_contains(tags, 'pii') THEN ssn END AS ssn
FROM ({CURRENT_CUSTOMERS_SQL}) JOIN ({_PRINCIPAL_GRANTS_SQL}) ON list_contains(regions, sales_region)
"""


def apply_tag_policy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write customers with column classification tags and apply tag-based access per role."""
    output = output or new_temp_path(spark, "tagged_customers")
    customers = read_customers(spark, data_dir, *CUSTOMER_TAGS, "updated_at")
    write_table(tag_columns(customers, CUSTOMER_TAGS), output)
    grants = read_table(spark, data_dir, "access_grants")
    return build_tag_based_view(spark.read.parquet(output), grants, ["customer_id"])


APPLY_TAG_POLICY_SQL = f"""
SELECT principal, customer_id,
    CASE WHEN list_contains(tags, 'public') THEN sales_region END AS sales_region,
    CASE WHEN list_contains(tags, 'contact') THEN full_name END AS full_name,
    CASE WHEN list_contains(tags, 'contact') THEN email END AS email,
    CASE WHEN list_contains(tags, 'pii') THEN ssn END AS ssn
FROM ({CURRENT_CUSTOMERS_SQL})
JOIN ({_PRINCIPAL_GRANTS_SQL}) ON list_has_any(tags, ['public', 'contact', 'pii'])
"""
