"""Parse and flatten work orders from nested API response bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, regexp_replace, when

from lakeworks.functions.numbers import sum_item_costs, array_length
from lakeworks.functions.times import ISO_FORMAT, parse_timestamp
from lakeworks.operators.nested import (
    explode_array,
    parse_valid_json_objects,
    with_json_object,
)
from lakeworks.operators.skew import repartition_small_scan
from lakeworks.quality.quarantine import quarantine_rows
from lakeworks.sources.files import read_json_documents
from lakeworks.sources.tables import read_table

# Read qty as a string and cast it later; reading it as an integer would truncate fractional values.
RESPONSE_FIELDS = """results: array<struct<
    work_order: struct<
        id: string,
        asset: struct<id: string, facility: string>,
        priority: string,
        opened_at: string,
        assigned_to: struct<user: string, team: string>>,
    parts: array<struct<sku: string, qty: string, unit_cost: double>>>>"""


def _explode_items(responses: DataFrame) -> DataFrame:
    exploded = explode_array(responses, col("document.results"), "item_pos", "item")
    return exploded.select("*", "item.*").drop("payload", "document", "item")


def extract_work_order_items(payloads: DataFrame) -> DataFrame:
    """Explode each valid ``payload`` into rows with ``item_pos``, ``work_order`` and ``parts``."""
    return _explode_items(parse_valid_json_objects(payloads, RESPONSE_FIELDS))


WORK_ORDER_ITEMS_SQL = """
SELECT payload_id, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_pos
FROM (
    SELECT payload_id,
        CASE WHEN json_valid(payload) THEN json_extract(payload, '$.results[*]') END AS items
    FROM work_order_payloads
)
"""


def _flatten(items: DataFrame) -> DataFrame:
    """Flatten each work order into one row with its part count and total parts cost."""
    opened_at_str = regexp_replace("work_order.opened_at", r"Z\z", "")
    return items.select(
        col("work_order.id").alias("work_order_id"),
        col("work_order.asset.id").alias("asset_id"),
        col("work_order.asset.facility").alias("facility"),
        col("work_order.priority").alias("priority"),
        parse_timestamp(opened_at_str, [ISO_FORMAT]).alias("opened_at"),
        col("work_order.assigned_to.user").alias("assigned_user"),
        array_length(col("parts")).alias("parts_count"),
        sum_item_costs(col("parts"), "qty", "unit_cost").alias("parts_total_cost"),
    )


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """Flatten the valid JSON strings in the ``payload`` column into one row per work order."""
    return _flatten(extract_work_order_items(payloads))


def flatten_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored responses into one row per work order, with its part count and cost."""
    return flatten_payloads(
        repartition_small_scan(read_table(spark, data_dir, "work_order_payloads"))
    )


FLAT_WORK_ORDERS_SQL = rf"""
SELECT item->>'$.work_order.id' AS work_order_id, item->>'$.work_order.asset.id' AS asset_id,
    item->>'$.work_order.asset.facility' AS facility, item->>'$.work_order.priority' AS priority,
    try_strptime(regexp_extract(item->>'$.work_order.opened_at',
        '^(\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d)Z?$', 1), '%Y-%m-%dT%H:%M:%S') AS opened_at,
    item->>'$.work_order.assigned_to.user' AS assigned_user,
    coalesce(json_array_length(item, '$.parts'), 0)::BIGINT AS parts_count,
    round(coalesce(list_sum([
        (part->>'qty')::BIGINT * (part->>'unit_cost')::DECIMAL(18, 6)
        FOR part IN json_extract(item, '$.parts[*]')]), 0), 2)::DOUBLE AS parts_total_cost
FROM ({WORK_ORDER_ITEMS_SQL})
"""


def validate_and_flatten(responses: DataFrame, output: str) -> DataFrame:
    """Validate and flatten a DataFrame of ``payload`` strings and source metadata columns.

    Parsed responses are written under ``output``. A payload that is not a single valid JSON object
    is quarantined there in full, and none of its work orders are loaded.
    """
    metadata_cols = responses.drop("payload").columns
    reason = when(isnull("payload"), "not_read").when(isnull("document"), "malformed")
    parsed = with_json_object(responses, RESPONSE_FIELDS)
    result = quarantine_rows(
        parsed, reason, output, [*metadata_cols, "document"], responses.columns
    )
    return _flatten(_explode_items(result.accepted))


def load_work_orders(spark: SparkSession, json_dir: str, output: str) -> DataFrame:
    """Flatten a directory of response bodies. Every ``.json`` file is accepted or quarantined."""
    return validate_and_flatten(read_json_documents(spark, json_dir), output)


def explode_work_order_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per work order part, with its position in the payload and its line cost."""
    items = extract_work_order_items(
        repartition_small_scan(read_table(spark, data_dir, "work_order_payloads"))
    )
    return explode_array(items, col("parts"), "part_pos", "part").select(
        "payload_id",
        "item_pos",
        "part_pos",
        col("work_order.id").alias("work_order_id"),
        "part.sku",
        col("part.qty").try_cast("bigint").alias("qty"),
        "part.unit_cost",
        (col("part.qty").try_cast("double") * col("part.unit_cost")).alias("line_cost"),
    )


EXPLODE_WORK_ORDER_PARTS_SQL = f"""
SELECT payload_id, item_pos, part_pos, item->>'$.work_order.id' AS work_order_id,
    part->>'sku' AS sku, (part->>'qty')::BIGINT AS qty, (part->>'unit_cost')::DOUBLE AS unit_cost,
    qty * unit_cost AS line_cost
FROM (
    SELECT *, unnest(json_extract(item, '$.parts[*]')) AS part,
        generate_subscripts(json_extract(item, '$.parts[*]'), 1) - 1 AS part_pos
    FROM ({WORK_ORDER_ITEMS_SQL})
)
"""
