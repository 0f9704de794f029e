"""Processing of gateway sensor messages, whose JSON schema varies by firmware version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lakeworks.functions.payloads import (
    coalesce_variants,
    get_json_type,
    coerce_to_number,
    get_value_if_type,
)
from lakeworks.functions.text import empty_to_null
from lakeworks.functions.times import ISO_FORMAT, parse_timestamp
from lakeworks.operators.nested import (
    flatten_structs,
    parse_valid_json_objects,
    with_json_object,
)
from lakeworks.quality.quarantine import (
    REASONS_COL,
    QuarantineResult,
    build_failure_reasons,
    quarantine_rows,
)
from lakeworks.sinks.layout import compact_files
from lakeworks.sinks.tables import write_table
from lakeworks.sources.evolution import read_evolved
from lakeworks.sources.files import read_json_lines, read_table_or_empty
from lakeworks.sources.tables import SCHEMAS, read_table, table_schema
from lakeworks.streaming.delivery import DEFAULT_BUFFER, BufferSettings, deliver_stream
from lakeworks.workspace import new_temp_path

_DEVICE_FIELD = "device: struct<firmware: string, radio: struct<rssi: bigint>>"
READING_FIELDS = (
    "asset_id: string, ts: string, kw: variant, power_kw: variant, temp_c: double"
)
DIAGNOSTIC_FIELDS = (
    f"asset_id: string, ts: string, temp_c: double, diag: string, {_DEVICE_FIELD}"
)

# Payload schema for each firmware generation, oldest first.
PAYLOAD_SCHEMAS = {
    "whole_kw": "asset_id: string, ts: string, kw: bigint",
    "metered": READING_FIELDS,
    "with_device": f"{READING_FIELDS}, {_DEVICE_FIELD}",
}
LATEST_SCHEMA = (
    "message_id bigint, asset_id string, reading_ts timestamp_ntz, power_kw double, "
    "temp_c double, firmware string"
)
LEGACY_COLUMN_RENAMES = {"kw": "power_kw", "device.firmware": "firmware"}

DELIVERED_SCHEMA = (
    "message_id bigint, dt date, asset_id string, reading_ts timestamp_ntz, power_kw double, "
    "temp_c double"
)


def _coalesce_power(power_kw: Column, legacy_kw: Column) -> Column:
    """Return ``power_kw`` as a number, using the legacy field only if it is missing or null."""
    return coerce_to_number(coalesce_variants(power_kw, legacy_kw))


def with_parsed_reading(messages: DataFrame) -> DataFrame:
    """Add the parsed ``document`` and typed reading columns. Unparseable values become null."""
    return with_json_object(messages, READING_FIELDS).withColumns(
        {
            "asset_id": col("document.asset_id"),
            "reading_ts": parse_timestamp(col("document.ts"), [ISO_FORMAT]),
            "power_kw": _coalesce_power(col("document.power_kw"), col("document.kw")),
            "temp_c": col("document.temp_c"),
        }
    )


def deliver_readings(
    spark: SparkSession, source: str, root: str, buffer: BufferSettings = DEFAULT_BUFFER
) -> DataStreamWriter:
    """Build a stream writer that ingests incoming message files into the lake as typed readings."""

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        arrival_date = col("arrived_at").cast("date").alias("dt")
        record = struct(
            "message_id", arrival_date, "asset_id", "reading_ts", "power_kw", "temp_c"
        )
        return with_parsed_reading(batch_df).withColumn(
            "record", when(isnotnull("document"), record)
        )

    return deliver_stream(
        spark, source, SCHEMAS["sensor_messages"], parse_batch, root, buffer
    )


def read_delivered(spark: SparkSession, root: str) -> DataFrame:
    """Return the readings written so far by :func:`deliver_readings`."""
    return read_table_or_empty(
        spark, f"{root}/delivered", StructType.fromDDL(DELIVERED_SCHEMA)
    )


MESSAGE_READINGS_SQL = r"""
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS document
    FROM sensor_messages
), chosen AS (
    SELECT *, if((document->>'power_kw') IS NULL, (document->'kw'), (document->'power_kw')) AS power
    FROM parsed
)
SELECT message_id, arrived_at::DATE AS dt, document, document->>'asset_id' AS asset_id,
    try_strptime(regexp_extract(document->>'ts', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$'),
        '%Y-%m-%dT%H:%M:%S') AS reading_ts,
    CASE WHEN json_type(power) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match(power->>'$', '-?[0-9]+(\.[0-9]+)?')
        THEN (power->>'$')::DOUBLE END AS power_kw,
    try_cast(document->>'temp_c' AS DOUBLE) AS temp_c
FROM chosen
"""


def validate_messages(messages: DataFrame, root: str) -> QuarantineResult:
    """Write valid messages as typed readings; quarantine the rest raw, with all failure reasons."""
    failure_conditions = {
        "missing_asset": empty_to_null(col("asset_id")).isNull(),
        "bad_ts": col("reading_ts").isNull(),
        "bad_power": col("power_kw").isNull(),
        "negative_power": col("power_kw") < 0,
    }
    return quarantine_rows(
        with_parsed_reading(messages),
        when(col("document").isNull(), "malformed").otherwise(
            build_failure_reasons(failure_conditions)
        ),
        root,
        accepted=[
            "message_id",
            "arrived_at",
            "asset_id",
            "reading_ts",
            "power_kw",
            "temp_c",
        ],
        quarantined=messages.columns,
    )


def quarantine_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate all messages and return each stored message's status and failure reasons."""
    messages = read_table(spark, data_dir, "sensor_messages")
    valid_df, quarantined_df = validate_messages(
        messages, output or new_temp_path(spark, "validated_messages")
    )
    accepted_df = valid_df.select(
        "message_id", lit(True).alias("accepted"), lit("").alias(REASONS_COL)
    )
    return accepted_df.unionByName(
        quarantined_df.select("message_id", lit(False).alias("accepted"), REASONS_COL)
    )


QUARANTINE_MESSAGES_SQL = f"""
SELECT message_id, reasons = '' AS accepted, reasons FROM (
    SELECT message_id, if(document IS NULL, 'malformed', concat_ws(',',
        CASE WHEN coalesce(asset_id, '') = '' THEN 'missing_asset' END,
        CASE WHEN reading_ts IS NULL THEN 'bad_ts' END,
        CASE WHEN power_kw IS NULL THEN 'bad_power' WHEN power_kw < 0 THEN 'negative_power' END
    )) AS reasons FROM ({MESSAGE_READINGS_SQL})
)
"""


def resolve_power_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON type of each message's ``power_kw`` field and its value in typed columns."""
    power_variant = col("document.power_kw")
    return (
        parse_valid_json_objects(
            read_table(spark, data_dir, "sensor_messages"), "power_kw: variant"
        )
        .select(
            "message_id",
            get_json_type(power_variant).alias("found_type"),
            get_value_if_type(power_variant, "number", "double").alias("power_number"),
            get_value_if_type(power_variant, "string", "string").alias("power_text"),
            coerce_to_number(power_variant).alias("power_kw"),
        )
        .distinct()
    )


RESOLVE_POWER_CHOICE_SQL = f"""
SELECT DISTINCT message_id,
    CASE coalesce(json_type(document, '$.power_kw'), 'NULL') WHEN 'NULL' THEN 'missing'
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS found_type,
    CASE WHEN found_type = 'number' THEN m.power_kw END AS power_number,
    CASE WHEN found_type = 'string' THEN document->>'power_kw' END AS power_text,
    CASE WHEN found_type <> 'missing' THEN m.power_kw END AS power_kw
FROM ({MESSAGE_READINGS_SQL}) m WHERE document IS NOT NULL
"""


def flatten_message_fields(
    spark: SparkSession,
    data_dir: str,
    fields: str = DIAGNOSTIC_FIELDS,
    separator: str = "_",
) -> DataFrame:
    """Flatten the nested ``fields`` into columns named by path and deduplicate the messages."""
    messages = parse_valid_json_objects(
        read_table(spark, data_dir, "sensor_messages"), fields
    )
    return flatten_structs(
        messages.select("message_id", "document.*"), separator
    ).distinct()


FLATTEN_MESSAGE_FIELDS_SQL = f"""
SELECT DISTINCT message_id, asset_id, document->>'ts' AS ts, temp_c, document->>'diag' AS diag,
    document->>'$.device.firmware' AS device_firmware,
    (document->>'$.device.radio.rssi')::BIGINT AS device_radio_rssi
FROM ({MESSAGE_READINGS_SQL}) WHERE document IS NOT NULL
"""


def append_versioned_batch(
    spark: SparkSession, path: str, schema_version: str, root: str, batch: str
) -> None:
    """Ingest a JSON Lines batch of ``message_id`` and ``payload`` using its own schema version."""
    messages = read_json_lines(
        spark,
        path,
        f"message_id bigint, payload struct<{PAYLOAD_SCHEMAS[schema_version]}>",
    )
    readings = messages.select("message_id", "payload.*")
    readings = readings.withColumn(
        "reading_ts", parse_timestamp(col("ts"), [ISO_FORMAT])
    ).drop("ts")
    if "power_kw" in readings.columns:
        readings = readings.withColumn(
            "power_kw", _coalesce_power(col("power_kw"), col("kw"))
        ).drop("kw")
    write_table(readings, f"{root}/layout={schema_version}/batch={batch}")


def read_versioned_batches(spark: SparkSession, root: str) -> DataFrame:
    """Read all batches from :func:`append_versioned_batch` as one table in the latest schema."""
    return read_evolved(spark, root, LATEST_SCHEMA, LEGACY_COLUMN_RENAMES)


def compact_messages(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Compact message files partitioned by ``arrival_date`` and return per-partition statistics."""
    schema = table_schema("sensor_messages").add("arrival_date", "date")
    report = compact_files(spark, source, destination, schema, "arrival_date")
    partition_stats = (
        read_table_or_empty(spark, destination, schema)
        .groupBy("arrival_date")
        .agg(
            count_distinct("message_id").alias("message_count"),
            F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
        )
    )
    return report.join(partition_stats, "arrival_date").select(
        "arrival_date",
        "row_count",
        "message_count",
        "payload_bytes",
        "files_before",
        "files_after",
    )
