"""Parsing and field access for JSON payloads whose field types may vary between records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    is_variant_null,
    lit,
    md5,
    schema_of_variant,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from lakeworks.functions.numbers import PLAIN_NUMBER_PATTERN, spelled_number

MISSING_JSON_TYPE = "missing"

# JSON types, keyed by the first three letters of a variant's Spark type name.
_JSON_TYPES_BY_PREFIX = {
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "STR": "string",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
}

# Spark's parsers stop after the first value and ignore trailing content. To detect it, parse the
# text as the first element of an array with a sentinel as the second. The sentinel includes a
# digest of the text, so a payload cannot contain its own sentinel.
_END_SENTINEL = "end_of_payload"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unfit",
}


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def parse_json_object(text: Column, fields: str | None = None) -> Column:
    """Parse exactly one valid JSON object into a struct of ``fields``; any other text gives null.

    Field names are case-sensitive and undeclared fields are ignored. A value with a mismatched type
    is converted as by ``try_cast`` without affecting other fields; declare it ``variant`` or
    ``string`` to preserve it. Without ``fields``, the whole object is returned as a variant.
    """

    def parse(digest: Column) -> Column:
        wrapped_json = concat(
            lit("["), text, lit(f',{{"{_END_SENTINEL}":"'), digest, lit('"}]')
        )

        def unwrap_variant(parsed: Column) -> Column:
            is_valid = (
                try_variant_get(parsed, f"$[1].{_END_SENTINEL}", "string") == digest
            )
            data_type = f"struct<{fields}>" if fields else "variant"
            return when(is_valid, try_variant_get(parsed, "$[0]", data_type))

        def unwrap_struct(parsed: Column) -> Column:
            is_valid = parsed["unfit"].isNull() & (
                get(parsed["pair"], 1)[_END_SENTINEL] == digest
            )
            return when(is_valid, parsed["pair"][0].dropFields(_END_SENTINEL))

        variant_result = _bind_once(try_parse_json(wrapped_json), unwrap_variant)
        if not fields:
            return variant_result
        # The typed parser is several times faster, but cannot distinguish a type mismatch from
        # malformed JSON. Fall back to the variant parser for records it rejects.
        schema = f"pair array<struct<{fields}, {_END_SENTINEL}: string>>, unfit string"
        parsed_struct = from_json(
            concat(lit('{"pair":'), wrapped_json, lit("}")),
            schema,
            _STRICT_JSON_OPTIONS,
        )
        return coalesce(_bind_once(parsed_struct, unwrap_struct), variant_result)

    return when(
        btrim(text, lit(" \t\r\n")).startswith("{"), _bind_once(md5(text), parse)
    )


def get_json_type(value: Column) -> Column:
    """Return ``number``, ``string``, ``boolean``, ``object``, ``array`` or ``missing`` (null)."""
    json_types = create_map(
        *[lit(item) for pair in _JSON_TYPES_BY_PREFIX.items() for item in pair]
    )
    type_prefix = substring(schema_of_variant(value), 1, 3)
    return coalesce(try_element_at(json_types, type_prefix), lit(MISSING_JSON_TYPE))


def coalesce_variants(*values: Column) -> Column:
    """Return the first variant that is neither SQL null nor JSON null."""
    return coalesce(*[when(~is_variant_null(value), value) for value in values])


def get_value_if_type(value: Column, json_type: str, data_type: str) -> Column:
    """Return the variant's value if it is of ``json_type``, else null. Types are not coerced."""
    return when(
        get_json_type(value) == json_type, try_variant_get(value, "$", data_type)
    )


def coerce_to_number(value: Column) -> Column:
    """Convert a variant holding a JSON number or a numeric string like ``"41.5"`` to a double."""
    parsed = spelled_number(try_variant_get(value, "$", "string"), PLAIN_NUMBER_PATTERN)
    return coalesce(parsed, get_value_if_type(value, "number", "double"))
