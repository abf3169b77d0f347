"""Strict parsing of a feed's JSON envelopes. A malformed field becomes null without affecting other fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    json_object_keys,
    lit,
    parse_json,
    size,
    struct,
    try_parse_json,
    try_variant_get,
    unix_micros,
    when,
    xxhash64,
    zip_with,
)

from tickloom.functions.columns import ColumnOrName, to_column, let_bind
from tickloom.functions.times import EPOCH, MICROSECOND, timestamp_ntz_literal

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"


def parse_envelope(payload: ColumnOrName, element_schema: str) -> Column:
    """Parse a payload into a struct of ``table``, ``action`` and ``data``; null unless it is exactly one JSON object.

    ``element_schema`` declares the fields to decode in ``data``. ``action`` is a variant, which distinguishes a
    missing key from a JSON null.

    Well-formed messages need only one typed parse. If that fails, the message is reparsed with string fields, which
    accept any value and so fail only on invalid syntax, and each element is then parsed against the schema
    individually. For duplicate keys, the last value is used.
    """
    # Spark's parsers ignore anything after the first JSON value. Wrapping the payload in an array that ends with a
    # sentinel forces them to consume all of it. The sentinel is a hash of the payload, so the payload cannot spoof it.
    sentinel = xxhash64(payload).cast("string")
    wrapped_payload = concat(
        lit('{"frame":['), to_column(payload), lit(',{"marker":'), sentinel, lit("}]}")
    )

    def parse(fields: str) -> Column:
        schema = f"frame array<struct<table string, {fields}, marker string>>, damaged string"
        return from_json(wrapped_payload, schema, _STRICT_JSON_OPTIONS)

    def extract_untyped(parsed: Column) -> Column:
        message = get(parsed["frame"], 0)
        trailer = get(parsed["frame"], 1)
        null_action = when(
            array_contains(json_object_keys(payload), "action"), parse_json(lit("null"))
        )
        items = from_json(payload, "data array<string>", _STRICT_JSON_OPTIONS)["data"]
        # Read as strings, an object and a string containing a serialized object look the same. A variant
        # distinguishes them, unless the payload has duplicate keys.
        objects = try_variant_get(
            try_parse_json(payload), "$.data", "array<map<string, variant>>"
        )

        def parse_item(item: Column, as_object: Column) -> Column:
            return when(
                as_object.isNotNull(),
                from_json(item, element_schema, _STRICT_JSON_OPTIONS),
            )

        envelope = struct(
            message["table"].alias("table"),
            coalesce(message["action"].cast("variant"), null_action).alias("action"),
            zip_with(
                items,
                coalesce(objects, array_repeat(create_map(), size(items))),
                parse_item,
            ).alias("data"),
        )
        return when(
            parsed["damaged"].isNull()
            & message.isNotNull()
            & (trailer["marker"] == sentinel),
            envelope,
        )

    def extract_typed(parsed: Column) -> Column:
        message = get(parsed["frame"], 0)
        trailer = get(parsed["frame"], 1)
        fallback = let_bind(parse("action string"), extract_untyped)
        return when(parsed["damaged"].isNotNull(), fallback).when(
            trailer["marker"] == sentinel, message.dropFields("marker")
        )

    return let_bind(
        parse(f"action variant, data array<struct<{element_schema}>>"), extract_typed
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string to a UTC timestamp, or null if invalid. Strings without an offset are treated as UTC."""
    text = to_column(text)
    offset_adjusted = timestamp_ntz_literal(EPOCH) + lit(MICROSECOND) * unix_micros(
        text.try_cast("timestamp")
    )
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN + r"Z?\z"), text.try_cast("timestamp_ntz")
    ).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN + r"[+-]\d\d(?::?\d\d)?\z"), offset_adjusted
    )
