"""Strict parsing of JSON payloads from taxi meters.

Spark's parser stops after the first JSON value and ignores trailing content. To detect that, each
payload is wrapped in an array and followed by a sentinel element containing the payload's hash.
The hash is parsed as the second element only if the payload is exactly one JSON value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from farelane.functions.times import MESSAGE_TIME_PATTERN, try_to_datetime
from farelane.functions.values import ColumnOrName, as_column
from farelane.schema import MAX_LENGTH_KEY

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Spark parses numbers strictly, but is lenient with timestamps and coerces any value to a string.
_PARSE_TYPE_OVERRIDES = {TimestampNTZType(): StringType(), StringType(): VariantType()}


def parse_json_fields(payload: ColumnOrName, fields: Sequence[StructField]) -> Column:
    """Parse top-level ``fields`` into a struct; use :func:`get_typed_field` to convert timestamps and strings.

    Returns null unless the payload is a single complete JSON object whose numeric fields match the
    schema. Types are not coerced: ``"12"`` is not a number and ``1.0`` is not an integer.
    """
    payload = as_column(payload)
    payload_hash = F.xxhash64(payload).cast("string")
    raw_fields = [
        StructField(
            field.name, _PARSE_TYPE_OVERRIDES.get(field.dataType, field.dataType)
        )
        for field in fields
    ]
    schema = (
        StructType()
        .add("pair", ArrayType(StructType(raw_fields).add("_seal", "string")))
        .add("error", "string")
    )
    wrapped_json = F.concat(
        F.lit('{"pair":['), payload, F.lit(',{"_seal":'), payload_hash, F.lit("}]}")
    )
    valid_records = F.filter(
        F.array(F.from_json(wrapped_json, schema, _STRICT_JSON)),
        lambda parsed: parsed["error"].isNull()
        & (F.get(parsed["pair"], 1)["_seal"] == payload_hash),
    )
    return F.get(F.get(valid_records, 0)["pair"], 0)


def is_json_object(payload: ColumnOrName) -> Column:
    """Return true if the payload is exactly one complete JSON object."""
    return parse_json_fields(payload, []).isNotNull()


def get_typed_field(parsed: Column, field: StructField) -> Column:
    """Cast a timestamp or string field from :func:`parse_json_fields`; null if malformed, mistyped or too long."""
    value = parsed[field.name]
    if field.dataType == TimestampNTZType():
        return try_to_datetime(value, MESSAGE_TIME_PATTERN)
    text = value.try_cast("string")
    return F.when(
        (F.schema_of_variant(value) == "STRING")
        & (F.length(text) <= field.metadata[MAX_LENGTH_KEY]),
        text,
    )


def has_value(parsed: Column, field: StructField) -> Column:
    """Return true if a field from :func:`parse_json_fields` is present and not JSON null."""
    value = parsed[field.name]
    return (
        value.isNotNull() & ~F.is_variant_null(value)
        if field.dataType == StringType()
        else value.isNotNull()
    )
