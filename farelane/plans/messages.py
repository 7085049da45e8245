"""Parse JSON meter messages into trips, in batch or streaming mode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from farelane.functions.messages import (
    has_value,
    is_json_object,
    parse_json_fields,
    get_typed_field,
)
from farelane.functions.values import any_of
from farelane.operators.columns import with_columns_evaluated_once
from farelane.schema import TRIP_COLUMNS, TRIP_SCHEMA

LOADED = "loaded"
INVALID = "invalid"
MALFORMED = "malformed"


def parse_messages(
    messages: DataFrame, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Add ``status`` and the given trip columns, which are null unless the status is ``loaded``.

    A payload is ``malformed`` unless it is one complete JSON object, and ``invalid`` if any requested
    column has a value of the wrong type. Missing fields are null, and unknown fields are ignored.
    """
    fields = [TRIP_SCHEMA[name] for name in columns]
    document = F.col("_document")
    parsed = with_columns_evaluated_once(
        messages, {"_document": parse_json_fields("payload", fields)}
    )
    text_fields = [
        field for field in fields if not isinstance(field.dataType, NumericType)
    ]
    typed = with_columns_evaluated_once(
        parsed, {field.name: get_typed_field(document, field) for field in text_fields}
    )
    typed = typed.withColumns(
        {
            field.name: document[field.name]
            for field in fields
            if field not in text_fields
        }
    )
    has_type_mismatch = any_of(
        F.col(field.name).isNull() & has_value(document, field) for field in text_fields
    )
    status = F.when(document.isNotNull() & ~has_type_mismatch, LOADED).when(
        is_json_object("payload"), INVALID
    )
    values = [
        F.when(F.col("status") == LOADED, F.col(name)).alias(name) for name in columns
    ]
    return typed.withColumn("status", status.otherwise(MALFORMED)).select(
        *messages.columns, "status", *values
    )
