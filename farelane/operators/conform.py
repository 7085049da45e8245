"""Conform a DataFrame to a target schema, coercing types as a typed database does on insert.

NaN becomes null, integer casts round half away from zero and must be in range, only excess trailing spaces
are truncated from strings, timestamps are parsed strictly, and missing columns are filled with null.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from farelane.functions.times import is_blank, try_to_datetime, wall_clock
from farelane.functions.values import as_column, nan_to_null
from farelane.schema import MAX_LENGTH_KEY


class _CastResult(NamedTuple):
    """A cast ``value`` (null on failure) and ``given``, true where input was present so null would mean data loss."""

    value: Column
    given: Column | None = None


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = (), time_zone: str = "UTC"
) -> DataFrame:
    """Return the ``keep`` columns followed by the columns cast to ``schema``. An invalid value fails the job.

    Zone-aware timestamps are converted to local time in ``time_zone``, regardless of the session time zone.
    """
    unexpected_cols = [
        name for name in df.columns if name not in schema.names and name not in keep
    ]
    if unexpected_cols:
        raise ValueError(f"The table has no column for {', '.join(unexpected_cols)}")
    return df.select(
        *keep,
        *(_cast_or_fail(df, field, time_zone).alias(field.name) for field in schema),
    )


def first_invalid_column(df: DataFrame, schema: StructType) -> Column:
    """Return the name of the first ``schema`` column whose value cannot be cast, or null if all are valid."""
    casts = {field.name: _try_cast_field(df, field) for field in schema}
    failures = [
        F.when(has_input & value.isNull(), name)
        for name, (value, has_input) in casts.items()
        if has_input is not None
    ]
    return F.coalesce(*failures, F.lit(None).cast("string"))


def _cast_or_fail(df: DataFrame, field: StructField, time_zone: str) -> Column:
    value, has_input = _try_cast_field(df, field, time_zone)
    if has_input is None:
        return value
    error_message = F.concat(
        F.lit(f"Value does not fit column {field.name}: "),
        as_column(field.name).cast("string"),
    )
    return F.coalesce(value, F.when(has_input, F.raise_error(error_message)))


def _try_cast_field(
    df: DataFrame, field: StructField, time_zone: str = "UTC"
) -> _CastResult:
    target_type = field.dataType
    if field.name not in df.columns:
        return _CastResult(F.lit(None).cast(target_type))
    source = nan_to_null(df, field.name)
    source_type = df.schema[field.name].dataType
    if MAX_LENGTH_KEY in field.metadata:
        text = source.cast("string")
        max_length = field.metadata[MAX_LENGTH_KEY]
        return _CastResult(
            F.when(
                F.length(F.rtrim(text)) <= max_length, F.substring(text, 1, max_length)
            ),
            source.isNotNull(),
        )
    if source_type == target_type:
        return _CastResult(source)
    if isinstance(target_type, TimestampNTZType) and isinstance(
        source_type, StringType
    ):
        return _CastResult(try_to_datetime(source), ~is_blank(source))
    if isinstance(target_type, TimestampNTZType) and isinstance(
        source_type, TimestampType
    ):
        return _CastResult(wall_clock(source, time_zone))
    if isinstance(target_type, IntegralType) and isinstance(
        source_type, FractionalType
    ):
        return _CastResult(
            _round_half_up(source).try_cast(target_type), source.isNotNull()
        )
    return _CastResult(source.try_cast(target_type), source.isNotNull())


def _round_half_up(value: Column) -> Column:
    """Round half away from zero. ``round`` allocates a decimal per row, so whole numbers bypass it."""
    return F.when(value == F.rint(value), value).otherwise(F.round(value))
