"""Column helpers for missing values and row hashing. Both null and NaN are treated as missing."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from farelane.functions.quoting import sql_name

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return ``value`` as a column. Names are quoted, so dots do not denote nested fields."""
    return F.expr(sql_name(value)) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; return true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; return false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def double_literal(value: float | None) -> Column:
    """Return a literal of type double, even if the value is null."""
    return F.lit(value).cast("double")


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``; return 0 if none match."""
    return F.zeroifnull(F.sum(F.when(condition, as_column(value))))


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN and infinite values, and null for null."""
    return F.abs(as_column(value)) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def is_floating(df: DataFrame, col_name: str) -> bool:
    """Return whether the column has a floating-point type and can therefore contain NaN."""
    return isinstance(df.schema[col_name].dataType, (DoubleType, FloatType))


def nan_to_null(df: DataFrame, col_name: str) -> Column:
    """Replace NaN with null. Non-floating-point columns are returned unchanged."""
    return (
        F.expr(f"nanvl({sql_name(col_name)}, NULL)")
        if is_floating(df, col_name)
        else as_column(col_name)
    )


def is_missing(df: DataFrame, col_name: str) -> Column:
    """Return true where the column is null or NaN."""
    return nan_to_null(df, col_name).isNull()


def row_hash(col_names: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the given columns, including null flags to distinguish which are null."""
    columns = [as_column(col_name) for col_name in col_names]
    return F.xxhash64(F.lit(seed), *columns, *(column.isNull() for column in columns))
