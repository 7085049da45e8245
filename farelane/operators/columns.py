"""Helpers for renaming and selecting columns and unioning DataFrames."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from farelane.functions.values import as_column, nan_to_null


def normalize_name(name: str) -> str:
    """Lowercase a name and replace spaces with underscores, without trimming it."""
    return name.lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column using :func:`normalize_name`."""
    return _with_names(df, [normalize_name(name) for name in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns in ``mapping`` and leave the others unchanged."""
    return _with_names(df, [mapping.get(name, name) for name in df.columns])


def project(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns, ignoring duplicate names."""
    return df.select(*(as_column(name) for name in dict.fromkeys(columns)))


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column."""
    return df.select(*(nan_to_null(df, name).alias(name) for name in df.columns))


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Use as the last step of a report, after all comparisons."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: as_column(name).cast("double") for name in decimal_cols}
    )


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column for ``select`` that emits one row per record of named expressions."""
    structs = [
        F.struct(*(value.alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, this does not start Python workers."""
    fields = StructType.fromDDL(schema)
    records = [
        {
            field.name: F.lit(value).cast(field.dataType)
            for field, value in zip(fields, row, strict=True)
        }
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(explode_records(records))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns via a single-row generator, so Spark cannot inline them into later filters and aggregates."""
    return (
        df.select("*", F.stack(F.lit(1), *columns.values()).alias(*columns))
        if columns
        else df
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    if not dfs:
        raise ValueError("There is nothing to stack")
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _with_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}")
    return df.toDF(*names)
