"""Parquet tables in the session catalog.

Data is never overwritten in place. New data goes to a new folder under the database location, and the
catalog is updated once the write succeeds. A job can therefore read the table it is replacing, and a
failed job leaves the previous data readable. Superseded folders are retained for in-flight queries;
:func:`list_superseded_folders` lists them for cleanup.
"""

import uuid
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from farelane.functions.quoting import sql_name, quote_string_literal, quote_table_name
from farelane.functions.values import any_of, as_column
from farelane.schema import MAX_LENGTH_KEY
from farelane.sources.catalog import (
    DELETED_COLUMN,
    base_table_name,
    create_patched_view,
    describe_table,
    recover_table_swap,
    is_patched,
    new_folder_path,
    patch_table_name,
    rename,
    replacement_table_name,
    table_root,
)
from farelane.sources.files import read_parquet
from farelane.sources.storage import list_names

PartitionValue = int | date | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class BucketSpec(NamedTuple):
    """A table's bucket count and key. Hash bucketing avoids shuffling the table in joins on that key."""

    number: int
    key: str


def table_exists(spark: SparkSession, name: str) -> bool:
    """Return whether a table or view exists, recovering from any interrupted swap first."""
    return recover_table_swap(spark, name)


def read_table(
    spark: SparkSession, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Refresh and read a table or view, so writes from streams and other sessions are visible."""
    for backing_table in _get_backing_tables(spark, name):
        recover_table_swap(spark, backing_table)
        spark.catalog.refreshTable(quote_table_name(backing_table))
    df = spark.table(quote_table_name(name))
    return df.select(*columns) if columns else df


def check_row_count(spark: SparkSession, name: str, expected: int) -> None:
    """Raise ``RuntimeError`` unless the table has exactly ``expected`` rows."""
    if (actual := read_table(spark, name).count()) != expected:
        raise RuntimeError(f"Table {name} reads {actual} rows instead of {expected}")


def ensure_table(
    spark: SparkSession, name: str, schema: StructType, partition_by: Sequence[str] = ()
) -> None:
    """Create an empty table with the given schema if it does not already exist."""
    if not table_exists(spark, name):
        _create_table(spark, name, schema, new_folder_path(spark, name), partition_by)


def register_parquet(spark: SparkSession, name: str, path: str) -> None:
    """Register existing Parquet files as an external table without copying them.

    Adding columns or overwriting the table leaves the files unchanged; appending writes new files to ``path``.
    """
    _create_table(spark, name, read_parquet(spark, path).schema, path)


def append_table(df: DataFrame, name: str) -> None:
    """Append rows by column name in a single all-or-nothing job. Columns missing from ``df`` are set to null."""
    compact_patches(df.sparkSession, name)
    _align_to_table_schema(df, name).write.insertInto(quote_table_name(name))


def replace_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    buckets: BucketSpec | None = None,
) -> None:
    """Create a table or replace its schema, layout and data.

    Data is first written to a staging table. An unpartitioned table with an unchanged schema and layout
    is pointed at the new files in one catalog update. Otherwise the old table is dropped and the new one
    renamed; if the job is interrupted in between, the next job to look up the table completes the swap.
    """
    spark = df.sparkSession
    quoted_name = quote_table_name(name)
    folder = new_folder_path(spark, name)
    staging_table = _write_staging_table(df, name, folder, partition_by, buckets)
    if not table_exists(spark, name):
        rename(spark, staging_table, name)
    elif not partition_by and _get_table_layout(spark, name) == _get_table_layout(
        spark, staging_table
    ):
        spark.sql(
            f"ALTER TABLE {quoted_name} SET LOCATION {quote_string_literal(folder)}"
        )
        spark.sql(f"DROP TABLE {quote_table_name(staging_table)}")
    else:
        spark.sql(
            f"DROP TABLE IF EXISTS {quote_table_name(replacement_table_name(name))}"
        )
        rename(spark, staging_table, replacement_table_name(name))
        _release_table_name(spark, name)


def overwrite_table_rows(df: DataFrame, name: str) -> None:
    """Overwrite an existing table using :func:`replace_table`, preserving its partitioning and bucketing."""
    replace_table(
        df,
        name,
        partition_columns(df.sparkSession, name),
        get_bucket_spec(df.sparkSession, name),
    )


def replace_partitions(
    df: DataFrame, name: str, column: str, values: Collection[PartitionValue]
) -> None:
    """Overwrite the listed partitions with ``df``, leaving other partitions unchanged.

    Listed partitions with no rows in ``df`` are dropped. Each partition changes in a single catalog
    update, and the call is safe to retry after an interruption.
    """
    spark = df.sparkSession
    quoted_name = quote_table_name(name)
    compact_patches(spark, name)
    metadata = describe_table(spark, name)
    if metadata.get("partition_columns") != [column] or "num_buckets" in metadata:
        raise ValueError(
            f"Table {name} must be partitioned by {column} and have no buckets"
        )
    if not values:
        return
    folder = new_folder_path(spark, name)
    _align_to_table_schema(df, name).write.partitionBy(column).parquet(folder)
    value_strings = [
        _NULL_PARTITION if value is None else str(value) for value in values
    ]
    specs = {
        f"{column}={value}": f"PARTITION ({sql_name(column)} = {quote_string_literal(value)})"
        for value in value_strings
    }
    written_partitions = {
        entry for entry in list_names(spark, folder) if entry.startswith(f"{column}=")
    }
    if not written_partitions <= specs.keys():
        raise ValueError(
            f"Rows lie outside the partitions to replace: {sorted(written_partitions - specs.keys())}"
        )
    locations = {
        specs[entry]: quote_string_literal(f"{folder}/{entry}")
        for entry in sorted(written_partitions)
    }
    if locations:
        partition_clauses = " ".join(
            f"{spec} LOCATION {location}" for spec, location in locations.items()
        )
        spark.sql(f"ALTER TABLE {quoted_name} ADD IF NOT EXISTS {partition_clauses}")
    for spec in specs.values():
        alter_clause = (
            f"{spec} SET LOCATION {locations[spec]}"
            if spec in locations
            else f"DROP IF EXISTS {spec}"
        )
        spark.sql(f"ALTER TABLE {quoted_name} {alter_clause}")


def write_with_table_layout(df: DataFrame, name: str, folder: str) -> None:
    """Stage ``df`` in a new folder using a table's schema, partitioning and bucketing, without modifying the table."""
    spark = df.sparkSession
    staging_table = _write_staging_table(
        _align_to_table_schema(df, name),
        name,
        folder,
        partition_columns(spark, name),
        get_bucket_spec(spark, name),
    )
    spark.sql(f"DROP TABLE {quote_table_name(staging_table)}")


def compact_patches(spark: SparkSession, name: str) -> None:
    """Compact a patched table into a regular table, rewriting only the affected partitions where possible.

    Patches are idempotent, so readers see the same rows throughout. Re-read the table after compaction.
    """
    if not is_patched(spark, name):
        return
    merged_df = read_table(spark, name)
    base_table = base_table_name(name)
    partition_by = partition_columns(spark, name)
    if len(partition_by) == 1 and not get_bucket_spec(spark, name):
        patches_df = read_table(spark, patch_table_name(name))
        column = as_column(partition_by[0])
        key = patches_df.columns[0]
        matched_df = read_table(spark, base_table).join(
            F.broadcast(patches_df.select(key)), key, "left_semi"
        )
        affected_partitions_df = (
            matched_df.select(column)
            .union(patches_df.filter(~F.col(DELETED_COLUMN)).select(column))
            .distinct()
        )
        values = [row[0] for row in affected_partitions_df.collect()]
        replace_partitions(
            merged_df.filter(any_of(map(column.eqNullSafe, values))),
            base_table,
            partition_by[0],
            values,
        )
    else:
        overwrite_table_rows(merged_df, base_table)
    spark.sql(f"DROP TABLE IF EXISTS {quote_table_name(replacement_table_name(name))}")
    _release_table_name(spark, name)


def add_missing_columns(
    spark: SparkSession, name: str, fields: Iterable[StructField]
) -> list[str]:
    """Add missing columns to a table and return their names. The new columns are null for existing rows."""
    fields = list(fields)
    missing_fields = _missing_fields(spark, name, fields)
    for backing_table in _get_backing_tables(spark, name) if missing_fields else ():
        if fields_to_add := _missing_fields(spark, backing_table, fields):
            spark.sql(
                f"ALTER TABLE {quote_table_name(backing_table)} ADD COLUMNS ({column_definitions(fields_to_add)})"
            )
    if missing_fields and is_patched(spark, name):
        create_patched_view(spark, name)
    return [field.name for field in missing_fields]


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Return a table's partition columns."""
    return describe_table(spark, _get_backing_tables(spark, name)[0]).get(
        "partition_columns", []
    )


def get_bucket_spec(spark: SparkSession, name: str) -> BucketSpec | None:
    """Return the bucket spec if the table is bucketed by exactly one column, otherwise ``None``."""
    metadata = describe_table(spark, _get_backing_tables(spark, name)[0])
    bucket_columns = metadata.get("bucket_columns", [])
    return (
        BucketSpec(metadata["num_buckets"], bucket_columns[0])
        if len(bucket_columns) == 1
        else None
    )


def list_superseded_folders(spark: SparkSession, name: str) -> list[str]:
    """List version folders that a table no longer references. Call only while no job is writing to the table."""
    root = table_root(spark, name)
    locations = [
        describe_table(spark, backing_table)["location"]
        for backing_table in _get_backing_tables(spark, name)
    ]
    active_paths = [*locations, *read_table(spark, name).inputFiles()]
    active_names = {part for path in active_paths for part in path.split("/")}
    return [
        f"{root}/{version}"
        for version in sorted(list_names(spark, root))
        if version not in active_names
    ]


def get_table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """Return a table property, or ``None`` if the table or property does not exist."""
    return (
        describe_table(spark, name).get("table_properties", {}).get(key)
        if table_exists(spark, name)
        else None
    )


def set_table_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    """Set a table property in the catalog."""
    spark.sql(
        f"ALTER TABLE {quote_table_name(name)} SET TBLPROPERTIES ({quote_string_literal(key)} = {quote_string_literal(value)})"
    )


def column_definitions(fields: Iterable[StructField]) -> str:
    """Format fields as DDL column definitions, as used in ``CREATE TABLE``."""
    return ", ".join(f"{sql_name(field.name)} {column_type(field)}" for field in fields)


def column_type(field: StructField) -> str:
    """Return a field's SQL type, using ``VARCHAR`` for strings with a maximum length."""
    max_length = field.metadata.get(MAX_LENGTH_KEY)
    return f"VARCHAR({max_length})" if max_length else field.dataType.simpleString()


def _create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    folder: str,
    partition_by: Sequence[str] = (),
) -> None:
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(sql_name, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE {quote_table_name(name)} ({column_definitions(schema)}) "
        f"USING parquet {partition_clause} LOCATION {quote_string_literal(folder)}"
    )


def _missing_fields(
    spark: SparkSession, name: str, fields: Sequence[StructField]
) -> list[StructField]:
    existing_columns = {column.lower() for column in read_table(spark, name).columns}
    return [field for field in fields if field.name.lower() not in existing_columns]


def _write_staging_table(
    df: DataFrame,
    name: str,
    folder: str,
    partition_by: Sequence[str],
    buckets: BucketSpec | None,
) -> str:
    """Write ``df`` to a uniquely named staging table and return its name."""
    staging_table = f"{name}_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(*buckets).sortBy(buckets.key) if buckets else df.write
    writer.saveAsTable(
        quote_table_name(staging_table),
        "parquet",
        partitionBy=list(partition_by) or None,
        path=folder,
    )
    return staging_table


def _get_backing_tables(spark: SparkSession, name: str) -> list[str]:
    """Return the physical tables backing ``name``, with the base table first."""
    return (
        [base_table_name(name), patch_table_name(name)]
        if is_patched(spark, name)
        else [name]
    )


def _release_table_name(spark: SparkSession, name: str) -> None:
    """Drop a table or view and promote its replacement table, falling back to its base table."""
    was_patched = is_patched(spark, name)
    spark.sql(f"DROP {'VIEW' if was_patched else 'TABLE'} {quote_table_name(name)}")
    recover_table_swap(spark, name)
    for helper_table in (
        (base_table_name(name), patch_table_name(name)) if was_patched else ()
    ):
        spark.sql(f"DROP TABLE IF EXISTS {quote_table_name(helper_table)}")


def _get_table_layout(spark: SparkSession, name: str) -> list[Any]:
    """Return the schema and storage layout, which must match for one table to read another's files."""
    metadata = describe_table(spark, name)
    layout_keys = (
        "provider",
        "partition_columns",
        "num_buckets",
        "bucket_columns",
        "sort_columns",
    )
    return [spark.table(quote_table_name(name)).dtypes, *map(metadata.get, layout_keys)]


def _align_to_table_schema(df: DataFrame, name: str) -> DataFrame:
    """Reorder and cast columns to match the table schema, filling missing columns with nulls."""
    schema = read_table(df.sparkSession, name).schema
    unknown_columns = [column for column in df.columns if column not in schema.names]
    if unknown_columns:
        raise ValueError(f"Table {name} has no column for {', '.join(unknown_columns)}")
    column_exprs = {
        field.name: as_column(field.name) if field.name in df.columns else F.lit(None)
        for field in schema
    }
    return df.select(
        *(
            column_exprs[field.name].cast(field.dataType).alias(field.name)
            for field in schema
        )
    )
