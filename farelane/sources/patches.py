"""Merge-on-read upserts and deletes, with write cost proportional to the number of changed rows.

The first patch replaces the table with a view: the base rows excluding patched keys, plus the latest
upserts. Any SQL reader therefore sees the corrected rows. Patches are small enough to broadcast, so
reads do not shuffle the base table. Any other data write first compacts the patches into the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from farelane.functions.quoting import quote_table_name
from farelane.sources.catalog import (
    DELETED_COLUMN,
    SEQUENCE_COLUMN,
    base_table_name,
    create_patched_view,
    is_patched,
    patch_table_name,
    rename,
)
from farelane.sources.tables import (
    append_table,
    ensure_table,
    read_table,
    replace_table,
    set_table_property,
    get_table_property,
)

# Exceeding either limit requires a rewrite: the keys would be too large to broadcast, or reads would slow down.
MAX_PATCH_ROWS = 2_000_000
MAX_PATCH_RATIO = 0.2

_MAX_PATCH_FILES = 32
_CAPACITY_PROPERTY = "farelane.patch_capacity"


def try_patch(changes: DataFrame, name: str, key: str) -> bool:
    """Atomically append ``changes`` to the patch table if it has capacity. Return whether they were written.

    ``changes`` must have one row per ``key``, with the table's columns and the ``DELETED_COLUMN`` flag.
    """
    spark = changes.sparkSession
    patch_table = patch_table_name(name)
    if already_patched := is_patched(spark, name):
        patch_count, last_sequence = (
            read_table(spark, patch_table)
            .agg(F.count("*"), F.zeroifnull(F.max(SEQUENCE_COLUMN)))
            .collect()[0]
        )
        capacity = int(get_table_property(spark, patch_table, _CAPACITY_PROPERTY))
    else:
        patch_count = 0
        last_sequence = 0
        capacity = min(
            MAX_PATCH_ROWS, int(MAX_PATCH_RATIO * read_table(spark, name).count())
        )
    if patch_count + changes.count() > capacity:
        return False
    if not already_patched:
        _init_patched_table(spark, name, key, capacity)
    append_table(
        changes.withColumn(SEQUENCE_COLUMN, F.lit(last_sequence + 1)).coalesce(1),
        patch_table,
    )
    if (last_sequence + 1) % _MAX_PATCH_FILES == 0:
        replace_table(read_table(spark, patch_table).coalesce(1), patch_table)
    return True


def _init_patched_table(
    spark: SparkSession, name: str, key: str, capacity: int
) -> None:
    """Convert a table to a merge-on-read view. If interrupted, the next job restores it without data loss."""
    schema = read_table(spark, name).schema
    base_table = base_table_name(name)
    patch_table = patch_table_name(name)
    for stale_table in (base_table, patch_table):
        spark.sql(f"DROP TABLE IF EXISTS {quote_table_name(stale_table)}")
    ordered_fields = sorted(schema, key=lambda field: field.name != key)
    metadata_fields = [
        StructField(DELETED_COLUMN, BooleanType()),
        StructField(SEQUENCE_COLUMN, LongType()),
    ]
    ensure_table(spark, patch_table, StructType([*ordered_fields, *metadata_fields]))
    set_table_property(spark, patch_table, _CAPACITY_PROPERTY, str(capacity))
    rename(spark, name, base_table)
    create_patched_view(spark, name)
