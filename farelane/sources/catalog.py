"""Catalog metadata, table storage paths and recovery from interrupted table swaps."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from farelane.functions.quoting import sql_name, quote_table_name

# Patch rows contain the table's columns (key first), plus a delete flag and a sequence number.
DELETED_COLUMN = "_deleted"
SEQUENCE_COLUMN = "_sequence"

_HELPER_TABLE_MARKER = "_farelane_"


def replacement_table_name(name: str) -> str:
    """Return the temporary name of a fully written replacement table, used until the original is dropped."""
    return f"{name}{_HELPER_TABLE_MARKER}successor"


def base_table_name(name: str) -> str:
    """Return the name of the base table that stores a patched table's original data."""
    return f"{name}{_HELPER_TABLE_MARKER}base"


def patch_table_name(name: str) -> str:
    """Return the name of the table that stores a patched table's upserts and deletes."""
    return f"{name}{_HELPER_TABLE_MARKER}patches"


def exists_in_catalog(spark: SparkSession, name: str) -> bool:
    """Return whether ``name`` exists in the catalog, without attempting swap recovery."""
    return spark.catalog.tableExists(quote_table_name(name))


def is_patched(spark: SparkSession, name: str) -> bool:
    """Return whether ``name`` is a merge-on-read view that applies patches to a base table."""
    return (
        exists_in_catalog(spark, base_table_name(name))
        and describe_table(spark, name)["type"] == "VIEW"
    )


def create_patched_view(spark: SparkSession, name: str) -> None:
    """Create a view of the unpatched base rows plus the latest upserts. Patches are capped, so safe to broadcast."""
    base_table = quote_table_name(base_table_name(name))
    patch_table = quote_table_name(patch_table_name(name))
    columns = ", ".join(map(sql_name, spark.table(base_table).columns))
    key = sql_name(spark.table(patch_table).columns[0])
    spark.sql(f"""
        CREATE OR REPLACE VIEW {quote_table_name(name)} AS
        SELECT /*+ BROADCAST(patched) */ {columns} FROM {base_table} LEFT ANTI JOIN {patch_table} patched USING ({key})
        UNION ALL
        SELECT {columns}
        FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {SEQUENCE_COLUMN} DESC) AS _age FROM {patch_table})
        WHERE _age = 1 AND NOT {DELETED_COLUMN}""")


def recover_table_swap(spark: SparkSession, name: str) -> bool:
    """Restore ``name`` from its replacement or base table after an interrupted swap. Return whether it now exists."""
    if exists_in_catalog(spark, name):
        return True
    for candidate in (replacement_table_name(name), base_table_name(name)):
        if exists_in_catalog(spark, candidate):
            rename(spark, candidate, name)
            return True
    return False


def rename(spark: SparkSession, name: str, new_name: str) -> None:
    """Rename a table."""
    spark.sql(
        f"ALTER TABLE {quote_table_name(name)} RENAME TO {quote_table_name(new_name)}"
    )


def describe_table(
    spark: SparkSession, name: str, partition_spec: str = ""
) -> dict[str, Any]:
    """Return catalog metadata for a table, a view or the partition given by a ``PARTITION (...)`` clause."""
    recover_table_swap(spark, name)
    return json.loads(
        spark.sql(
            f"DESCRIBE TABLE EXTENDED {quote_table_name(name)} {partition_spec} AS JSON"
        ).collect()[0][0]
    )


def table_root(spark: SparkSession, name: str, kind: str = "versions") -> str:
    """Return the root path for folders of the given ``kind``, shared by a table and its helper tables."""
    database, _, table = name.rpartition(".")
    root = spark.catalog.getDatabase(
        quote_table_name(database or spark.catalog.currentDatabase())
    ).locationUri
    return f"{root}/{table.lower().partition(_HELPER_TABLE_MARKER)[0]}.{kind}"


def new_folder_path(spark: SparkSession, name: str, kind: str = "versions") -> str:
    """Generate a unique folder path under :func:`table_root`."""
    return f"{table_root(spark, name, kind)}/{uuid.uuid4().hex}"
