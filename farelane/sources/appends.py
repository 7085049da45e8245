"""Exactly-once appends to regular tables that other jobs may also load or rewrite.

Spark's file sink keeps a metadata log in the table folder, which hides batch-loaded files and is lost
on a rewrite. This module instead writes rows to a staging folder, records its path in a commit marker,
and then moves the files into the table. A retry finds the marker and moves only the remaining files.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from farelane.functions.quoting import sql_name, quote_string_literal, quote_table_name
from farelane.sources.catalog import describe_table, new_folder_path
from farelane.sources.storage import (
    exists,
    list_names,
    move,
    write_text_atomic,
    read_text,
)
from farelane.sources.tables import compact_patches, write_with_table_layout


def append_idempotent(df: DataFrame, name: str, marker_path: str) -> None:
    """Append rows by column name, exactly once per ``marker_path``."""
    spark = df.sparkSession
    if not exists(spark, marker_path):
        staging_folder = new_folder_path(spark, name, "arriving")
        write_with_table_layout(df, name, staging_folder)
        write_text_atomic(spark, marker_path, staging_folder)
    compact_patches(spark, name)
    _load_staged_files(spark, read_text(spark, marker_path), name, [])
    spark.catalog.refreshTable(quote_table_name(name))


def _load_staged_files(
    spark: SparkSession, folder: str, name: str, partition: list[str]
) -> None:
    entries = list_names(spark, folder)
    for entry in entries:
        column, is_partition, value = entry.partition("=")
        if is_partition:
            condition = (
                f"{sql_name(unquote(column))} = {quote_string_literal(unquote(value))}"
            )
            _load_staged_files(
                spark, f"{folder}/{entry}", name, [*partition, condition]
            )
    if files := [entry for entry in entries if entry.startswith("part-")]:
        partition_spec = f"PARTITION ({', '.join(partition)})" if partition else ""
        if partition_spec:
            spark.sql(
                f"ALTER TABLE {quote_table_name(name)} ADD IF NOT EXISTS {partition_spec}"
            )
        location = describe_table(spark, name, partition_spec)["location"]
        for file in files:
            move(spark, f"{folder}/{file}", f"{location}/{file}")
