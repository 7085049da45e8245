"""Checks on delivered files before they are loaded."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.functions.times import month_of
from farelane.functions.values import is_missing, row_hash, sum_where
from farelane.operators.columns import explode_records, nans_to_nulls, union_all
from farelane.plans.trips import standardize_column_names, with_pickup_month
from farelane.schema import TRIP_SCHEMA
from farelane.sources.files import read_dataset

_FINGERPRINT_COLUMNS = ("hash_0", "hash_1")


def detect_schema_drift(
    sources: Mapping[str, DataFrame], schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    """Compare each source's schema with the target schema and count missing values per column.

    ``status`` is ``same``, ``cast`` (type differs), ``unknown`` (source only) or ``absent`` (target only).
    """
    return union_all(
        [_detect_source_drift(name, source, schema) for name, source in sources.items()]
    )


def check_files(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Report per file: whether it is logged, its total, duplicate and out-of-month rows, and any identical file.

    Files are compared by a 128-bit fingerprint of their distinct rows and occurrence counts,
    which is independent of row order and avoids pairwise file comparisons.
    """
    normalized = nans_to_nulls(standardize_column_names(raw))
    columns = [name for name in normalized.columns if name != "file_id"]
    distinct_rows = normalized.groupBy("file_id", *columns).agg(
        F.count("*").alias("copies")
    )
    monthly_stats = (
        with_pickup_month(distinct_rows)
        .groupBy("file_id", "pickup_month")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            *(
                F.bit_xor(row_hash([*columns, "copies"], seed)).alias(name)
                for seed, name in enumerate(_FINGERPRINT_COLUMNS)
            ),
        )
    )
    delivery_log = deliveries.select(
        "file_id", month_of("file_month").alias("file_month")
    )
    is_logged = F.col("file_month").isNotNull()
    outside_month_rows = sum_where(
        F.col("pickup_month") != F.col("file_month"), "row_count"
    )
    file_stats = (
        monthly_stats.join(delivery_log, "file_id", "full")
        .groupBy("file_id", "file_month")
        .agg(
            is_logged.alias("is_logged"),
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            F.zeroifnull(F.sum("repeated_rows")).alias("repeated_rows"),
            F.when(is_logged, outside_month_rows).alias("outside_month_rows"),
            *(F.bit_xor(name).alias(name) for name in _FINGERPRINT_COLUMNS),
        )
    )
    fingerprint_window = Window.partitionBy(
        "row_count", "repeated_rows", *_FINGERPRINT_COLUMNS
    ).orderBy("file_id")
    first_id = F.first("file_id").over(fingerprint_window)
    next_id = F.lead("file_id").over(fingerprint_window)
    same_as = F.when(
        F.col("row_count") > 0,
        F.when(first_id == F.col("file_id"), next_id).otherwise(first_id),
    )
    return file_stats.withColumn("same_as", same_as).drop(
        "file_month", *_FINGERPRINT_COLUMNS
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the schemas of the delivered files and the legacy archive with the trip table's schema."""
    sources = {
        "raw_trips": read_dataset(spark, data_dir, "raw_trips").drop("file_id"),
        "legacy_trips": read_dataset(spark, data_dir, "legacy_trips").drop("record_no"),
    }
    return detect_schema_drift(
        sources, read_dataset(spark, data_dir, "trips").drop("trip_id").schema
    )


def delivery_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlogged, empty and redelivered files, duplicate rows, and pickups outside a file's month."""
    return check_files(
        read_dataset(spark, data_dir, "raw_trips"),
        read_dataset(spark, data_dir, "deliveries"),
    )


def _detect_source_drift(
    source_name: str, source: DataFrame, schema: StructType
) -> DataFrame:
    renamed = standardize_column_names(source)
    original_names = dict(zip(renamed.columns, source.columns, strict=True))
    records = [
        {
            "source": F.lit(source_name),
            "column_name": F.lit(name),
            "source_name": F.lit(original_names.get(name)).cast("string"),
            "status": F.lit(_status(name, renamed.schema, schema)),
            "missing_rows": (
                F.count_if(is_missing(renamed, name))
                if name in original_names
                else F.count("*")
            ),
        }
        for name in dict.fromkeys([*renamed.columns, *schema.names])
    ]
    return renamed.select(explode_records(records))


def _status(name: str, source_schema: StructType, target_schema: StructType) -> str:
    if name not in source_schema.names:
        return "absent"
    if name not in target_schema.names:
        return "unknown"
    return (
        "same"
        if source_schema[name].dataType == target_schema[name].dataType
        else "cast"
    )
