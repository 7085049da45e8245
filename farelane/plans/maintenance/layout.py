"""Trip table file layout: partitioned by month for reports and reloads, or bucketed by ID for large merges."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from farelane.plans.months import Month, filter_by_months, monthly_totals
from farelane.plans.trips import with_pickup_month
from farelane.sources.files import dataset_path
from farelane.sources.tables import (
    BucketSpec,
    compact_patches,
    read_table,
    register_parquet,
    replace_partitions,
    replace_table,
)
from farelane.workspace import Workspace


def compact_by_month(
    spark: SparkSession, table: str, months: Collection[Month] | None = None
) -> None:
    """Rewrite a trip table into monthly partitions of evenly sized files sorted by pickup time.

    This enables partition pruning and file skipping. For an already partitioned table, ``months`` limits
    which partitions are rewritten. File size is controlled by ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    if months is None:
        replace_table(
            _rebalance_and_sort(with_pickup_month(read_table(spark, table))),
            table,
            partition_by=["pickup_month"],
        )
    else:
        compact_patches(spark, table)
        replace_partitions(
            _rebalance_and_sort(filter_by_months(read_table(spark, table), months)),
            table,
            "pickup_month",
            months,
        )


def bucket_by_trip_id(spark: SparkSession, table: str, num_buckets: int) -> None:
    """Bucket a trip table by ``trip_id`` so that later merges shuffle only the incoming changes."""
    replace_table(
        read_table(spark, table), table, buckets=BucketSpec(num_buckets, "trip_id")
    )


def compact_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a working copy of the trip table and return monthly row counts and revenue as control totals."""
    table = Workspace.create(spark, "compact").table("trips")
    register_parquet(spark, table, dataset_path(data_dir, "trips"))
    compact_by_month(spark, table)
    return monthly_totals(read_table(spark, table))


def _rebalance_and_sort(trips: DataFrame) -> DataFrame:
    """Rebalance by month and sort by pickup time. Unlike ``repartition``, this splits skewed months across tasks."""
    return trips.hint("rebalance", "pickup_month").sortWithinPartitions(
        "pickup_month", "pickup_datetime"
    )
