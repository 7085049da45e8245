"""Merging of a change log (corrections, late-arriving trips and deletes) into the trip and cleaned tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.changes import (
    ChangeCounts,
    apply_changes,
    changed_rows,
    count_changes,
    is_upsert,
    latest_changes,
)
from farelane.plans.months import Month, filter_by_months, monthly_totals, pickup_months
from farelane.plans.trips import clean, with_features, with_pickup_month
from farelane.sources.catalog import DELETED_COLUMN
from farelane.sources.files import dataset_path, read_dataset
from farelane.sources.patches import try_patch
from farelane.sources.tables import (
    compact_patches,
    partition_columns,
    read_table,
    register_parquet,
    replace_partitions,
    overwrite_table_rows,
    replace_table,
    get_bucket_spec,
)
from farelane.workspace import Workspace, stage

log = logging.getLogger(__name__)


def find_affected_months(trips: DataFrame, changeset: DataFrame) -> list[Month]:
    """Return the pickup months of the changed trips, both before and after the changes."""
    old_pickups = changed_rows(trips, changeset).select("pickup_datetime")
    return pickup_months(
        old_pickups.unionByName(changeset.filter(is_upsert()).select("pickup_datetime"))
    )


def store_changes(changeset: DataFrame, table: str) -> None:
    """Idempotently apply changes to a trip table, computing the feature columns for upserts.

    ``changeset`` must be materialized and contain only the latest change per trip.

    Changes are stored as patches while the table is within its patch limit, so the write cost depends only
    on their size. Beyond that, a table partitioned by ``pickup_month`` has its affected partitions
    overwritten. Any other table is fully rewritten and swapped in atomically; if it is bucketed by
    ``trip_id``, the table is not shuffled regardless of the number of changes.
    """
    spark = changeset.sparkSession
    columns = read_table(spark, table).columns
    bucket_spec = get_bucket_spec(spark, table)
    changeset = with_features(with_pickup_month(changeset))
    patch = changeset.select(
        *(name for name in columns if name in changeset.columns),
        (~is_upsert()).alias(DELETED_COLUMN),
    )
    if try_patch(patch, table, "trip_id"):
        return
    if partition_columns(spark, table) == ["pickup_month"] and not bucket_spec:
        compact_patches(spark, table)
        trips = read_table(spark, table)
        months = find_affected_months(trips, changeset)
        replace_partitions(
            apply_changes(filter_by_months(trips, months), changeset),
            table,
            "pickup_month",
            months,
        )
    else:
        overwrite_table_rows(
            apply_changes(
                read_table(spark, table),
                changeset.repartition(*bucket_spec) if bucket_spec else changeset,
            ),
            table,
        )


def merge_changes(changes: DataFrame, table: str) -> ChangeCounts:
    """Merge a change log into a trip table. Existing rows remain readable if the merge is interrupted."""
    trips = read_table(changes.sparkSession, table)
    if "trip_id" not in trips.columns:
        raise ValueError(
            f"Table {table} has no trip_id for the changes to name; load it with ids"
        )
    changeset = stage(latest_changes(changes))
    counts = count_changes(trips, changeset)
    store_changes(changeset, table)
    log.info("Merged changes into %s: %s", table, counts)
    return counts


def store_cleaned_months(trips: DataFrame, table: str) -> None:
    """Write a cleaned table partitioned by ``pickup_month``, with IQR fences computed per month."""
    replace_table(
        _clean_by_month(with_pickup_month(trips)), table, partition_by=["pickup_month"]
    )


def reclean_affected_months(
    trips: DataFrame, changes: DataFrame, table: str
) -> list[Month]:
    """Incrementally refresh the table written by :func:`store_cleaned_months` and return the recomputed months.

    ``trips`` must be the trip table before the changes, which is the only source of a trip's previous pickup month.
    """
    changeset = stage(latest_changes(changes))
    months = [
        month for month in find_affected_months(trips, changeset) if month is not None
    ]
    corrected = filter_by_months(
        apply_changes(filter_by_months(trips, months), with_pickup_month(changeset)),
        months,
    )
    replace_partitions(_clean_by_month(corrected), table, "pickup_month", months)
    log.info("Recleaned %d months of %s", len(months), table)
    return months


def merge_trip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into a working copy of the trip table and return the table."""
    table = Workspace.create(spark, "merge").table("trips")
    register_parquet(spark, table, dataset_path(data_dir, "trips"))
    merge_changes(read_dataset(spark, data_dir, "trip_changes"), table)
    return read_table(spark, table)


def refresh_cleaned_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned table, refresh the months affected by the change log, and return monthly totals."""
    table = Workspace.create(spark, "refresh").table("cleaned_trips")
    trips = read_dataset(spark, data_dir, "trips")
    store_cleaned_months(trips, table)
    months = reclean_affected_months(
        trips, read_dataset(spark, data_dir, "trip_changes"), table
    )
    return monthly_totals(read_table(spark, table)).withColumn(
        "refreshed", F.col("pickup_month").isin(months)
    )


def _clean_by_month(trips: DataFrame) -> DataFrame:
    return clean(trips, by=["pickup_month"], keep=["trip_id"])
