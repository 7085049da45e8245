"""Reloading of monthly trip table partitions from the latest file delivered for each month."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.money import exact_sum
from farelane.functions.times import month_of
from farelane.operators.columns import nans_to_nulls, union_all
from farelane.operators.joins import join_lookup
from farelane.plans.ingest.load import with_table_columns
from farelane.plans.months import filter_by_months, monthly_totals
from farelane.plans.trips import typed_trips, with_pickup_month
from farelane.schema import TRIP_WITH_FILE_ID_SCHEMA, TRIP_COLUMNS
from farelane.sources.files import read_dataset
from farelane.sources.tables import (
    ensure_table,
    read_table,
    replace_partitions,
    replace_table,
)
from farelane.workspace import Workspace, pin

log = logging.getLogger(__name__)


def latest_file_per_month(incoming: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the most recently delivered ``file_id`` for each ``file_month``.

    Files with no trips in their ``file_month`` are excluded, so a month is never overwritten with empty data.
    """
    file_months = incoming.select(
        "file_id", F.col("pickup_month").alias("file_month")
    ).distinct()
    delivered = deliveries.filter("delivered_at IS NOT NULL").withColumn(
        "file_month", month_of("file_month")
    )
    latest_id = F.max_by("file_id", F.struct("delivered_at", "file_id"))
    return (
        file_months.join(delivered, ["file_id", "file_month"])
        .groupBy("file_month")
        .agg(latest_id.alias("file_id"))
    )


def reload_months(
    raw_trips: DataFrame, deliveries: DataFrame, table: str, quarantine: str
) -> DataFrame:
    """Overwrite the table's reissued ``pickup_month`` partitions and return the file used for each month.

    Rows in those files with a null or out-of-month pickup time go to the ``quarantine`` table. Other
    partitions are neither read nor written, and the reload is idempotent.
    """
    incoming = with_pickup_month(typed_trips(raw_trips, keep=["file_id"]))
    latest_files = pin(latest_file_per_month(incoming, deliveries))
    file_id_by_month = {row.file_month: row.file_id for row in latest_files.collect()}
    reissued = join_lookup(incoming, latest_files, ["file_id"], "inner")
    in_file_month = F.col("pickup_month").eqNullSafe(F.col("file_month"))
    rejected = reissued.filter(~in_file_month).select(*TRIP_WITH_FILE_ID_SCHEMA.names)
    ensure_table(
        raw_trips.sparkSession,
        quarantine,
        TRIP_WITH_FILE_ID_SCHEMA,
        partition_by=["file_id"],
    )
    replace_partitions(rejected, quarantine, "file_id", file_id_by_month.values())
    replacements = with_table_columns(
        reissued.filter(in_file_month).select(*TRIP_COLUMNS),
        read_table(raw_trips.sparkSession, table),
    )
    replace_partitions(replacements, table, "pickup_month", file_id_by_month.keys())
    log.info("Reloaded %d months of %s", len(file_id_by_month), table)
    return latest_files.withColumnRenamed("file_month", "pickup_month")


def compare_reissues(
    trips: DataFrame, raw_trips: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Count the rows that :func:`reload_months` would keep, add and drop per month, with the change in revenue.

    Rows are compared as multisets on all 19 columns: a trip that is stored twice and reissued once counts
    as one unchanged and one dropped row.
    """
    incoming = with_pickup_month(typed_trips(raw_trips, keep=["file_id"]))
    latest_files = pin(latest_file_per_month(incoming, deliveries)).withColumnRenamed(
        "file_month", "pickup_month"
    )
    versions = {
        True: join_lookup(
            incoming, latest_files, ["file_id", "pickup_month"], "left_semi"
        ),
        False: nans_to_nulls(
            filter_by_months(
                trips, [row.pickup_month for row in latest_files.collect()]
            )
        ),
    }
    compare_cols = ["pickup_month", *TRIP_COLUMNS]
    is_new = F.col("is_new")
    combined = union_all(
        [
            df.select(*compare_cols, F.lit(new_flag).alias("is_new"))
            for new_flag, df in versions.items()
        ]
    )
    occurrence_counts = combined.groupBy(*compare_cols).agg(
        F.count_if(is_new).alias("new"),
        F.count_if(~is_new).alias("old"),
        exact_sum(F.col("total_amount") * F.when(is_new, 1).otherwise(-1)).alias(
            "change"
        ),
    )
    monthly_diff = occurrence_counts.groupBy("pickup_month").agg(
        F.expr("sum(least(new, old)) AS unchanged_rows"),
        F.expr("sum(greatest(new - old, 0)) AS added_rows"),
        F.expr("sum(greatest(old - new, 0)) AS dropped_rows"),
        F.sum("change").cast("double").alias("amount_change"),
    )
    return latest_files.join(monthly_diff, "pickup_month")


def reissue_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what reloading the reissued months would change, without writing anything."""
    return compare_reissues(
        *(
            read_dataset(spark, data_dir, name)
            for name in ("trips", "raw_trips", "deliveries")
        )
    )


def reload_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the trip history's reissued months and return each month's file ID, row count and revenue."""
    workspace = Workspace.create(spark, "reissues")
    table = workspace.table("trips")
    history = with_pickup_month(read_dataset(spark, data_dir, "trips").drop("trip_id"))
    replace_table(history, table, partition_by=["pickup_month"])
    raw_trips = read_dataset(spark, data_dir, "raw_trips")
    deliveries = read_dataset(spark, data_dir, "deliveries")
    latest_files = reload_months(
        raw_trips, deliveries, table, workspace.table("set_aside")
    )
    monthly_summary = monthly_totals(read_table(spark, table)).join(
        latest_files, "pickup_month", "left"
    )
    return monthly_summary.select(
        "pickup_month", "file_id", "row_count", "total_amount"
    )
