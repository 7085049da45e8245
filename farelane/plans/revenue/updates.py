"""Incremental refreshes and restatements of the revenue trend."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.operators.changes import is_upsert, latest_changes
from farelane.operators.columns import decimals_to_doubles
from farelane.operators.joins import broadcast_if_small
from farelane.operators.series import daily_total, extremum_kind, with_extrema
from farelane.plans.revenue.trend import REVENUE_COLUMNS, TREND_COLUMNS, with_trend
from farelane.plans.trips import standardize_column_names
from farelane.sources.files import read_dataset
from farelane.sources.tables import (
    ensure_table,
    read_table,
    replace_partitions,
    replace_table,
)
from farelane.workspace import Workspace, pin, materialize_and_aggregate

log = logging.getLogger(__name__)

_MERGED_FILES_SCHEMA = "file_id long, pickup_date date, refresh_no int"


def store_trend(trips: DataFrame, table: str) -> None:
    """Write the initial trend table that :func:`merge_into_trend` updates. Amounts are stored as exact decimals."""
    initial_columns = {"earlier_amount": F.col("total_amount"), "refresh_no": F.lit(0)}
    _write_trend(daily_total(trips).withColumns(initial_columns), table)


def merge_into_trend(new_trips: DataFrame, table: str) -> int:
    """Merge new trips into the trend table without reading trip history. Return the number of changed dates.

    ``new_trips`` must have a ``file_id`` column. ``<table>_files`` tracks the files and dates of each refresh.
    An entry is committed only once the trend table has its refresh number, so retries are idempotent:
    no file is skipped or counted twice.
    """
    spark = new_trips.sparkSession
    files_table = f"{table}_files"
    current_trend = read_table(spark, table)
    refresh_no = current_trend.agg(F.zeroifnull(F.max("refresh_no")) + 1).collect()[0][
        0
    ]
    ensure_table(
        spark, files_table, StructType.fromDDL(_MERGED_FILES_SCHEMA), ["refresh_no"]
    )
    committed = read_table(spark, files_table).filter(F.col("refresh_no") < refresh_no)
    pending = daily_total(new_trips, by=["file_id"]).join(
        committed, ["file_id", "pickup_date"], "left_anti"
    )
    pending, changed_date_count = materialize_and_aggregate(
        pending, F.count_distinct("pickup_date")
    )
    if changed_date_count:
        refresh_col = F.lit(refresh_no).alias("refresh_no")
        replace_partitions(
            pending.select("file_id", "pickup_date", refresh_col),
            files_table,
            "refresh_no",
            [refresh_no],
        )
        increments = pending.groupBy("pickup_date").agg(
            F.sum("total_amount").alias("added_amount")
        )
        upserted = current_trend.join(increments, "pickup_date", "full").select(
            "pickup_date",
            (F.zeroifnull("total_amount") + F.zeroifnull("added_amount")).alias(
                "total_amount"
            ),
            F.col("total_amount").alias("earlier_amount"),
            refresh_col,
        )
        _write_trend(upserted, table)
    log.info("Changed %d dates of %s", changed_date_count, table)
    return changed_date_count


def restate_revenue(trips: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each date's revenue and extremum kind before and after corrections, scanning the trips once."""
    latest = pin(
        latest_changes(
            changes.select("trip_id", "op", "changed_at", "change_id", *REVENUE_COLUMNS)
        )
    )
    trips_with_op = trips.join(
        broadcast_if_small(latest.select("trip_id", "op")), "trip_id", "left"
    )
    old = trips_with_op.select(
        *REVENUE_COLUMNS,
        F.lit(True).alias("before"),
        F.col("op").isNull().alias("after"),
    )
    new = latest.filter(is_upsert()).select(
        *REVENUE_COLUMNS, F.lit(False).alias("before"), F.lit(True).alias("after")
    )
    totals = pin(daily_total(old.unionByName(new), by=["before", "after"]))
    joined = _revenue_for_version(totals, "before").join(
        _revenue_for_version(totals, "after"), "pickup_date", "full"
    )
    return joined.select(
        "pickup_date", "amount_before", "amount_after", "kind_before", "kind_after"
    )


def refresh_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the historical trend, merge the raw trip files into it and return the refreshed table."""
    table = Workspace.create(spark, "trend").table("revenue_trend")
    store_trend(read_dataset(spark, data_dir, "trips"), table)
    merge_into_trend(
        standardize_column_names(read_dataset(spark, data_dir, "raw_trips")), table
    )
    return decimals_to_doubles(
        read_table(spark, table, [*TREND_COLUMNS, "previous_amount"])
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue, peaks and troughs before and after corrections."""
    return restate_revenue(
        read_dataset(spark, data_dir, "trips"),
        read_dataset(spark, data_dir, "trip_changes"),
    )


def _write_trend(daily: DataFrame, table: str) -> None:
    """Overwrite the trend table. ``previous_amount`` is a date's revenue before the latest refresh."""
    trend = with_trend(daily)
    replace_table(
        trend.select(
            *TREND_COLUMNS,
            F.col("earlier_amount").alias("previous_amount"),
            "refresh_no",
        ),
        table,
    )


def _revenue_for_version(totals: DataFrame, version: str) -> DataFrame:
    daily = (
        totals.filter(version)
        .groupBy("pickup_date")
        .agg(F.sum("total_amount").alias("total_amount"))
    )
    return with_extrema(daily, "total_amount", "pickup_date").select(
        "pickup_date",
        F.col("total_amount").cast("double").alias(f"amount_{version}"),
        F.coalesce(extremum_kind(), F.lit("none")).alias(f"kind_{version}"),
    )
