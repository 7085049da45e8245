"""Streaming revenue aggregations.

Running totals are kept in streaming state with one entry per date or window, so state size is bounded by
the date range. Micro-batches emit cumulative totals rather than deltas, so writes are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelane.functions.money import exact_sum
from farelane.functions.times import month_of
from farelane.operators.columns import decimals_to_doubles
from farelane.operators.series import daily_total
from farelane.plans.revenue.trend import TREND_COLUMNS, with_trend
from farelane.plans.trips import standardize_column_names, with_zone
from farelane.schema import RAW_TRIP_SCHEMA, TRIP_SCHEMA
from farelane.sources.files import read_dataset
from farelane.sources.tables import read_table, replace_partitions, replace_table
from farelane.streaming.runner import StreamRun, stream_dataset, upsert_rows
from farelane.workspace import Workspace, cached

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"

_WINDOW_KEYS = ("district", "window_start")


def start_revenue_trend(trips: DataFrame, table: str, run: StreamRun) -> StreamingQuery:
    """Upsert the trend table by date as trips arrive, also recomputing the trend for neighbouring dates."""
    daily = daily_total(trips)
    run.claim(trips.sparkSession, table, _compute_trend_rows(daily).schema)

    def upsert_daily_totals(batch: DataFrame, _batch_id: int) -> None:
        with cached(batch) as updates:
            replace_table(
                _compute_trend_rows(
                    upsert_rows(
                        read_table(batch.sparkSession, table), updates, ["pickup_date"]
                    )
                ),
                table,
            )

    return run.for_each_batch(daily, upsert_daily_totals, "update")


def start_district_windows(
    trips: DataFrame, zones: DataFrame, table: str, run: StreamRun
) -> StreamingQuery:
    """Upsert trip counts and revenue per pickup district and one-hour sliding window, rewriting only changed months."""
    windows = (
        with_zone(trips, zones, "district")
        .groupBy("district", F.window("pickup_datetime", WINDOW_LENGTH, WINDOW_SLIDE))
        .agg(
            F.count("*").alias("trip_count"),
            exact_sum("total_amount").alias("total_amount"),
        )
        .select(
            "district",
            F.col("window.start").alias("window_start"),
            "trip_count",
            "total_amount",
        )
        .withColumn("window_month", month_of("window_start"))
    )
    run.claim(trips.sparkSession, table, windows.schema, partition_by=["window_month"])

    def upsert_windows(batch: DataFrame, _batch_id: int) -> None:
        with cached(batch) as updates:
            months = [
                row.window_month
                for row in updates.select("window_month").distinct().collect()
            ]
            existing = read_table(batch.sparkSession, table).filter(
                F.col("window_month").isin(months)
            )
            replace_partitions(
                upsert_rows(existing, updates, _WINDOW_KEYS),
                table,
                "window_month",
                months,
            )

    return run.for_each_batch(windows, upsert_windows, "update")


def stream_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips into a trend table and return the table."""
    workspace = Workspace.create(spark, "stream_trend")
    trips = stream_dataset(spark, data_dir, "trips", TRIP_SCHEMA)
    table = workspace.table("revenue_trend")
    start_revenue_trend(
        trips, table, StreamRun(workspace.path("checkpoint"))
    ).awaitTermination()
    return decimals_to_doubles(read_table(spark, table))


def stream_district_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw trip stream into one-hour sliding windows per district and return the resulting table."""
    workspace = Workspace.create(spark, "stream_windows")
    trips = standardize_column_names(
        stream_dataset(spark, data_dir, "raw_trips", RAW_TRIP_SCHEMA)
    )
    table = workspace.table("district_windows")
    run = StreamRun(workspace.path("checkpoint"))
    start_district_windows(
        trips, read_dataset(spark, data_dir, "zones"), table, run
    ).awaitTermination()
    return decimals_to_doubles(
        read_table(spark, table, [*_WINDOW_KEYS, "trip_count", "total_amount"])
    )


def _compute_trend_rows(daily: DataFrame) -> DataFrame:
    return with_trend(daily).select(*TREND_COLUMNS, "trip_count")
