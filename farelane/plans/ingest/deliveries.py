"""Exactly-once ingestion of delivered files, using a ledger table to track completed loads."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from farelane.functions.money import exact_sum
from farelane.plans.trips import typed_trips
from farelane.schema import TRIP_WITH_FILE_ID_SCHEMA
from farelane.sources.files import read_dataset
from farelane.sources.tables import (
    append_table,
    ensure_table,
    read_table,
    replace_partitions,
)
from farelane.workspace import Workspace

log = logging.getLogger(__name__)

LEDGER_SCHEMA = StructType(
    [StructField("file_id", LongType()), StructField("loaded_at", TimestampType())]
)
FILES_PER_STEP = 256

_LOAD_ORDER = ("delivered_at", "file_id")


class DeliveryLoader:
    """Loads files marked as delivered in the delivery log into a trip table partitioned by ``file_id``.

    Each file is written before it is recorded in the ledger. Writes are idempotent because they
    overwrite the file's partition, so a file that was written but not recorded is safe to retry.
    """

    def __init__(
        self, raw_trips: DataFrame, deliveries: DataFrame, table: str, ledger: str
    ) -> None:
        self._spark = raw_trips.sparkSession
        self._raw = raw_trips
        self._table = table
        self._ledger = ledger
        self._delivered = deliveries.filter("delivered_at IS NOT NULL").select(
            *_LOAD_ORDER
        )
        ensure_table(
            self._spark, table, TRIP_WITH_FILE_ID_SCHEMA, partition_by=["file_id"]
        )
        ensure_table(self._spark, ledger, LEDGER_SCHEMA)

    def run(self, files_per_step: int = FILES_PER_STEP) -> int:
        """Load all pending files in batches and return the number of files loaded."""
        loaded_count = 0
        while file_ids := self.pending(files_per_step):
            self.write(file_ids)
            self.record(file_ids)
            loaded_count += len(file_ids)
        log.info("Loaded %d files into %s", loaded_count, self._table)
        return loaded_count

    def pending(self, limit: int) -> list[int]:
        """Return the IDs of up to ``limit`` files not yet in the ledger, in delivery order."""
        pending_files = self._delivered.join(
            read_table(self._spark, self._ledger), "file_id", "left_anti"
        )
        return [row.file_id for row in pending_files.orderBy(*_LOAD_ORDER).take(limit)]

    def write(self, file_ids: Sequence[int]) -> None:
        """Write the given files to the trip table, overwriting their partitions."""
        trips = typed_trips(
            self._raw.filter(F.col("file_id").isin(*file_ids)), keep=["file_id"]
        )
        replace_partitions(trips, self._table, "file_id", file_ids)

    def record(self, file_ids: Sequence[int]) -> None:
        """Mark the given files as loaded in the ledger."""
        loaded_files = self._delivered.filter(F.col("file_id").isin(*file_ids))
        append_table(
            loaded_files.select("file_id", F.current_timestamp().alias("loaded_at")),
            self._ledger,
        )

    def summary(self) -> DataFrame:
        """Return each delivered file's load order, with its row count and revenue in the trip table."""
        file_totals = (
            read_table(self._spark, self._table)
            .groupBy("file_id")
            .agg(
                F.count("*").alias("row_count"),
                exact_sum("total_amount").cast("double").alias("total_amount"),
            )
        )
        load_order = F.row_number().over(Window.orderBy(*_LOAD_ORDER))
        ordered_files = self._delivered.select(
            "file_id", load_order.alias("load_order")
        )
        return ordered_files.join(file_totals, "file_id", "left").fillna(
            0, ["row_count", "total_amount"]
        )


def ingest_deliveries_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: stop after writing the first file but before recording it, then restart."""
    workspace = Workspace.create(spark, "deliveries")
    raw_trips = read_dataset(spark, data_dir, "raw_trips")
    deliveries = read_dataset(spark, data_dir, "deliveries")
    table = workspace.table("trips")
    ledger = workspace.table("ledger")
    interrupted_loader = DeliveryLoader(raw_trips, deliveries, table, ledger)
    interrupted_loader.write(interrupted_loader.pending(1))
    restarted_loader = DeliveryLoader(raw_trips, deliveries, table, ledger)
    restarted_loader.run()
    return restarted_loader.summary()
