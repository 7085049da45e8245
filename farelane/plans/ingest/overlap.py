"""Incremental ingestion that deduplicates deliveries against each other and the trip table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelane.operators.duplicates import find_new_rows
from farelane.plans.ingest.load import append_trips
from farelane.plans.months import filter_by_months, pickup_months
from farelane.plans.trips import typed_trips
from farelane.schema import TRIP_COLUMNS, TRIP_SCHEMA
from farelane.sources.files import read_dataset
from farelane.sources.tables import ensure_table, read_table, replace_table
from farelane.workspace import Workspace, stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InsertReport:
    """The trips inserted by a load, with counts of inserted and skipped rows."""

    new_trips: DataFrame
    inserted: int
    skipped: int


def find_new_trips(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct typed trips in ``incoming`` that are not in ``existing``.

    Only the pickup months present in ``incoming`` are compared.
    """
    return find_new_rows(
        incoming.select(*TRIP_COLUMNS),
        filter_by_months(existing, pickup_months(incoming)),
    )


def insert_new_trips(incoming: DataFrame, table: str) -> InsertReport:
    """Deduplicate typed trips and append those not already in the table. The load is idempotent."""
    ensure_table(incoming.sparkSession, table, TRIP_SCHEMA)
    new_trips = stage(
        find_new_trips(incoming, read_table(incoming.sparkSession, table))
    )
    inserted_count = append_trips(new_trips, table)
    report = InsertReport(
        new_trips, inserted_count, skipped=incoming.count() - inserted_count
    )
    log.info(
        "Inserted %d trips into %s and skipped %d",
        report.inserted,
        table,
        report.skipped,
    )
    return report


def ingest_new_trips_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered files into the trip history and return the newly inserted trips."""
    table = Workspace.create(spark, "overlap").table("trips")
    replace_table(read_dataset(spark, data_dir, "trips").drop("trip_id"), table)
    incoming = typed_trips(
        read_dataset(spark, data_dir, "raw_trips"), ignore=["file_id"]
    )
    return insert_new_trips(incoming, table).new_trips
