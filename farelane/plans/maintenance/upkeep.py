"""End-to-end maintenance job for the trip table: load, deduplicate, merge corrections and clean."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.money import exact_sum
from farelane.operators.ordering import validate_unique_key
from farelane.plans.cleaning.chunks import CHUNK_ROWS
from farelane.plans.cleaning.jobs import run_cleaning
from farelane.plans.ingest.load import append_trips, read_trip_files
from farelane.plans.ingest.numbering import next_trip_id, with_trip_ids
from farelane.plans.maintenance.corrections import merge_changes
from farelane.plans.maintenance.repairs import delete_duplicate_trips
from farelane.sources.files import dataset_path, read_dataset
from farelane.sources.tables import read_table, replace_table
from farelane.workspace import Workspace


@dataclass(frozen=True)
class MaintenanceTables:
    """Names of the keyed trip table and the two output tables that each run overwrites."""

    trips: str
    cleaned: str
    report: str


def run_maintenance(
    paths: str | Sequence[str],
    changes: DataFrame,
    tables: MaintenanceTables,
    chunk_rows: int = CHUNK_ROWS,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Load files with new IDs, deduplicate, merge ``changes``, clean in chunks, and return the stored report.

    New IDs start above any ID in ``changes``, so a correction cannot accidentally match a newly loaded trip.
    A table with null or duplicate IDs is rejected, and a failed step aborts the remaining ones.
    """
    spark = changes.sparkSession
    existing = read_table(spark, tables.trips)
    validate_unique_key(existing, "trip_id")
    incoming = read_trip_files(spark, paths, ignore, with_places=True)
    append_trips(with_trip_ids(incoming, next_trip_id(existing, changes)), tables.trips)
    delete_duplicate_trips(spark, tables.trips)
    merge_changes(changes, tables.trips)

    result = run_cleaning(
        read_table(spark, tables.trips),
        tables.cleaned,
        key="trip_id",
        chunk_rows=chunk_rows,
    )
    totals = result.cleaned.groupBy("batch_id").agg(
        exact_sum("total_amount").cast("double").alias("kept_amount")
    )
    report = result.chunk_audit.join(totals, "batch_id", "left").withColumn(
        "kept_amount", F.zeroifnull("kept_amount")
    )
    replace_table(report, tables.report)
    return read_table(spark, tables.report)


def load_repair_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run maintenance on a copy of the trip table and report the rows removed and retained per chunk."""
    workspace = Workspace.create(spark, "upkeep")
    tables = MaintenanceTables(
        workspace.table("trips"),
        workspace.table("cleaned_trips"),
        workspace.table("removals"),
    )
    replace_table(read_dataset(spark, data_dir, "trips"), tables.trips)
    changes = read_dataset(spark, data_dir, "trip_changes")
    return run_maintenance(
        dataset_path(data_dir, "raw_trips"), changes, tables, ignore=["file_id"]
    )
