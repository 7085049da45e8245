"""Streaming change data capture (CDC) for the trip table, with support for out-of-order changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelane.operators.changes import CHANGE_ORDER, latest_changes
from farelane.plans.maintenance.corrections import store_changes
from farelane.schema import CHANGE_SCHEMA, TRIP_COLUMNS
from farelane.sources.files import dataset_path
from farelane.sources.tables import add_missing_columns, read_table, register_parquet
from farelane.streaming.ledger import Ledger
from farelane.streaming.runner import StreamRun, stream_dataset
from farelane.workspace import Workspace, pin

_VERSION_COLUMNS = ("trip_id", *CHANGE_ORDER)


def start_applying_changes(
    changes: DataFrame, table: str, ledger_table: str, run: StreamRun
) -> StreamingQuery:
    """Apply a stream of upserts and deletes to a trip table.

    The ledger records every applied change, including deletes, so a late-arriving older change
    cannot overwrite a newer one or restore a deleted trip.
    """
    ledger = Ledger.claim(run, ledger_table, changes.select(*_VERSION_COLUMNS))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # Checkpoint instead of caching: refreshing the ledger invalidates any cached plan that reads it.
        latest = pin(latest_changes(batch))
        newer_changes = pin(
            _filter_newer_changes(
                ledger.matching(latest.select("trip_id"), batch_id), latest
            )
        )
        store_changes(newer_changes, table)
        ledger.record(newer_changes.select(*_VERSION_COLUMNS), batch_id)

    return run.for_each_batch(changes, apply_batch)


def stream_trip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log into the trip table and return the table with each trip's latest applied ``change_id``."""
    workspace = Workspace.create(spark, "stream_changes")
    table = workspace.table("trips")
    run = StreamRun(workspace.path("checkpoint"))
    register_parquet(spark, table, dataset_path(data_dir, "trips"))
    add_missing_columns(spark, table, [CHANGE_SCHEMA["change_id"]])
    changes = stream_dataset(spark, data_dir, "trip_changes", CHANGE_SCHEMA)
    start_applying_changes(
        changes, table, workspace.table("applied_changes"), run
    ).awaitTermination()
    return read_table(spark, table, ["trip_id", "change_id", *TRIP_COLUMNS])


def _filter_newer_changes(applied: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming changes that are newer than every applied change for the same trip."""
    version = F.struct(*CHANGE_ORDER)
    current_versions = applied.groupBy("trip_id").agg(F.max(version).alias("applied"))
    joined = incoming.join(current_versions, "trip_id", "left")
    return joined.filter(F.col("applied").isNull() | (version > F.col("applied"))).drop(
        "applied"
    )
