"""Streaming ingestion of trip files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelane.functions.money import exact_sum
from farelane.functions.times import date_of, epoch_micros, time_from_micros
from farelane.functions.values import any_of, row_hash
from farelane.operators.duplicates import find_new_rows
from farelane.plans.ingest.load import with_table_columns
from farelane.plans.trips import typed_trips
from farelane.schema import (
    TRIP_WITH_FILE_ID_SCHEMA,
    RAW_TRIP_SCHEMA,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
)
from farelane.sources.tables import read_table
from farelane.streaming.ledger import Ledger, compute_covering_ranges
from farelane.streaming.runner import (
    StreamRun,
    read_batches,
    stream_dataset,
    write_batch,
)
from farelane.workspace import Workspace, pin, materialize_and_aggregate


def start_loading(raw: DataFrame, table: str, run: StreamRun) -> StreamingQuery:
    """Append every row of a raw trip stream to the typed trip table exactly once.

    While the stream is stopped, other jobs may load into the table, backfill it or compact it.
    """
    run.claim(raw.sparkSession, table, TRIP_WITH_FILE_ID_SCHEMA)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        run.append(
            with_table_columns(batch, read_table(batch.sparkSession, table)),
            table,
            batch_id,
        )

    return run.for_each_checked_batch(
        typed_trips(raw, keep=["file_id"]), raw.columns, append_batch
    )


def start_deduplicating(raw: DataFrame, table: str, run: StreamRun) -> StreamingQuery:
    """Append the first occurrence of each trip, dropping duplicates however late they arrive.

    A narrow ledger, ``<table>_hashes``, stores each trip's pickup time and hash and the ID of the
    micro-batch that wrote it. Full rows are compared only against micro-batches with a matching entry.
    """
    trips = typed_trips(raw, ignore=["file_id"])
    run.claim_batched(raw.sparkSession, table, TRIP_SCHEMA)
    ledger = Ledger.claim(run, f"{table}_hashes", _build_hash_entries(trips, 0))

    def append_new_trips(batch: DataFrame, batch_id: int) -> None:
        new_trips = pin(batch.distinct())
        matches = ledger.matching(
            _build_hash_entries(new_trips, batch_id).drop("stored_by"), batch_id
        )
        matches, matched_batch_ids = materialize_and_aggregate(
            matches, F.collect_set("stored_by")
        )
        if matched_batch_ids:
            existing = read_batches(
                batch.sparkSession, table, matched_batch_ids
            ).filter(_pickup_range_predicate(matches))
            new_trips = pin(find_new_rows(new_trips, existing))
        write_batch(new_trips, table, batch_id)
        ledger.record(_build_hash_entries(new_trips, batch_id), batch_id)

    return run.for_each_checked_batch(trips, raw.columns, append_new_trips)


def summarize_daily_by_source(trips: DataFrame) -> DataFrame:
    """Return streamed and batch-loaded row counts and total revenue per pickup date."""
    return trips.groupBy(date_of("pickup_datetime").alias("pickup_date")).agg(
        F.count("file_id").alias("streamed_rows"),
        F.count_if(F.col("file_id").isNull()).alias("batch_rows"),
        exact_sum("total_amount").cast("double").alias("total_amount"),
    )


def stream_ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw trip files into a new trip table and return the table."""
    workspace = Workspace.create(spark, "stream_ingest")
    raw = stream_dataset(spark, data_dir, "raw_trips", RAW_TRIP_SCHEMA)
    table = workspace.table("trips")
    start_loading(
        raw, table, StreamRun(workspace.path("checkpoint"))
    ).awaitTermination()
    return read_table(spark, table)


def stream_deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream overlapping and redelivered files and return the deduplicated trips."""
    workspace = Workspace.create(spark, "stream_unique")
    raw = stream_dataset(spark, data_dir, "raw_trips", RAW_TRIP_SCHEMA)
    table = workspace.table("trips")
    start_deduplicating(
        raw, table, StreamRun(workspace.path("checkpoint"))
    ).awaitTermination()
    return read_table(spark, table, TRIP_COLUMNS)


def _build_hash_entries(trips: DataFrame, batch_id: int) -> DataFrame:
    return trips.select(
        F.zeroifnull(epoch_micros("pickup_datetime")).alias("pickup"),
        row_hash(TRIP_COLUMNS).alias("hash"),
        F.lit(batch_id).cast("long").alias("stored_by"),
    )


def _pickup_range_predicate(entries: DataFrame) -> Column:
    """Build a pickup time predicate that covers the trips in ``entries`` and can be pushed down to the file scan."""
    pickup = F.col("pickup_datetime")
    ranges = [
        [time_from_micros(F.lit(bound)) for bound in bounds]
        for bounds in compute_covering_ranges(entries, "pickup")
    ]
    return pickup.isNull() | any_of(
        pickup.between(*time_range) for time_range in ranges
    )
