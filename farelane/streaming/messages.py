"""Ingestion and daily revenue close for the live JSON feed from taxi meters.

Messages may be redelivered at any time, so each micro-batch is checked against a ledger of all earlier
message IDs, ``<table>_ids``. Unlike streaming state, this allows deduplication before the shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from farelane.functions.money import exact_sum
from farelane.functions.times import date_of, hour_start
from farelane.operators.columns import decimals_to_doubles
from farelane.operators.joins import broadcast_if_small
from farelane.plans.messages import LOADED, parse_messages
from farelane.plans.revenue.trend import REVENUE_COLUMNS
from farelane.schema import MESSAGE_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from farelane.sources.tables import read_table, replace_table
from farelane.streaming.ledger import Ledger
from farelane.streaming.runner import (
    MICRO_BATCH_COLUMN,
    StreamRun,
    stream_dataset,
    write_batch,
)
from farelane.workspace import Workspace, pin, materialize_and_aggregate

# Cutoff hour for the daily close, on the morning after the pickup date.
CLOSING_HOUR = 6

_DAILY_TOTAL_COLUMNS = ("on_time_trips", "on_time_amount", "late_trips", "late_amount")


@dataclass(frozen=True)
class DailyCloseTables:
    """Table names for the daily totals and the bookings received before and after the daily cutoff."""

    daily: str
    on_time: str
    adjustments: str


def start_loading_messages(
    messages: DataFrame, table: str, quarantine_table: str, run: StreamRun
) -> StreamingQuery:
    """Deduplicate messages, append valid ones to the trip table and quarantine the rest with their payloads."""
    trip_schema = StructType([MESSAGE_SCHEMA["message_id"], *TRIP_SCHEMA])
    quarantine_schema = StructType(
        [*MESSAGE_SCHEMA, StructField("status", StringType())]
    )
    run.claim_batched(messages.sparkSession, table, trip_schema)
    run.claim_batched(messages.sparkSession, quarantine_table, quarantine_schema)
    ledger = Ledger.claim(run, f"{table}_ids", messages.select("message_id"))
    is_loaded = F.col("status") == LOADED
    # Keep payloads only for quarantined messages to reduce shuffle size.
    parsed = parse_messages(messages).withColumn(
        "payload", F.when(~is_loaded, F.col("payload"))
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        new_messages = _deduplicate_messages(batch, batch_id, ledger)
        write_batch(
            new_messages.filter(is_loaded).select(*trip_schema.names), table, batch_id
        )
        write_batch(
            new_messages.filter(~is_loaded).select(*quarantine_schema.names),
            quarantine_table,
            batch_id,
        )

    return run.for_each_batch(parsed, load_batch)


def start_daily_close(
    messages: DataFrame, tables: DailyCloseTables, run: StreamRun
) -> StreamingQuery:
    """Book each message that has a pickup time and total exactly once, as on time or as a late adjustment.

    The daily table records the last micro-batch applied to it, so replays are not double-counted.
    """
    spark = messages.sparkSession
    bookings = _build_bookings(messages)
    run.claim_batched(spark, tables.on_time, bookings.schema)
    run.claim_batched(spark, tables.adjustments, bookings.schema)
    run.claim(spark, tables.daily, _daily_totals(bookings, 0).schema)
    ledger = Ledger.claim(run, f"{tables.daily}_ids", messages.select("message_id"))

    def write_bookings(batch: DataFrame, batch_id: int) -> None:
        new_bookings = _deduplicate_messages(batch, batch_id, ledger)
        write_batch(new_bookings.filter("NOT is_late"), tables.on_time, batch_id)
        write_batch(new_bookings.filter("is_late"), tables.adjustments, batch_id)
        existing = read_table(batch.sparkSession, tables.daily)
        if existing.filter(F.col(MICRO_BATCH_COLUMN) >= batch_id).isEmpty():
            by_date = existing.unionByName(
                _daily_totals(new_bookings, batch_id)
            ).groupBy("pickup_date")
            sums = [F.sum(name).alias(name) for name in _DAILY_TOTAL_COLUMNS]
            replace_table(
                by_date.agg(*sums, F.max(MICRO_BATCH_COLUMN).alias(MICRO_BATCH_COLUMN)),
                tables.daily,
            )

    return run.for_each_batch(bookings, write_bookings)


def stream_ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live feed into the trip and quarantine tables and return each message's outcome."""
    workspace = Workspace.create(spark, "stream_messages")
    table = workspace.table("trips")
    quarantine_table = workspace.table("quarantine")
    messages = stream_dataset(spark, data_dir, "trip_messages", MESSAGE_SCHEMA)
    start_loading_messages(
        messages, table, quarantine_table, StreamRun(workspace.path("checkpoint"))
    ).awaitTermination()
    loaded = read_table(spark, table).withColumn("status", F.lit(LOADED))
    outcomes = loaded.unionByName(
        read_table(spark, quarantine_table, ["message_id", "status"]),
        allowMissingColumns=True,
    )
    return outcomes.select("message_id", "status", *TRIP_COLUMNS)


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily close on the live feed and return each date's on-time and late totals."""
    workspace = Workspace.create(spark, "stream_close")
    tables = DailyCloseTables(
        workspace.table("daily"),
        workspace.table("on_time"),
        workspace.table("adjustments"),
    )
    messages = stream_dataset(spark, data_dir, "trip_messages", MESSAGE_SCHEMA)
    start_daily_close(
        messages, tables, StreamRun(workspace.path("checkpoint"))
    ).awaitTermination()
    return decimals_to_doubles(
        read_table(spark, tables.daily, ["pickup_date", *_DAILY_TOTAL_COLUMNS])
    )


def _deduplicate_messages(batch: DataFrame, batch_id: int, ledger: Ledger) -> DataFrame:
    """Return distinct messages not seen in earlier micro-batches and record their IDs in the ledger."""
    new_messages = pin(batch.distinct())
    duplicate_ids, duplicate_count = materialize_and_aggregate(
        ledger.matching(new_messages.select(ledger.key), batch_id), F.count("*")
    )
    if duplicate_count:
        new_messages = new_messages.join(
            broadcast_if_small(duplicate_ids), ledger.key, "left_anti"
        )
    ledger.record(new_messages.select(ledger.key), batch_id)
    return new_messages


def _build_bookings(messages: DataFrame) -> DataFrame:
    billable = parse_messages(messages, REVENUE_COLUMNS).dropna(subset=REVENUE_COLUMNS)
    pickup_date = date_of("pickup_datetime")
    is_late = F.col("received_at") >= hour_start(
        F.date_add(pickup_date, 1), F.lit(CLOSING_HOUR)
    )
    return billable.select(
        "message_id",
        "received_at",
        pickup_date.alias("pickup_date"),
        "total_amount",
        is_late.alias("is_late"),
    )


def _daily_totals(bookings: DataFrame, batch_id: int) -> DataFrame:
    is_late = F.col("is_late")
    amount = F.col("total_amount")
    return bookings.groupBy("pickup_date").agg(
        F.count_if(~is_late).alias("on_time_trips"),
        exact_sum(F.when(~is_late, amount)).alias("on_time_amount"),
        F.count_if(is_late).alias("late_trips"),
        exact_sum(F.when(is_late, amount)).alias("late_amount"),
        F.lit(batch_id).cast("long").alias(MICRO_BATCH_COLUMN),
    )
