"""Streaming trip cleaning with fixed or rolling outlier fences."""

from dataclasses import astuple, dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelane.functions.times import week_of
from farelane.operators.columns import literal_table
from farelane.operators.outliers import (
    Fences,
    drop_incomplete,
    fit_group_fences,
    filter_by_group_fences,
    fence_column_names,
    with_drop_rule,
)
from farelane.plans.cleaning.chunks import count_removals
from farelane.plans.ingest.load import with_table_columns
from farelane.plans.trips import (
    clean_within,
    select_cleaning_columns,
    compute_trip_fences,
    typed_trips,
    with_features,
)
from farelane.schema import CLEANING_COLUMNS, OUTLIER_COLUMNS, RAW_TRIP_SCHEMA
from farelane.sources.files import read_dataset
from farelane.sources.tables import read_table, replace_table, table_exists
from farelane.streaming.runner import (
    MICRO_BATCH_COLUMN,
    StreamRun,
    stream_dataset,
    upsert_rows,
    write_batch,
)
from farelane.workspace import Workspace, cached

# Window size in weeks for rolling fences, including the trip's own pickup week.
HISTORY_WEEKS = 4

_FENCE_SCHEMA = (
    "column string, row_count long, q1 double, q3 double, k double, pass_no int"
)


@dataclass(frozen=True)
class RunningFenceTables:
    """Table names for the cleaned trips and the weekly counts by distance and fare used to compute fences."""

    cleaned: str
    counts: str


def load_or_compute_fences(history: DataFrame, table: str) -> list[Fences]:
    """Load the fences from ``table``, first creating it from ``history`` if it does not exist."""
    spark = history.sparkSession
    if not table_exists(spark, table):
        rows = [
            (*astuple(fences), pass_no)
            for pass_no, fences in enumerate(compute_trip_fences(history))
        ]
        replace_table(literal_table(spark, rows, _FENCE_SCHEMA), table)
    return [
        Fences(*row[:-1])
        for row in sorted(
            read_table(spark, table).collect(), key=lambda row: row.pass_no
        )
    ]


def start_cleaning(
    raw: DataFrame, history: DataFrame, table: str, fence_table: str, run: StreamRun
) -> StreamingQuery:
    """Clean a raw trip stream using fences computed from ``history``. A restart reuses the stored fences."""
    trips = select_cleaning_columns(typed_trips(raw, keep=["file_id"]), ["file_id"])
    apply_cleaning = partial(
        clean_within,
        fences=load_or_compute_fences(history, fence_table),
        keep=["file_id"],
    )
    run.claim(raw.sparkSession, table, apply_cleaning(trips).schema)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        run.append(
            with_table_columns(
                apply_cleaning(batch), read_table(batch.sparkSession, table)
            ),
            table,
            batch_id,
        )

    return run.for_each_checked_batch(trips, raw.columns, append_batch)


def start_auditing(
    raw: DataFrame, history: DataFrame, table: str, fence_table: str, run: StreamRun
) -> StreamingQuery:
    """Maintain per-file counts of the rows removed by each rule in :func:`start_cleaning`.

    The state has one entry per file. Micro-batches emit cumulative counts, so replays are idempotent.
    """
    trips = typed_trips(raw, keep=["file_id"])
    audit = count_removals(
        with_drop_rule(
            trips, CLEANING_COLUMNS, load_or_compute_fences(history, fence_table)
        ),
        ["file_id"],
    )
    run.claim(raw.sparkSession, table, audit.schema)

    def upsert_file_counts(batch: DataFrame, _batch_id: int) -> None:
        with cached(batch) as updates:
            replace_table(
                upsert_rows(
                    read_table(batch.sparkSession, table), updates, ["file_id"]
                ),
                table,
            )

    return run.for_each_batch(audit, upsert_file_counts, "update")


def start_cleaning_with_running_fences(
    raw: DataFrame,
    tables: RunningFenceTables,
    run: StreamRun,
    window_weeks: int = HISTORY_WEEKS,
) -> StreamingQuery:
    """Clean each trip using fences from all trips seen so far in a rolling window ending with its pickup week.

    Older weeks leave the window, so the fences adapt to a tariff change within ``window_weeks``.
    Outliers are counted too; otherwise the fences could never shift towards them. Trips are never
    re-evaluated, and each output row includes the fences applied to it.
    """
    trips = select_cleaning_columns(typed_trips(raw, keep=["file_id"]), ["file_id"])
    trips = trips.withColumn("pickup_week", week_of("pickup_datetime"))
    fence_placeholders = {
        name: F.lit(0.0)
        for column in OUTLIER_COLUMNS
        for name in fence_column_names(column)
    }
    run.claim_batched(raw.sparkSession, tables.counts, _weekly_counts(trips).schema)
    run.claim_batched(
        raw.sparkSession,
        tables.cleaned,
        with_features(trips).withColumns(fence_placeholders).schema,
    )

    def clean_batch(batch: DataFrame, batch_id: int) -> None:
        batch = drop_incomplete(batch, CLEANING_COLUMNS)
        write_batch(_weekly_counts(batch), tables.counts, batch_id)
        counts = read_table(batch.sparkSession, tables.counts)
        batch_weeks = (
            counts.filter(F.col(MICRO_BATCH_COLUMN) == batch_id)
            .select("pickup_week")
            .distinct()
        )
        fences = _compute_rolling_fences(
            counts, [row.pickup_week for row in batch_weeks.collect()], window_weeks
        )
        inliers = filter_by_group_fences(
            batch, OUTLIER_COLUMNS, fences, ["pickup_week"]
        )
        write_batch(with_features(inliers), tables.cleaned, batch_id)

    return run.for_each_checked_batch(trips, raw.columns, clean_batch)


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw trip stream using fences from historical trips and return the cleaned table."""
    workspace = Workspace.create(spark, "stream_clean")
    raw = stream_dataset(spark, data_dir, "raw_trips", RAW_TRIP_SCHEMA)
    history = read_dataset(spark, data_dir, "trips")
    table = workspace.table("cleaned_trips")
    run = StreamRun(workspace.path("checkpoint"))
    start_cleaning(
        raw, history, table, workspace.table("fences"), run
    ).awaitTermination()
    return read_table(spark, table)


def stream_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed per source file and cleaning rule, so bad files can be detected on arrival."""
    workspace = Workspace.create(spark, "stream_audit")
    raw = stream_dataset(spark, data_dir, "raw_trips", RAW_TRIP_SCHEMA)
    history = read_dataset(spark, data_dir, "trips")
    table = workspace.table("audit")
    run = StreamRun(workspace.path("checkpoint"))
    start_auditing(
        raw, history, table, workspace.table("fences"), run
    ).awaitTermination()
    return read_table(spark, table)


def stream_clean_running_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw trip stream using four-week rolling fences and return the cleaned table."""
    workspace = Workspace.create(spark, "stream_running")
    tables = RunningFenceTables(
        workspace.table("cleaned_trips"), workspace.table("weekly_counts")
    )
    raw = stream_dataset(spark, data_dir, "raw_trips", RAW_TRIP_SCHEMA)
    start_cleaning_with_running_fences(
        raw, tables, StreamRun(workspace.path("checkpoint"))
    ).awaitTermination()
    return read_table(spark, tables.cleaned)


def _weekly_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pickup_week", *OUTLIER_COLUMNS).count()


def _compute_rolling_fences(
    counts: DataFrame, target_weeks: list[date], window_weeks: int
) -> DataFrame:
    """Compute fences for each target week over the ``window_weeks`` weeks ending with it."""
    window_ends = F.sequence(
        "pickup_week",
        F.date_add("pickup_week", 7 * (window_weeks - 1)),
        F.expr("INTERVAL 7 DAYS"),
    )
    source_weeks = {
        week - timedelta(weeks=offset)
        for week in target_weeks
        for offset in range(window_weeks)
    }
    history = (
        counts.filter(F.col("pickup_week").isin(source_weeks))
        .withColumn("pickup_week", F.explode(window_ends))
        .filter(F.col("pickup_week").isin(target_weeks))
    )
    return fit_group_fences(history, OUTLIER_COLUMNS, ["pickup_week"])
