"""Tests that streaming output is consistent across micro-batch boundaries, restarts and replays."""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial, reduce
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farelane.operators.columns import decimals_to_doubles
from farelane.plans.sql import TYPED_RAW_TRIPS
from farelane.plans.trips import standardize_column_names, with_pickup_month
from farelane.schema import (
    CHANGE_SCHEMA,
    CLEANING_COLUMNS,
    MESSAGE_SCHEMA,
    OUTLIER_COLUMNS,
    RAW_TRIP_SCHEMA,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
)
from farelane.sources.files import dataset_path, read_dataset
from farelane.sources.tables import read_table, replace_table
from farelane.streaming import sql
from farelane.streaming.cleaning import (
    RunningFenceTables,
    start_auditing,
    start_cleaning,
    start_cleaning_with_running_fences,
    stream_clean_running_fences,
)
from farelane.streaming.corrections import start_applying_changes
from farelane.streaming.ingest import start_deduplicating, start_loading
from farelane.streaming.ledger import Ledger
from farelane.streaming.messages import (
    DailyCloseTables,
    start_daily_close,
    start_loading_messages,
)
from farelane.streaming.revenue import start_district_windows, start_revenue_trend
from farelane.streaming.runner import (
    MICRO_BATCH_COLUMN,
    StreamRun,
    compact_batches,
    read_file_stream,
)
from tests.support import (
    assert_matches_sql,
    make_df,
    make_raw_df,
    collect_sorted_rows,
    run_sql_to_pandas,
    make_trip,
    make_trips_df,
    collect_sorted_values,
    without_outliers,
)

StreamStarter = Callable[[DataFrame, StreamRun], StreamingQuery]


class StopBeforeCommitRun(StreamRun):
    """A StreamRun that fails after writing a micro-batch but before Spark commits it to the checkpoint."""

    def for_each_batch(self, stream_df, process_batch, output_mode="append"):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return super().for_each_batch(stream_df, process_then_fail, output_mode)


class FileStreamHarness:
    """Write files to a landing directory one at a time, restarting the streaming query for each."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: Path,
        schema: StructType,
        start: StreamStarter,
    ) -> None:
        self._landing = base_dir / "landing"
        self._checkpoint = str(base_dir / "checkpoint")
        self._start = start
        self._landing.mkdir()
        self._stream = read_file_stream(spark, str(self._landing), schema)

    def deliver(self, arrow_table: pa.Table, replay: bool = False) -> None:
        pq.write_table(
            arrow_table, self._landing / f"{len(list(self._landing.iterdir()))}.parquet"
        )
        if replay:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                self._start(
                    self._stream, StopBeforeCommitRun(self._checkpoint)
                ).awaitTermination()
        self._start(self._stream, StreamRun(self._checkpoint)).awaitTermination()

    def deliver_in_halves(self, data_dir: str, dataset: str) -> None:
        arrow_table = pq.read_table(dataset_path(data_dir, dataset))
        self.deliver(arrow_table[: len(arrow_table) // 2])
        self.deliver(arrow_table[len(arrow_table) // 2 :], replay=True)


@pytest.fixture
def new_feed(
    spark: SparkSession, tmp_path: Path
) -> Callable[[StructType, StreamStarter], FileStreamHarness]:
    return partial(FileStreamHarness, spark, tmp_path)


def test_files_arriving_between_runs_are_loaded_exactly_once(
    spark, workspace, awkward_dir, new_feed
):
    table = workspace.table("trips")
    harness = new_feed(
        RAW_TRIP_SCHEMA, lambda raw_df, run: start_loading(raw_df, table, run)
    )
    harness.deliver_in_halves(awkward_dir, "raw_trips")
    with pytest.raises(
        StreamingQueryException, match="does not fit column store_and_fwd_flag"
    ):
        harness.deliver(
            make_raw_df(
                spark, [make_trip(), make_trip(store_and_fwd_flag="No")]
            ).toArrow()
        )
    assert_matches_sql(
        read_table(spark, table), sql.TRIPS_WITH_FILE_ID_SQL, awkward_dir
    )


def test_rejects_new_checkpoint_for_non_empty_table(spark, workspace, tmp_path):
    table = workspace.table("trips")
    replace_table(make_trips_df(spark, [make_trip()]), table)
    with pytest.raises(ValueError, match="did not write"):
        start_loading(
            read_file_stream(spark, str(tmp_path), RAW_TRIP_SCHEMA),
            table,
            StreamRun(workspace.path("new")),
        )


def test_rejects_existing_checkpoint_for_new_table(spark, workspace, new_feed):
    tables = iter([workspace.table("first"), workspace.table("second")])
    harness = new_feed(
        RAW_TRIP_SCHEMA, lambda raw_df, run: start_loading(raw_df, next(tables), run)
    )
    harness.deliver(make_raw_df(spark, [make_trip()]).toArrow())
    with pytest.raises(ValueError, match="has run before"):
        harness.deliver(make_raw_df(spark, [make_trip()]).toArrow())


def test_deduplicates_trips_across_batches(spark, workspace, awkward_dir, new_feed):
    table = workspace.table("trips")
    harness = new_feed(
        RAW_TRIP_SCHEMA, lambda raw_df, run: start_deduplicating(raw_df, table, run)
    )
    harness.deliver_in_halves(awkward_dir, "raw_trips")
    assert_matches_sql(
        read_table(spark, table, TRIP_COLUMNS), sql.DISTINCT_TRIPS_SQL, awkward_dir
    )


def test_reuses_stored_outlier_fences_when_history_changes(
    spark, workspace, awkward_dir, new_feed
):
    table = workspace.table("cleaned")
    fences_table = workspace.table("fences")
    changed_history_df = make_trips_df(spark, [make_trip(fare_amount=900.0)])
    history_dfs = iter(
        [
            read_dataset(spark, awkward_dir, "trips"),
            changed_history_df,
            changed_history_df,
        ]
    )
    harness = new_feed(
        RAW_TRIP_SCHEMA,
        lambda raw_df, run: start_cleaning(
            raw_df, next(history_dfs), table, fences_table, run
        ),
    )
    harness.deliver_in_halves(awkward_dir, "raw_trips")
    assert_matches_sql(read_table(spark, table), sql.CLEANED_ARRIVALS_SQL, awkward_dir)


def test_running_fences_include_previous_batches_and_adapt_to_fare_changes(
    spark, workspace, new_feed
):
    def make_week_trips(week_offset, fares):
        monday = date(2023, 1, 2) + timedelta(weeks=week_offset)
        return [
            make_trip(monday.isoformat(), file_id=week_offset, fare_amount=float(fare))
            for fare in fares
        ]

    tables = RunningFenceTables(workspace.table("cleaned"), workspace.table("counts"))
    harness = new_feed(
        RAW_TRIP_SCHEMA,
        lambda raw_df, run: start_cleaning_with_running_fences(raw_df, tables, run, 2),
    )
    harness.deliver(
        make_raw_df(
            spark, make_week_trips(0, [10, 11, 12] * 5 + [90]) + [make_trip(None)]
        ).toArrow()
    )
    harness.deliver(
        make_raw_df(
            spark,
            make_week_trips(1, [11, 30, 31])
            + make_week_trips(2, [30, 31, 32] * 2 + [11]),
        ).toArrow(),
        replay=True,
    )
    cleaned_rows = collect_sorted_rows(
        read_table(spark, tables.cleaned), "file_id", "fare_amount"
    )
    assert cleaned_rows == sorted(
        [(0, 10), (0, 11), (0, 12)] * 5 + [(1, 11)] + [(2, 30), (2, 31), (2, 32)] * 2
    )
    assert sum(collect_sorted_values(read_table(spark, tables.counts), "count")) == 26


def test_running_fences_match_pandas_for_single_batch(spark, awkward_dir):
    trips_pdf = run_sql_to_pandas(
        f"SELECT *, date_trunc('week', pickup_datetime) AS week FROM {TYPED_RAW_TRIPS}",
        awkward_dir,
    )
    trips_pdf = trips_pdf.dropna(subset=CLEANING_COLUMNS)
    expected = []
    for week in trips_pdf.week.unique():
        inliers_pdf = reduce(
            without_outliers,
            OUTLIER_COLUMNS,
            trips_pdf[trips_pdf.week.between(week - timedelta(weeks=3), week)],
        )
        expected += inliers_pdf[inliers_pdf.week == week][
            ["pickup_datetime", *OUTLIER_COLUMNS]
        ].itertuples(index=False, name=None)
    cleaned_df = stream_clean_running_fences(spark, awkward_dir)
    assert collect_sorted_rows(
        cleaned_df, "pickup_datetime", *OUTLIER_COLUMNS
    ) == sorted(expected)


def test_redelivered_messages_are_loaded_or_quarantined_exactly_once(
    spark, workspace, awkward_dir, new_feed
):
    table = workspace.table("trips")
    quarantine_table = workspace.table("quarantine")
    harness = new_feed(
        MESSAGE_SCHEMA,
        lambda messages_df, run: start_loading_messages(
            messages_df, table, quarantine_table, run
        ),
    )
    harness.deliver_in_halves(awkward_dir, "trip_messages")
    loaded_sql = f"SELECT * EXCLUDE (status) FROM ({sql.MESSAGE_OUTCOMES_SQL}) WHERE status = 'loaded'"
    assert_matches_sql(
        read_table(spark, table).drop(MICRO_BATCH_COLUMN), loaded_sql, awkward_dir
    )
    quarantined_sql = f"""SELECT DISTINCT message_id, received_at, payload, status
                 FROM ({sql.MESSAGE_OUTCOMES_SQL}) JOIN trip_messages USING (message_id) WHERE status <> 'loaded'"""
    assert_matches_sql(
        read_table(spark, quarantine_table).drop(MICRO_BATCH_COLUMN),
        quarantined_sql,
        awkward_dir,
    )


def test_daily_close_counts_messages_once_and_records_late_arrivals_as_adjustments(
    spark, workspace, awkward_dir, new_feed
):
    tables = DailyCloseTables(
        workspace.table("daily"),
        workspace.table("on_time"),
        workspace.table("adjustments"),
    )
    harness = new_feed(
        MESSAGE_SCHEMA,
        lambda messages_df, run: start_daily_close(messages_df, tables, run),
    )
    harness.deliver_in_halves(awkward_dir, "trip_messages")
    daily_df = decimals_to_doubles(
        read_table(spark, tables.daily).drop(MICRO_BATCH_COLUMN)
    )
    assert_matches_sql(daily_df, sql.DAILY_CLOSE_SQL, awkward_dir)
    assert (
        read_table(spark, tables.adjustments).count()
        == sum(collect_sorted_values(daily_df, "late_trips"))
        > 0
    )


def test_late_trips_update_revenue_trend(spark, workspace, awkward_dir, new_feed):
    table = workspace.table("trend")
    harness = new_feed(
        TRIP_SCHEMA, lambda trips_df, run: start_revenue_trend(trips_df, table, run)
    )
    harness.deliver_in_halves(awkward_dir, "trips")
    assert_matches_sql(
        decimals_to_doubles(read_table(spark, table)),
        sql.TREND_WITH_COUNTS_SQL,
        awkward_dir,
    )


def test_late_trips_update_district_windows(spark, workspace, awkward_dir, new_feed):
    table = workspace.table("windows")
    zones_df = read_dataset(spark, awkward_dir, "zones")
    harness = new_feed(
        RAW_TRIP_SCHEMA,
        lambda raw_df, run: start_district_windows(
            standardize_column_names(raw_df), zones_df, table, run
        ),
    )
    harness.deliver_in_halves(awkward_dir, "raw_trips")
    windows_df = decimals_to_doubles(read_table(spark, table).drop("window_month"))
    assert_matches_sql(windows_df, sql.DISTRICT_WINDOWS_SQL, awkward_dir)


def test_stale_changes_do_not_override_newer_upserts_or_deletes(
    spark, workspace, new_feed
):
    def make_changes(*entries):
        rows = [
            make_trip(
                f"2023-0{hour}-01",
                trip_id=trip_id,
                op=op,
                change_id=hour * 10 + trip_id,
            )
            | {"changed_at": datetime(2023, 9, 1, hour)}
            for trip_id, op, hour in entries
        ]
        return make_df(spark, rows, CHANGE_SCHEMA).toArrow()

    table = workspace.table("trips")
    ledger_table = workspace.table("ledger")
    replace_table(
        with_pickup_month(
            make_trips_df(spark, [make_trip(), make_trip(None), make_trip()])
        ),
        table,
        ["pickup_month"],
    )
    harness = new_feed(
        CHANGE_SCHEMA,
        lambda changes_df, run: start_applying_changes(
            changes_df, table, ledger_table, run
        ),
    )
    harness.deliver(make_changes((1, "upsert", 5), (2, "delete", 5), (3, "delete", 5)))
    harness.deliver(
        make_changes(
            (1, "delete", 4), (2, "upsert", 4), (3, "upsert", 6), (4, "review", 6)
        ),
        replay=True,
    )
    trip_months = collect_sorted_rows(
        read_table(spark, table), "trip_id", "pickup_month"
    )
    assert trip_months == [(1, date(2023, 5, 1)), (3, date(2023, 6, 1))]


def test_audit_counts_each_row_once_when_file_spans_micro_batches(
    spark, workspace, awkward_dir, new_feed
):
    history_df = read_dataset(spark, awkward_dir, "trips")
    table = workspace.table("audit")
    fences_table = workspace.table("f")
    harness = new_feed(
        RAW_TRIP_SCHEMA,
        lambda raw_df, run: start_auditing(
            raw_df, history_df, table, fences_table, run
        ),
    )
    harness.deliver_in_halves(awkward_dir, "raw_trips")
    assert_matches_sql(read_table(spark, table), sql.ARRIVAL_AUDIT_SQL, awkward_dir)


def test_audit_reports_no_retained_rows_when_history_is_empty(
    spark, workspace, new_feed
):
    history_df = make_trips_df(spark, [])
    table = workspace.table("audit")
    fences_table = workspace.table("fences")
    harness = new_feed(
        RAW_TRIP_SCHEMA,
        lambda raw_df, run: start_auditing(
            raw_df, history_df, table, fences_table, run
        ),
    )
    harness.deliver(make_raw_df(spark, [make_trip(), make_trip(None)]).toArrow())
    assert collect_sorted_rows(read_table(spark, table)) == [(1, 2, 1, 1, 0, 0)]


def test_deduplicates_messages_after_partition_compaction(spark, workspace, new_feed):
    def deliver_messages(*ids, replay=False):
        harness.deliver(
            make_df(
                spark, [(n, datetime(2023, 7, 1), "{}") for n in ids], MESSAGE_SCHEMA
            ).toArrow(),
            replay,
        )

    table = workspace.table("trips")
    quarantine_table = workspace.table("quarantine")
    harness = new_feed(
        MESSAGE_SCHEMA,
        lambda messages_df, run: start_loading_messages(
            messages_df, table, quarantine_table, run
        ),
    )
    for message_id in (1, 2, 3):
        deliver_messages(message_id)
    compact_batches(spark, table, ["message_id"])
    deliver_messages(1, 3, 4, replay=True)
    assert collect_sorted_rows(
        read_table(spark, table), "message_id", MICRO_BATCH_COLUMN
    ) == [(1, 1), (2, 1), (3, 2), (4, 3)]


def test_stream_standardizes_column_names_and_rejects_unknown_columns(
    spark, workspace, new_feed
):
    table = workspace.table("trips")
    harness = new_feed(
        RAW_TRIP_SCHEMA, lambda raw_df, run: start_loading(raw_df, table, run)
    )
    harness.deliver(pa.table({"VendorID": [2], "Airport Fee": [1.25]}), replay=True)
    with pytest.raises(StreamingQueryException, match="no column for Bridge Fee"):
        harness.deliver(pa.table({"VendorID": [1], "Bridge Fee": [0.75]}))
    assert collect_sorted_rows(
        read_table(spark, table), "vendor_id", "airport_fee"
    ) == [(2, 1.25)]


def test_deduplicates_trips_after_partition_compaction(spark, workspace, new_feed):
    table = workspace.table("trips")
    harness = new_feed(
        RAW_TRIP_SCHEMA, lambda raw_df, run: start_deduplicating(raw_df, table, run)
    )
    for vendor_id in (1, 2, 3):
        harness.deliver(pa.table({"vendorid": [vendor_id]}))
    compact_batches(spark, table)
    harness.deliver(pa.table({"vendorid": [1, 4, 4]}))
    assert collect_sorted_values(read_table(spark, table), "vendor_id") == [1, 2, 3, 4]


def test_ledger_limits_file_count_and_retains_all_entries(spark, workspace):
    ledger = Ledger.claim(
        StreamRun(workspace.path("checkpoint")), workspace.table("ids"), spark.range(0)
    )
    lookup_keys_df = make_df(
        spark, [(-(2**63),), (0,), (41,), (170,), (2**63 - 1,)], "id long"
    )
    for batch_id in range(18):
        ledger.record(spark.range(10 * batch_id, 10 * batch_id + 10), batch_id)
        assert len(read_table(spark, ledger.table).inputFiles()) <= 5
    # The last micro-batch is replayed, and must not see its own entries.
    assert collect_sorted_values(ledger.matching(lookup_keys_df, 17), "id") == [0, 41]
    ledger.record(spark.range(170, 180), 17)
    assert collect_sorted_values(ledger.matching(spark.range(200), 18), "id") == list(
        range(180)
    )
    with pytest.raises(ValueError, match="not kept by micro-batch"):
        compact_batches(spark, ledger.table)
