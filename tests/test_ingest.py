"""Test ingestion error handling, idempotency and restart recovery."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from farelane.plans.ingest import legacy
from farelane.plans.ingest.deliveries import DeliveryLoader
from farelane.plans.ingest.legacy import load_with_quarantine, parse_times
from farelane.plans.ingest.overlap import insert_new_trips
from farelane.plans.ingest.reissues import reload_months
from farelane.plans.trips import with_pickup_month
from farelane.schema import TRIP_SCHEMA
from farelane.sources.tables import read_table, replace_table
from tests.support import (
    DELIVERY_SCHEMA,
    NAN,
    make_df,
    make_raw_df,
    collect_sorted_rows,
    make_trip,
    collect_sorted_values,
)


def write_input_file(df, path) -> str:
    df.write.parquet(str(path))
    return str(path)


def test_quarantined_rows_preserve_source_columns_and_values(spark, workspace):
    rows = [(1, " 2018-11-01 ", "a note"), (70_000, "junk", "line\nbreak")]
    raw_df = make_df(
        spark, rows, "VendorID long, tpep_pickup_datetime string, Note string"
    )
    table = workspace.table("trips")
    quarantine_table = workspace.table("quarantine")
    load_with_quarantine(raw_df, table, quarantine_table, ignore=["note"])
    assert collect_sorted_rows(
        read_table(spark, table), "vendor_id", "pickup_datetime"
    ) == [(1, datetime(2018, 11, 1))]
    assert read_table(spark, quarantine_table).columns == [
        *raw_df.columns,
        "rejected_for",
    ]
    assert collect_sorted_rows(read_table(spark, quarantine_table)) == [
        (*rows[1], "vendor_id")
    ]
    with pytest.raises(ValueError, match="another layout"):
        load_with_quarantine(
            make_df(spark, [(70_000.5,)], "VendorID double"), table, quarantine_table
        )


def test_strict_time_parsing_raises(spark):
    raw_df = make_df(
        spark,
        [("", "no signal")],
        "tpep_pickup_datetime string, tpep_dropoff_datetime string",
    )
    assert collect_sorted_rows(parse_times(raw_df)) == [
        (None, "missing", None, "malformed")
    ]
    with pytest.raises(SparkRuntimeException, match="no signal"):
        parse_times(raw_df, strict=True).collect()


@pytest.mark.parametrize("by_month", [False, True])
def test_insert_new_trips_skips_duplicates(spark, workspace, by_month):
    table = workspace.table("trips")
    existing_df = make_df(
        spark,
        [make_trip(extra=NAN), make_trip(extra=NAN), make_trip(None)],
        TRIP_SCHEMA,
    )
    replace_table(
        with_pickup_month(existing_df) if by_month else existing_df,
        table,
        ["pickup_month"] if by_month else [],
    )
    incoming_df = make_df(
        spark,
        [make_trip(), make_trip(None), make_trip(extra=1.0), make_trip(extra=1.0)],
        TRIP_SCHEMA,
    )
    first_run = insert_new_trips(incoming_df, table)
    second_run = insert_new_trips(incoming_df, table)
    assert (
        first_run.inserted,
        first_run.skipped,
        second_run.inserted,
        second_run.skipped,
    ) == (1, 3, 0, 4)
    assert read_table(spark, table).count() == 4


def test_delivered_files_are_loaded_exactly_once_after_interruption(spark, workspace):
    raw_df = make_raw_df(
        spark, [make_trip(file_id=file_id) for file_id in (1, 1, 2, 3, 4, 9)]
    )
    delivery_days = {1: 5, 2: 1, 3: 9, 4: None, 5: 9}
    delivery_log = [
        (file_id, date(2023, 1, 1), day and datetime(2023, 2, day))
        for file_id, day in delivery_days.items()
    ]
    table = workspace.table("trips")
    ledger_table = workspace.table("ledger")
    loader = DeliveryLoader(
        raw_df, make_df(spark, delivery_log, DELIVERY_SCHEMA), table, ledger_table
    )
    assert loader.pending(2) == [2, 1]
    loader.write([2, 1])
    loader.record([2])
    assert loader.run(files_per_step=2) == 3
    assert loader.run() == 0
    assert collect_sorted_values(read_table(spark, table), "file_id") == [1, 1, 2, 3]
    assert collect_sorted_values(read_table(spark, ledger_table), "file_id") == [
        1,
        2,
        3,
        5,
    ]


def test_reload_overwrites_only_reissued_partitions_and_ignores_empty_files(
    spark, workspace
):
    january = date(2023, 1, 1)
    february = date(2023, 2, 1)
    table = workspace.table("trips")
    quarantine_table = workspace.table("set_aside")
    existing_trips = [
        make_trip("2023-01-05", extra=1.0),
        make_trip("2023-02-05", extra=2.0),
        make_trip(None, extra=3.0),
    ]
    existing_df = make_df(spark, existing_trips, TRIP_SCHEMA)
    replace_table(with_pickup_month(existing_df), table, partition_by=["pickup_month"])
    untouched_files = {
        path for path in read_table(spark, table).inputFiles() if "2023-01" not in path
    }
    incoming_rows = [
        (1, "2023-01-06", 4.0),
        (2, "2023-01-07", 5.0),
        (2, "2023-02-07", 6.0),
        (2, None, 7.0),
        (3, None, 8.0),
    ]
    raw_df = make_raw_df(
        spark,
        [
            make_trip(pickup, file_id=file_id, extra=extra)
            for file_id, pickup, extra in incoming_rows
        ],
    )
    delivery_log = [
        (n, month, datetime(2023, 3, n))
        for n, month in ((1, january), (2, january), (3, january), (4, february))
    ]
    for _ in range(2):
        assert collect_sorted_rows(
            reload_months(
                raw_df,
                make_df(spark, delivery_log, DELIVERY_SCHEMA),
                table,
                quarantine_table,
            )
        ) == [(january, 2)]
        assert collect_sorted_values(read_table(spark, table), "extra") == [2, 3, 5]
        assert collect_sorted_values(read_table(spark, quarantine_table), "extra") == [
            6,
            7,
        ]
    assert untouched_files < set(read_table(spark, table).inputFiles())


def test_retry_after_failure_between_appends_does_not_duplicate_rows(
    spark, workspace, tmp_path, monkeypatch
):
    def simulate_failure(*_args):
        raise RuntimeError("stopped")

    raw_df = spark.read.parquet(
        write_input_file(
            make_df(spark, [(1,), (70_000,)], "VendorID long"), tmp_path / "raw"
        )
    )
    tables = workspace.table("trips"), workspace.table("quarantine")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(legacy, "with_table_columns", simulate_failure)
        load_with_quarantine(raw_df, *tables)
    for load_count in (1, 2):
        load_with_quarantine(raw_df, *tables)
        assert [read_table(spark, table).count() for table in tables] == [
            load_count,
            load_count,
        ]
