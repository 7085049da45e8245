"""Tests for table update jobs: idempotency, partial rewrites and retries."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from farelane.functions.quoting import quote_table_name
from farelane.operators.changes import ChangeCounts, apply_changes, latest_changes
from farelane.plans.maintenance import repairs
from farelane.plans.maintenance.corrections import (
    merge_changes,
    reclean_affected_months,
    store_cleaned_months,
)
from farelane.plans.maintenance.features import fill_features
from farelane.plans.maintenance.history import trip_versions, trips_as_of
from farelane.plans.maintenance.layout import bucket_by_trip_id, compact_by_month
from farelane.plans.maintenance.repairs import delete_duplicate_trips, pair_refunds
from farelane.plans.revenue.updates import merge_into_trend, store_trend
from farelane.plans.trips import standardize_column_names, with_pickup_month
from farelane.schema import CHANGE_SCHEMA, FEATURE_COLUMNS
from farelane.sources import patches
from farelane.sources.tables import (
    BucketSpec,
    compact_patches,
    read_table,
    replace_table,
)
from farelane.workspace import stage
from tests.support import (
    NAN,
    make_df,
    physical_plan,
    make_raw_df,
    collect_sorted_rows,
    measure_shuffle_bytes,
    make_trip,
    make_trips_df,
    collect_sorted_values,
)

THREE_MONTHS = [
    make_trip("2023-01-05"),
    make_trip("2023-02-05"),
    make_trip("2023-03-05"),
]
NOON = datetime(2023, 6, 1, 12)

# Move trip 2 from February to April, delete trip 3, and insert trip 4.
CHANGES = [
    make_trip("2023-04-05", change_id=1, trip_id=2, op="upsert", changed_at=NOON),
    {"change_id": 2, "trip_id": 3, "op": "delete", "changed_at": NOON},
    make_trip("2023-04-06", change_id=3, trip_id=4, op="upsert", changed_at=NOON),
]


def january_files(spark, table):
    return {
        path
        for path in read_table(spark, table).inputFiles()
        if "pickup_month=2023-01-01" in path
    }


@pytest.mark.parametrize("by_month", [False, True])
def test_merge_changes_is_idempotent(spark, workspace, by_month):
    table = workspace.table("trips")
    trips_df = make_trips_df(spark, THREE_MONTHS)
    replace_table(
        with_pickup_month(trips_df) if by_month else trips_df,
        table,
        ["pickup_month"] if by_month else [],
    )
    original_january_files = january_files(spark, table)
    changes_df = make_df(spark, CHANGES, CHANGE_SCHEMA)
    assert merge_changes(changes_df, table) == ChangeCounts(
        inserted=1, updated=1, deleted=1
    )
    assert merge_changes(changes_df, table) == ChangeCounts(
        inserted=0, updated=2, deleted=0
    )
    pickups = collect_sorted_rows(
        read_table(spark, table), "trip_id", "pickup_datetime"
    )
    assert pickups == [
        (1, datetime(2023, 1, 5)),
        (2, datetime(2023, 4, 5)),
        (4, datetime(2023, 4, 6)),
    ]
    assert january_files(spark, table) == original_january_files


def test_merge_preserves_bucketing_and_does_not_shuffle_table(
    spark, workspace, as_if_large
):
    table = workspace.table("trips")
    changes_df = make_df(spark, CHANGES, CHANGE_SCHEMA)
    replace_table(make_trips_df(spark, THREE_MONTHS), table)
    bucket_by_trip_id(spark, table, 8)
    merge_changes(changes_df, table)
    assert merge_changes(changes_df, table) == ChangeCounts(
        inserted=0, updated=2, deleted=0
    )
    assert collect_sorted_values(read_table(spark, table), "trip_id") == [1, 2, 4]
    plan = physical_plan(
        apply_changes(read_table(spark, table), stage(latest_changes(changes_df)))
    )
    assert "Bucketed: true" in plan and plan.count("Arguments: hashpartitioning") == 1


def test_reclean_rewrites_affected_months_and_drops_empty_partitions(spark, workspace):
    table = workspace.table("cleaned")
    trips_df = make_trips_df(spark, THREE_MONTHS)
    store_cleaned_months(trips_df, table)
    original_january_files = january_files(spark, table)
    affected_months = reclean_affected_months(
        trips_df, make_df(spark, CHANGES, CHANGE_SCHEMA), table
    )
    assert sorted(month.month for month in affected_months) == [2, 3, 4]
    cleaned_rows = collect_sorted_rows(
        read_table(spark, table), "trip_id", "pickup_month"
    )
    assert cleaned_rows == [
        (1, date(2023, 1, 1)),
        (2, date(2023, 4, 1)),
        (4, date(2023, 4, 1)),
    ]
    assert (
        original_january_files and january_files(spark, table) == original_january_files
    )


def test_compaction_merges_files_only_in_selected_months(spark, workspace):
    table = workspace.table("trips")
    trips_df = with_pickup_month(make_trips_df(spark, THREE_MONTHS * 8))
    replace_table(trips_df.repartition(4), table, ["pickup_month"])
    other_file_count = len(read_table(spark, table).inputFiles()) - len(
        january_files(spark, table)
    )
    assert len(january_files(spark, table)) > 1
    compact_by_month(spark, table, [date(2023, 1, 1)])
    assert (
        len(january_files(spark, table)),
        len(read_table(spark, table).inputFiles()),
    ) == (1, other_file_count + 1)
    assert collect_sorted_rows(read_table(spark, table)) == collect_sorted_rows(
        trips_df
    )


def test_fill_features_is_idempotent_and_preserves_other_columns(spark, workspace):
    table = workspace.table("trips")
    trips_df = make_trips_df(spark, [make_trip("2023-01-07 23:00"), make_trip(None)])
    replace_table(trips_df, table)
    for _ in range(2):
        fill_features(spark, table)
        assert collect_sorted_rows(
            read_table(spark, table), *trips_df.columns
        ) == collect_sorted_rows(trips_df)
        assert collect_sorted_rows(read_table(spark, table), *FEATURE_COLUMNS) == [
            (10, 12, "night", True),
            (None,) * 4,
        ]


def test_late_file_updates_trend_peak_and_retry_merges_only_new_files(spark, workspace):
    table = workspace.table("trend")
    historical_trips = [
        make_trip("2023-01-01"),
        make_trip("2023-01-02", total_amount=15.0),
        make_trip("2023-01-03"),
    ]
    store_trend(make_trips_df(spark, historical_trips), table)
    late_trips = [make_trip("2023-01-03", file_id=1)]
    assert (
        merge_into_trend(
            standardize_column_names(make_raw_df(spark, late_trips)), table
        )
        == 1
    )
    assert (
        merge_into_trend(
            standardize_column_names(make_raw_df(spark, late_trips)), table
        )
        == 0
    )
    assert (
        merge_into_trend(
            standardize_column_names(
                make_raw_df(spark, [*late_trips, make_trip("2023-01-04", file_id=2)])
            ),
            table,
        )
        == 1
    )
    daily_rows = collect_sorted_rows(
        read_table(spark, table),
        "pickup_date",
        "total_amount",
        "previous_amount",
        "is_peak",
    )
    assert [row[1:] for row in daily_rows] == [
        (10, 10, False),
        (15, 15, False),
        (20, 20, True),
        (10, None, False),
    ]


def test_pair_refunds_matches_in_order_without_reusing_charges(spark):
    totals = [-10.0, 10.0, -10.0, 10.0, -10.0, 11.0]
    trips = [make_trip(total_amount=total) for total in totals] + [
        make_trip(vendor_id=None, total_amount=x) for x in (5.0, -5.0)
    ]
    assert collect_sorted_rows(pair_refunds(make_trips_df(spark, trips))) == [
        (1, -10, 2),
        (3, -10, 4),
        (5, -10, None),
        (8, -5, None),
    ]


def upserts(spark, trip_ids, fare):
    change = make_trip("2023-02-05", op="upsert", changed_at=NOON, fare_amount=fare)
    return make_df(
        spark,
        [change | {"change_id": trip_id, "trip_id": trip_id} for trip_id in trip_ids],
        CHANGE_SCHEMA,
    )


@pytest.mark.parametrize("by_month", [False, True])
def test_merge_rewrites_table_when_patch_limit_is_exceeded(spark, workspace, by_month):
    table = workspace.table("trips")
    replace_table(
        with_pickup_month(make_trips_df(spark, THREE_MONTHS * 4)),
        table,
        ["pickup_month"] if by_month else [],
    )
    merge_changes(upserts(spark, [1, 2], 20.0), table)
    merge_changes(upserts(spark, [2, 13], 30.0), table)
    assert collect_sorted_values(read_table(spark, table), "fare_amount") == [
        10
    ] * 10 + [20, 30, 30]
    assert [entry.name for entry in spark.catalog.listTables(workspace.database)] == [
        "trips"
    ]


def make_high_entropy_trips(spark, num_rows, different):
    """Generate synthetic trips with over 80 incompressible bytes each, repeating values every ``different`` rows."""
    template_df = make_trips_df(spark, [make_trip()]).drop("trip_id")
    seed = F.col("trip_id") % different
    amounts = {
        name: F.xxhash64(seed, F.lit(name)) / 1e17
        for name, dtype in template_df.dtypes
        if dtype == "double"
    }
    return (
        spark.range(num_rows)
        .toDF("trip_id")
        .crossJoin(template_df)
        .withColumns(amounts)
    )


def test_deleting_duplicates_above_broadcast_limit_does_not_shuffle_table(
    spark, workspace, as_if_large, monkeypatch
):
    monkeypatch.setattr(patches, "MAX_PATCH_ROWS", 0)
    table = workspace.table("trips")
    trips_df = make_high_entropy_trips(spark, 21_000, different=20_000)
    replace_table(trips_df, table)
    assert (
        measure_shuffle_bytes(spark, lambda: delete_duplicate_trips(spark, table))
        < 40 * 21_000
    )
    assert collect_sorted_rows(read_table(spark, table)) == collect_sorted_rows(
        trips_df.filter("trip_id < 20000")
    )


def test_merging_changes_above_broadcast_limit_does_not_shuffle_table(
    spark, workspace, as_if_large, monkeypatch
):
    monkeypatch.setattr(patches, "MAX_PATCH_ROWS", 0)
    table = workspace.table("trips")
    changed_ids = range(0, 20_000, 50)
    replace_table(make_high_entropy_trips(spark, 20_000, different=20_000), table)
    assert (
        measure_shuffle_bytes(
            spark, lambda: merge_changes(upserts(spark, changed_ids, 20.0), table)
        )
        < 40 * 20_000
    )
    assert collect_sorted_values(read_table(spark, table), "trip_id") == list(
        range(20_000)
    )
    assert collect_sorted_values(
        read_table(spark, table).filter("fare_amount = 20"), "trip_id"
    ) == list(changed_ids)


@pytest.mark.parametrize(
    "layout",
    [{}, {"partition_by": ["pickup_month"]}, {"buckets": BucketSpec(2, "trip_id")}],
)
def test_hash_collisions_are_not_treated_as_duplicates(
    spark, workspace, monkeypatch, layout
):
    monkeypatch.setattr(repairs, "row_hash", lambda columns: F.xxhash64("vendor_id"))
    table = workspace.table("trips")
    trips = [*THREE_MONTHS * 2, make_trip(tip_amount=NAN), make_trip(tip_amount=None)]
    replace_table(with_pickup_month(make_trips_df(spark, trips)), table, **layout)
    delete_duplicate_trips(spark, table)
    assert collect_sorted_values(read_table(spark, table), "trip_id") == [1, 2, 3, 7]


@pytest.mark.parametrize("stop_at", ["REPLACE VIEW", "DROP VIEW", "RENAME TO {}"])
def test_interrupted_patch_or_compaction_loses_no_rows(
    spark, workspace, monkeypatch, stop_at
):
    table = workspace.table("trips")
    original_sql = spark.sql

    def run_sql_with_failure(statement):
        if stop_at.format(quote_table_name(table)) in statement:
            raise RuntimeError("stopped")
        return original_sql(statement)

    replace_table(make_trips_df(spark, THREE_MONTHS * 2), table)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(spark, "sql", run_sql_with_failure)
        merge_changes(upserts(spark, [1], 20.0), table)
        compact_patches(spark, table)
    assert collect_sorted_values(read_table(spark, table), "fare_amount") == [
        10
    ] * 5 + [10 if stop_at == "REPLACE VIEW" else 20]


def test_trips_as_of_returns_point_in_time_snapshot(spark, workspace):
    table = workspace.table("history")
    reinserted_at = datetime(2023, 7, 1)
    changes = [
        *CHANGES,
        *CHANGES,
        make_trip(
            "2023-05-05", change_id=4, trip_id=3, op="upsert", changed_at=reinserted_at
        ),
    ]
    replace_table(
        trip_versions(
            make_trips_df(spark, THREE_MONTHS), make_df(spark, changes, CHANGE_SCHEMA)
        ),
        table,
    )
    expected_snapshots = {
        datetime(2023, 1, 1): {1: 1, 2: 2, 3: 3},
        NOON: {1: 1, 2: 4, 4: 4},
        reinserted_at: {1: 1, 2: 4, 3: 5, 4: 4},
    }
    for as_of, expected_months in expected_snapshots.items():
        snapshot_df = trips_as_of(spark, table, as_of)
        assert [
            (trip_id, pickup.month)
            for trip_id, pickup in collect_sorted_rows(
                snapshot_df, "trip_id", "pickup_datetime"
            )
        ] == list(expected_months.items())
