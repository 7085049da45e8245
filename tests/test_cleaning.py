"""Test the cleaning job, the dropped-trips report and iterative cleaning."""

from datetime import datetime
from functools import reduce

import pandas as pd
import pytest
from pyspark.sql import functions as F
from farelane.plans.cleaning.reports import dropped_trips
from farelane.plans.cleaning.tuning import clean_until_stable
from farelane.plans.trips import clean
from farelane.schema import CLEANING_COLUMNS, OUTLIER_COLUMNS, TIME_COLUMNS
from farelane.sources.files import dataset_path, read_dataset
from farelane.sources.tables import read_table
from tests.support import (
    NAN,
    data_folder,
    physical_plan,
    collect_sorted_rows,
    make_trip,
    make_trips_df,
    collect_sorted_values,
    without_outliers,
)

CLEANING_RULE_CASES = [
    *(
        make_trip(trip_distance=float(n), fare_amount=10.0 + n, airport_fee=None)
        for n in range(1, 6)
    ),
    make_trip(passenger_count=None),
    make_trip(fare_amount=NAN),
    make_trip(trip_distance=500.0),
    make_trip(fare_amount=500.0),
]


def test_string_timestamps_are_parsed_before_cleaning(spark):
    trips_df = make_trips_df(spark, [make_trip()]).withColumns(
        {name: F.col(name).cast("string") for name in TIME_COLUMNS}
    )
    assert collect_sorted_rows(clean(trips_df), "pickup_datetime", "trip_duration") == [
        (datetime(2023, 1, 2, 10), 10)
    ]


def test_cleaned_and_dropped_trips_reconcile_with_input(spark):
    trips_df = make_trips_df(spark, CLEANING_RULE_CASES)
    dropped_df = dropped_trips(trips_df)
    assert dropped_df.columns[: len(trips_df.columns)] == trips_df.columns
    assert collect_sorted_values(
        clean(trips_df, keep=["trip_id"]), "trip_id"
    ) + collect_sorted_values(dropped_df, "trip_id") == list(range(1, 10))


def test_iterative_cleaning_matches_pandas(spark, workspace):
    data_dir = data_folder("sf0.001")
    target_table = workspace.table("cleaned")
    remaining = pd.read_parquet(dataset_path(data_dir, "trips")).dropna(
        subset=CLEANING_COLUMNS
    )
    expected = []
    while not expected or expected[-1][1] != expected[-1][-1]:
        counts = [len(remaining)]
        for column in OUTLIER_COLUMNS:
            remaining = without_outliers(remaining, column)
            counts.append(len(remaining))
        expected.append(
            (
                len(expected) + 1,
                counts[0],
                counts[0] - counts[1],
                counts[1] - counts[2],
                counts[2],
            )
        )
    assert len(expected) > 2
    assert (
        collect_sorted_rows(
            clean_until_stable(
                read_dataset(spark, data_dir, "trips"), target_table, ["trip_id"]
            )
        )
        == expected
    )
    assert collect_sorted_values(read_table(spark, target_table), "trip_id") == sorted(
        remaining.trip_id
    )


def test_iterative_cleaning_reports_zeros_without_complete_rows(spark, workspace):
    counts_df = clean_until_stable(
        make_trips_df(spark, [make_trip(None)]), workspace.table("cleaned")
    )
    assert collect_sorted_rows(counts_df) == [(1, 0, 0, 0, 0)]


def test_cleaning_prunes_columns_and_pushes_down_filters_without_shuffle(
    spark, awkward_dir
):
    plan = physical_plan(clean(read_dataset(spark, awkward_dir, "trips")))
    assert (
        "LessThanOrEqual(trip_distance" in plan
        and "LessThanOrEqual(fare_amount" in plan
    )
    assert "tip_amount" not in plan and "Exchange" not in plan
