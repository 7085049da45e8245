"""Test that sketches and samples stay within their documented error bounds."""

import numpy as np
import pytest

from farelane.plans.estimates.distinct import approx_distinct_trips
from farelane.plans.estimates.quartiles import (
    MEASURES,
    approx_monthly_quartiles,
    approx_quartiles,
    clean_with_estimates,
)
from farelane.plans.estimates.sample import sample_cleaned_trips
from farelane.plans.sql import FEATURES, PICKUP_DATE, PICKUP_MONTH, cleaned
from farelane.schema import CLEANING_COLUMNS
from farelane.sources.files import read_dataset
from farelane.sources.tables import read_table
from tests.support import (
    data_folder,
    collect_sorted_rows,
    run_sql_to_pandas,
    collect_sorted_values,
)

NULL_KEY = -999


def assert_close_in_rank(
    values, estimates: dict[float, float], rank_error: float
) -> None:
    for p, estimate in estimates.items():
        assert np.quantile(values, p - rank_error, method="lower") <= estimate
        assert np.quantile(values, p + rank_error, method="higher") >= estimate


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir) -> str:
    """Provide an edge-case dataset and a dataset large enough to trigger sketch compaction."""
    return awkward_dir if request.param == "awkward" else data_folder(request.param)


def test_zone_quartiles(spark, data_dir):
    trips = run_sql_to_pandas(
        f"SELECT *, coalesce(pickup_location_id, {NULL_KEY}) AS zone, {FEATURES} FROM trips",
        data_dir,
    )
    unpivoted = trips.melt("zone", MEASURES, "measure")
    groups = dict(
        list(unpivoted[np.isfinite(unpivoted.value)].groupby(["zone", "measure"]).value)
    )
    estimates = collect_sorted_rows(
        approx_quartiles(spark, data_dir).fillna({"pickup_location_id": NULL_KEY})
    )
    assert [row[:3] for row in estimates] == [
        (*key, len(group)) for key, group in sorted(groups.items())
    ]
    for zone, measure, _, q1, median, q3 in estimates:
        assert_close_in_rank(
            groups[zone, measure], {0.25: q1, 0.5: median, 0.75: q3}, 0.002
        )


def test_monthly_quartiles(spark, data_dir):
    trips = run_sql_to_pandas(
        f"SELECT {PICKUP_MONTH} AS month, {PICKUP_DATE} AS day, {FEATURES} FROM trips",
        data_dir,
    )
    trips_by_month = dict(list(trips.dropna(subset="trip_duration").groupby("month")))
    estimates = collect_sorted_rows(approx_monthly_quartiles(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (month, rows.day.nunique(), len(rows)) for month, rows in trips_by_month.items()
    ]
    for month, _, _, q1, median, q3 in estimates:
        assert_close_in_rank(
            trips_by_month[month].trip_duration, {0.25: q1, 0.5: median, 0.75: q3}, 0.02
        )


def test_cleaned_output_is_consistent_with_reported_quartiles(
    spark, workspace, data_dir
):
    target_table = workspace.table("cleaned")
    remaining = run_sql_to_pandas("FROM trips", data_dir).dropna(
        subset=CLEANING_COLUMNS
    )
    complete_rows = len(remaining)
    for step in clean_with_estimates(
        read_dataset(spark, data_dir, "trips"), target_table, ["trip_id"]
    ).collect():
        values = remaining[step.column_name]
        iqr_margin = 1.5 * (step.q3 - step.q1) + 1e-9
        assert_close_in_rank(values, {0.25: step.q1, 0.75: step.q3}, 0.002)
        remaining = remaining[
            values.between(step.q1 - iqr_margin, step.q3 + iqr_margin)
        ]
        assert (step.complete_rows, step.rows_in, step.rows_out) == (
            complete_rows,
            len(values),
            len(remaining),
        )
    assert collect_sorted_values(read_table(spark, target_table), "trip_id") == sorted(
        remaining.trip_id
    )


def test_distinct_counts(spark, data_dir):
    month_expr = "coalesce(date_trunc('month', tpep_pickup_datetime)::DATE::VARCHAR, 'None') AS month"
    trips_by_month = dict(
        list(
            run_sql_to_pandas(
                f"SELECT * EXCLUDE (file_id), {month_expr} FROM raw_trips", data_dir
            ).groupby("month")
        )
    )
    estimates = approx_distinct_trips(spark, data_dir).collect()
    row_counts = {key: len(rows) for key, rows in trips_by_month.items()}
    assert {str(row.pickup_month): row.row_count for row in estimates} == row_counts
    for row in estimates:
        rows = trips_by_month[str(row.pickup_month)]
        routes = rows[["pulocationid", "dolocationid"]].dropna()
        assert row.distinct_trips == pytest.approx(
            len(rows.drop_duplicates()), rel=0.05, abs=2
        )
        assert row.distinct_routes == pytest.approx(
            len(routes.drop_duplicates()), rel=0.05, abs=2
        )


def test_stratified_sample_is_one_percent_and_unbiased(spark, data_dir):
    cleaned_trips = run_sql_to_pandas(f"FROM {cleaned()}", data_dir)
    strata_columns = ["time_of_day", "is_weekend"]
    samples = sample_cleaned_trips(spark, data_dir).toPandas().groupby(strata_columns)
    for key, stratum in cleaned_trips.groupby(strata_columns):
        sample = samples.get_group(key)
        assert len(sample) == sample.trip_id.nunique() == -(-len(stratum) // 100)
        assert (
            sample.trip_id.isin(stratum.trip_id).all()
            and (sample.stratum_rows == len(stratum)).all()
        )
        if len(sample) >= 30:
            standard_error = stratum.fare_amount.std() / len(sample) ** 0.5
            assert sample.fare_amount.mean() == pytest.approx(
                stratum.fare_amount.mean(), abs=5 * standard_error
            )
