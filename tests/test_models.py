"""Tests for models against NumPy references, holdout trips and synthetic series with known ground truth."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelane.models.anomalies import (
    OUTLIER_THRESHOLD,
    joint_outlier_scores,
    score_trips,
)
from farelane.models.distance import (
    impute_trip_distance,
    replace_invalid_distances,
    with_estimated_distance,
)
from farelane.models.duration import (
    predict_trip_duration,
    train_duration_model,
    with_predicted_duration,
)
from farelane.models.forecast import forecast_daily_revenue, forecast_revenue
from farelane.models.kinds import MEASURES, cluster_trips, fit_clusters
from farelane.models.level_shifts import decompose_revenue, revenue_level_shifts
from farelane.models.tariffs import (
    fit_fare_model,
    fit_tariffs,
    monthly_fare_index,
    tariffs_by_month,
)
from farelane.models.tipping import predict_tipping
from farelane.plans.sql import FEATURES, cleaned, daily
from farelane.plans.trips import with_features
from tests.support import (
    NAN,
    data_folder,
    make_df,
    collect_sorted_rows,
    run_sql_to_pandas,
    make_trip,
    make_trips_df,
    collect_sorted_values,
)

TRAINING_TRIPS_SQL = (
    f"FROM {cleaned()} WHERE trip_duration > 0 AND trip_duration <= 180"
)
FIRST_DAY = date(2022, 1, 3)
WEEKLY_PATTERN = np.array([0.8, 1.0, 1.1, 1.2, 1.3, 1.0, 0.6])


@pytest.fixture(scope="module")
def data_dir() -> str:
    return data_folder("sf0.01")


def make_daily_series(spark, levels, noise=0.03):
    """Build a synthetic daily revenue series with weekly seasonality and one out-of-range date."""
    amounts = (
        levels
        * np.resize(WEEKLY_PATTERN, len(levels))
        * np.random.default_rng(0).normal(1, noise, len(levels))
    )
    rows = [
        (FIRST_DAY + timedelta(days=n), amount)
        for n, amount in enumerate(amounts.tolist())
    ]
    return make_df(
        spark, [(date(2001, 1, 1), 5.0), *rows], "pickup_date date, total_amount double"
    )


def test_tariffs_match_numpy_least_squares(spark, data_dir):
    expected = []
    for rate_code, trips_pdf in run_sql_to_pandas(TRAINING_TRIPS_SQL, data_dir).groupby(
        "rate_code_id"
    ):
        design_matrix = np.column_stack(
            [np.ones(len(trips_pdf)), trips_pdf.trip_distance, trips_pdf.trip_duration]
        )
        coefficients, rss, rank, _ = np.linalg.lstsq(
            design_matrix, trips_pdf.fare_amount
        )
        if len(trips_pdf) >= 30 and rank == 3:
            expected.append(
                (
                    rate_code,
                    len(trips_pdf),
                    *coefficients,
                    np.sqrt(rss[0] / len(trips_pdf)),
                )
            )
    np.testing.assert_allclose(
        collect_sorted_rows(fit_fare_model(spark, data_dir)), expected, rtol=1e-9
    )


def test_fit_tariffs_skips_rank_deficient_groups(spark):
    same_speed = [
        make_trip(minutes=n * 0.3, trip_distance=n * 0.1, rate_code_id=1)
        for n in range(1, 9)
    ]
    same_distance = [make_trip(minutes=n, rate_code_id=2) for n in range(1, 9)]
    flat_fare = [
        make_trip(minutes=n * n, trip_distance=float(n), rate_code_id=3)
        for n in range(1, 9)
    ]
    trips_df = with_features(
        make_trips_df(spark, same_speed + same_distance + flat_fare)
    )
    assert collect_sorted_rows(fit_tariffs(trips_df, min_trips=8)) == [
        (3, 8, 10, 0, 0, 0)
    ]


def test_fare_index_prices_reference_trip_with_monthly_least_squares_tariff(
    spark, data_dir
):
    trips_pdf = run_sql_to_pandas(TRAINING_TRIPS_SQL, data_dir)
    expected = []
    for _, group_pdf in trips_pdf.groupby(
        ["rate_code_id", trips_pdf.pickup_datetime.dt.to_period("M")]
    ):
        design_matrix = np.column_stack(
            [np.ones(len(group_pdf)), group_pdf.trip_distance, group_pdf.trip_duration]
        )
        coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, group_pdf.fare_amount)
        if len(group_pdf) >= 30 and rank == 3:
            expected.append(coefficients @ [1, 2, 12])
    actual = collect_sorted_rows(
        monthly_fare_index(spark, data_dir),
        "rate_code_id",
        "pickup_month",
        "index_fare",
    )
    assert [fare for _, _, fare in actual] == pytest.approx(expected)


def test_fare_index_tracks_prices_independently_of_trip_distance(spark):
    trips = [
        make_trip(
            pickup,
            n * n,
            trip_distance=n * distance_scale,
            fare_amount=price_scale * (3 + 2 * n * distance_scale + 0.5 * n * n),
        )
        for pickup, distance_scale, price_scale in (
            ("2023-01-02", 1.0, 1.0),
            ("2023-02-02", 3.0, 1.0),
            ("2023-05-02", 1.0, 1.2),
        )
        for n in range(1, 6)
    ]
    trips_df = with_features(
        make_trips_df(
            spark, [*trips, make_trip("2023-03-02"), make_trip(rate_code_id=None)]
        )
    )
    changes = [
        change
        for _, change in collect_sorted_rows(
            tariffs_by_month(trips_df, 5), "pickup_month", "index_change"
        )
    ]
    assert changes == [None, pytest.approx(0, abs=1e-9), pytest.approx(0.2)]


def test_duration_model_beats_median_baseline_on_holdout(spark, data_dir):
    trips_pdf = run_sql_to_pandas(TRAINING_TRIPS_SQL, data_dir)
    scored_pdf = predict_trip_duration(spark, data_dir).toPandas()
    is_training = trips_pdf.pickup_datetime < "2023-03-01"
    assert sorted(scored_pdf.trip_id) == sorted(trips_pdf.trip_id[~is_training])
    baseline_error = (
        (scored_pdf.trip_duration - trips_pdf.trip_duration[is_training].median())
        .abs()
        .mean()
    )
    assert (scored_pdf.predicted_duration > 0).all()
    assert (
        scored_pdf.trip_duration - scored_pdf.predicted_duration
    ).abs().mean() <= 0.6 * baseline_error


def test_duration_model_handles_missing_and_unseen_inputs(spark, workspace):
    train_df = with_features(
        make_trips_df(
            spark,
            [make_trip(minutes=5 * n, trip_distance=float(n)) for n in range(1, 9)],
        )
    )
    model = train_duration_model(train_df, workspace.path("model"))
    edge_cases_df = make_trips_df(
        spark,
        [
            {},
            make_trip(trip_distance=NAN, pickup_location_id=999),
            make_trip(trip_distance=-1.0),
        ],
    )
    assert all(
        5 <= minutes <= 40
        for minutes in collect_sorted_values(
            with_predicted_duration(edge_cases_df, model), "predicted_duration"
        )
    )


def test_tipping_model_meets_auc_and_calibration_thresholds_on_holdout(spark, data_dir):
    trips_pdf = run_sql_to_pandas("FROM trips", data_dir)
    scored_pdf = predict_tipping(spark, data_dir).toPandas()
    payments_pdf = trips_pdf.query(
        "payment_type == 1 and fare_amount > 0 and tip_amount >= 0"
    )
    holdout_pdf = payments_pdf[payments_pdf.pickup_datetime >= "2023-03-01"]
    assert sorted(scored_pdf.trip_id) == sorted(holdout_pdf.trip_id)
    num_positive = scored_pdf.tipped.sum()
    num_negative = (~scored_pdf.tipped).sum()
    roc_auc = (
        scored_pdf.probability.rank()[scored_pdf.tipped].sum()
        - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)
    assert scored_pdf.probability.between(0, 1).all() and roc_auc >= 0.65
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.tipped.mean(), abs=0.05
    )


def test_distance_imputation_beats_median_baseline_on_holdout(spark, data_dir):
    trips_pdf = run_sql_to_pandas("FROM trips", data_dir)
    scored_pdf = impute_trip_distance(spark, data_dir).toPandas()
    is_training = trips_pdf.trip_distance.between(0, 100, "right") & (
        trips_pdf.pickup_datetime < "2023-03-01"
    )
    assert sorted(scored_pdf.trip_id) == sorted(trips_pdf.trip_id[~is_training])
    baseline_error = (
        (scored_pdf.known_distance - trips_pdf.trip_distance[is_training].median())
        .abs()
        .median()
    )
    assert scored_pdf.estimated_distance.between(0, 100, "right").all()
    assert (
        scored_pdf.known_distance - scored_pdf.estimated_distance
    ).abs().median() <= baseline_error / 2


def test_invalid_distances_fall_back_to_route_then_global_estimate(spark):
    long_trip_fields = {"minutes": 40, "fare_amount": 50.0, "dropoff_location_id": 9}
    valid_trips = [make_trip(trip_distance=1.0)] * 3 + [
        make_trip(trip_distance=16.0, **long_trip_fields)
    ] * 3
    invalid_trips = [
        make_trip(trip_distance=0.0),
        make_trip(None, trip_distance=NAN, fare_amount=None, dropoff_location_id=9),
        {},
    ]
    trips_df = make_trips_df(spark, valid_trips + invalid_trips)
    estimated_df = with_estimated_distance(trips_df, trips_df)
    imputed_rows = collect_sorted_rows(
        replace_invalid_distances(estimated_df),
        "trip_id",
        "trip_distance",
        "distance_imputed",
    )
    assert [row[1] for row in imputed_rows] == pytest.approx(
        [1, 1, 1, 16, 16, 16, 1, 16, 4]
    )
    assert [row[2] for row in imputed_rows] == [False] * 6 + [True] * 3


def test_clusters_are_compact_ordered_by_distance_and_nearly_converged(spark, data_dir):
    trips_pdf = run_sql_to_pandas(TRAINING_TRIPS_SQL, data_dir).merge(
        cluster_trips(spark, data_dir).toPandas(), how="outer", validate="1:1"
    )
    standardized_pdf = trips_pdf[list(MEASURES)].apply(
        lambda values: (values - values.mean()) / values.std(ddof=0)
    )
    centroids_pdf = standardized_pdf.groupby(trips_pdf.cluster_id).mean()
    assert (
        centroids_pdf.index.tolist() == [0, 1, 2, 3, 4]
        and centroids_pdf.trip_distance.is_monotonic_increasing
    )
    squared_distances = (
        (standardized_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == trips_pdf.cluster_id).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(trips_pdf)), trips_pdf.cluster_id].sum()
        <= 0.25 * standardized_pdf.size
    )


def test_fewer_than_k_distinct_trips_get_one_cluster_each(spark):
    trips_df = with_features(
        make_trips_df(spark, [make_trip(trip_distance=9.0), make_trip(), make_trip()])
    )
    clustering = fit_clusters(trips_df)
    assert collect_sorted_rows(clustering.rides, "trip_id", "cluster_id") == [
        (1, 1),
        (2, 0),
        (3, 0),
    ]
    assert collect_sorted_rows(clustering.centres) == [
        (0, 2, 2, 10, 10),
        (1, 1, 9, 10, 10),
    ]


def test_outlier_scores_are_squared_mahalanobis_distances(spark, awkward_dir):
    trips_pdf = run_sql_to_pandas(
        f"SELECT *, {FEATURES} FROM trips ORDER BY trip_id", awkward_dir
    )
    features_pdf = trips_pdf.set_index("trip_id")[list(MEASURES)]
    log_features_pdf = np.log(
        features_pdf[(np.isfinite(features_pdf) & (features_pdf > 0)).all(axis=1)]
    )
    centred = (log_features_pdf - log_features_pdf.mean()).to_numpy()
    expected = (centred @ np.linalg.inv(log_features_pdf.cov()) * centred).sum(axis=1)
    scored_pdf = (
        joint_outlier_scores(spark, awkward_dir).toPandas().sort_values("trip_id")
    )
    assert scored_pdf.trip_id.tolist() == log_features_pdf.index.tolist()
    np.testing.assert_allclose(scored_pdf.score, expected, rtol=1e-8)
    assert scored_pdf.is_outlier.tolist() == (expected > OUTLIER_THRESHOLD).tolist()


@pytest.mark.parametrize("count", [1, 9])
def test_outlier_scores_are_null_when_covariance_is_singular(spark, count):
    collinear_trips = [
        make_trip(minutes=n % 4 + 1, trip_distance=n + 1.0, fare_amount=3 * (n + 1.0))
        for n in range(count)
    ]
    assert (
        collect_sorted_rows(
            score_trips(make_trips_df(spark, collinear_trips)), "score", "is_outlier"
        )
        == [(None, None)] * count
    )


def test_forecast_beats_moving_average_baseline_on_holdout(spark, data_dir):
    revenue = run_sql_to_pandas(
        f"SELECT pickup_date, revenue::DOUBLE AS revenue FROM {daily()} ORDER BY 1",
        data_dir,
    )
    revenue = revenue.set_index("pickup_date").revenue
    forecast_pdf = (
        forecast_daily_revenue(spark, data_dir)
        .toPandas()
        .set_index("pickup_date")
        .sort_index()
    )
    assert forecast_pdf.index.tolist() == [date(2023, 3, day) for day in range(1, 29)]
    np.testing.assert_allclose(
        forecast_pdf.actual_amount, revenue.reindex(forecast_pdf.index, fill_value=0)
    )
    np.testing.assert_allclose(
        forecast_pdf.baseline_amount, revenue[: date(2023, 2, 28)].tail(7).mean()
    )
    mae = forecast_pdf.sub(forecast_pdf.actual_amount, axis=0).abs().mean()
    assert mae.forecast_amount <= 0.9 * mae.baseline_amount


def test_forecast_tracks_recent_level_without_data_leakage(spark):
    levels = np.array([100.0] * 210 + [200.0] * 70 + [9e9] * 7)
    forecast_df = forecast_revenue(
        make_daily_series(spark, levels, noise=0),
        FIRST_DAY + timedelta(days=280),
        days=7,
    )
    np.testing.assert_allclose(
        forecast_df.orderBy("pickup_date").toPandas().forecast_amount,
        200 * WEEKLY_PATTERN,
    )


def test_distinguishes_level_shifts_from_temporary_changes_outliers_and_drift(spark):
    levels = np.linspace(1000, 1100, 700)
    levels[150:] *= 1.3
    levels[330:355] *= 1.4
    levels[550:] *= 0.75
    levels[[60, 250]] *= [2, 0.3]
    decomposition = decompose_revenue(make_daily_series(spark, levels)).withColumn(
        "n", F.datediff("pickup_date", F.lit(FIRST_DAY))
    )
    decomposition = decomposition.toPandas().set_index("n")
    assert decomposition.level_shift.dropna().to_dict() == pytest.approx(
        {150: 0.3, 550: -0.25}, abs=0.04
    )
    assert (
        decomposition.day_kind.iloc[0] == "stray"
        and decomposition.day_kind[60] == decomposition.day_kind[250] == "one_off"
    )
    assert (decomposition.day_kind == "one_off").sum() <= 6
    np.testing.assert_allclose(
        decomposition.trend[[60, 149, 150]],
        [levels[59], levels[149], levels[150]],
        rtol=0.03,
    )


def test_revenue_components_sum_to_total(spark, awkward_dir):
    daily_pdf = revenue_level_shifts(spark, awkward_dir).toPandas()
    in_range_pdf = daily_pdf[daily_pdf.day_kind != "stray"]
    assert (
        len(daily_pdf) == len(run_sql_to_pandas(f"FROM {daily()}", awkward_dir))
        and len(in_range_pdf) > 350
    )
    component_sum = (
        in_range_pdf.trend + in_range_pdf.weekly_effect + in_range_pdf.remainder
    )
    np.testing.assert_allclose(component_sum, in_range_pdf.total_amount, atol=1e-6)
