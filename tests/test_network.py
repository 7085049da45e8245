"""Tests for zone PageRank and shortest travel times against dense matrix reference solutions."""

import numpy as np
import pytest

from farelane.operators.graphs import page_rank, shortest_paths
from farelane.plans.sql import DURATION
from farelane.plans.traffic.network import zone_flow_rank, zone_travel_times
from tests.support import data_folder, make_df, collect_sorted_rows, run_sql_to_pandas


def test_zone_ranks_match_stationary_distribution(spark):
    data_dir = data_folder("sf0.01")
    ranks_pdf = zone_flow_rank(spark, data_dir).toPandas().set_index("location_id")
    trips_pdf = run_sql_to_pandas(
        "SELECT pickup_location_id, dropoff_location_id FROM trips", data_dir
    )
    edge_indices = np.array(
        [ranks_pdf.index.get_indexer(trips_pdf[column]) for column in trips_pdf]
    )
    num_zones = len(run_sql_to_pandas("FROM zones", data_dir))
    trip_counts = np.zeros((num_zones, num_zones))
    np.add.at(trip_counts, tuple(edge_indices[:, (edge_indices >= 0).all(axis=0)]), 1)
    transition_matrix = np.where(trip_counts.any(axis=1, keepdims=True), trip_counts, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    stationary = np.linalg.solve(
        np.eye(num_zones) - 0.85 * transition_matrix.T,
        np.full(num_zones, 0.15 / num_zones),
    )
    np.testing.assert_allclose(ranks_pdf.score, stationary)
    assert ranks_pdf.pickups.tolist() == trip_counts.sum(axis=1).tolist()
    assert ranks_pdf.dropoffs.tolist() == trip_counts.sum(axis=0).tolist()


def test_page_rank_is_uniform_without_edges(spark):
    empty_edges_df = make_df(spark, [], "source long, target long, weight long")
    ranks_df = page_rank(spark.range(4).toDF("node"), empty_edges_df, tolerance=0.01)
    assert [score for _, score in collect_sorted_rows(ranks_df)] == pytest.approx(
        [0.25] * 4
    )


def test_travel_times_match_floyd_warshall(spark):
    data_dir = data_folder("sf0.01")
    edges_pdf = run_sql_to_pandas(
        f"""SELECT pickup_location_id AS a, dropoff_location_id AS b, median({DURATION}) AS minutes FROM trips
            WHERE a <> b AND {DURATION} > 0 AND {DURATION} <= 180 GROUP BY a, b HAVING count(*) >= 3""",
        data_dir,
    )
    zones = np.union1d(edges_pdf.a, edges_pdf.b)
    direct_minutes = np.full((len(zones), len(zones)), np.nan)
    direct_minutes[zones.searchsorted(edges_pdf.a), zones.searchsorted(edges_pdf.b)] = (
        edges_pdf.minutes
    )
    shortest_minutes = direct_minutes.copy()
    for via in range(len(zones)):
        shortest_minutes = np.fmin(
            shortest_minutes, shortest_minutes[:, [via]] + shortest_minutes[[via], :]
        )
    np.fill_diagonal(shortest_minutes, np.nan)
    actual_pdf = zone_travel_times(spark, data_dir).toPandas()
    pair_indices = zones.searchsorted(
        actual_pdf.pickup_location_id
    ), zones.searchsorted(actual_pdf.dropoff_location_id)
    assert len(actual_pdf) == np.isfinite(shortest_minutes).sum()
    np.testing.assert_allclose(actual_pdf.best_minutes, shortest_minutes[pair_indices])
    np.testing.assert_allclose(actual_pdf.direct_minutes, direct_minutes[pair_indices])


def test_shortest_paths_prefers_cheaper_multi_hop_path_over_direct_edge(
    spark, as_if_large
):
    edges = [(n, n + 1, 1.0) for n in range(20)] + [(0, 20, 99.0), (50, 51, 2.0)]
    paths_df = shortest_paths(
        make_df(spark, edges, "source int, target int, length double")
    )
    assert collect_sorted_rows(paths_df) == [
        (src, dst, dst - src) for src in range(21) for dst in range(src + 1, 21)
    ] + [(50, 51, 2)]
