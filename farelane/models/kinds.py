"""Cluster trips by distance, duration and fare."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.clustering import k_means, nearest_centroid
from farelane.plans.trips import prepare_training_trips
from farelane.sources.files import read_dataset
from farelane.sources.tables import replace_table
from farelane.workspace import Workspace, pin

NUM_CLUSTERS = 5
MEASURES = ("trip_distance", "trip_duration", "fare_amount")

_CELLS_PER_STDDEV = 10
_STANDARDIZED_COLUMNS = tuple(f"standard_{name}" for name in MEASURES)


class ClusteringResult(NamedTuple):
    """Trips labeled with their ``cluster_id``, and each cluster's ``trip_count`` and feature means."""

    rides: DataFrame
    centres: DataFrame


def fit_clusters(trips: DataFrame, k: int = NUM_CLUSTERS) -> ClusteringResult:
    """Cluster trips with k-means on standardized features, numbering clusters by ascending mean trip distance.

    Trips are pre-aggregated into weighted cells of a fine grid, so iteration cost does not grow with the trip count.
    """
    standardized = _standardize(trips)
    cell_keys = [
        F.floor(F.col(name) * _CELLS_PER_STDDEV).alias(f"cell_{name}")
        for name in _STANDARDIZED_COLUMNS
    ]
    cell_means = [F.avg(name).alias(name) for name in _STANDARDIZED_COLUMNS]
    cells = standardized.groupBy(*cell_keys).agg(
        F.count("*").alias("rides"), *cell_means
    )
    centroids = k_means(
        pin(cells.select("rides", *_STANDARDIZED_COLUMNS)),
        _STANDARDIZED_COLUMNS,
        "rides",
        k,
    )
    assigned = standardized.withColumn(
        "nearest", nearest_centroid(_STANDARDIZED_COLUMNS, centroids)
    )
    feature_means = [F.avg(name).alias(name) for name in MEASURES]
    cluster_stats = pin(
        assigned.groupBy("nearest").agg(
            F.count("*").alias("trip_count"), *feature_means
        )
    )
    ids_by_distance = [
        row.nearest
        for row in sorted(cluster_stats.collect(), key=lambda row: row.trip_distance)
    ]
    cluster_id = (
        F.array_position(F.lit(ids_by_distance).cast("array<int>"), F.col("nearest"))
        - 1
    ).cast("int")
    return ClusteringResult(
        assigned.select(*trips.columns, cluster_id.alias("cluster_id")),
        cluster_stats.select(cluster_id.alias("cluster_id"), "trip_count", *MEASURES),
    )


def cluster_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the cleaned trips into five clusters, write the centroids and return each trip's cluster ID."""
    clustering = fit_clusters(
        prepare_training_trips(read_dataset(spark, data_dir, "trips"), keep=["trip_id"])
    )
    replace_table(clustering.centres, Workspace.create(spark, "kinds").table("centres"))
    return clustering.rides.select("trip_id", "cluster_id")


def _standardize(trips: DataFrame) -> DataFrame:
    """Add a z-score column for each feature; a constant feature becomes 0."""
    stats = trips.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in MEASURES)
    ).first()
    return trips.withColumns(
        {
            output_col: (F.col(input_col) - (mean or 0.0)) / (stddev or 1.0)
            for output_col, input_col, (mean, stddev) in zip(
                _STANDARDIZED_COLUMNS, MEASURES, stats, strict=True
            )
        }
    )
