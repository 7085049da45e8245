"""Graph analysis of taxi zones. Trips are aggregated to one edge per route before any iterative algorithm runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.features import duration_minutes
from farelane.operators.graphs import page_rank, shortest_paths
from farelane.operators.quantiles import group_quantiles
from farelane.plans.trips import has_plausible_duration
from farelane.schema import ROUTE_COLUMNS
from farelane.sources.files import read_dataset
from farelane.workspace import pin

# Minimum number of trips for a route's median duration to be considered reliable.
MIN_EDGE_TRIPS = 3

_EDGE_KEYS = ("source", "target")
_MICROSECONDS_PER_MINUTE = 60e6


def rank_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's pickup count, dropoff count and PageRank score, using only trips between known zones."""
    nodes = zones.select(F.col("location_id").alias("node"))
    edges = (
        trips.groupBy(*(F.col(name).cast("long") for name in ROUTE_COLUMNS))
        .count()
        .toDF(*_EDGE_KEYS, "weight")
    )
    for key in _EDGE_KEYS:
        edges = edges.join(nodes.toDF(key), key, "left_semi")
    edges = pin(edges)
    ranked = page_rank(nodes, edges)
    for key, name in zip(_EDGE_KEYS, ("pickups", "dropoffs"), strict=True):
        ranked = ranked.join(
            edges.groupBy(F.col(key).alias("node")).agg(F.sum("weight").alias(name)),
            "node",
            "left",
        )
    return ranked.select(
        F.col("node").alias("location_id"), "pickups", "dropoffs", "score"
    ).fillna(0)


def compute_shortest_travel_times(
    trips: DataFrame, min_trips: int = MIN_EDGE_TRIPS
) -> DataFrame:
    """Return shortest-path and direct median times per zone pair, using routes with at least ``min_trips`` trips."""
    interzone = trips.filter("pickup_location_id != dropoff_location_id").withColumn(
        "trip_duration", duration_minutes()
    )
    # Use microseconds to keep sums exact, so rounding errors cannot break ties between equal-length paths.
    micros = F.rint(F.col("trip_duration") * _MICROSECONDS_PER_MINUTE)
    medians = group_quantiles(
        interzone.filter(has_plausible_duration()),
        micros,
        {"length": 0.5},
        ROUTE_COLUMNS,
    )
    edges = (
        medians.filter(F.col("row_count") >= min_trips)
        .select(*ROUTE_COLUMNS, "length")
        .toDF(*_EDGE_KEYS, "length")
    )
    paths = shortest_paths(edges).join(
        edges.toDF(*_EDGE_KEYS, "direct"), list(_EDGE_KEYS), "left"
    )
    travel_times = paths.select(
        *_EDGE_KEYS,
        *(F.col(name) / _MICROSECONDS_PER_MINUTE for name in ("length", "direct"))
    )
    return travel_times.toDF(*ROUTE_COLUMNS, "best_minutes", "direct_minutes")


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank on the route graph, weighted by trip count."""
    return rank_zones(
        read_dataset(spark, data_dir, "trips"), read_dataset(spark, data_dir, "zones")
    )


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zone-to-zone table of travel times that also covers rarely travelled pairs."""
    return compute_shortest_travel_times(read_dataset(spark, data_dir, "trips"))
