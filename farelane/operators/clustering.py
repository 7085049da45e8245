"""K-means over weighted points.

MLlib's k-means ignores weights when initializing centroids, so on aggregated input it wastes them
on a few outliers. This module instead runs Lloyd's algorithm as a series of Spark aggregations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.quoting import sql_name
from farelane.functions.values import sum_where

Point = tuple[float, ...]


def nearest_centroid(feature_cols: Sequence[str], centroids: Sequence[Point]) -> Column:
    """Return the zero-based index of the centroid nearest to each row."""
    distances = _squared_distances(feature_cols, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def k_means(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    k: int,
    tolerance: float = 0.02,
    max_iterations: int = 100,
) -> list[Point]:
    """Deterministically compute ``k`` centroids, or fewer if there are fewer distinct points.

    ``points`` should be materialized. Converges when the fraction of total weight reassigned to another
    cluster is at most ``tolerance``, and raises ``RuntimeError`` if that takes more than ``max_iterations``.
    """
    weighted_mean = F.array(
        *(
            F.sum(F.col(name) * F.col(weight_col)) / F.sum(weight_col)
            for name in feature_cols
        )
    )
    centroids: list[Point] = []
    previous_cluster = F.lit(-1)
    for _ in range(max_iterations):
        while len(centroids) < k and (
            seed := _find_max_error_point(points, feature_cols, weight_col, centroids)
        ):
            centroids.append(seed)
        cluster = nearest_centroid(feature_cols, centroids)
        reassigned_weight = sum_where(cluster != previous_cluster, weight_col)
        agg_exprs = [
            weighted_mean.alias("centre"),
            F.sum(weight_col).alias("weight"),
            reassigned_weight.alias("arrivals"),
        ]
        clusters = sorted(
            points.groupBy(cluster.alias("cluster")).agg(*agg_exprs).collect()
        )
        has_converged = sum(row.arrivals for row in clusters) <= tolerance * sum(
            row.weight for row in clusters
        )
        if has_converged and len(clusters) == len(centroids):
            return centroids
        previous_cluster = cluster
        centroids = [tuple(row.centre) for row in clusters]
    raise RuntimeError(
        f"The clusters have not settled after {max_iterations} iterations"
    )


def _find_max_error_point(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    centroids: Sequence[Point],
) -> Point | None:
    """Return the point with the largest weighted squared error, used to seed a new or empty cluster."""
    error = F.col(weight_col) * (
        F.array_min(_squared_distances(feature_cols, centroids)) if centroids else 1
    )
    max_error_row = (
        points.select(*feature_cols, error.alias("_error"))
        .orderBy(F.desc("_error"), *feature_cols)
        .first()
    )
    return (
        tuple(max_error_row[:-1]) if max_error_row and max_error_row[-1] > 0 else None
    )


def _squared_distances(
    feature_cols: Sequence[str], centroids: Sequence[Point]
) -> Column:
    diffs = [
        [
            f"({sql_name(name)} - {coord!r}D)"
            for name, coord in zip(feature_cols, centroid, strict=True)
        ]
        for centroid in centroids
    ]
    distances = [
        " + ".join(f"{diff} * {diff}" for diff in centroid_diffs)
        for centroid_diffs in diffs
    ]
    return F.expr(f"CAST(array({', '.join(distances)}) AS array<double>)")
