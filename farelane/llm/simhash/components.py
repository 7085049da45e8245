"""Connected components of a graph in which each edge points from a ``node`` to a smaller ``parent``."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.core.documents import materialize
from farelane.operators.joins import join_salted


def connected_components(edges: DataFrame) -> DataFrame:
    """Return an edge from each non-root ``node`` to its ``parent``, the smallest node in its component.

    Alternates small-star and large-star steps (Kiveris et al., 2014) until the graph is a star forest.
    The number of steps is logarithmic in the component size. All joins are salted to handle skew
    from high-degree nodes.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = _large_star(_small_star(edges))
    return edges


def star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's edges in memory to a star forest with the same components and fewer edges than nodes."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    joined = join_salted(
        edges, _get_min_parents(edges, "node"), ["node"], "inner", ["node"]
    )
    node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return materialize(
        joined.select(node.alias("node"), F.col("lowest").alias("parent")).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its smallest parent."""
    joined = join_salted(
        edges, _get_min_parents(edges, "parent"), ["parent"], "left", ["parent"]
    )
    return materialize(
        joined.select("node", F.coalesce("lowest", "parent").alias("parent")).distinct()
    )


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.min("parent").alias("lowest"))
        .withColumnRenamed("node", join_key)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "parent", F.lit(False)).alias(
            "end", "has_parent"
        )
    )
    return (
        endpoints.groupBy("end")
        .agg((F.max("has_parent") & (F.count("*") > 1)).alias("inner"))
        .filter("inner")
        .isEmpty()
    )
