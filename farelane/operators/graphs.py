"""Iterative graph algorithms over edge tables with ``source`` and ``target`` columns.

Each iteration is a join and an aggregation. Intermediate results are checkpointed, which keeps query
plans short and limits recomputation after an executor failure to the current iteration.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.operators.columns import union_all
from farelane.operators.joins import broadcast_if_small
from farelane.workspace import pin, materialize_and_aggregate

DAMPING = 0.85
_STEPS_PER_CHECKPOINT = 12
_HUB_SELF_LOOP_PROBABILITY = 0.25


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node``, iterating until the scores converge within ``tolerance``.

    With probability ``damping`` the random walk follows an edge in proportion to its ``weight``. Otherwise, and
    always from a dangling node, it teleports to a random node. Both endpoints of every edge must be in ``nodes``.
    """
    transitions = pin(_moves(nodes, nodes.count(), edges, damping))
    ranks = pin(
        transitions.filter("source IS NULL")
        .groupBy(F.expr("target AS node"))
        .agg(F.sum("chance").alias("mass"))
    )
    transitions = broadcast_if_small(transitions)
    delta = math.inf
    while delta > tolerance:
        new_ranks = ranks
        for _ in range(_STEPS_PER_CHECKPOINT):
            contributions = new_ranks.join(transitions, F.expr("source <=> node"))
            new_ranks = contributions.groupBy(F.expr("target AS node")).agg(
                F.expr("sum(mass * chance) AS mass")
            )
        # Use a union: a join would square Spark's size estimate on every iteration, and checkpoints do not reset it.
        combined = new_ranks.unionByName(
            ranks.selectExpr("node", "mass AS earlier"), allowMissingColumns=True
        )
        comparison = combined.groupBy("node").agg(
            F.sum("mass").alias("mass"), F.sum("earlier").alias("earlier")
        )
        ranks, delta = materialize_and_aggregate(
            comparison, F.expr("sum(abs(mass - earlier))")
        )
        ranks = ranks.drop("earlier")
    node_ranks = ranks.filter("node IS NOT NULL")
    return node_ranks.select(
        "node",
        (F.col("mass") / node_ranks.agg(F.sum("mass")).first()[0]).alias("score"),
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path ``length`` for every reachable pair of distinct nodes.

    Edges must be unique and have non-negative lengths. Each iteration extends the newly improved paths
    with all known paths, doubling the maximum number of hops covered, until no path improves.
    """
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    paths, improved_count = materialize_and_aggregate(
        edges.selectExpr("source", "target", "length", "true AS improved"), F.count("*")
    )
    while improved_count:
        # The join outputs far more rows than it reads, so its parallelism must not be based on input size.
        prefixes = (
            paths.filter("improved")
            .repartition(num_partitions, "source")
            .toDF("source", "via", "head", "improved")
        )
        suffixes = broadcast_if_small(
            paths.selectExpr("source AS via", "target", "length AS tail")
        )
        joined = prefixes.join(suffixes, "via").filter("source != target")
        candidate_paths = joined.selectExpr("source", "target", "head + tail AS length")
        known_paths = paths.selectExpr("source", "target", "length", "length AS known")
        best_paths = (
            known_paths.unionByName(candidate_paths, allowMissingColumns=True)
            .groupBy("source", "target")
            .agg(F.min("length").alias("length"), F.min("known").alias("known"))
            .selectExpr(
                "source",
                "target",
                "length",
                "known IS NULL OR length < known AS improved",
            )
        )
        paths, improved_count = materialize_and_aggregate(
            best_paths, F.count_if("improved")
        )
    return paths.drop("improved")


def _moves(
    nodes: DataFrame, node_count: int, edges: DataFrame, damping: float
) -> DataFrame:
    """Build the random walk's transition table, with each transition probability in ``chance``.

    Teleports pass through a virtual hub (the null node), which avoids an edge between every pair of nodes
    and a global sum per step. A self-loop on the hub keeps the walk aperiodic. Neither changes the
    relative scores of the real nodes.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    node_weights = nodes.selectExpr("node AS source").join(
        out_weights, "source", "left"
    )
    hub = F.lit(None).cast(nodes.schema["node"].dataType)
    transitions = [
        edges.join(out_weights, "source").select(
            "source", "target", F.col("weight") / F.col("total") * damping
        ),
        node_weights.select(
            "source", hub, F.when(F.col("total").isNull(), 1.0).otherwise(1 - damping)
        ),
        nodes.select(
            hub, "node", F.lit((1 - _HUB_SELF_LOOP_PROBABILITY) / max(node_count, 1))
        ),
        nodes.sparkSession.range(0, 1, 1, 1).select(
            hub, hub, F.lit(_HUB_SELF_LOOP_PROBABILITY)
        ),
    ]
    return union_all([df.toDF("source", "target", "chance") for df in transitions])
