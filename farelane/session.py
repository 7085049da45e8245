"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skewed blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Clean up unreferenced checkpoints, since streaming jobs create them continuously.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep one sketch per zone or day in memory instead of falling back to sort-based aggregation at 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect query results."""
    builder = SparkSession.builder.appName("farelane").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
