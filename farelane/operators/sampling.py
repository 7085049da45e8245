"""Deterministic, exact-size sampling that is independent of row order and partitioning."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.operators.joins import join_lookup
from farelane.operators.ordering import with_position
from farelane.workspace import pin

_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, key: str, by: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Sample ``fraction`` of each stratum, rounded up, and add ``stratum_rows``. ``key`` must be a unique integer.

    Selects the rows with the smallest hashes of seed and key. A histogram of the leading hash bits
    gives a cutoff bucket for each stratum, so only slightly more rows than the sample size are ranked.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(F.lit(seed), key))
    bucket = F.shiftright("_hash", 64 - _BUCKET_BITS)
    stratum_window = Window.partitionBy(*by)
    sample_size = F.ceil(F.col("stratum_rows") * F.lit(Decimal(str(fraction))))
    cutoffs_df = (
        hashed_df.groupBy(*by, bucket.alias("_cell"))
        .count()
        .withColumn("_so_far", F.sum("count").over(stratum_window.orderBy("_cell")))
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .filter(F.col("_so_far") >= sample_size)
        .groupBy(*by, "stratum_rows")
        .agg(F.min("_cell").alias("_last_cell"))
    )
    candidates_df = pin(
        join_lookup(hashed_df, pin(cutoffs_df), by, "inner").filter(
            bucket <= F.col("_last_cell")
        )
    )
    sampled_df = with_position(candidates_df, "_hash", by, "_position").filter(
        F.col("_position") < sample_size
    )
    return sampled_df.select(*df.columns, "stratum_rows")
