"""Deduplicate rows using aggregations, so heavily duplicated rows are partially aggregated before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.values import as_column, is_floating, nan_to_null
from farelane.operators.columns import nans_to_nulls
from farelane.operators.joins import fits_broadcast


def deduplicate_keep_first(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on all columns except ``key``, keeping the row with the smallest key.

    Null is treated as equal to NaN, and 0 to -0. Adds the largest key in each duplicate group as
    ``last_<key>`` and the group's row count as ``copies``.
    """
    dedup_cols = [name for name in df.columns if name != key]
    # Duplicates differ only in null vs. NaN, so a mask with one bit per column is enough to restore the first row.
    nan_bits = {
        name: 1 << index
        for index, name in enumerate(
            name for name in dedup_cols if is_floating(df, name)
        )
    }
    nan_mask = sum(
        (
            F.when(F.isnan(as_column(name)), bit).otherwise(0)
            for name, bit in nan_bits.items()
        ),
        F.lit(0),
    )
    deduplicated = df.groupBy(
        *(nan_to_null(df, name).alias(name) for name in dedup_cols)
    ).agg(
        F.min(key).alias(key),
        F.max(key).alias(f"last_{key}"),
        F.count("*").alias("copies"),
        F.min_by(nan_mask, key).alias("_nan_mask"),
    )
    nan = F.expr("float('NaN')")
    restored_cols = {
        name: F.when(F.expr(f"_nan_mask & {bit} != 0"), nan).otherwise(as_column(name))
        for name, bit in nan_bits.items()
    }
    return deduplicated.withColumns(restored_cols).select(
        *df.columns, f"last_{key}", "copies"
    )


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``incoming`` rows that are not in ``existing``. NaN is compared and returned as null.

    An anti-join would be skewed, sending all duplicates of an existing row to the same task. If the incoming
    batch is small, its row hashes are broadcast and only existing rows with a matching hash are shuffled.
    """
    columns = incoming.columns
    incoming = nans_to_nulls(incoming)
    existing = nans_to_nulls(existing.select(*columns))
    hashes = incoming.select(F.xxhash64(*columns).alias("_hash"))
    if (
        existing.dtypes == incoming.dtypes
        and existing.count() > incoming.count()
        and fits_broadcast(hashes)
    ):
        existing = existing.join(
            F.broadcast(hashes), F.xxhash64(*columns) == F.col("_hash"), "left_semi"
        )
    combined = incoming.withColumn("_held", F.lit(False)).unionByName(
        existing.withColumn("_held", F.lit(True))
    )
    return (
        combined.groupBy(*columns)
        .agg(F.max("_held").alias("_held"))
        .filter("NOT _held")
        .drop("_held")
    )
