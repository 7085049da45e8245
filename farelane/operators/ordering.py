"""Scalable row numbers and running totals for data too large for a single window partition.

A plain window processes each group, or the whole table, in one task. This module splits the sort key
into ranges of about ``ROWS_PER_RANGE`` rows, sums each range independently, and adds the total of the
preceding ranges as an offset. Partitioning has two levels, so that neither a range nor a list of totals
grows with the table: sampled keys define section boundaries, and each section is split into equal-width
ranges. The boundaries only balance the load and never affect the result.
"""

import math
from bisect import bisect
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType

from farelane.functions.times import epoch_micros
from farelane.functions.values import as_column
from farelane.operators.joins import join_null_safe

ROWS_PER_RANGE = 20_000

# Limits on the sampled section boundaries and exact span start keys sent to every task.
MAX_SECTIONS = 2**15
MAX_SPANS = 2**19

_SAMPLES_PER_RANGE = 20
_LOW_BITS = 32


@dataclass(frozen=True)
class KeyRanges:
    """Range partitioning of a numeric or timestamp key: section boundaries and the number of ranges per section."""

    key: str
    cuts: Sequence[float]
    ranges_per_section: int

    @classmethod
    def sample(cls, df: DataFrame, key: str, rows: int) -> "KeyRanges":
        """Sample section boundaries for a table of ``rows`` rows. A table that fits in one range needs none."""
        num_ranges = math.ceil(rows / ROWS_PER_RANGE)
        if num_ranges <= 1:
            return cls(key, [], 1)
        num_sections = min(num_ranges, MAX_SECTIONS)
        fraction = min(1.0, num_sections * _SAMPLES_PER_RANGE / rows)
        samples = sorted(
            row[0]
            for row in df.select(_as_number(df, key, "double"))
            .sample(fraction, seed=0)
            .collect()
        )
        step = max(1, math.ceil(len(samples) / num_sections))
        return cls(
            key,
            sorted({*samples[::step], *samples[-1:]}),
            math.ceil(num_ranges / num_sections),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``_range``, a range ID that is non-decreasing in the key."""
        numeric_key = _as_number(df, self.key, "double")
        section = F.col("_range")
        boundaries = F.split(F.lit(",".join(map(repr, self.cuts))), ",").try_cast(
            "array<double>"
        )
        lower = F.get(boundaries, section.cast("int") - 1)
        upper = F.get(boundaries, section.cast("int"))
        local_index = F.zeroifnull(
            F.floor((numeric_key - lower) / (upper - lower) * self.ranges_per_section)
        )
        range_id = section * self.ranges_per_section + F.least(
            local_index, F.lit(self.ranges_per_section - 1)
        )
        return _bucketize(df, numeric_key, self.cuts, "_range").withColumn(
            "_range", range_id
        )

    def offsets(
        self, ranged_df: DataFrame, value: Column, by: Sequence[str] = ()
    ) -> DataFrame:
        """Sum ``value`` per group and ``_range`` (``_total``) and over all preceding ranges (``_offset``)."""
        totals_df = ranged_df.groupBy(*by, "_range").agg(F.sum(value).alias("_total"))
        section = F.expr(f"_range DIV {self.ranges_per_section:d}").alias("_section")
        local_offsets_df = totals_df.select("*", section).withColumn(
            "_offset", _exclusive_prefix_sum("_range", [*by, "_section"])
        )
        sections_df = local_offsets_df.groupBy(*by, "_section").agg(
            F.sum("_total").alias("_total"),
            F.collect_list(F.struct("_range", "_total", "_offset")).alias("_ranges"),
        )
        offsets_df = sections_df.withColumn(
            "_before", _exclusive_prefix_sum("_section", by)
        ).select(*by, "_before", F.inline("_ranges"))
        return offsets_df.withColumn(
            "_offset", F.col("_before") + F.col("_offset")
        ).drop("_before")


def running_total(
    df: DataFrame,
    value: Column,
    key: str,
    name: str,
    by: Sequence[str] = (),
    then: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    ``key`` must be non-null and, together with the tie-breaker columns ``then``, unique within a
    group. ``df`` is scanned several times, so stage it if it is expensive to compute.
    """
    ranges = KeyRanges.sample(df, key, df.count())
    if not ranges.cuts:
        return df.withColumn(
            name, F.sum(value).over(_cumulative_window(0, [key, *then], by))
        )
    ranged_df = ranges.assign(df)
    partial_sums_df = ranged_df.withColumn(
        name, F.sum(value).over(_cumulative_window(0, [key, *then], [*by, "_range"]))
    )
    joined_df = join_null_safe(
        partial_sums_df,
        ranges.offsets(ranged_df, value, by),
        [*by, "_range"],
        never_null=["_range"],
    )
    return joined_df.withColumn(name, F.col(name) + F.col("_offset")).drop(
        "_offset", "_total", "_range"
    )


def with_position(
    df: DataFrame,
    key: str,
    by: Sequence[str] = (),
    name: str = "row_position",
    then: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number within each group, ordered as in :func:`running_total`."""
    return running_total(df, F.lit(1), key, name, by, then).withColumn(
        name, F.col(name) - 1
    )


def assign_batches(df: DataFrame, key: str, batch_size: int) -> DataFrame:
    """Add ``row_position`` and ``batch_id``, splitting the rows into batches of ``batch_size`` in ``key`` order."""
    if batch_size < 1:
        raise ValueError("A batch holds at least one row")
    return with_position(df, key).withColumn(
        "batch_id", F.expr(f"row_position DIV {batch_size:d}")
    )


def with_batch_aligned_position(df: DataFrame, key: str, batch_size: int) -> DataFrame:
    """Add ``row_position`` in ``key`` order, using one shuffle that co-locates each batch of ``batch_size`` rows.

    The result is partitioned by ``span``, a range of whole batches, so windows and aggregates over
    span and batch need no further shuffle. A null or duplicate ``key`` raises a descriptive error.
    """
    if not isinstance(df.schema[key].dataType, (IntegralType, TimestampNTZType)):
        raise ValueError(f"The key {key} must be an integer or a time")
    row_count = _count_keys(df, key)
    span_rows = batch_size * math.ceil(
        max(ROWS_PER_RANGE, row_count / MAX_SPANS) / batch_size
    )
    start_keys = (
        _every_nth_key(df.select(key), key, span_rows, row_count)
        if row_count > span_rows
        else []
    )
    span_window = Window.partitionBy("span").orderBy(key)
    duplicate_error = F.raise_error(
        F.concat(
            F.lit(f"The key {key} repeats the value "), as_column(key).cast("string")
        )
    )
    position = F.col("span") * span_rows + F.row_number().over(span_window) - 1
    checked_position = F.when(
        F.lag(key).over(span_window) == as_column(key), duplicate_error
    ).otherwise(position)
    return _bucketize_long(
        df, _as_number(df, key, "long"), start_keys, "span"
    ).withColumn("row_position", checked_position)


def validate_unique_key(df: DataFrame, key: str) -> None:
    """Raise ``ValueError`` if ``key`` contains nulls or duplicates."""
    _count_keys(df, key)
    if duplicate := df.groupBy(key).count().filter("count > 1").first():
        raise ValueError(f"The key {key} repeats the value {duplicate[key]}")


def _count_keys(df: DataFrame, key: str) -> int:
    row_count, non_null_count = df.agg(F.count("*"), F.count(as_column(key))).collect()[
        0
    ]
    if non_null_count < row_count:
        raise ValueError(
            f"The key {key} is null in {row_count - non_null_count} of {row_count} rows"
        )
    return row_count


def _every_nth_key(keys_df: DataFrame, key: str, step: int, rows: int) -> list[int]:
    """Return the keys at positions ``step``, ``2 * step`` and so on, sorting only the ranges that contain one."""
    ranges = KeyRanges.sample(keys_df, key, rows)
    ranged_df = ranges.assign(keys_df)
    start_ranges_df = ranges.offsets(ranged_df, F.lit(1)).filter(
        F.pmod(-F.col("_offset"), F.lit(step)) < F.col("_total")
    )
    position = (
        F.col("_offset")
        + F.row_number().over(Window.partitionBy("_range").orderBy(key))
        - 1
    )
    # Safe to broadcast: at most MAX_SPANS ranges contain a span start key.
    numbered_df = ranged_df.join(F.broadcast(start_ranges_df), "_range").withColumn(
        "_position", position
    )
    start_keys_df = numbered_df.filter(
        f"_position > 0 AND _position % {step:d} = 0"
    ).select(_as_number(keys_df, key, "long"))
    return sorted({row[0] for row in start_keys_df.collect()})


def _bucketize_long(
    df: DataFrame, value: Column, splits: Sequence[int], name: str
) -> DataFrame:
    """Like :func:`_bucketize`, but exact for 64-bit values: the high 32 bits are first ranked against ``splits``."""
    low_mask = 2**_LOW_BITS - 1
    high_splits = sorted(
        {(split >> _LOW_BITS) + offset for split in splits for offset in (0, 1)}
    )
    ranked_df = _bucketize(df, F.shiftright(value, _LOW_BITS), high_splits, name)
    packed_splits = [
        bisect(high_splits, split >> _LOW_BITS) << _LOW_BITS | split & low_mask
        for split in splits
    ]
    return _bucketize(
        ranked_df,
        F.shiftleft(name, _LOW_BITS) + value.bitwiseAND(low_mask),
        packed_splits,
        name,
    )


def _bucketize(
    df: DataFrame, value: Column, splits: Sequence[float], name: str
) -> DataFrame:
    """Add a bucket index: the number of sorted ``splits`` <= ``value``, found by binary search over doubles."""
    if not splits:
        return df.withColumn(name, F.lit(0).cast("long"))
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="_number", outputCol="_bucket"
    )
    bucketed_df = bucketizer.transform(df.withColumn("_number", value.cast("double")))
    return bucketed_df.withColumn(name, F.col("_bucket").cast("long")).drop(
        "_number", "_bucket"
    )


def _as_number(df: DataFrame, key: str, kind: str) -> Column:
    is_timestamp = isinstance(df.schema[key].dataType, TimestampNTZType)
    return (epoch_micros(key) if is_timestamp else as_column(key)).cast(kind)


def _exclusive_prefix_sum(order: str, by: Sequence[str]) -> Column:
    return F.zeroifnull(F.sum("_total").over(_cumulative_window(-1, [order], by)))


def _cumulative_window(
    frame_end: int, order: Sequence[str], by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
