"""Exact quantiles for groups of any size.

Spark's ``percentile`` merges every distinct value of a group in the memory of one task. This
module uses iterative histogram refinement instead:

1. Count the values in narrow bins. Rows are partially aggregated before the shuffle, and the
   number of bins depends on the range of the values, not on the row count.
2. Use cumulative counts over the bins to find those that contain the target ranks.
3. A rank is resolved if its bin has one distinct value, or if it is the bin's first or last rank.
   Otherwise only those bins are subdivided by a factor of 65,536, and the search repeats.

Amounts in cents resolve in one pass over the data, and continuous measures in two or three.

Each bin is a row with its minimum and maximum value (``_low``, ``_high``), its value count
(``_rows``), the count in its group's preceding bins (``_below``) and the group's ``row_count``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from farelane.functions.values import ColumnOrName, as_column
from farelane.operators.columns import explode_records, literal_table, union_all
from farelane.operators.joins import Lookup
from farelane.workspace import pin

OUTER_QUARTILES = {"q1": 0.25, "q3": 0.75}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Significant bits shared by the values in a first-pass bin. Fine bins separate cent amounts in one
# pass. A continuous measure needs a second pass anyway, and wide bins make its first pass cheaper.
_FINE_BITS = 14
_WIDE_BITS = 8
_CUTS_PER_SLICE = 65_536


def table_quantiles(
    df: DataFrame,
    column: ColumnOrName,
    probabilities: Mapping[str, float],
    weight: str | None = None,
) -> Row:
    """Return ``row_count`` and one field per named probability, over all rows of ``df``.

    Quantiles are interpolated linearly at the sorted position ``(n - 1) * p``. Null and NaN are
    ignored, and the quantiles are null if no values remain. ``weight`` names a column of positive
    counts, for pre-aggregated input.
    """
    values = _values(df, column, (), weight)
    result = _locate_quantiles(
        _initial_bins(values, (), _FINE_BITS), (), probabilities
    ).collect()[0]
    while result.open_slices:
        unresolved_bins = [
            {name: F.lit(value) for name, value in row.asDict().items()}
            for row in result.open_slices
        ]
        candidates_df = values.select(
            "*",
            F.lit(result.row_count).alias("row_count"),
            explode_records(unresolved_bins),
        )
        result = _locate_quantiles(
            _refine_bins(candidates_df, ()), (), probabilities
        ).collect()[0]
    return Row(**{name: result[name] for name in ("row_count", *probabilities)})


def group_quantiles(
    df: DataFrame,
    column: ColumnOrName,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Like :func:`table_quantiles`, but return one row per group that has values. The result is materialized.

    ``continuous`` is a hint that values rarely repeat; it only affects performance.
    """
    if not by:
        schema = ", ".join(
            ["row_count long", *(f"{name} double" for name in probabilities)]
        )
        return literal_table(
            df.sparkSession,
            [table_quantiles(df, column, probabilities, weight)],
            schema,
        )
    values = _values(df, column, by, weight)
    is_unresolved = F.col("open_slices").isNotNull()
    bins_df = _initial_bins(values, by, _WIDE_BITS if continuous else _FINE_BITS)
    resolved_dfs = []
    while True:
        quantiles_df = pin(_locate_quantiles(bins_df, by, probabilities))
        resolved_dfs.append(quantiles_df.filter(~is_unresolved).drop("open_slices"))
        unresolved_bins = Lookup.measure(
            quantiles_df.filter(is_unresolved).select(
                *by, "row_count", F.inline("open_slices")
            ),
            by,
        )
        if not unresolved_bins.row_count:
            return union_all(resolved_dfs)
        bins_df = _refine_bins(unresolved_bins.attach_to(values, "inner"), by)


def quartiles(
    df: DataFrame,
    column: ColumnOrName,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return ``row_count``, ``q1`` and ``q3`` per group."""
    return group_quantiles(df, column, OUTER_QUARTILES, by, weight)


def _values(
    df: DataFrame, column: ColumnOrName, by: Sequence[str], weight: str | None
) -> DataFrame:
    row_weight = F.col(weight) if weight else F.lit(1)
    values = df.select(
        *by, as_column(column).cast("double").alias("_value"), row_weight.alias("_rows")
    )
    return values.filter("_value IS NOT NULL AND NOT isnan(_value)")


def _initial_bins(values: DataFrame, by: Sequence[str], bits: int) -> DataFrame:
    """Bin values by rounding to ``bits`` significant bits, which works for any unit and magnitude."""
    # Veltkamp splitting rounds in three operations; scaling down first prevents overflow.
    scaled = f"(_value * {2.0**-64}D)"
    shifted = f"({scaled} * {2.0 ** (53 - bits) + 1}D)"
    rounded = F.expr(f"nanvl({shifted} - ({shifted} - {scaled}), _value)")
    running_window = Window.partitionBy(*by).orderBy("_low")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = {
        "_below": F.sum("_rows").over(running_window) - F.col("_rows"),
        "row_count": F.sum("_rows").over(full_window),
    }
    return _aggregate_bins(values, by, rounded).withColumns(counts)


def _refine_bins(candidates_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Split large bins evenly and small ones by distinct value, given values joined to their group's unresolved bins."""
    in_bin_df = candidates_df.filter("_value BETWEEN _low AND _high")
    equal_width_sql = (
        f"rint(try_divide(_value - _low, _high - _low) * {_CUTS_PER_SLICE})"
    )
    sub_bin_id = F.expr(f"IF(_size <= {_CUTS_PER_SLICE}, _value, {equal_width_sql})")
    parent_window = Window.partitionBy(*by, "_below").orderBy("_low")
    sub_bins_df = _aggregate_bins(in_bin_df, [*by, "row_count", "_below"], sub_bin_id)
    return sub_bins_df.withColumn(
        "_below", F.col("_below") + F.sum("_rows").over(parent_window) - F.col("_rows")
    )


def _aggregate_bins(
    values: DataFrame, keys: Sequence[str], bin_id: Column
) -> DataFrame:
    return values.groupBy(*keys, bin_id.alias("_slice")).agg(
        F.expr("sum(_rows) AS _rows"),
        F.expr("min(_value) AS _low"),
        F.expr("max(_value) AS _high"),
    )


def _locate_quantiles(
    bins_df: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with its quantiles and, if any is unresolved, the bins containing the target ranks."""
    if not all(0 <= p <= 1 for p in probabilities.values()):
        raise ValueError("Probabilities lie between 0 and 1")
    positions = {
        name: f"((row_count - 1) * {float(p)}D)" for name, p in probabilities.items()
    }
    contains_rank = " OR ".join(
        f"(ceil({pos}) >= _below AND floor({pos}) < _below + _rows)"
        for pos in positions.values()
    )
    is_unresolved = " OR ".join(f"{name} IS NULL" for name in positions)
    # At most two bins per probability pass the filter, which bounds the collected list.
    quantiles_df = (
        bins_df.filter(contains_rank)
        .groupBy(*by)
        .agg(
            F.expr("coalesce(max(row_count), 0L) AS row_count"),
            *(
                F.expr(f"{_interpolation_sql(pos)} AS {name}")
                for name, pos in positions.items()
            ),
            F.expr(
                "collect_list(struct(_below, _low, _high, _rows AS _size)) AS open_slices"
            ),
        )
    )
    return quantiles_df.withColumn(
        "open_slices", F.expr(f"IF({is_unresolved}, open_slices, NULL)")
    )


def _interpolation_sql(position: str) -> str:
    """Build a SQL aggregate over bins that interpolates the value at a fractional position, or is null if unresolved."""
    lower = _value_at_rank_sql(f"floor({position})")
    upper = _value_at_rank_sql(f"ceil({position})")
    return f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * max({position} - floor({position})))"


def _value_at_rank_sql(rank: str) -> str:
    return f"""max(CASE WHEN {rank} = _below THEN _low
                        WHEN {rank} = _below + _rows - 1 THEN _high
                        WHEN _low = _high AND {rank} > _below AND {rank} < _below + _rows THEN _low END)"""
