"""Detect and remove incomplete rows and interquartile range (IQR) outliers using Tukey's fences.

Multiple columns are filtered sequentially: each column's quartiles are computed from the rows
remaining after the previous passes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.quoting import sql_name
from farelane.functions.values import (
    ColumnOrName,
    all_of,
    as_column,
    is_floating,
    nan_to_null,
)
from farelane.operators.columns import project
from farelane.operators.joins import join_lookup
from farelane.operators.quantiles import OUTER_QUARTILES, quartiles, table_quantiles
from farelane.workspace import pin

# Distance from each quartile to its fence, as a multiple of the IQR.
FENCE_MULTIPLIER = 1.5

# Keeps values that lie exactly on a fence despite floating-point rounding error.
FENCE_TOLERANCE = 1e-9

MISSING = "missing"

Number = TypeVar("Number", float, Column)


@dataclass(frozen=True)
class Fences:
    """Global IQR fences for one column. If the column has no values, the limits are ``None`` and no row passes."""

    column: str
    row_count: int
    q1: float | None
    q3: float | None
    k: float = FENCE_MULTIPLIER

    @property
    def limits(self) -> tuple[float | None, float | None]:
        return (
            (None, None) if self.q1 is None else fence_limits(self.q1, self.q3, self.k)
        )

    @property
    def inside(self) -> Column:
        return is_inside(self.column, *map(F.lit, self.limits))

    @property
    def below(self) -> Column:
        return is_below(self.column, F.lit(self.limits[0]))


def fence_limits(
    q1: Number, q3: Number, k: float | Number = FENCE_MULTIPLIER
) -> tuple[Number, Number]:
    """Return the lower and upper fences for the given quartiles."""
    margin = (q3 - q1) * k
    return q1 - margin, q3 + margin


def is_inside(
    value: ColumnOrName,
    lower: ColumnOrName = "lower_fence",
    upper: ColumnOrName = "upper_fence",
) -> Column:
    """Return a predicate for values between the fences, inclusive."""
    return as_column(value).between(
        as_column(lower) - FENCE_TOLERANCE, as_column(upper) + FENCE_TOLERANCE
    )


def is_below(value: ColumnOrName, lower: ColumnOrName = "lower_fence") -> Column:
    """Return a predicate for values below the lower fence."""
    return as_column(value) < as_column(lower) - FENCE_TOLERANCE


def inside_all_fences(fences: Sequence[Fences]) -> Column:
    """Return a predicate for rows inside every fence. The limits are literals, which allows predicate pushdown."""
    return all_of(fence.inside for fence in fences)


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate for rows with no null or NaN in ``columns``."""
    predicates = [f"{sql_name(name)} IS NOT NULL" for name in columns]
    predicates += [
        f"NOT isnan({sql_name(name)})" for name in columns if is_floating(df, name)
    ]
    return F.expr(" AND ".join(predicates))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN in any of ``columns`` (all columns by default)."""
    return df.filter(is_complete(df, columns or df.columns))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize the ``count`` of each combination of values, so that all passes share one scan of ``df``."""
    return pin(df.groupBy(*columns).count())


def fit_fences(
    counts_df: DataFrame, columns: Sequence[str], k: float = FENCE_MULTIPLIER
) -> list[Fences]:
    """Compute exact global fences for each pass from the output of :func:`value_counts`."""
    fences = []
    for column in columns:
        stats = table_quantiles(
            counts_df.filter(inside_all_fences(fences)),
            column,
            OUTER_QUARTILES,
            weight="count",
        )
        fences.append(Fences(column, stats.row_count, stats.q1, stats.q3, k))
    return fences


def fit_group_fences(
    counts_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    k: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Like :func:`fit_fences`, but return one row per group with the :func:`fence_column_names` of every pass."""
    *prior_columns, last_column = columns
    if prior_columns:
        counts_df = filter_by_group_fences(
            counts_df,
            prior_columns,
            fit_group_fences(counts_df, prior_columns, by, k),
            by,
        )
    # Fences from prior passes are constant within a group, so grouping by them just preserves those columns.
    keys = [
        *by,
        *(name for column in prior_columns for name in fence_column_names(column)),
    ]
    fences_df = iqr_fences(counts_df, last_column, k, keys, weight="count")
    return fences_df.select(*keys, "lower_fence", "upper_fence").toDF(
        *keys, *fence_column_names(last_column)
    )


def filter_by_group_fences(
    df: DataFrame, columns: Sequence[str], fences: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the fence columns from :func:`fit_group_fences` and keep the rows inside them."""
    within_fences = all_of(
        is_inside(column, *fence_column_names(column)) for column in columns
    )
    return join_lookup(df, fences, by, "inner").filter(within_fences)


def fence_column_names(column: str) -> tuple[str, str]:
    """Return the names of the lower and upper fence columns for ``column``."""
    return f"{column}_lower", f"{column}_upper"


def estimate_fences(
    df: DataFrame,
    columns: Sequence[str],
    rank_error: float,
    k: float = FENCE_MULTIPLIER,
) -> list[Fences]:
    """Estimate the fences of each pass from approximate quartiles with relative rank error at most ``rank_error``."""
    fences = []
    for column in columns:
        value = nan_to_null(df, column)
        approx_quartiles = F.percentile_approx(
            value, list(OUTER_QUARTILES.values()), round(1 / rank_error)
        )
        row_count, estimates = (
            df.filter(inside_all_fences(fences))
            .agg(F.count(value), approx_quartiles)
            .first()
        )
        fences.append(Fences(column, row_count, *(estimates or (None, None)), k))
    return fences


def iqr_fences(
    df: DataFrame,
    column: str,
    k: float | Column = FENCE_MULTIPLIER,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return ``row_count``, ``q1``, ``q3``, ``iqr``, ``lower_fence`` and ``upper_fence`` per group."""
    q1, q3 = F.col("q1"), F.col("q3")
    lower, upper = fence_limits(q1, q3, k)
    return quartiles(df, column, by, weight).withColumns(
        {"iqr": q3 - q1, "lower_fence": lower, "upper_fence": upper}
    )


def remove_outliers(
    df: DataFrame,
    columns: Sequence[str],
    k: float = FENCE_MULTIPLIER,
    by: Sequence[str] = (),
) -> DataFrame:
    """Keep the rows inside their group's fences, for each column in turn. Groups may be of any size."""
    counts_df = value_counts(df, [*by, *columns])
    if not by:
        return df.filter(inside_all_fences(fit_fences(counts_df, columns, k)))
    return project(
        filter_by_group_fences(
            df, columns, fit_group_fences(counts_df, columns, by, k), by
        ),
        df.columns,
    )


def filter_iqr(
    df: DataFrame, column: str, k: float = FENCE_MULTIPLIER, by: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`remove_outliers` to a single column."""
    return remove_outliers(df, [column], k, by)


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null for a row, or null if all checks pass."""
    return F.coalesce(
        *(F.when(passed, None).otherwise(name) for name, passed in checks.items())
    )


def with_drop_rule(
    df: DataFrame, required_columns: Sequence[str], fences: Sequence[Fences] = ()
) -> DataFrame:
    """Add ``dropped_by``: ``missing``, the first column with an outlier, or null for a valid row."""
    checks = {
        MISSING: is_complete(df, required_columns),
        **{fence.column: fence.inside for fence in fences},
    }
    return df.withColumn("dropped_by", first_failed_check(checks))


def with_batch_outliers(
    flagged_df: DataFrame,
    columns: Sequence[str],
    batch_keys: Sequence[str],
    k: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Flag each batch's outliers in ``dropped_by`` and add its fences, named by :func:`fence_column_names`.

    Each batch is processed in a single task, where all passes run without a further shuffle, so the
    caller must bound the batch size.
    """
    for column in columns:
        unflagged_value = F.when(F.col("dropped_by").isNull(), as_column(column))
        batch_quartiles = F.percentile(
            unflagged_value, list(OUTER_QUARTILES.values())
        ).over(Window.partitionBy(*batch_keys))
        limits = fence_limits(F.col("_quartiles")[0], F.col("_quartiles")[1], k)
        drop_rule = F.coalesce(
            "dropped_by", first_failed_check({column: is_inside(column, *limits)})
        )
        new_columns = {
            "dropped_by": drop_rule,
            **dict(zip(fence_column_names(column), limits, strict=True)),
        }
        flagged_df = (
            flagged_df.withColumn("_quartiles", batch_quartiles)
            .withColumns(new_columns)
            .drop("_quartiles")
        )
    return flagged_df


def with_group_outliers(
    flagged_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    k: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Flag each group's outliers in ``dropped_by``. Groups may be of any size. ``flagged_df`` is scanned twice."""
    counts_df = value_counts(
        flagged_df.filter(F.col("dropped_by").isNull()), [*by, *columns]
    )
    joined_df = join_lookup(flagged_df, fit_group_fences(counts_df, columns, by, k), by)
    checks = {
        column: is_inside(column, *fence_column_names(column)) for column in columns
    }
    return project(
        joined_df.withColumn(
            "dropped_by", F.coalesce("dropped_by", first_failed_check(checks))
        ),
        flagged_df.columns,
    )
