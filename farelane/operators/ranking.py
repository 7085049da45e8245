"""Top-N row selection, overall or per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.values import ColumnOrName

PREVIEW_ROWS = 5


def preview(
    df: DataFrame, n: int = PREVIEW_ROWS, order: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the first ``n`` rows. The result is deterministic only if ``order`` is a unique sort key."""
    return (df.orderBy(*order) if order else df).limit(n)


def top_per_group(
    df: DataFrame,
    n: int,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    rank_column: str,
) -> DataFrame:
    """Keep the top ``n`` rows of each group, ranked from 1. Spark applies a partial limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= n)
