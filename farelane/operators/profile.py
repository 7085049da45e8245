"""Data profiling: a table's shape, column types and column statistics, returned as DataFrames."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.values import as_column, is_floating
from farelane.operators.columns import explode_records


def shape(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``row_count`` and ``column_count``, overall or per group."""
    return df.groupBy(*by).agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def profile(df: DataFrame) -> DataFrame:
    """Return each column's one-based position, data type, and row, null and infinity counts in a single pass."""
    records = [
        {
            "column_name": F.lit(name),
            "position": F.lit(position),
            "data_type": F.lit(data_type),
            "row_count": F.count("*"),
            "null_count": F.count("*") - F.count(as_column(name)),
            "infinite_count": F.count_if(
                F.abs(as_column(name)) == math.inf
                if is_floating(df, name)
                else F.lit(False)
            ),
        }
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.select(explode_records(records))
