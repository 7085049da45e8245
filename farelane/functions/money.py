"""Exact aggregation and formatting of monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelane.functions.values import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,6)"
_MILLION = 1e6


def exact_sum(amount: ColumnOrName) -> Column:
    """Return the decimal sum of amounts rounded to six decimal places, treating null and NaN as 0.

    Summing doubles depends on row order, which can create a false peak between days with equal totals,
    and casting every row to decimal is ten times slower than this approach. Whole dollars and
    microdollars are summed separately. Both are integers, so both sums are exact (up to 2**53 dollars),
    and only the two totals are cast. An infinite amount or a sum of 1e32 or more fails the job.
    """
    value = F.nanvl(
        F.coalesce(as_column(amount).cast("double"), F.lit(0.0)), F.lit(0.0)
    )
    dollars = F.rint(value)
    remainder = F.nanvl(value * _MILLION - dollars * _MILLION, F.lit(0.0))
    microdollars = F.when(value < 0, F.ceil(remainder - 0.5)).otherwise(
        F.floor(remainder + 0.5)
    )
    dollar_sum = F.coalesce(F.sum(dollars), F.lit(0.0))
    fractional_sum = F.coalesce(F.sum(microdollars), F.lit(0)) * F.lit(
        Decimal("0.000001")
    )
    overflow_error = F.raise_error(
        F.concat(
            F.lit("A sum of money is too large to hold: "), dollar_sum.cast("string")
        )
    )
    # Decimal addition needs spare precision. If the sum is too large for that, the fractional part is negligible.
    exact_total = (dollar_sum.try_cast("decimal(30,0)") + fractional_sum).cast(
        MONEY_TYPE
    )
    return F.coalesce(exact_total, dollar_sum.try_cast(MONEY_TYPE), overflow_error)


def format_dollars(amount: ColumnOrName) -> Column:
    """Format an amount with two decimal places and no thousands separator, e.g. ``$1234.50`` or ``$-18.50``."""
    return F.concat(F.lit("$"), as_column(amount).cast("decimal(38,2)").cast("string"))
