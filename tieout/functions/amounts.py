"""Helpers for monetary amounts and null/NaN handling.

Amounts are stored as decimals so that totals do not depend on partitioning and floating-point error cannot
make a difference equal to the tolerance exceed it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
DIFFERENCE_TYPE = "decimal(19,2)"
TOTAL_TYPE = "decimal(38,2)"


def decimal_lit(number: float) -> Column:
    """Create a decimal literal from the string representation of ``number``."""
    return F.lit(Decimal(str(number)))


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum an amount column, returning 0 if there are no non-null values."""
    return or_zero(F.sum(amount)).cast(TOTAL_TYPE)


def max_abs_difference(left_col: str, right_col: str) -> Column:
    """Aggregate to the maximum absolute difference between any value in one column and any value in the other.

    A column with no non-null values is treated as 0. Only each column's min and max are needed, which avoids
    a pairwise comparison.
    """
    return F.greatest(
        or_zero(F.max(left_col)) - or_zero(F.min(right_col)),
        or_zero(F.max(right_col)) - or_zero(F.min(left_col)),
    )


def exceeds_tolerance(difference: Column | str, tolerance: float) -> Column:
    return F.abs(difference) > decimal_lit(tolerance)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return or_zero(F.try_divide(numerator, denominator))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division; ``/`` would round the quotient first."""
    return F.call_function("div", dividend, F.lit(divisor))


def to_cents(amount: Column | str) -> Column:
    return F.try_multiply(amount, F.lit(100)).try_cast("bigint")


def from_cents(cents: Column) -> Column:
    return cents.cast("decimal(19,0)") * decimal_lit(0.01)


def null_if_nan(value: Column | str) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number and does not treat it as missing."""
    return F.nanvl(value, F.lit(None))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Apply ``null_if_nan`` to every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return (
        df.withColumns({name: null_if_nan(f"`{name}`") for name in float_cols})
        if float_cols
        else df
    )
