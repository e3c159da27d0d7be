"""Feature engineering for dirty loan data.

Features are fixed, bounded, non-null expressions. They need no fitting, extreme values cannot dominate a
model, and loans with missing data still get a prediction.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero
from tieout.operators.frames import union_by_name

GRADES = ("A", "B", "C", "D")
DAYS_PER_YEAR = 365.25

# Spline knots for log10(amount), in steps of 0.25, covering amounts from one thousand to ten million.
_LOG_AMOUNT_KNOTS = [3 + step / 4 for step in range(17)]
# Spline knots for the disbursement date, in years since 1970. The epoch itself is a sentinel for an unknown date.
_YEAR_KNOTS = (30, 40, 45, 48, 50, 52, 54, 56, 60, 70)


def build_loan_facts(
    origination: DataFrame,
    keys: Sequence[str],
    other_dfs: Sequence[DataFrame],
    **aggregations: Column,
) -> DataFrame:
    """Return one row per approved key with its amount, date and grade, plus ``aggregations`` over ``other_dfs``.

    Duplicate approvals resolve to the largest amount, latest date and worst grade. The tables are unioned rather
    than joined, which takes a single shuffle and avoids fan-out on duplicate keys.
    """
    grade = F.array_position(F.lit(list(GRADES)), F.upper(F.trim("riesgoasignado")))
    approvals = origination.select(
        *keys,
        or_zero("importeaprobado").alias("approved"),
        (F.nullif(F.unix_date("fechadesembolso"), F.lit(0)) / DAYS_PER_YEAR).alias(
            "year"
        ),
        grade.alias("grade"),
    )
    return (
        union_by_name(approvals, *other_dfs)
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            *(F.max(name).alias(name) for name in ("approved", "year", "grade")),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .filter(F.isnotnull("approved"))
        .withColumn("log_amount", F.log10("approved"))
    )


def approval_features() -> list[Column]:
    """Return amount, date and grade features for the output of ``build_loan_facts``."""
    return [
        *linear_spline_features("log_amount", _LOG_AMOUNT_KNOTS),
        *linear_spline_features("year", _YEAR_KNOTS),
        *indicator_features(*one_hot_encode_grade()),
    ]


def one_hot_encode_grade() -> list[Column]:
    return [F.col("grade") == position for position, _ in enumerate(GRADES, start=1)]


def indicator_features(*conditions: Column) -> list[Column]:
    return [or_zero(condition.cast("double")) for condition in conditions]


def linear_spline_features(column: str, knots: Sequence[float]) -> list[Column]:
    """Return a missing-value indicator and a piecewise linear spline basis over ``knots``."""
    value = F.col(column)
    zero = F.lit(0.0)
    one = F.lit(1.0)
    basis = (
        F.least(F.greatest((value - low) * (1 / (high - low)), zero), one)
        for low, high in pairwise(knots)
    )
    return [*indicator_features(value.isNull()), *basis]


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def log_odds(probability: Column, floor: float = 1e-4) -> Column:
    clamped = clamp(probability, floor, 1 - floor)
    return F.log(clamped / (1 - clamped))


def relative_gap(left: Column, right: Column) -> Column:
    """Return (left - right) / (|left| + |right|), in [-1, 1] regardless of loan size, or null if both are 0."""
    return F.try_divide(
        (left - right).cast("double"), (F.abs(left) + F.abs(right)).cast("double")
    )
