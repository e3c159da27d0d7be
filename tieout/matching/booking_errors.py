"""Detect mismatches that fit a common clerical error pattern and can be corrected without investigation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import (
    exceeds_tolerance,
    or_zero,
    total,
    max_abs_difference,
)
from tieout.operators.frames import union_by_name
from tieout.operators.joins import lookup
from tieout.policy import TOLERANCE
from tieout.sources.schemas import LEDGER, LOAN_KEY, ORIGINATION
from tieout.sources.tables import read_tables
from tieout.workspace import stage

_DECIMAL_SHIFTS = (10, 100, 1000)


def diagnose_booking_errors(
    origination: DataFrame, ledger: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per mismatched, non-null key present in both books, with the first matching ``pattern``.

    Amounts come from the latest row in each book. Patterns are checked in this order:

    - ``superseded``: the latest amounts match, and only an older row differs.
    - ``booked_in_pieces``: the key's ledger rows sum to the approved amount.
    - ``missing_amount``: either amount is null or zero.
    - ``sign_flipped``: the amounts match except for the sign.
    - ``decimal_shifted``: one amount is exactly 10, 100 or 1000 times the other.
    - ``swapped``: another loan of the same customer, ``swapped_with``, has the same two amounts reversed.
    - ``unexplained``: none of the above.
    """
    mismatches = stage(_find_mismatched_keys(origination, ledger, tolerance))
    approved = F.col("importeaprobado")
    booked = F.col("saldocontable")
    swap_candidates = mismatches.groupBy(
        "clienteid", booked.alias("importeaprobado"), approved.alias("saldocontable")
    ).agg(F.min("loanid").alias("mirror_loanid"))

    def is_within_tolerance(left: Column, right: Column) -> Column:
        return ~exceeds_tolerance(left - right, tolerance)

    def is_decimal_shifted(larger: Column, smaller: Column) -> Column:
        return larger.isin(*(smaller * factor for factor in _DECIMAL_SHIFTS))

    pattern = (
        F.when(is_within_tolerance(approved, booked), "superseded")
        .when(is_within_tolerance(approved, F.col("total_booked")), "booked_in_pieces")
        .when((approved == 0) | (booked == 0), "missing_amount")
        .when(is_within_tolerance(approved, -booked), "sign_flipped")
        .when(
            is_decimal_shifted(approved, booked) | is_decimal_shifted(booked, approved),
            "decimal_shifted",
        )
        .when(F.isnotnull("mirror_loanid"), "swapped")
        .otherwise("unexplained")
    )
    return (
        lookup(
            mismatches,
            swap_candidates,
            ["clienteid", "importeaprobado", "saldocontable"],
        )
        .withColumn("pattern", pattern)
        .withColumn(
            "swapped_with",
            F.when(F.col("pattern") == "swapped", F.col("mirror_loanid")),
        )
        .drop("total_booked", "mirror_loanid")
    )


def booking_error_patterns(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Classify each mismatched loan by its likely clerical error, such as a sign flip, decimal shift or swap."""
    return diagnose_booking_errors(
        *read_tables(spark, data_dir, ORIGINATION, LEDGER), tolerance
    )


def _find_mismatched_keys(
    origination: DataFrame, ledger: DataFrame, tolerance: float
) -> DataFrame:
    def select_dated_amounts(
        df: DataFrame, date_col: str, amount_col: str, output_col: str
    ) -> DataFrame:
        return df.select(
            *LOAN_KEY,
            F.col(date_col).alias("day"),
            or_zero(amount_col).alias(output_col),
        )

    def get_latest_amount(amount_col: str) -> Column:
        return F.max(F.when(F.isnotnull(amount_col), F.struct("day", amount_col)))[
            amount_col
        ]

    approvals = select_dated_amounts(
        origination, "fechadesembolso", "importeaprobado", "approved"
    )
    return (
        union_by_name(
            approvals, select_dated_amounts(ledger, "fecha", "saldocontable", "booked")
        )
        .dropna(subset=list(LOAN_KEY))
        .groupBy(*LOAN_KEY)
        .agg(
            get_latest_amount("approved").alias("importeaprobado"),
            get_latest_amount("booked").alias("saldocontable"),
            total("booked").alias("total_booked"),
            max_abs_difference("approved", "booked").alias("max_abs_difference"),
        )
        .dropna(subset=["importeaprobado", "saldocontable"])
        .filter(exceeds_tolerance("max_abs_difference", tolerance))
    )
