"""Match orphan records: approvals and ledger entries whose key is missing from the other book.

Orphans are often caused by a mistyped loan id. An approval and an entry are a candidate match if they have the same
customer, their amounts agree within the tolerance, and the entry falls within the booking period after disbursement.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import (
    DIFFERENCE_TYPE,
    MONEY_TYPE,
    from_cents,
    or_zero,
    to_cents,
)
from tieout.operators.frames import union_by_name
from tieout.operators.joins import lookup
from tieout.operators.nearest import find_nearest, aggregate_points
from tieout.operators.pairing import pair_closest
from tieout.policy import BOOKING_DAYS, TOLERANCE
from tieout.sources.schemas import LEDGER, ORIGINATION
from tieout.sources.tables import read_tables
from tieout.workspace import stage

CUSTOMER_KEY = ["clienteid"]


def find_orphans(origination: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the distinct orphans from both books as items, with their row counts in ``copies``.

    Items with a null field are dropped. Approvals are the left side (``is_left``).
    """

    def to_items(
        df: DataFrame, is_left: bool, date_col: str, amount_col: str
    ) -> DataFrame:
        return df.dropna(subset=["loanid", "clienteid"]).select(
            "clienteid",
            F.lit(is_left).alias("is_left"),
            F.col("loanid").alias("id"),
            F.unix_date(date_col).alias("day"),
            to_cents(amount_col).alias("cents"),
        )

    combined = union_by_name(
        to_items(origination, True, "fechadesembolso", "importeaprobado"),
        to_items(ledger, False, "fecha", "saldocontable"),
    )
    keys = combined.groupBy("id", "clienteid").agg(
        (F.min("is_left") == F.max("is_left")).alias("in_one_book")
    )
    unmatched = lookup(
        combined, stage(keys.filter("in_one_book")), ["id", "clienteid"], "semi"
    ).dropna()
    return unmatched.groupBy(*unmatched.columns).agg(F.count("*").alias("copies"))


def tolerance_to_cents(tolerance: float) -> int:
    return int(Decimal(str(tolerance)) * 100)


def find_best_candidates(
    origination: DataFrame,
    ledger: DataFrame,
    tolerance: float = TOLERANCE,
    booking_days: int = BOOKING_DAYS,
) -> DataFrame:
    """Return each orphan approval with its candidate count and closest match, breaking ties by earliest date."""
    orphans = stage(find_orphans(origination, ledger))
    approvals = orphans.filter("is_left")
    entries = orphans.filter("not is_left")
    candidates = find_nearest(
        aggregate_points(approvals, CUSTOMER_KEY),
        aggregate_points(entries, CUSTOMER_KEY),
        CUSTOMER_KEY,
        tolerance_to_cents(tolerance),
        lags=(0, booking_days),
        tie_break=("day", "id", "cents"),
    )
    return lookup(approvals, candidates, [*CUSTOMER_KEY, "day", "cents"]).select(
        *_approval_columns(""),
        or_zero("num_in_reach").alias("num_candidates"),
        *_ledger_entry_columns("best."),
        from_cents(F.col("best.gap")).cast(DIFFERENCE_TYPE).alias("abs_difference"),
    )


def orphan_match_candidates(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = TOLERANCE,
    booking_days: int = BOOKING_DAYS,
) -> DataFrame:
    """For each approved loan missing from the ledger, suggest the entry most likely booked under a wrong id."""
    return find_best_candidates(
        *read_tables(spark, data_dir, ORIGINATION, LEDGER), tolerance, booking_days
    )


def pair_orphans(
    origination: DataFrame,
    ledger: DataFrame,
    tolerance: float = TOLERANCE,
    booking_days: int = BOOKING_DAYS,
) -> DataFrame:
    """Return one row per matched pair of orphans.

    The matching is one-to-one and maximal: no orphan is used twice, and no two remaining orphans can be paired.
    """
    pairs = pair_closest(
        stage(find_orphans(origination, ledger)),
        CUSTOMER_KEY,
        tolerance_to_cents(tolerance),
        booking_days,
    )
    diff_cents = F.abs(F.col("left_cents") - F.col("right_cents"))
    return pairs.select(
        *_approval_columns("left_"),
        *_ledger_entry_columns("right_"),
        from_cents(diff_cents).cast(DIFFERENCE_TYPE).alias("abs_difference"),
    )


def orphan_pairing(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = TOLERANCE,
    booking_days: int = BOOKING_DAYS,
) -> DataFrame:
    """Pair unmatched approvals with unmatched ledger entries one to one, closest first."""
    return pair_orphans(
        *read_tables(spark, data_dir, ORIGINATION, LEDGER), tolerance, booking_days
    )


def _approval_columns(prefix: str) -> list[Column]:
    loan_id, *value_columns = item_columns(
        prefix, "loanid", "fechadesembolso", "importeaprobado"
    )
    return [loan_id, F.col("clienteid"), *value_columns]


def _ledger_entry_columns(prefix: str) -> list[Column]:
    return item_columns(prefix, "ledger_loanid", "fecha", "saldocontable")


def item_columns(
    prefix: str, loan_id_col: str, date_col: str, amount_col: str
) -> list[Column]:
    """Convert an item's ``id``, ``day`` and ``cents`` back to loan id, date and amount columns."""
    return [
        F.col(f"{prefix}id").alias(loan_id_col),
        F.date_from_unix_date(f"{prefix}day").alias(date_col),
        from_cents(F.col(f"{prefix}cents")).cast(MONEY_TYPE).alias(amount_col),
    ]
