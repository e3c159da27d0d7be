"""Tests for the root cause diagnosis jobs, with one handwritten case per cause."""

from __future__ import annotations

from tests.portfolios import create_table_df
from tests.support import assert_same_rows, collect_rows
from tieout.matching.booking_errors import diagnose_booking_errors
from tieout.quality.labels import find_spelling_variants
from tieout.sources.schemas import LEDGER, ORIGINATION

# Loan id, approved amount, balances from oldest to latest, and the expected pattern and counterpart.
CASES = [
    (1, 9000, [2000, 9000], "superseded", None),
    (2, 9000, [4000, 5000], "booked_in_pieces", None),
    (3, 9000, [None], "missing_amount", None),
    (4, 9000, [-8900], "sign_flipped", None),
    (5, "912.34", ["9123.40"], "decimal_shifted", None),
    (6, 9000, [4000], "swapped", 7),
    (7, 4000, [9000], "swapped", 6),
    (8, 9000, [6500], "unexplained", None),
    (9, 9000, [8000], None, None),
    (10, 9000, [], None, None),
    (None, 9000, [-9000], None, None),
]


def test_booking_error_patterns(spark):
    origination_df = create_table_df(
        spark,
        ORIGINATION,
        [(loan_id, 1, None, approved, "A") for loan_id, approved, *_ in CASES],
    )
    ledger_rows = [
        (loan_id, 1, f"2025-01-0{day}", balance, "Sur")
        for loan_id, _, balances, *_ in CASES
        for day, balance in enumerate(balances, start=1)
    ]
    result_df = diagnose_booking_errors(
        origination_df, create_table_df(spark, LEDGER, ledger_rows)
    ).select("loanid", "pattern", "swapped_with")
    assert_same_rows(
        collect_rows(result_df),
        [
            (loan_id, pattern, swapped_with)
            for loan_id, _, _, pattern, swapped_with in CASES
            if pattern
        ],
    )


def test_spelling_variants_map_to_most_frequent_spelling(spark):
    variants = ["RÍO ALTO", " rio  alto ", "Río Alto", "Río Alto"]
    labels = [*["Río Alto"] * 2, *variants, "Río Bajo", "", " ", None]
    result_df = find_spelling_variants(
        create_table_df(spark, LEDGER, [(1, 1, None, 10, label) for label in labels])
    )
    assert_same_rows(
        collect_rows(result_df), [(label, "Río Alto", 1, 10) for label in variants]
    )
