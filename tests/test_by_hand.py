"""Tests with hand-computed expected results, to catch errors shared by a job and its SQL specification."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

from tests.portfolios import NAN, write_tables
from tests.support import assert_same_rows, collect_rows
from tieout import history, quality, reports, risk
from tieout.sources.schemas import (
    DAILY_LEDGER,
    DAILY_ORIGINATION,
    DAILY_RISK,
    LEDGER,
    LEDGER_CHANGES,
    LOAN_OUTCOMES,
    ORIGINATION,
    RISK,
)

# The last two run dates are separated by a weekend.
THU, FRI, MON = RUNS = [date(2025, 3, day) for day in (20, 21, 24)]
ABSENT = "absent"

# Each loan's balance on the three run dates. The approved amount is 5,000 whenever the loan is present.
BALANCES = {
    1: (0, 0, 0),
    2: (0, 4000, "3999.99"),
    3: (0, ABSENT, None),
    None: (5000, 9000, 9000),
    5: (ABSENT, 0, ABSENT),
}


def write_daily_snapshots(data_dir, ratings=()):
    balance_rows = [
        (day, loan_id, balance)
        for loan_id in BALANCES
        for day, balance in zip(RUNS, BALANCES[loan_id])
        if balance != ABSENT
    ]
    tables = {
        DAILY_ORIGINATION: [
            (day, loan_id, 1, None, 5000, "A") for day, loan_id, _ in balance_rows
        ],
        DAILY_LEDGER: [
            (day, loan_id, 1, None, balance, "Sur")
            for day, loan_id, balance in [*balance_rows, (MON, 1, 5000)]
        ],
        DAILY_RISK: [(day, loan_id, pd, 0.5, 1, 1) for day, loan_id, pd in ratings],
    }
    return write_tables(data_dir, tables)


def test_mismatch_movement_distinguishes_resolved_from_removed(spark, tmp_path):
    movement_df = history.daily_mismatch_movement(
        spark, write_daily_snapshots(tmp_path)
    )
    assert_same_rows(
        collect_rows(movement_df),
        [(THU, 3, 3, 0, 0, 0), (FRI, 3, 2, 1, 1, 1), (MON, 4, 2, 2, 0, 1)],
    )


def test_mismatch_streak_resets_on_missing_key_but_not_on_weekend(spark, tmp_path):
    assert_same_rows(
        collect_rows(history.mismatch_aging(spark, write_daily_snapshots(tmp_path))),
        [
            (1, 1, THU, 3, 4, False, 5000),
            (2, 1, MON, 1, 0, True, Decimal("1000.01")),
            (3, 1, MON, 1, 0, True, 5000),
            (None, 1, FRI, 2, 3, False, 4000),
        ],
    )


def test_risk_scores_use_all_rows_of_latest_rating_as_of_run_date(spark, tmp_path):
    ratings = [
        (THU, 1, 0.1),
        (MON, 1, NAN),
        (FRI, 3, 0.2),
        (FRI, 3, 2.0),
        (THU, None, 0.5),
    ]
    scores_df = history.last_known_risk_scores(
        spark, write_daily_snapshots(tmp_path, ratings)
    )
    result_df = scores_df.filter("coalesce(loanid, 1) IN (1, 3)").select(
        "run_date", "loanid", "risk_age_days", scores_df[-1]
    )
    assert_same_rows(
        collect_rows(result_df),
        [
            *[(THU, 1, 0, 250.0), (FRI, 1, 1, 250.0), (MON, 1, 0, 0.0)],
            *[(THU, 3, None, 0.0), (MON, 3, 3, 500.0), (MON, 3, 3, 5000.0)],
            *[(FRI, None, 1, 1000.0), (MON, None, 4, 1000.0)],
        ],
    )


def test_ledger_diff_detects_duplicates_and_case_changes_but_ignores_order(
    spark, tmp_path
):
    before = [
        (1, 5, "Sur"),
        (1, None, None),
        (2, 5, "Sur"),
        (3, 5, "Sur"),
        (4, 7, "Sur"),
    ]
    after = [
        (1, None, None),
        (1, 5, "Sur"),
        (2, 5, "Sur"),
        (2, 5, "Sur"),
        (3, 5, "sur"),
        (None, None, "Sur"),
    ]
    rows = [
        (day, loan_id, 1, None, *rest)
        for day, snapshot in ((THU, before), (MON, after))
        for loan_id, *rest in snapshot
    ]
    diff_df = history.daily_ledger_diff(
        spark, write_tables(tmp_path, {DAILY_LEDGER: rows})
    ).drop("run_date", "clienteid")
    expected = [
        (2, "updated", 1, 2, 5),
        (3, "updated", 1, 1, 0),
        (4, "deleted", 1, 0, -7),
        (None, "inserted", 0, 1, 0),
    ]
    assert_same_rows(collect_rows(diff_df), expected)


def test_month_end_close_excludes_changes_at_midnight_of_next_month(spark, tmp_path):
    last_second = "2025-04-30 23:59:59"
    midnight = "2025-05-01 00:00:00"
    tables = {
        ORIGINATION: [(loan_id, 1, None, 5000, "A") for loan_id in (1, 2)],
        LEDGER: [(loan_id, 1, None, 5000, "Sur") for loan_id in (1, 1, 2)],
        LEDGER_CHANGES: [
            (8, "upsert", 1, 1, None, 9999, "Sur", last_second, midnight),
            (9, "upsert", 1, 1, None, 1000, "Sur", last_second, midnight),
            (3, "delete", 2, 1, None, None, None, midnight, midnight),
        ],
    }
    april, may = date(2025, 4, 30), date(2025, 5, 31)
    assert_same_rows(
        collect_rows(
            history.month_end_reconciliation(spark, write_tables(tmp_path, tables))
        ),
        [
            (april, "known", 3, 0, 15000, 0),
            (april, "restated", 2, 1, 6000, 4000),
            *((may, basis, 2, 2, 1000, 9000) for basis in ("known", "restated")),
        ],
    )


def write_small_portfolio(data_dir):
    """Write a portfolio with loan 1 booked twice, 2 rated twice, 3 never booked, and 9 only in the risk feed."""
    tables = {
        ORIGINATION: [
            (1, 1, None, 5000, "A"),
            (2, 1, None, 3000, "A"),
            (3, 1, None, 2000, None),
        ],
        LEDGER: [
            (1, 1, None, 1000, "Sur"),
            (1, 1, None, 1000, "Sur"),
            (2, 1, None, None, "Sur"),
        ],
        RISK: [
            (1, 0.01, 0.5, 10, 1),
            (2, 0.5, 0.5, 20, 1),
            (2, -0.5, 0.5, None, 1),
            (9, 0.1, 0.1, 40, 1),
        ],
    }
    return write_tables(data_dir, tables)


def test_control_totals_report_join_fanout_and_dropped_rows(spark, tmp_path):
    assert_same_rows(
        collect_rows(quality.control_totals(spark, write_small_portfolio(tmp_path))),
        [
            (ORIGINATION, 3, 10000, 5, 18000, 0, 2),
            (LEDGER, 3, 2000, 4, 2000, 0, 1),
            (RISK, 4, 70, 4, 40, 1, 1),
        ],
    )


def test_cube_distinguishes_null_values_from_subtotals(spark, tmp_path):
    cells = collect_rows(
        reports.concentration_cube(spark, write_small_portfolio(tmp_path))
    )
    assert len(cells) == 1 + 2 + 2 + 3 + 2 + 4 + 4 + 4
    assert {
        cell[:3]: cell[6:] for cell in cells if cell[3:6] == (None, None, None)
    } == {
        (True, True, True): (5, 5, 3, 16000),
        (True, True, False): (1, 1, 1, 3000),
        **dict.fromkeys(
            [(False, True, True), (True, False, True), (False, False, True)],
            (1, 1, 1, 2000),
        ),
    }


def test_backtest_uses_max_valid_pd_and_gives_ties_half_weight(spark, tmp_path):
    ratings = [
        (1, 0.005),
        (1, 0.01),
        (1, 1.5),
        (2, 0.01),
        (3, 0.0),
        (4, 1.0),
        (5, NAN),
        (6, 0.5),
    ]
    tables = {
        RISK: [(loan_id, pd, 0.5, 1, 1) for loan_id, pd in ratings],
        LOAN_OUTCOMES: [(1, 1), (2, 0), (3, 0), (4, 1), (5, 1), (7, 1)],
    }
    assert_same_rows(
        collect_rows(risk.pd_backtest(spark, write_tables(tmp_path, tables))),
        [
            ("[0-1%]", 3, 1, 1 / 3, 0.02 / 3, 0.75),
            ("(>7%)", 1, 1, 1.0, 1.0, None),
            ("all", 4, 2, 0.5, 0.255, 0.875),
        ],
    )


def test_drift_baseline_is_first_date_with_valid_pd(spark, tmp_path):
    ratings = [
        (THU, 1, 7.0),
        (FRI, 1, 0.01),
        (FRI, 1, 0.01),
        (MON, 1, 0.01),
        (MON, 2, 0.02),
        (MON, 3, NAN),
    ]
    expected_psi = (0.375 - 0.625) * math.log(0.375 / 0.625) + (
        0.375 - 0.125
    ) * math.log(0.375 / 0.125)
    assert_same_rows(
        collect_rows(
            risk.pd_distribution_drift(spark, write_daily_snapshots(tmp_path, ratings))
        ),
        [(MON, 2, expected_psi, 0.5)],
    )


def test_bucket_without_observed_transitions_retains_loans(spark, tmp_path):
    # Friday has no valid PD, so it does not count as a run. One of the two lowest-bucket loans moves to the highest.
    ratings = [
        (THU, 1, 0.01),
        (THU, 2, 0.01),
        (FRI, 1, NAN),
        (MON, 1, 0.0),
        (MON, 2, 0.0),
        (MON, 2, 1),
        (MON, 3, 0.03),
    ]
    projected = collect_rows(
        risk.pd_migration_projection(
            spark, write_daily_snapshots(tmp_path, [*ratings, (MON, None, 0.5)])
        )
    )
    expected_counts = (
        {"[0-1%]": 0.5**step, "(1-3%]": 1.0, "(3-7%]": 0.0, "(>7%)": 2 - 0.5**step}
        for step in range(21)
    )
    assert_same_rows(
        projected,
        [
            (step, *bucket)
            for step, buckets in enumerate(expected_counts)
            for bucket in buckets.items()
        ],
    )
