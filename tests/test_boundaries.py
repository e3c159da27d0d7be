"""Tests for exact boundary values that random data rarely covers."""

from __future__ import annotations

from decimal import Decimal

from tests.portfolios import create_table_df
from tests.support import assert_same_rows, collect_rows
from tieout.anomalies.clipping import clip
from tieout.operators.frames import create_literal_df
from tieout.quality.deliveries import check_feed_completeness
from tieout.reports.workload import sample_monetary_units, compute_pareto_cutoffs
from tieout.sources.schemas import DAILY_LEDGER, DAILY_ORIGINATION, DAILY_RISK


def create_mismatches_df(spark, amounts_by_center):
    rows = [
        (loan_id, 1, center, Decimal(amount), True)
        for center, amounts in amounts_by_center.items()
        for loan_id, amount in enumerate(amounts)
    ]
    schema = "loanid bigint, clienteid bigint, centrocosto string, abs_difference decimal(19,2), mismatch boolean"
    return create_literal_df(spark, rows, schema)


def test_pareto_cutoff_includes_minimum_number_of_tied_rows(spark):
    mismatches_df = create_mismatches_df(spark, {"Sur": ["0.10"] * 10 + [0] * 10})
    cutoffs_df = compute_pareto_cutoffs(mismatches_df, [30, 31, 100]).select(
        "target_percent", "num_rows", "covered_difference", "row_share"
    )
    assert_same_rows(
        collect_rows(cutoffs_df),
        [
            (30, 3, Decimal("0.3"), 0.15),
            (31, 4, Decimal("0.4"), 0.2),
            (100, 10, 1, 0.5),
        ],
    )
    assert (
        collect_rows(compute_pareto_cutoffs(mismatches_df.filter("abs_difference = 0")))
        == []
    )


def test_sampling_point_equal_to_running_total_selects_earlier_key(spark):
    sample_df = sample_monetary_units(
        create_mismatches_df(spark, {"Sur": ["1000.10"] * 4}), points=2
    )
    assert_same_rows(
        collect_rows(sample_df.select("loanid", "num_hits")), [(0, 1), (2, 1)]
    )


def test_clipping_keeps_equal_values_and_stops_at_max_passes(spark):
    amounts_by_center = {
        "equal": ["1000.10"] * 30,
        None: [5000],
        "ladder": [2000] * 40 + [10**6, 10**9, 10**12],
    }
    clipped_df = clip(create_mismatches_df(spark, amounts_by_center), max_passes=2)
    assert_same_rows(
        collect_rows(
            clipped_df.selectExpr(
                "centrocosto", "num_rounds", "num_outliers", "least(threshold, 1e6)"
            )
        ),
        [("equal", 0, 0, 1000.1), (None, 0, 0, 5000.0), ("ladder", 2, 2, 1e6)],
    )


def test_row_count_change_of_exactly_ten_percent_does_not_alert(spark):
    row_counts = {"2025-03-03": 30, "2025-03-04": 33, "2025-03-05": 29}
    risk_df = create_table_df(
        spark,
        DAILY_RISK,
        [
            (day, loan_id, 0, 0, 0, 0)
            for day, count in row_counts.items()
            for loan_id in range(count)
        ],
    )
    report_df = check_feed_completeness(
        create_table_df(spark, DAILY_ORIGINATION, []),
        create_table_df(spark, DAILY_LEDGER, []),
        risk_df,
    )
    alerts_df = (
        report_df.filter("feed = 'riesgo'")
        .orderBy("run_date")
        .select("num_lost_loans", "alert")
    )
    assert collect_rows(alerts_df) == [(None, False), (0, False), (4, True)]
