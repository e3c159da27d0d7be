"""Tests for reconciliation semantics against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.portfolios import NAN, create_table_df
from tests.support import assert_same_rows, collect_rows
from tieout import enrich, read_tables, reconcile, with_pd_bucket
from tieout.operators.frames import create_literal_df
from tieout.sources.schemas import FEEDS, LEDGER, ORIGINATION, RISK

MISSING_RISK_FLAGS = "missing_pd,missing_lgd,missing_ead,inconsistent_provision"


@pytest.fixture(scope="module")
def edge(spark, edge_dir):
    return read_tables(spark, edge_dir, *FEEDS)


def test_difference_equal_to_tolerance_is_not_a_mismatch(spark):
    origination = create_table_df(
        spark, ORIGINATION, [(1, 1, None, "1024.13", "A"), (2, 1, None, "1024.14", "A")]
    )
    ledger = create_table_df(
        spark, LEDGER, [(1, 1, None, "24.13", "Sur"), (2, 1, None, "24.13", "Sur")]
    )
    assert_same_rows(
        collect_rows(reconcile(origination, ledger).select("loanid", "mismatch")),
        [(1, False), (2, True)],
    )
    assert reconcile(origination, ledger, 1000.01).filter("mismatch").isEmpty()


def test_swapping_inputs_negates_difference(edge):
    origination, ledger, _ = edge
    swapped = reconcile(
        ledger, origination, amounts=("saldocontable", "importeaprobado")
    )
    assert_same_rows(
        collect_rows(swapped.select("loanid", -F.col("difference"), "mismatch")),
        collect_rows(
            reconcile(origination, ledger).select("loanid", "difference", "mismatch")
        ),
    )


def test_all_null_row_is_preserved_with_correct_merge_indicator(spark):
    origination = create_table_df(spark, ORIGINATION, [(None,) * 5])
    ledger = create_table_df(spark, LEDGER, [(None,) * 5])
    assert collect_rows(
        reconcile(origination, ledger).select("_merge", "difference")
    ) == [("both", 0)]
    assert collect_rows(reconcile(origination, ledger.limit(0)).select("_merge")) == [
        ("left_only",)
    ]


def test_null_safe_join_can_be_disabled(edge):
    enriched = enrich(*edge, match_nulls=False)
    null_keys_df = enriched.filter("loanid is null or clienteid is null").select(
        "loanid", "_merge", "pd"
    )
    assert_same_rows(
        collect_rows(null_keys_df),
        [
            (8, "left_only", 1.5),
            (8, "right_only", 1.5),
            (None, "left_only", None),
            (None, "right_only", None),
        ],
    )
    assert enriched.count() == 16


def test_extra_columns_pass_through_with_suffixes_on_name_collision(edge):
    origination, ledger, risk = edge
    enriched = enrich(
        origination.withColumns({"Branch": F.lit("a"), "rate.pct": F.lit(1)}),
        ledger,
        risk.withColumn("branch", F.lit("b")),
    )
    assert {"nota_orig", "nota_cont", "Branch_x", "branch_y", "rate.pct"} <= set(
        enriched.columns
    )


def test_reconciles_custom_tables_with_string_keys_and_double_amounts(spark):
    bank = create_literal_df(
        spark, [("a", 10.0), ("b", NAN), ("c", 1.0)], "Ref string, Amount double"
    )
    cash = create_literal_df(
        spark, [("a", 10.25), ("b", 3.0)], "ref string, amount double"
    )
    reconciled = reconcile(
        bank,
        cash,
        0.5,
        keys=["ref"],
        suffixes=("_bank", "_cash"),
        amounts=("amount_bank", "amount_cash"),
    )
    assert_same_rows(
        collect_rows(reconciled.select("ref", "difference", "mismatch")),
        [("a", -0.25, False), ("b", -3.0, True), ("c", 1.0, True)],
    )


def test_nan_rates_are_treated_as_null(spark):
    origination = create_table_df(spark, ORIGINATION, [(1, 1, None, 5000, "A")])
    enriched = enrich(
        origination,
        create_table_df(spark, LEDGER, []),
        create_table_df(spark, RISK, [(1, NAN, NAN, 1, 1)]),
    )
    assert collect_rows(
        enriched.select("pd", "lgd", "pd_bucket", "risk_mismatch_score")
    ) == [(None, None, "[0-1%]", 0)]


def test_max_amounts_do_not_overflow(spark):
    max_amount = Decimal("9999999999999999.99")
    origination = create_table_df(spark, ORIGINATION, [(1, 1, None, max_amount, "A")])
    ledger = create_table_df(spark, LEDGER, [(1, 1, None, -max_amount, "")])
    assert collect_rows(reconcile(origination, ledger).select("abs_difference")) == [
        (2 * max_amount,)
    ]


def test_pd_buckets_are_configurable(spark):
    rates = create_literal_df(spark, [(0.1,), (0.10001,), (0.6,)], "pd double")
    bucketed = with_pd_bucket(rates, {"sound": 0.1, "watch": 0.5})
    assert_same_rows(
        collect_rows(bucketed), [(0.1, "sound"), (0.10001, "watch"), (0.6, None)]
    )
