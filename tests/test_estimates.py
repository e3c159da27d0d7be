"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.portfolios import RandomPortfolioGenerator, write_tables
from tests.support import assert_same_rows, query, collect_rows
from tieout.anomalies import approx_difference_quantiles
from tieout.quality import approx_distinct_loans, frequent_ledger_loans
from tieout.quality.sketches import (
    estimate_distinct_counts,
    build_hll_sketches,
    find_heavy_hitter_loans,
)
from tieout.sources.schemas import DAILY_LEDGER
from tieout.specs import load_spec_sql


@pytest.fixture(params=["messy_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantile_estimates_are_observed_values_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    sql = f"SELECT centrocosto, abs_difference FROM ({load_spec_sql('enriched_rows')}) ORDER BY abs_difference"
    for center, value in query(data_dir, sql):
        groups[False, center].append(value)
        groups[True, None].append(value)

    estimates = collect_rows(approx_difference_quantiles(spark, data_dir))
    expected_keys = [
        (*group, quantile) for group in groups for quantile in (0.5, 0.9, 0.99)
    ]
    assert_same_rows((row[:3] for row in estimates), expected_keys)
    for all_centers, center, quantile, num_rows, estimate in estimates:
        values = groups[all_centers, center]
        assert num_rows == len(values)
        assert estimate in values
        assert bisect_right(values, estimate) >= (quantile - 0.001) * num_rows - 1
        assert bisect_left(values, estimate) <= (quantile + 0.001) * num_rows + 1


def test_distinct_estimates_are_within_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT DISTINCT run_date, centrocosto, count(*) OVER day,
               count(DISTINCT loanid) OVER day, count(DISTINCT clienteid) OVER day,
               count(DISTINCT loanid) OVER to_date, count(DISTINCT clienteid) OVER to_date
        FROM contabilidad_daily
        WINDOW day AS (PARTITION BY run_date, centrocosto), to_date AS (PARTITION BY centrocosto ORDER BY run_date)
    """
    exact_counts = {row[:3]: row[3:] for row in query(data_dir, exact_sql)}
    estimates = collect_rows(approx_distinct_loans(spark, data_dir))
    assert_same_rows((row[:3] for row in estimates), exact_counts)
    for row in estimates:
        assert row[3:] == pytest.approx(exact_counts[row[:3]], rel=0.05)


def test_large_distinct_estimates_are_independent_of_duplicates_and_partitioning(spark):
    ledger_df = spark.range(60_000, numPartitions=1).selectExpr(
        "date '2025-03-31' as run_date",
        "'Sur' as centrocosto",
        "id as loanid",
        "cast(null as bigint) as clienteid",
    )
    baseline, with_duplicates = (
        estimate_distinct_counts(build_hll_sketches(df)).drop("num_rows").first()
        for df in (ledger_df, ledger_df.union(ledger_df).repartition(5))
    )
    assert baseline == with_duplicates
    assert (baseline.loans, baseline.customers_to_date) == (
        pytest.approx(60_000, rel=0.05),
        0,
    )


def test_cumulative_estimates_resume_without_earlier_extracts(
    spark, tmp_path, messy_dir
):
    extracts = RandomPortfolioGenerator(seed=1).tables()[DAILY_LEDGER]
    cutoff_date = RandomPortfolioGenerator.RUN_DATES[3]
    earlier_dir = write_tables(
        tmp_path / "earlier",
        {DAILY_LEDGER: [row for row in extracts if row[0] <= cutoff_date]},
    )
    later_dir = write_tables(
        tmp_path / "later",
        {DAILY_LEDGER: [row for row in extracts if row[0] >= cutoff_date]},
    )

    approx_distinct_loans(spark, earlier_dir, f"{tmp_path}/out")
    resumed_df = approx_distinct_loans(spark, later_dir, f"{tmp_path}/out")
    assert_same_rows(
        collect_rows(resumed_df), collect_rows(approx_distinct_loans(spark, messy_dir))
    )


def assert_heavy_hitter_estimates(heavy_hitters, counts):
    total = sum(counts.values())
    assert {loan_id for loan_id, count in counts.items() if count > 0.002 * total} <= {
        row[0] for row in heavy_hitters
    }
    for loan_id, estimate, total_rows in heavy_hitters:
        assert total_rows == total
        assert counts[loan_id] >= 0.001 * total
        assert abs(estimate - counts[loan_id]) <= 0.001 * total


def test_heavy_hitter_estimates_are_within_error_bounds(spark, data_dir):
    counts = query(
        data_dir,
        "SELECT loanid, count(*) FROM contabilidad WHERE loanid IS NOT NULL GROUP BY loanid",
    )
    assert_heavy_hitter_estimates(
        collect_rows(frequent_ledger_loans(spark, data_dir)), dict(counts)
    )


def test_heavy_hitters_near_thresholds_when_sketch_exceeds_capacity(spark):
    loan_id = (
        F.when(F.col("id") % 499 == 0, -1)
        .when(F.col("id") % 1009 == 1, -2)
        .otherwise(F.col("id"))
    )
    ledger_df = spark.range(0, 400_000, numPartitions=7).select(loan_id.alias("loanid"))
    heavy_hitters = collect_rows(find_heavy_hitter_loans(ledger_df))
    assert [row[0] for row in heavy_hitters] == [-1]
    assert_heavy_hitter_estimates(
        heavy_hitters, dict(collect_rows(ledger_df.groupBy("loanid").count()))
    )
