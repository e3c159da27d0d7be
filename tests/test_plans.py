"""Tests for physical plan properties that results on small inputs would not reveal."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_plan_scales, get_executed_plan
from tieout import matching, quality, reports, risk


def get_scanned_columns(df):
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", get_executed_plan(df))
    return {column.partition("#")[0] for scan in scans for column in scan.split(",")}


def test_plan_check_rejects_non_equi_join_and_unpartitioned_window(spark):
    ids = spark.range(5)
    for df in (
        ids.join(ids.toDF("other"), F.expr("id < other")),
        ids.select(F.rank().over(Window.orderBy("id"))),
    ):
        with pytest.raises(AssertionError):
            assert_plan_scales(df)


def test_filters_are_pushed_down_to_scan(spark, small_sample_dir):
    plan = get_executed_plan(risk.provision_shortfall(spark, small_sample_dir))
    assert "GreaterThanOrEqual(pd,0.0)" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        matching.reconcile_latest_balance,
        quality.source_coverage,
        quality.duplicate_loans,
    ],
)
def test_per_key_checks_use_one_shuffle_and_no_join(spark, small_sample_dir, job):
    plan = get_executed_plan(job(spark, small_sample_dir))
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)


def test_top_customers_applies_window_group_limit_before_shuffle(
    spark, small_sample_dir
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(reports.top_customers_by_center(spark, small_sample_dir)),
    )
