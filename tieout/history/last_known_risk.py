"""Forward-fill risk data so that scores do not drop to zero when a daily extract or a loan's row is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.joins import lookup
from tieout.operators.reconcile import attach_risk, reconcile, with_risk_score
from tieout.policy import TOLERANCE
from tieout.sources.schemas import DAILY_FEEDS, LOAN_KEY
from tieout.sources.tables import read_tables
from tieout.workspace import stage


def score_with_last_known_risk(
    daily_origination_df: DataFrame,
    daily_ledger_df: DataFrame,
    daily_risk_df: DataFrame,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Score daily mismatches using an as-of join to each loan's latest risk rows on or before the run date."""
    reconciled_df = reconcile(
        daily_origination_df, daily_ledger_df, tolerance, keys=["run_date", *LOAN_KEY]
    )
    mismatches_df = stage(
        reconciled_df.filter("mismatch").select("run_date", *LOAN_KEY, "abs_difference")
    )
    # Each loan's array has at most one entry per run date, so its size is bounded by the number of runs.
    risk_dates_df = daily_risk_df.groupBy("loanid").agg(
        F.collect_set("run_date").alias("rated_on")
    )
    risk_date = F.array_max(F.filter("rated_on", lambda day: day <= F.col("run_date")))
    as_of_df = stage(
        lookup(mismatches_df, risk_dates_df, ["loanid"])
        .withColumn("risk_date", risk_date)
        .drop("rated_on")
    )
    with_age_df = as_of_df.withColumn(
        "risk_age_days", F.datediff("run_date", "risk_date")
    )
    risk_df = daily_risk_df.select(
        "loanid", F.col("run_date").alias("risk_date"), "pd", "lgd"
    )
    return with_risk_score(
        attach_risk(with_age_df, risk_df, keys=["loanid", "risk_date"])
    )


def last_known_risk_scores(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Score each day's mismatches using the latest risk data available as of that day."""
    return score_with_last_known_risk(
        *read_tables(spark, data_dir, *DAILY_FEEDS), tolerance
    )
