"""Validation of the risk system's default probabilities: backtesting, calibration and distribution drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.risk import PD_BUCKETS, is_valid_rate, pd_bucket
from tieout.operators.isotonic import fit_isotonic_rates
from tieout.operators.running_totals import running_totals
from tieout.sources.schemas import DAILY_RISK, LOAN_OUTCOMES, RISK
from tieout.sources.tables import read_table, read_tables
from tieout.workspace import run_concurrently, stage

# Added to each bucket's row count to keep the stability index finite when a bucket is empty.
_SMOOTHING_PSEUDOCOUNT = 0.5


def count_outcomes_by_pd(risk: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count loans and defaults per distinct PD. Each loan with an outcome is counted once, at its highest valid PD."""
    return (
        risk.filter(is_valid_rate("pd"))
        .groupBy("loanid")
        .agg(F.max("pd").alias("pd"))
        .join(outcomes, "loanid")
        .groupBy("pd")
        .agg(
            F.count("*").alias("num_loans"),
            F.count_if(F.col("defaulted") == 1).alias("num_defaults"),
        )
    )


def backtest(risk: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute predicted and observed default rates and the exact AUC, per PD bucket and for ``all`` loans."""
    outcome_counts = count_outcomes_by_pd(risk, outcomes).select(
        "*",
        (F.col("num_loans") - F.col("num_defaults")).alias("num_repaid"),
        F.explode(F.array(pd_bucket(), F.lit("all"))).alias("pd_bucket"),
    )
    cumulative = running_totals(
        outcome_counts, ["pd"], {"repaid_so_far": "num_repaid"}, by=["pd_bucket"]
    )
    # A defaulted loan forms a concordant pair with each repaid loan that has a lower PD; ties count as half.
    concordant_pairs = F.sum(
        F.col("num_defaults") * (F.col("repaid_so_far") - F.col("num_repaid") / 2)
    )
    num_loans = F.sum("num_loans")
    num_defaults = F.sum("num_defaults")
    return cumulative.groupBy("pd_bucket").agg(
        num_loans.alias("num_loans"),
        num_defaults.alias("num_defaults"),
        (num_defaults / num_loans).alias("default_rate"),
        (F.sum(F.col("pd") * F.col("num_loans")) / num_loans).alias("mean_pd"),
        F.try_divide(
            concordant_pairs, num_defaults.cast("double") * (num_loans - num_defaults)
        ).alias("auc"),
    )


def pd_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the default probabilities used for bucketing and scoring against observed defaults."""
    return backtest(*read_tables(spark, data_dir, RISK, LOAN_OUTCOMES))


def calibrate(risk: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Map each distinct PD to a ``calibrated_pd`` by isotonic regression on the observed outcomes."""
    return fit_isotonic_rates(
        count_outcomes_by_pd(risk, outcomes),
        "pd",
        "num_loans",
        "num_defaults",
        into="calibrated_pd",
    )


def pd_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate the risk system's default probabilities to observed default rates, preserving rank order."""
    return calibrate(*read_tables(spark, data_dir, RISK, LOAN_OUTCOMES))


def compute_pd_drift(daily_risk: DataFrame) -> DataFrame:
    """Compute the population stability index and Kolmogorov-Smirnov distance of each date's valid PDs.

    The first date is the baseline. The largest gap between two empirical CDFs occurs at or just before a step of
    either one, so each date only needs to be compared with the baseline at its own PDs.
    """
    counts = stage(
        daily_risk.filter(is_valid_rate("pd")).groupBy("run_date", "pd").count()
    )
    run_stats = counts.groupBy("run_date").agg(
        F.sum("count").alias("num_rows"),
        F.array(*map(_smoothed_share, PD_BUCKETS)).alias("shares"),
    )
    base_date, base_total, base_shares = run_stats.orderBy("run_date").first() or (
        None,
        1,
        [1.0] * len(PD_BUCKETS),
    )

    is_baseline = F.col("run_date") == F.lit(base_date)
    base_counts = counts.groupBy("pd").agg(
        F.sum(F.when(is_baseline, F.col("count")).otherwise(0)).alias("first_count")
    )
    base_cumulative, later_cumulative = run_concurrently(
        counts.sparkSession,
        lambda: running_totals(base_counts, ["pd"], {"first_so_far": "first_count"}),
        lambda: running_totals(
            counts.filter(~is_baseline), ["pd"], {"so_far": "count"}, by=["run_date"]
        ),
    )

    def compute_cdf_gap(running_count: Column, base_running_count: Column) -> Column:
        return F.abs(
            running_count / F.col("num_rows") - base_running_count / base_total
        )

    gap_at_step = compute_cdf_gap(F.col("so_far"), F.col("first_so_far"))
    gap_before_step = compute_cdf_gap(
        F.col("so_far") - F.col("count"), F.col("first_so_far") - F.col("first_count")
    )
    shares = [F.col("shares")[i] for i in range(len(PD_BUCKETS))]
    stability_index = sum(
        (share - base) * F.log(share / base) for share, base in zip(shares, base_shares)
    )
    return (
        later_cumulative.join(base_cumulative, "pd")
        # Small enough to broadcast: one row per run date.
        .join(F.broadcast(run_stats), "run_date")
        .groupBy("run_date", "num_rows", stability_index.alias("stability_index"))
        .agg(F.max(F.greatest(gap_at_step, gap_before_step)).alias("max_cdf_gap"))
    )


def pd_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each day's PD distribution from the first extract."""
    return compute_pd_drift(read_table(spark, data_dir, DAILY_RISK))


def _smoothed_share(bucket: str) -> Column:
    num_rows = F.sum(F.when(pd_bucket() == bucket, F.col("count")).otherwise(0))
    return (num_rows + _SMOOTHING_PSEUDOCOUNT) / (
        F.sum("count") + _SMOOTHING_PSEUDOCOUNT * len(PD_BUCKETS)
    )
