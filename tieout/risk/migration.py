"""Loan migration between PD buckets across consecutive risk extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero
from tieout.functions.risk import PD_BUCKETS, is_valid_rate, pd_bucket, rate_or_zero
from tieout.operators.calendar import group_with_previous_run, collect_distinct_dates
from tieout.sources.schemas import DAILY_RISK
from tieout.sources.tables import read_table

ABSENT = "absent"
PROJECTED_RUNS = 20


def compute_bucket_transitions(daily_risk: DataFrame) -> DataFrame:
    """Count loans by run date, previous bucket and current bucket, with their share of the previous bucket.

    A loan with several rows on a date uses its highest PD; a loan with no row on a date is ``absent``.
    """
    run_dates = collect_distinct_dates(daily_risk)
    transitions = _count_transitions(daily_risk, run_dates).filter(
        F.col("run_date").isin(run_dates[1:])
    )
    from_bucket_window = Window.partitionBy("run_date", "from_bucket")
    return transitions.withColumn(
        "from_share", F.col("num_loans") / F.sum("num_loans").over(from_bucket_window)
    )


def pd_bucket_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans moving between PD buckets from one risk extract to the next."""
    return compute_bucket_transitions(read_table(spark, data_dir, DAILY_RISK))


def project_buckets(daily_risk: DataFrame, num_runs: int = PROJECTED_RUNS) -> DataFrame:
    """Project expected loan counts per bucket for each future run, using a Markov chain from the latest extract.

    Transition probabilities pool all observed transitions between valid PDs. A bucket with none is an absorbing state.
    """
    valid_risk = daily_risk.filter(F.isnotnull("loanid") & is_valid_rate("pd"))
    run_dates = collect_distinct_dates(valid_risk)
    from_bucket = F.col("from_bucket")
    to_bucket = F.col("to_bucket")

    def count_loans(condition: Column) -> Column:
        return or_zero(F.sum(F.when(condition, F.col("num_loans")))).cast("double")

    def estimate_prob(src: str, dst: str) -> Column:
        from_src = (from_bucket == src) & (to_bucket != ABSENT)
        return F.coalesce(
            F.try_divide(
                count_loans(from_src & (to_bucket == dst)), count_loans(from_src)
            ),
            F.lit(float(src == dst)),
        )

    is_last_run = F.col("run_date").isin(run_dates[-1:])
    markov_chain = _count_transitions(valid_risk, run_dates).agg(
        F.array(
            *(count_loans(is_last_run & (to_bucket == bucket)) for bucket in PD_BUCKETS)
        ).alias("start"),
        F.array(
            *(
                F.array(*(estimate_prob(src, dst) for src in PD_BUCKETS))
                for dst in PD_BUCKETS
            )
        ).alias("inflows"),
    )

    def apply_transition(counts: Column, _: Column) -> Column:
        return F.transform(
            "inflows",
            lambda probs: sum(counts[i] * probs[i] for i in range(len(PD_BUCKETS))),
        )

    expected = F.aggregate(
        F.array_repeat(F.lit(0), "horizon"), "start", apply_transition
    )
    return markov_chain.withColumn(
        "horizon", F.explode(F.sequence(F.lit(0), F.lit(num_runs)))
    ).select(
        "horizon",
        F.explode(F.map_from_arrays(F.lit(list(PD_BUCKETS)), expected)).alias(
            "pd_bucket", "expected_loans"
        ),
    )


def pd_migration_projection(
    spark: SparkSession, data_dir: str, num_runs: int = PROJECTED_RUNS
) -> DataFrame:
    """Project loan counts per PD bucket over future runs, assuming the observed migration rates continue."""
    return project_buckets(read_table(spark, data_dir, DAILY_RISK), num_runs)


def _count_transitions(daily_risk: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    def assign_bucket(pd_column: str) -> Column:
        return F.when(F.count(pd_column) == 0, ABSENT).otherwise(
            pd_bucket(F.max(pd_column))
        )

    return (
        group_with_previous_run(
            daily_risk.filter(F.isnotnull("loanid")),
            ["loanid"],
            rate_or_zero("pd"),
            run_dates,
        )
        .agg(
            assign_bucket("before").alias("from_bucket"),
            assign_bucket("after").alias("to_bucket"),
        )
        .groupBy("run_date", "from_bucket", "to_bucket")
        .agg(F.count("*").alias("num_loans"))
    )
