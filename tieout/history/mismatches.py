"""Mismatch tracking across daily runs. A key is open on a date if any of its reconciled rows is a mismatch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import exceeds_tolerance, or_zero, max_abs_difference
from tieout.operators.calendar import group_with_previous_run, collect_distinct_dates
from tieout.operators.frames import union_by_name
from tieout.policy import TOLERANCE
from tieout.sources.schemas import DAILY_LEDGER, DAILY_ORIGINATION, LOAN_KEY
from tieout.sources.tables import read_tables


def compute_mismatch_movement(
    daily_origination: DataFrame, daily_ledger: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Count open keys and status changes since the previous run, per run date."""
    differences = _compute_daily_differences(daily_origination, daily_ledger)
    run_dates = collect_distinct_dates(daily_origination, daily_ledger)
    was_open = F.coalesce("before", F.lit(False))
    is_open = F.col("after")
    return (
        group_with_previous_run(
            differences, LOAN_KEY, exceeds_tolerance("gap", tolerance), run_dates
        )
        .agg(F.bool_or("before").alias("before"), F.bool_or("after").alias("after"))
        .groupBy("run_date")
        .agg(
            F.count_if(is_open).alias("num_open"),
            F.count_if(is_open & ~was_open).alias("num_new"),
            F.count_if(is_open & was_open).alias("num_persisting"),
            F.count_if(was_open & ~is_open).alias("num_resolved"),
            F.count_if(was_open & is_open.isNull()).alias("num_gone"),
        )
    )


def daily_mismatch_movement(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Report how many mismatches are new, still open, resolved or no longer present in each run."""
    return compute_mismatch_movement(
        *read_tables(spark, data_dir, DAILY_ORIGINATION, DAILY_LEDGER), tolerance
    )


def compute_mismatch_aging(
    daily_origination: DataFrame, daily_ledger: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the keys open in the latest run, with their streak of consecutive open runs and a reopened flag."""
    run_dates_desc = F.lit(
        collect_distinct_dates(daily_origination, daily_ledger)[::-1]
    ).cast("array<date>")
    # A key has at most one row per run date, so the collected list is bounded by the number of runs.
    open_dates_by_key = (
        _compute_daily_differences(daily_origination, daily_ledger)
        .filter(exceeds_tolerance("gap", tolerance))
        .groupBy(*LOAN_KEY)
        .agg(
            F.sort_array(F.collect_list("run_date"), asc=False).alias("open_dates"),
            F.max_by("gap", "run_date").alias("max_abs_difference"),
        )
    )
    # In descending order, open dates match run dates by index only until the first run where the key was not open.
    streak = F.filter(
        "open_dates", lambda open_date, index: open_date == F.get(run_dates_desc, index)
    )
    return (
        open_dates_by_key.withColumn("streak", streak)
        .filter(F.size("streak") > 0)
        .select(
            *LOAN_KEY,
            F.array_min("streak").alias("open_since"),
            F.size("streak").cast("bigint").alias("num_runs"),
            F.datediff(F.array_max("streak"), F.array_min("streak")).alias("age_days"),
            (F.size("open_dates") > F.size("streak")).alias("reopened"),
            "max_abs_difference",
        )
    )


def mismatch_aging(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Report the age of mismatches open in the latest run, and flag reopened ones."""
    return compute_mismatch_aging(
        *read_tables(spark, data_dir, DAILY_ORIGINATION, DAILY_LEDGER), tolerance
    )


def _compute_daily_differences(
    daily_origination: DataFrame, daily_ledger: DataFrame
) -> DataFrame:
    """Return the maximum absolute difference for each run date and key present in either table."""
    amounts = union_by_name(
        daily_origination.select(
            "run_date", *LOAN_KEY, or_zero("importeaprobado").alias("approved")
        ),
        daily_ledger.select(
            "run_date", *LOAN_KEY, or_zero("saldocontable").alias("booked")
        ),
    )
    return amounts.groupBy("run_date", *LOAN_KEY).agg(
        max_abs_difference("approved", "booked").alias("gap")
    )
