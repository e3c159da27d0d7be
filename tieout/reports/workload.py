"""Reports for planning mismatch investigations: tolerance sensitivity, Pareto analysis and audit sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import (
    TOTAL_TYPE,
    exceeds_tolerance,
    or_zero,
    integer_divide,
    total,
)
from tieout.operators.running_totals import running_totals
from tieout.policy import TOLERANCE
from tieout.sources.portfolio import read_enriched, read_reconciled
from tieout.sources.schemas import LOAN_KEY

SWEPT_TOLERANCES = (0, 100, 500, 1000, 5000, 20000)
PARETO_PERCENTAGES = (50, 80, 90, 95, 99)
AUDIT_POINTS = 200


def sweep_tolerances(
    df: DataFrame, tolerances: Sequence[int] = SWEPT_TOLERANCES
) -> DataFrame:
    """Return one row per tolerance with the flagged row count, loan count and amount, computed in a single pass."""
    tolerances = sorted(set(tolerances))
    num_exceeded = sum(
        exceeds_tolerance("abs_difference", tolerance).cast("int")
        for tolerance in tolerances
    )
    loan_bands = df.groupBy("loanid", num_exceeded.alias("num_exceeded")).agg(
        F.count("*").alias("num_rows"), F.sum("abs_difference").alias("amount")
    )

    def build_metrics(index: int, tolerance: int) -> Column:
        is_flagged = F.col("num_exceeded") > index
        return F.struct(
            F.lit(tolerance).cast("bigint").alias("tolerance_amount"),
            or_zero(F.sum(F.when(is_flagged, F.col("num_rows")))).alias(
                "num_mismatches"
            ),
            F.count_if(is_flagged & F.col("is_loans_worst")).alias(
                "num_distinct_loans"
            ),
            total(F.when(is_flagged, F.col("amount"))).alias("flagged_difference"),
            total(F.when(~is_flagged, F.col("amount"))).alias("tolerated_difference"),
        )

    # A loan is flagged exactly when its highest band is, so counting those bands gives the distinct loan count.
    is_highest_band = F.col("num_exceeded") == F.max("num_exceeded").over(
        Window.partitionBy("loanid")
    )
    return (
        loan_bands.withColumn("is_loans_worst", is_highest_band & F.isnotnull("loanid"))
        .agg(
            F.array(*(build_metrics(*entry) for entry in enumerate(tolerances))).alias(
                "outcomes"
            )
        )
        .select(F.inline("outcomes"))
    )


def tolerance_sweep(
    spark: SparkSession, data_dir: str, tolerances: Sequence[int] = SWEPT_TOLERANCES
) -> DataFrame:
    """Report how the mismatch workload and the unflagged difference vary with the tolerance."""
    return sweep_tolerances(read_enriched(spark, data_dir), tolerances)


def compute_pareto_cutoffs(
    df: DataFrame, percents: Sequence[int] = PARETO_PERCENTAGES
) -> DataFrame:
    """Compute the minimum number of rows, largest first, needed to cover each percentage of the total difference."""
    abs_diff = F.col("abs_difference")
    tie_groups = df.groupBy(abs_diff).agg(
        F.count("*").alias("num_tied"), F.sum(abs_diff).alias("amount")
    )
    cumulative = running_totals(
        tie_groups,
        [abs_diff.desc()],
        {"rows_so_far": "num_tied", "amount_so_far": "amount"},
    )
    total_rows, total_amount = cumulative.agg(
        F.sum("num_tied"), total("amount")
    ).first()

    # Scale amounts by 100 rather than dividing the percentage, so that every comparison stays exact.
    preceding_amount = F.col("amount_so_far") - F.col("amount")
    remaining = F.col("target_percent") * total_amount - preceding_amount * 100
    num_ties_needed = integer_divide(remaining, abs_diff * 100) + (
        remaining % (abs_diff * 100) > 0
    ).cast("int")
    num_rows = F.col("rows_so_far") - F.col("num_tied") + num_ties_needed
    return (
        cumulative.withColumn("target_percent", F.explode(F.lit(list(percents))))
        .filter((remaining > 0) & (remaining <= F.col("amount") * 100))
        .select(
            "target_percent",
            num_rows.alias("num_rows"),
            (preceding_amount + num_ties_needed * abs_diff)
            .cast(TOTAL_TYPE)
            .alias("covered_difference"),
            abs_diff.alias("smallest_difference"),
            (num_rows / total_rows).alias("row_share"),
        )
    )


def difference_pareto(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = PARETO_PERCENTAGES
) -> DataFrame:
    """Report the minimum number of rows to resolve to remove a given share of the portfolio's total difference."""
    return compute_pareto_cutoffs(read_enriched(spark, data_dir), percents)


def sample_monetary_units(
    reconciled: DataFrame, points: int = AUDIT_POINTS
) -> DataFrame:
    """Select mismatched keys by systematic monetary unit sampling over their cumulative absolute difference.

    Sampling point i is at (i - 1/2) / ``points`` of the total, so integer division gives the number of points up to
    any running total. A key's hit count is the difference between that number after and before its own amount.
    """
    amount = F.col("total_abs_difference")
    totals = (
        reconciled.filter("mismatch")
        .groupBy(*LOAN_KEY)
        .agg(total("abs_difference").alias("total_abs_difference"))
    )
    cumulative = running_totals(
        totals,
        list(map(F.asc_nulls_last, LOAN_KEY)),
        {"amount_so_far": "total_abs_difference"},
    )
    total_amount = F.lit(cumulative.agg(F.sum(amount)).first()[0]).cast(TOTAL_TYPE)

    def count_points_up_to(running_total: Column) -> Column:
        return integer_divide(
            running_total * (2 * points) + total_amount, total_amount * 2
        )

    num_hits = count_points_up_to(F.col("amount_so_far")) - count_points_up_to(
        F.col("amount_so_far") - amount
    )
    return cumulative.select(*LOAN_KEY, amount, num_hits.alias("num_hits")).filter(
        F.col("num_hits") > 0
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = TOLERANCE,
    points: int = AUDIT_POINTS,
) -> DataFrame:
    """Draw a deterministic audit sample of mismatched loans, weighted by absolute difference."""
    return sample_monetary_units(read_reconciled(spark, data_dir, tolerance), points)
