"""Drill-down reports on reconciliation differences: by dimension combination, customer and disbursement month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import exceeds_tolerance, total
from tieout.operators.joins import equi_join
from tieout.policy import TOLERANCE
from tieout.reports.concentration import CENTER, DIMENSIONS
from tieout.sources.portfolio import read_enriched, read_reconciled
from tieout.workspace import stage

_SUBTOTAL_FLAGS = ("all_centers", "all_grades", "all_buckets")


def build_cube(enriched: DataFrame) -> DataFrame:
    """Aggregate a cube over cost centre, risk grade and PD bucket. Grouping flags distinguish subtotals from nulls.

    A distinct count in a cube shuffles every loan once per grouping set. Nearly all loans belong to a single cell,
    so their counts are pre-aggregated and summed; only loans that span several cells need a distinct count by ID.
    """
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("num_rows", "num_mismatches", "total_abs_difference")
    ]
    spans_cells = F.count("*").over(Window.partitionBy("loanid")) > 1
    cell_totals = (
        enriched.groupBy("loanid", *DIMENSIONS)
        .agg(
            F.count("*").alias("num_rows"),
            F.count_if("mismatch").alias("num_mismatches"),
            total("abs_difference").alias("total_abs_difference"),
        )
        .withColumn("spanning_loanid", F.when(spans_cells, F.col("loanid")))
        .groupBy("spanning_loanid", *DIMENSIONS)
        .agg(
            *sum_exprs,
            (F.count("loanid") - F.count("spanning_loanid")).alias(
                "num_single_cell_loans"
            ),
        )
    )
    subtotals = cell_totals.cube(*DIMENSIONS).agg(
        *(
            F.grouping(name).cast("boolean").alias(flag)
            for name, flag in zip(DIMENSIONS, _SUBTOTAL_FLAGS)
        ),
        *sum_exprs,
        (F.sum("num_single_cell_loans") + F.count_distinct("spanning_loanid")).alias(
            "num_distinct_loans"
        ),
    )
    return subtotals.select(
        *_SUBTOTAL_FLAGS,
        *DIMENSIONS,
        "num_rows",
        "num_mismatches",
        "num_distinct_loans",
        "total_abs_difference",
    )


def concentration_cube(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Report mismatch concentration for each combination of cost centre, risk grade and PD bucket, with subtotals."""
    return build_cube(read_enriched(spark, data_dir, tolerance))


def get_top_customers(enriched: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` customers per cost centre by mismatch amount, with their share of the centre total."""
    customer_totals = stage(
        enriched.filter(F.col("mismatch") & F.isnotnull("clienteid"))
        .groupBy(CENTER, "clienteid")
        .agg(
            F.count("*").alias("num_mismatches"),
            total("abs_difference").alias("total_abs_difference"),
        )
    )
    # Spark pushes the row_number limit below the shuffle, so no single task receives all rows of a large centre.
    window = Window.partitionBy(CENTER).orderBy(
        F.desc("total_abs_difference"), "clienteid"
    )
    top_n = customer_totals.withColumn(
        "center_rank", F.row_number().over(window)
    ).filter(F.col("center_rank") <= count)
    center_totals = customer_totals.groupBy(CENTER).agg(
        F.sum("total_abs_difference").cast("double").alias("center_total")
    )
    return equi_join(top_n, center_totals, [CENTER]).select(
        CENTER,
        "clienteid",
        "center_rank",
        "num_mismatches",
        "total_abs_difference",
        F.try_divide("total_abs_difference", "center_total").alias("center_share"),
    )


def top_customers_by_center(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE, count: int = 10
) -> DataFrame:
    """List the customers with the largest total mismatch amount in each cost centre."""
    return get_top_customers(read_enriched(spark, data_dir, tolerance), count)


def net_by_customer(reconciled: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Net the differences of each customer with a mismatch; ``offsetting`` flags a net difference within tolerance."""
    return (
        reconciled.filter(F.isnotnull("clienteid"))
        .groupBy("clienteid")
        .agg(
            F.count("*").alias("num_rows"),
            F.count_distinct("loanid").alias("num_distinct_loans"),
            F.count_if("mismatch").alias("num_mismatches"),
            total("difference").alias("net_difference"),
            total("abs_difference").alias("total_abs_difference"),
        )
        .filter(F.col("num_mismatches") > 0)
        .withColumn("offsetting", ~exceeds_tolerance("net_difference", tolerance))
    )


def customer_net_differences(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Distinguish real discrepancies from balances posted to another loan of the same customer."""
    return net_by_customer(read_reconciled(spark, data_dir, tolerance), tolerance)


def summarize_vintages(reconciled: DataFrame) -> DataFrame:
    """Compute the mismatch rate and booking lag per disbursement month."""
    lag_days = F.datediff("fecha", "fechadesembolso")
    return reconciled.groupBy(F.trunc("fechadesembolso", "month").alias("vintage")).agg(
        F.count("*").alias("num_rows"),
        F.count_if("mismatch").alias("num_mismatches"),
        (F.count_if("mismatch") / F.count("*")).alias("mismatch_rate"),
        total("abs_difference").alias("total_abs_difference"),
        # The exact median keeps one counter per distinct lag, so its memory use is bounded by the date range.
        F.median(lag_days).alias("median_lag_days"),
        F.count_if(lag_days < 0).alias("num_booked_early"),
    )


def vintage_mismatch(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compare disbursement months by mismatch rate and ledger booking lag."""
    return summarize_vintages(read_reconciled(spark, data_dir, tolerance))
