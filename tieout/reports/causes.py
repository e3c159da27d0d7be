"""Root cause reports on why the books differ and which is more likely to be correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import exceeds_tolerance, total
from tieout.operators.reconcile import compare_amounts, outer_join_books
from tieout.policy import TOLERANCE
from tieout.sources.portfolio import read_enriched
from tieout.sources.schemas import LEDGER, ORIGINATION
from tieout.sources.tables import read_tables


def build_variance_bridge(
    origination: DataFrame, ledger: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Break down the variance between the books by cost centre and cause. Net differences sum to the total."""
    joined = outer_join_books(origination, ledger).withColumn(
        "lacks_amount", F.isnull("importeaprobado") | F.isnull("saldocontable")
    )
    cause = (
        F.when(F.col("_merge") == "left_only", "not_in_ledger")
        .when(F.col("_merge") == "right_only", "not_in_origination")
        .when(F.col("lacks_amount"), "missing_amount")
        .when(F.col("difference") == 0, "equal")
        .when(~F.col("mismatch"), "within_tolerance")
        .when(F.col("difference") > 0, "ledger_lower")
        .otherwise("ledger_higher")
    )
    return (
        compare_amounts(joined, tolerance)
        .groupBy("centrocosto", cause.alias("cause"))
        .agg(
            F.count("*").alias("num_rows"),
            total("difference").alias("net_difference"),
            total("abs_difference").alias("total_abs_difference"),
        )
    )


def reconciliation_bridge(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Explain the variance between total approved amount and total ledger balance, by cause and cost centre."""
    return build_variance_bridge(
        *read_tables(spark, data_dir, ORIGINATION, LEDGER), tolerance
    )


def count_exposure_agreement(
    enriched: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Count each cost centre's mismatches by which book matches the exposure at default (EAD) within tolerance."""
    matches_origination = ~exceeds_tolerance(
        F.col("ead") - F.col("importeaprobado"), tolerance
    )
    matches_ledger = ~exceeds_tolerance(
        F.col("ead") - F.col("saldocontable"), tolerance
    )
    agrees_with = (
        F.when(F.isnull("ead"), "no_ead")
        .when(matches_origination & matches_ledger, "both")
        .when(matches_origination, "origination")
        .when(matches_ledger, "ledger")
        .otherwise("neither")
    )
    return (
        enriched.filter("mismatch")
        .groupBy("centrocosto", agrees_with.alias("agrees_with"))
        .agg(
            F.count("*").alias("num_rows"),
            total("abs_difference").alias("total_abs_difference"),
        )
    )


def exposure_ledger_check(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Check whether the risk system's exposure agrees with origination or the ledger on mismatched rows."""
    return count_exposure_agreement(
        read_enriched(spark, data_dir, tolerance), tolerance
    )
