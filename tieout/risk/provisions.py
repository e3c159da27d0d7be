"""Exposure, expected loss and provision reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero, total
from tieout.functions.risk import is_valid_rate, rate_or_zero, risk_weighted
from tieout.operators.calendar import (
    group_with_previous_run,
    collect_distinct_dates,
    with_adjacent_run_dates,
)
from tieout.policy import TOLERANCE
from tieout.sources.portfolio import read_enriched
from tieout.sources.schemas import DAILY_RISK, RISK
from tieout.sources.tables import read_table


def compute_risk_totals(enriched: DataFrame) -> DataFrame:
    """Aggregate risk metrics by grade and mismatch flag. Nulls count as 0, and out-of-range rates are used as is."""
    return enriched.groupBy("riesgoasignado", "mismatch").agg(
        F.count("*").alias("num_rows"),
        total("ead").alias("total_ead"),
        total("provision").alias("total_provision"),
        F.sum(risk_weighted("ead")).alias("expected_loss"),
        F.sum("risk_mismatch_score").alias("total_score"),
        F.try_divide(F.sum(rate_or_zero("pd") * or_zero("ead")), total("ead")).alias(
            "weighted_pd"
        ),
    )


def risk_kpis(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Report exposure, provisions, expected loss and mismatch score by risk grade and mismatch flag."""
    return compute_risk_totals(read_enriched(spark, data_dir, tolerance))


def find_shortfalls(risk: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return under-provisioned rows, considering only those with a valid PD and LGD and a non-negative EAD."""
    return (
        risk.filter(is_valid_rate("pd") & is_valid_rate("lgd") & (F.col("ead") >= 0))
        .select(
            "loanid", "ead", "provision", risk_weighted("ead").alias("expected_loss")
        )
        .withColumn("shortfall", F.col("expected_loss") - or_zero("provision"))
        .filter(F.col("shortfall") > tolerance)
    )


def provision_shortfall(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """List risk rows whose provision falls short of expected loss by more than the tolerance."""
    return find_shortfalls(read_table(spark, data_dir, RISK), tolerance)


def roll_forward(daily_risk: DataFrame) -> DataFrame:
    """Compute provision movements per run date.

    Opening total + arrivals - exits + increases - decreases = closing total, exact to the cent.
    """
    run_dates = collect_distinct_dates(daily_risk)
    opening, closing = F.col("before"), F.col("after")
    movements = (
        group_with_previous_run(daily_risk, ["loanid"], or_zero("provision"), run_dates)
        .agg(F.sum(opening).alias("before"), F.sum(closing).alias("after"))
        .groupBy("run_date")
        .agg(
            total(opening).alias("opening_total"),
            total(F.when(opening.isNull(), closing)).alias("arrivals"),
            total(F.when(closing.isNull(), opening)).alias("exits"),
            total(F.when(closing > opening, closing - opening)).alias("increases"),
            total(F.when(closing < opening, opening - closing)).alias("decreases"),
            total(closing).alias("closing_total"),
        )
    )
    return (
        with_adjacent_run_dates(movements, run_dates)
        .filter(F.isnotnull("previous_date"))
        .select("run_date", "previous_date", *movements.columns[1:])
    )


def provision_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll total provisions forward from each risk extract to the next."""
    return roll_forward(read_table(spark, data_dir, DAILY_RISK))
