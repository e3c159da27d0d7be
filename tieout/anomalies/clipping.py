"""Outlier thresholds computed by sigma clipping, so that a few extreme differences do not mask other outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero
from tieout.operators.joins import lookup
from tieout.policy import TOLERANCE
from tieout.sources.portfolio import read_enriched
from tieout.workspace import stage

SIGMAS = 3.0
MAX_PASSES = 10


def clip(
    enriched_df: DataFrame, sigmas: float = SIGMAS, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Compute the sigma-clipped threshold and outlier count for each cost centre.

    Mismatches above mean + ``sigmas`` standard deviations are excluded until convergence or ``max_passes``.
    Each pass processes all centres and filters on each centre's lowest threshold so far. The values are never
    rewritten, so a pass is a single scan with map-side aggregation.
    """
    mismatches_df = stage(
        enriched_df.filter("mismatch").select("centrocosto", "abs_difference")
    )
    abs_diff = F.col("abs_difference").cast("double")
    # Compute the mean in decimal so that rounding error cannot put identical values above their own mean.
    threshold = (F.sum("abs_difference") / F.count("*")).cast(
        "double"
    ) + sigmas * or_zero(F.stddev_samp(abs_diff))
    has_outliers = F.max(abs_diff) > threshold

    def run_pass(remaining_df: DataFrame) -> DataFrame:
        return stage(
            remaining_df.groupBy("centrocosto").agg(
                threshold.alias("threshold"),
                has_outliers.alias("removed_any"),
                F.least(F.min("cutoff"), threshold).alias("cutoff"),
                (F.max("num_rounds") + has_outliers.cast("int")).alias("num_rounds"),
            )
        )

    stats_df = run_pass(
        mismatches_df.withColumns(
            {"cutoff": F.lit(float("inf")), "num_rounds": F.lit(0)}
        )
    )
    for _ in range(max_passes - 1):
        if stats_df.filter("removed_any").isEmpty():
            break
        stats_df = run_pass(
            lookup(mismatches_df, stats_df, ["centrocosto"]).filter(
                abs_diff <= F.col("cutoff")
            )
        )

    return (
        lookup(mismatches_df, stats_df, ["centrocosto"])
        .groupBy("centrocosto", "num_rounds", "threshold")
        .agg(
            F.count("*").alias("num_mismatches"),
            F.count_if(abs_diff > F.col("cutoff")).alias("num_outliers"),
        )
        .select(
            "centrocosto", "num_mismatches", "num_rounds", "num_outliers", "threshold"
        )
    )


def clipped_anomaly_threshold(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = TOLERANCE,
    sigmas: float = SIGMAS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Compute an outlier threshold per cost centre by iteratively sigma-clipping the mismatches."""
    return clip(read_enriched(spark, data_dir, tolerance), sigmas, max_passes)
