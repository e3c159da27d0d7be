"""Quantile-based anomaly thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.frames import create_literal_df
from tieout.operators.joins import lookup
from tieout.operators.quantiles import exact_quantiles, flag_anomalies
from tieout.policy import ANOMALY_QUANTILE
from tieout.sources.portfolio import read_enriched
from tieout.sources.schemas import LOAN_KEY
from tieout.workspace import run_concurrently, stage

THRESHOLD_LEVELS = (0.5, 0.9, 0.95, 0.99, 0.999)
PREVIEW_LEVELS = (0.5, 0.9, 0.99)

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_PREVIEW_ACCURACY = 5000


def compute_thresholds(
    df: DataFrame, levels: Sequence[float] = THRESHOLD_LEVELS
) -> DataFrame:
    """Return the exact threshold and anomaly count per quantile level. The threshold is null for empty input."""
    quantiles_df = exact_quantiles(
        stage(df.select("abs_difference")), "abs_difference", levels
    )
    levels_df = create_literal_df(
        df.sparkSession, zip(map(float, levels)), "quantile_level double"
    )
    return (
        levels_df.join(quantiles_df, "quantile_level", "left")
        .select(
            "quantile_level",
            "threshold",
            "num_rows",
            F.col("num_above").alias("num_anomalies"),
        )
        .fillna(0, ["num_rows", "num_anomalies"])
    )


def anomaly_threshold(
    spark: SparkSession, data_dir: str, levels: Sequence[float] = THRESHOLD_LEVELS
) -> DataFrame:
    """Compute the exact portfolio-wide anomaly threshold at each quantile level."""
    return compute_thresholds(read_enriched(spark, data_dir), levels)


def find_center_anomalies(
    enriched_df: DataFrame, quantile: float = ANOMALY_QUANTILE
) -> DataFrame:
    """Return rows above their cost centre's threshold, flagging those that also exceed the portfolio threshold."""
    differences_df = stage(
        enriched_df.select(*LOAN_KEY, "centrocosto", "abs_difference")
    )
    flagged_df, thresholds_df = run_concurrently(
        differences_df.sparkSession,
        lambda: flag_anomalies(differences_df, quantile, flag="portfolio_anomaly"),
        lambda: stage(
            exact_quantiles(
                differences_df, "abs_difference", [quantile], by=["centrocosto"]
            )
        ),
    )
    return (
        lookup(flagged_df, thresholds_df, ["centrocosto"], "inner")
        .filter(F.col("abs_difference") > F.col("floor_value"))
        .select(
            *differences_df.columns,
            F.col("threshold").alias("center_threshold"),
            "portfolio_anomaly",
        )
    )


def anomalies_by_center(
    spark: SparkSession, data_dir: str, quantile: float = ANOMALY_QUANTILE
) -> DataFrame:
    """List anomalous differences per cost centre, including those that do not exceed the portfolio threshold."""
    return find_center_anomalies(read_enriched(spark, data_dir), quantile)


def estimate_quantiles(
    df: DataFrame, levels: Sequence[float] = PREVIEW_LEVELS
) -> DataFrame:
    """Compute approximate quantiles per cost centre and overall in a single pass.

    Each estimate is an observed value whose rank is close to that of the exact quantile.
    """
    levels = F.lit(list(map(float, levels)))
    estimates = F.percentile_approx("abs_difference", levels, _PREVIEW_ACCURACY)
    rollup_df = df.rollup("centrocosto").agg(
        F.grouping("centrocosto").cast("boolean").alias("all_centers"),
        F.count("*").alias("num_rows"),
        F.map_from_arrays(levels, estimates).alias("estimates"),
    )
    return rollup_df.select(
        "*", F.explode("estimates").alias("quantile_level", "estimate")
    ).select("all_centers", "centrocosto", "quantile_level", "num_rows", "estimate")


def approx_difference_quantiles(
    spark: SparkSession, data_dir: str, levels: Sequence[float] = PREVIEW_LEVELS
) -> DataFrame:
    """Estimate quantiles of the differences per cost centre and overall, as a cheap preview of the thresholds."""
    return estimate_quantiles(read_enriched(spark, data_dir), levels)
