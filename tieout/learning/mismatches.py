"""Mismatch propensity and clustering models."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import exceeds_tolerance, or_zero, max_abs_difference
from tieout.functions.risk import rate_or_zero
from tieout.learning.features import (
    approval_features,
    clamp,
    build_loan_facts,
    log_odds,
    relative_gap,
)
from tieout.learning.regression import is_held_out, fit_fractional_regression
from tieout.operators.joins import lookup
from tieout.policy import TOLERANCE
from tieout.sources.portfolio import read_enriched
from tieout.sources.schemas import LEDGER, LOAN_KEY, ORIGINATION
from tieout.sources.tables import read_tables
from tieout.workspace import stage

NUM_CLUSTERS = 6

# Smoothing pseudo-count, in loans, that shrinks a cost centre's mismatch rate towards the portfolio rate.
_CENTER_PRIOR_LOANS = 30


def predict_mismatch_propensities(
    origination: DataFrame, ledger: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Predict mismatch probability for each key in both tables, using only amount, date, grade and cost centre."""
    center_hash = F.xxhash64(F.lower(F.trim("centrocosto")))
    facts = build_loan_facts(
        origination,
        LOAN_KEY,
        [
            ledger.select(
                *LOAN_KEY,
                or_zero("saldocontable").alias("booked"),
                center_hash.alias("center"),
            )
        ],
        center=F.max("center"),
        mismatch=exceeds_tolerance(max_abs_difference("approved", "booked"), tolerance),
    )
    loans = stage(
        facts.filter(F.isnotnull("center")).withColumn("held_out", is_held_out())
    )
    loans = lookup(
        loans, stage(_compute_center_effects(loans.filter("not held_out"))), ["center"]
    )
    features = [*approval_features(), or_zero("center_effect")]
    probability = fit_fractional_regression(
        loans, features, F.col("mismatch"), "binomial"
    )
    return loans.select(
        *LOAN_KEY, "held_out", "mismatch", probability.alias("mismatch_probability")
    )


def mismatch_propensity(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Predict which loans are likely to mismatch, to help target controls. The balance is not used as a feature."""
    return predict_mismatch_propensities(
        *read_tables(spark, data_dir, ORIGINATION, LEDGER), tolerance
    )


def cluster_mismatches(enriched: DataFrame, clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return mismatched rows with their features and k-means cluster. Cluster IDs ascend with difference size."""
    features = {
        "log_size": F.log10("abs_difference"),
        "relative_gap": relative_gap(F.col("importeaprobado"), F.col("saldocontable")),
        "bounded_pd": clamp(rate_or_zero("pd"), 0.0, 1.0),
    }
    mismatches = stage(
        enriched.filter("mismatch").withColumns(features).select(*LOAN_KEY, *features)
    )
    if mismatches.isEmpty():
        return mismatches.withColumn("cluster_id", F.lit(0))

    features_df = mismatches.withColumn("features", array_to_vector(F.array(*features)))
    model = KMeans(k=clusters, seed=0, maxIter=100, tol=1e-3).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *mismatches.columns, cluster_ids[F.col("prediction")].alias("cluster_id")
    )


def mismatch_clusters(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = TOLERANCE,
    clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Cluster mismatches by size, direction and default risk, so similar ones can be investigated together."""
    return cluster_mismatches(read_enriched(spark, data_dir, tolerance), clusters)


def _compute_center_effects(train_df: DataFrame) -> DataFrame:
    """Target-encode cost centres as a single feature: smoothed mismatch log odds minus the portfolio log odds."""
    overall_rate = F.lit(
        train_df.agg(F.avg(F.col("mismatch").cast("int"))).first()[0]
    ).cast("double")
    smoothed_rate = (F.count_if("mismatch") + _CENTER_PRIOR_LOANS * overall_rate) / (
        F.count("*") + _CENTER_PRIOR_LOANS
    )
    return train_df.groupBy("center").agg(
        (log_odds(smoothed_rate) - log_odds(overall_rate)).alias("center_effect")
    )
