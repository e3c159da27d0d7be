"""Multivariate outlier detection, which catches unusual loans even if their amount difference looks normal.

Normal loans are modelled by the mean and covariance of a few features, and each loan is scored by its
Mahalanobis distance. The model is refitted with distant loans trimmed, so that outliers cannot mask
themselves by inflating the covariance.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero
from tieout.functions.risk import valid_rate
from tieout.learning.features import DAYS_PER_YEAR, log_odds, relative_gap
from tieout.operators.quantiles import flag_anomalies
from tieout.policy import ANOMALY_QUANTILE
from tieout.sources.portfolio import read_enriched
from tieout.sources.schemas import LOAN_KEY
from tieout.workspace import stage

_TRIMMED_FITS = 2
# Loans beyond this distance are excluded from a refit, which trims 0.1% of normally distributed data.
_TRIM_DISTANCE = 5.1
# Feature differences below this are treated as noise, even if the feature has near-zero variance.
_RESOLUTION = 0.05


def outlier_features() -> dict[str, Column]:
    """Return features for enriched rows, null where unknown. Differences are relative; size is a separate feature."""
    approved = F.when(F.col("_merge") != "right_only", F.col("importeaprobado"))
    booked = F.when(F.col("_merge") != "left_only", F.col("saldocontable"))
    return {
        "amount": F.asinh(F.coalesce(approved, booked)),
        "disbursement_date": F.unix_date("fechadesembolso") / DAYS_PER_YEAR,
        "booking_lag": F.asinh(F.datediff("fecha", "fechadesembolso")),
        "balance_gap": relative_gap(approved, booked),
        # Exposure may match the approved or the booked amount; it is anomalous only if it matches neither.
        "exposure_gap": F.least(
            *(
                F.abs(relative_gap(F.col("ead"), amount))
                for amount in (approved, booked)
            )
        ),
        "provision_gap": relative_gap(
            F.col("provision"), valid_rate("pd") * valid_rate("lgd") * F.col("ead")
        ),
        # On the log-odds scale, rates at or beyond 0 and 1 are far from any realistic value.
        "pd": log_odds(F.col("pd"), floor=1e-9),
        "lgd": log_odds(F.col("lgd"), floor=1e-9),
    }


@dataclass(frozen=True)
class GaussianOutlierModel:
    """Multivariate Gaussian model of the features. Missing values are imputed with the mean."""

    names: list[str]
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def learn(cls, loans: DataFrame, feature_names: list[str]) -> GaussianOutlierModel:
        mean = np.array(
            loans.agg(*(or_zero(F.avg(name)) for name in feature_names)).first()
        )
        model = cls(feature_names, mean, np.eye(len(feature_names)))
        model = model._refit(model.deviations(loans))
        for _ in range(_TRIMMED_FITS):
            model = model._refit(
                model.deviations(loans).filter(model.distance() <= _TRIM_DISTANCE)
            )
        return model

    def deviations(self, df: DataFrame) -> DataFrame:
        """Subtract the mean from each feature, as required by ``distance`` and ``main_trait``."""
        means = zip(self.names, self.mean.tolist())
        return df.withColumns(
            {name: or_zero(F.col(name) - mean) for name, mean in means}
        )

    def distance(self) -> Column:
        deviations = [F.col(name) for name in self.names]
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        # The matrix is lower triangular, so each row ends at the diagonal.
        components = (
            sum(map(operator.mul, deviations, row[: index + 1]))
            for index, row in enumerate(whitening)
        )
        return F.sqrt(sum(component**2 for component in components))

    def main_trait(self) -> Column:
        """Return the name of the feature with the largest absolute z-score."""
        stddevs = zip(self.names, np.sqrt(np.diag(self.covariance)).tolist())
        z_scores = (
            F.struct(F.abs(name) / stddev, F.lit(name).alias("trait"))
            for name, stddev in stddevs
        )
        return F.greatest(*z_scores)["trait"]

    def _refit(self, deviations: DataFrame) -> GaussianOutlierModel:
        """Re-estimate the mean and covariance in one aggregation that collects only a few dozen sums."""
        num_features = len(self.names)
        products = (
            F.col(left) * F.col(right)
            for left, right in combinations_with_replacement(self.names, 2)
        )
        count, *sums = deviations.agg(
            F.count("*"), *map(F.sum, [*self.names, *products])
        ).first()
        if not count:
            return self
        shift = np.array(sums[:num_features]) / count
        moments = np.zeros((num_features, num_features))
        moments[np.triu_indices(num_features)] = np.array(sums[num_features:]) / count
        covariance = moments + np.triu(moments, 1).T - np.outer(shift, shift)
        return GaussianOutlierModel(
            self.names,
            self.mean + shift,
            covariance + _RESOLUTION**2 * np.eye(num_features),
        )


def detect_outlier_loans(
    enriched: DataFrame, quantile: float = ANOMALY_QUANTILE
) -> DataFrame:
    """Return each key's highest anomaly score, flagged if it exceeds the given ``quantile`` across all keys.

    The model is fitted on per-key averages, so a hot key, such as a credit line with a third of the ledger's
    rows, cannot dominate the fit.
    """
    feature_names = list(outlier_features())
    features_df = stage(
        enriched.withColumns(outlier_features()).select(
            *LOAN_KEY, "abs_difference", *feature_names
        )
    )
    loans = stage(
        features_df.groupBy(*LOAN_KEY).agg(
            *(F.avg(name).alias(name) for name in feature_names)
        )
    )
    model = GaussianOutlierModel.learn(loans, feature_names)
    scored = stage(
        model.deviations(flag_anomalies(features_df, quantile))
        .withColumns(
            {"anomaly_score": model.distance(), "main_trait": model.main_trait()}
        )
        .groupBy(*LOAN_KEY)
        .agg(
            F.max(F.struct("anomaly_score", "main_trait")).alias("oddest"),
            F.max("abs_difference").alias("max_abs_difference"),
            F.bool_or("anomaly").alias("difference_anomaly"),
        )
        .select(*LOAN_KEY, "oddest.*", "max_abs_difference", "difference_anomaly")
    )
    flagged = flag_anomalies(
        scored, quantile, column="anomaly_score", flag="multivariate_anomaly"
    )
    return flagged.withColumn(
        "missed_by_threshold",
        F.col("multivariate_anomaly") & ~F.col("difference_anomaly"),
    )


def multivariate_anomalies(
    spark: SparkSession, data_dir: str, quantile: float = ANOMALY_QUANTILE
) -> DataFrame:
    """Flag loans that are multivariate outliers across amounts, dates and risk metrics."""
    return detect_outlier_loans(read_enriched(spark, data_dir), quantile)
