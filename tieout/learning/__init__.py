"""Machine learning jobs. Every model is fitted on all eligible rows by distributed aggregation, without sampling."""

from tieout.learning.credit import default_model, missing_lgd_imputation
from tieout.learning.mismatches import mismatch_clusters, mismatch_propensity
from tieout.learning.outliers import multivariate_anomalies

__all__ = [
    "default_model",
    "mismatch_propensity",
    "missing_lgd_imputation",
    "mismatch_clusters",
    "multivariate_anomalies",
]
