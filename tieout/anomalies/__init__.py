"""Anomaly thresholds for reconciliation differences, at portfolio and cost centre level."""

from tieout.anomalies.clipping import clipped_anomaly_threshold
from tieout.anomalies.thresholds import (
    anomalies_by_center,
    anomaly_threshold,
    approx_difference_quantiles,
)

__all__ = [
    "anomaly_threshold",
    "anomalies_by_center",
    "approx_difference_quantiles",
    "clipped_anomaly_threshold",
]
