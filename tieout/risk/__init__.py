"""Reports on risk system data: provisions, probability of default (PD) validation and PD migration."""

from tieout.risk.migration import pd_bucket_migration, pd_migration_projection
from tieout.risk.provisions import provision_rollforward, provision_shortfall, risk_kpis
from tieout.risk.validation import pd_backtest, pd_calibration, pd_distribution_drift

__all__ = [
    "risk_kpis",
    "provision_shortfall",
    "pd_backtest",
    "pd_bucket_migration",
    "provision_rollforward",
    "pd_distribution_drift",
    "pd_migration_projection",
    "pd_calibration",
]
