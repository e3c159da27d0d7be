"""Reports on the reconciled portfolio: loan-level detail, KPIs and concentration of differences."""

from tieout.reports.causes import exposure_ledger_check, reconciliation_bridge
from tieout.reports.drilldown import (
    concentration_cube,
    customer_net_differences,
    top_customers_by_center,
    vintage_mismatch,
)
from tieout.reports.workload import audit_sample, difference_pareto, tolerance_sweep

__all__ = [
    "tolerance_sweep",
    "reconciliation_bridge",
    "customer_net_differences",
    "exposure_ledger_check",
    "concentration_cube",
    "difference_pareto",
    "top_customers_by_center",
    "vintage_mismatch",
    "audit_sample",
]
