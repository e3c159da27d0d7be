"""Data quality checks for delivered files, individual inputs, cross-source consistency and reconciled rows."""

from tieout.quality.deliveries import daily_feed_completeness, extract_header_check
from tieout.quality.keys import (
    control_totals,
    customer_conflicts,
    duplicate_loans,
    source_coverage,
)
from tieout.quality.labels import center_spelling_variants
from tieout.quality.profile import input_profile
from tieout.quality.sketches import approx_distinct_loans, frequent_ledger_loans

__all__ = [
    "extract_header_check",
    "duplicate_loans",
    "control_totals",
    "source_coverage",
    "customer_conflicts",
    "input_profile",
    "center_spelling_variants",
    "daily_feed_completeness",
    "approx_distinct_loans",
    "frequent_ledger_loans",
]
