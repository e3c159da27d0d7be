"""Historical reconciliation across daily runs and month ends."""

from tieout.history.last_known_risk import last_known_risk_scores
from tieout.history.ledger_diff import daily_ledger_diff
from tieout.history.mismatches import daily_mismatch_movement, mismatch_aging
from tieout.history.month_end import month_end_reconciliation

__all__ = [
    "daily_mismatch_movement",
    "mismatch_aging",
    "daily_ledger_diff",
    "month_end_reconciliation",
    "last_known_risk_scores",
]
