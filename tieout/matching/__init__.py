"""Match records between two books and diagnose the rows that do not match."""

from tieout.matching.booking_errors import booking_error_patterns
from tieout.matching.books import (
    reconcile_books,
    reconcile_latest_balance,
    reconcile_orders_to_lines,
)
from tieout.matching.customers import linked_customer_groups
from tieout.matching.orphans import orphan_match_candidates, orphan_pairing
from tieout.matching.splits import split_booking_match

__all__ = [
    "reconcile_books",
    "reconcile_latest_balance",
    "orphan_match_candidates",
    "reconcile_orders_to_lines",
    "linked_customer_groups",
    "orphan_pairing",
    "split_booking_match",
    "booking_error_patterns",
]
