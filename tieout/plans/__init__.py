"""End-to-end batch jobs that read source extracts and write reports and tables for downstream consumers."""

from tieout.plans.audited import daily_audited_publish
from tieout.plans.daily import daily_backfill_restart, daily_snapshot
from tieout.plans.extracts import (
    load_ledger_csv,
    load_origination_csv,
    load_risk_csv,
    raw_extract_reconciliation,
)
from tieout.plans.ledger_feed import incremental_reconciliation, ledger_upsert
from tieout.plans.publish import publish_enriched_table, quality_gate_publish
from tieout.plans.risk_history import risk_history_merge
from tieout.plans.suspense import suspense_journal

__all__ = [
    "raw_extract_reconciliation",
    "publish_enriched_table",
    "daily_snapshot",
    "daily_backfill_restart",
    "daily_audited_publish",
    "suspense_journal",
    "load_origination_csv",
    "load_ledger_csv",
    "load_risk_csv",
    "quality_gate_publish",
    "risk_history_merge",
    "ledger_upsert",
    "incremental_reconciliation",
]
