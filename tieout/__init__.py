"""Tieout: reconcile a loan portfolio across origination, ledger and risk systems with Spark."""

from tieout.operators.reconcile import (
    attach_risk,
    enrich,
    reconcile,
    with_pd_bucket,
    with_risk_score,
)
from tieout.sources.csv_files import CsvFormat, read_csv
from tieout.sources.tables import conform, read_table, read_tables
from tieout.workspace import stage

__all__ = [
    "CsvFormat",
    "attach_risk",
    "conform",
    "enrich",
    "read_csv",
    "read_table",
    "read_tables",
    "reconcile",
    "stage",
    "with_pd_bucket",
    "with_risk_score",
]
