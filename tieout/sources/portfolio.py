"""Read and reconcile the portfolio in a data directory. Most jobs use this as their input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.reconcile import enrich, reconcile
from tieout.policy import TOLERANCE
from tieout.sources.schemas import FEEDS, LEDGER, ORIGINATION
from tieout.sources.tables import read_tables


def read_reconciled(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Read the origination feed and reconcile it against the ledger."""
    return reconcile(*read_tables(spark, data_dir, ORIGINATION, LEDGER), tolerance)


def read_enriched(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the reconciled rows enriched with risk metrics, PD bucket and score."""
    return enrich(*read_tables(spark, data_dir, *FEEDS), tolerance)
