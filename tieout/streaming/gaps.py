"""Compute the difference between a ledger change's balance and the loan's approved amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero
from tieout.operators.changes import is_delete
from tieout.operators.joins import lookup
from tieout.sources.incremental import LookupTable
from tieout.sources.schemas import LOAN_KEY, ORIGINATION


def build_approval_lookup(
    spark: SparkSession, data_dir: str, folder: str
) -> LookupTable:
    return LookupTable(
        spark, data_dir, ORIGINATION, LOAN_KEY, ["importeaprobado"], folder
    )


def with_gap(changes: DataFrame, approvals: LookupTable) -> DataFrame:
    """Add ``gap``, the absolute difference between each change's balance and its key's maximum approved amount.

    Deletes count as a balance of 0. ``changes`` is evaluated multiple times.
    """
    approved_amounts = (
        approvals.rows_for(changes)
        .groupBy(*LOAN_KEY)
        .agg(F.max("importeaprobado").alias("approved"))
    )
    gap = F.abs(
        or_zero("approved") - or_zero(F.when(~is_delete(), F.col("saldocontable")))
    )
    return (
        lookup(changes, approved_amounts, LOAN_KEY)
        .withColumn("gap", gap)
        .drop("approved")
    )
