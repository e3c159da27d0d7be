"""Key consistency checks across the three source systems.

Each check unions the inputs and aggregates by key instead of joining them, so a loan with millions of rows
costs only a scan, and a key duplicated on both sides never causes a many-to-many fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero, total
from tieout.operators.frames import union_by_name
from tieout.operators.joins import lookup
from tieout.sources.schemas import (
    CONTROL_AMOUNT_COLUMNS,
    FEEDS,
    LEDGER,
    LOAN_KEY,
    ORIGINATION,
    RISK,
)
from tieout.sources.tables import read_tables
from tieout.workspace import stage


def find_duplicate_loans(
    origination: DataFrame, ledger: DataFrame, risk: DataFrame
) -> DataFrame:
    """Return the loan ids duplicated within a source, with their row counts in that source."""
    return (
        _union_sources(origination, ledger, risk)
        .filter(F.isnotnull("loanid"))
        .groupBy("source", "loanid")
        .agg(F.count("*").alias("num_rows"))
        .filter(F.col("num_rows") > 1)
    )


def duplicate_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan ids duplicated within an input, since they cause join fan-out in the reconciliation."""
    return find_duplicate_loans(*read_tables(spark, data_dir, *FEEDS))


def find_coverage_gaps(
    origination: DataFrame, ledger: DataFrame, risk: DataFrame
) -> DataFrame:
    """Return the loans missing from at least one source, with their row counts and totals per source."""
    return (
        _union_sources(origination, ledger, risk)
        .filter(F.isnotnull("loanid"))
        .groupBy("loanid")
        .agg(
            _feed_row_count(ORIGINATION).alias("origination_rows"),
            _feed_row_count(LEDGER).alias("ledger_rows"),
            _feed_row_count(RISK).alias("risk_rows"),
            _feed_total(ORIGINATION).alias("total_approved"),
            _feed_total(LEDGER).alias("total_ledger"),
            _feed_total(RISK).alias("total_ead"),
        )
        .filter(F.least("origination_rows", "ledger_rows", "risk_rows") == 0)
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loans missing from one or two sources, including risk rows that the reconciliation drops."""
    return find_coverage_gaps(*read_tables(spark, data_dir, *FEEDS))


def find_conflicting_customers(origination: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return all loan-customer pairs for loans that appear in both books with different sets of customers."""
    pairs = stage(
        _union_sources(origination, ledger)
        .filter(F.isnotnull("loanid"))
        .groupBy(*LOAN_KEY)
        .agg(
            _feed_row_count(ORIGINATION).alias("origination_rows"),
            _feed_row_count(LEDGER).alias("ledger_rows"),
        )
    )
    in_both_books = (F.max("origination_rows") > 0) & (F.max("ledger_rows") > 0)
    has_unmatched_customer = F.min(F.least("origination_rows", "ledger_rows")) == 0
    loans = pairs.groupBy("loanid").agg(
        (in_both_books & has_unmatched_customer).alias("in_conflict")
    )
    return lookup(pairs, loans.filter("in_conflict"), ["loanid"], "semi")


def customer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans that the books assign to different customers, which reconcile as two unmatched rows."""
    return find_conflicting_customers(
        *read_tables(spark, data_dir, ORIGINATION, LEDGER)
    )


def reconcile_control_totals(
    origination: DataFrame, ledger: DataFrame, risk: DataFrame
) -> DataFrame:
    """Return one row per source with its row counts and totals before and after the reconciliation.

    A book's row appears once per match in the other book and per risk row of its loan, and at least once. A
    risk row appears once per reconciled row of its loan. Output totals can therefore be derived from key counts.
    """
    approval_count = F.col("approvals")
    entry_count = F.col("entries")
    key_totals = (
        _union_sources(origination, ledger)
        .groupBy(*LOAN_KEY)
        .agg(
            _feed_row_count(ORIGINATION).alias("approvals"),
            _feed_row_count(LEDGER).alias("entries"),
            _feed_total(ORIGINATION).alias("approved"),
            _feed_total(LEDGER).alias("booked"),
        )
    )

    def summarize_book_join(
        row_count: Column, amount_column: str, match_count: Column
    ) -> Column:
        fanout = F.greatest(match_count, F.lit(1))
        return F.struct(
            F.sum(row_count).alias("rows"),
            F.sum(amount_column).alias("amount"),
            F.sum(row_count * fanout).alias("paired_rows"),
            F.sum(F.when(fanout > 1, F.col(amount_column) * (fanout - 1))).alias(
                "repeated_amount"
            ),
            F.sum(F.when(fanout > 1, row_count)).alias("multiplied_rows"),
        )

    loan_totals = (
        union_by_name(
            key_totals, risk.select("loanid", F.lit(1).alias("ratings"), "ead")
        )
        .groupBy("loanid")
        .agg(
            summarize_book_join(approval_count, "approved", entry_count).alias(
                ORIGINATION
            ),
            summarize_book_join(entry_count, "booked", approval_count).alias(LEDGER),
            summarize_book_join(F.col("ratings"), "ead", F.lit(1)).alias(RISK),
            or_zero(
                F.sum(
                    F.greatest(
                        approval_count * entry_count, approval_count, entry_count
                    )
                )
            ).alias("reconciled_rows"),
        )
    )

    def summarize_risk_join(feed: str, fanout: Column) -> Column:
        source = F.col(feed)
        return F.struct(
            F.lit(feed).alias("source"),
            or_zero(F.sum(source.rows)).alias("input_rows"),
            total(source.amount).alias("input_total"),
            or_zero(F.sum(source.paired_rows * fanout)).alias("output_rows"),
            total((source.amount + or_zero(source.repeated_amount)) * fanout).alias(
                "output_total"
            ),
            or_zero(F.sum(F.when(fanout == 0, source.rows))).alias("dropped_rows"),
            or_zero(
                F.sum(F.when(fanout > 1, source.rows).otherwise(source.multiplied_rows))
            ).alias("multiplied_rows"),
        )

    risk_join_fanout = F.greatest(F.col(f"{RISK}.rows"), F.lit(1))
    fanout_by_feed = {
        ORIGINATION: risk_join_fanout,
        LEDGER: risk_join_fanout,
        RISK: F.col("reconciled_rows"),
    }
    totals = loan_totals.agg(
        F.array(
            *(summarize_risk_join(feed, fanout_by_feed[feed]) for feed in FEEDS)
        ).alias("sources")
    )
    return totals.select(F.inline("sources"))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reconciled totals with each input, reporting duplicate-key fan-out and dropped rows."""
    return reconcile_control_totals(*read_tables(spark, data_dir, *FEEDS))


def _union_sources(
    origination: DataFrame, ledger: DataFrame, risk: DataFrame | None = None
) -> DataFrame:
    """Union the inputs' keys and control amounts, tagging each row with its ``source``."""

    def tag_source(df: DataFrame, feed: str, *keys: str) -> DataFrame:
        return df.select(
            F.lit(feed).alias("source"),
            *keys,
            F.col(CONTROL_AMOUNT_COLUMNS[feed]).alias("amount"),
        )

    books = union_by_name(
        tag_source(origination, ORIGINATION, *LOAN_KEY),
        tag_source(ledger, LEDGER, *LOAN_KEY),
    )
    return (
        books
        if risk is None
        else union_by_name(books, tag_source(risk, RISK, "loanid"))
    )


def _feed_row_count(feed: str) -> Column:
    return F.count_if(F.col("source") == feed)


def _feed_total(feed: str) -> Column:
    return total(F.when(F.col("source") == feed, F.col("amount")))
