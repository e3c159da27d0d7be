"""Reconcile two books without computing risk metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import TOTAL_TYPE, total
from tieout.operators.frames import union_by_name
from tieout.operators.reconcile import compare_amounts, provenance, reconcile
from tieout.policy import TOLERANCE
from tieout.sources.portfolio import read_reconciled
from tieout.sources.schemas import LEDGER, LOAN_KEY, ORDER_LINES, ORDERS, ORIGINATION
from tieout.sources.tables import read_tables
from tieout.workspace import stage


def reconcile_books(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Reconcile origination against the ledger, with each row's provenance, difference and mismatch flag."""
    return read_reconciled(spark, data_dir, tolerance).select(
        *LOAN_KEY,
        "importeaprobado",
        "saldocontable",
        "_merge",
        "difference",
        "abs_difference",
        "mismatch",
    )


def reconcile_latest(
    origination: DataFrame, ledger: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per key comparing the latest record in each book. Date ties go to the larger amount."""
    combined = union_by_name(
        origination.select(
            *LOAN_KEY, F.struct("fechadesembolso", "importeaprobado").alias("approval")
        ),
        ledger.select(*LOAN_KEY, F.struct("fecha", "saldocontable").alias("entry")),
    )
    latest = combined.groupBy(*LOAN_KEY).agg(
        F.max("approval").alias("approval"),
        F.max("entry").alias("entry"),
        F.count("*").alias("num_rows"),
    )
    has_approval = F.isnotnull("approval")
    has_entry = F.isnotnull("entry")
    return compare_amounts(
        latest.select("*", "approval.*", "entry.*"), tolerance
    ).select(
        *LOAN_KEY,
        "fechadesembolso",
        "importeaprobado",
        "fecha",
        "saldocontable",
        "difference",
        "mismatch",
        provenance(has_approval, has_entry).alias("_merge"),
        (F.col("num_rows") - has_approval.cast("int") - has_entry.cast("int")).alias(
            "num_superseded"
        ),
    )


def reconcile_latest_balance(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Reconcile each loan's latest approval against its latest balance, so that restated rows count once."""
    return reconcile_latest(
        *read_tables(spark, data_dir, ORIGINATION, LEDGER), tolerance
    )


def reconcile_orders(
    orders: DataFrame, order_lines: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per order key comparing the order total with the sum of its line items."""

    def cast_price(price_col: str) -> Column:
        return F.col(price_col).try_cast(TOTAL_TYPE)

    order_totals = orders.select(
        F.col("o_orderkey").alias("orderkey"),
        cast_price("o_totalprice").alias("order_total"),
    )
    line_totals = order_lines.groupBy(F.col("l_orderkey").alias("orderkey")).agg(
        total(cast_price("l_extendedprice")).alias("line_total")
    )
    amount_columns = ("order_total", "line_total")
    reconciled = reconcile(
        order_totals,
        stage(line_totals),
        tolerance,
        keys=["orderkey"],
        amounts=amount_columns,
    )
    return reconciled.select(
        "orderkey", *amount_columns, "difference", "mismatch", "_merge"
    )


def reconcile_orders_to_lines(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Reconcile order totals against the sum of their line items, using the same logic as for loans."""
    return reconcile_orders(
        *read_tables(spark, data_dir, ORDERS, ORDER_LINES), tolerance
    )
