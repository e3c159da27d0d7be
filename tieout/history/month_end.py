"""Month-end reconciliation, both as known at the close and as restated with late-arriving changes.

Instead of rerunning the reconciliation for every month end, each ledger version of a key is reconciled once and
tagged with its validity interval. The totals for a month end are summed over the intervals that contain it.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero, total
from tieout.operators.calendar import collect_distinct_dates
from tieout.operators.changes import change_sort_key, is_delete, get_latest_changes
from tieout.operators.frames import create_literal_df, union_by_name
from tieout.operators.joins import skew_join, equi_join
from tieout.operators.reconcile import compare_amounts, reconcile
from tieout.policy import TOLERANCE
from tieout.sources.schemas import LEDGER, LEDGER_CHANGES, LOAN_KEY, ORIGINATION
from tieout.sources.tables import read_tables
from tieout.workspace import stage

BASES = ("known", "restated")
_COUNTS = ("num_rows", "num_mismatches")
_AMOUNTS = ("total_ledger", "total_abs_difference")


def compute_month_end_totals(
    origination: DataFrame,
    ledger: DataFrame,
    changes: DataFrame,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return reconciliation totals per basis and month end, for months in which the ledger changed."""
    month_ends = collect_distinct_dates(changes, column=F.last_day("changed_at"))
    versions = stage(_build_change_versions(changes))
    opening_intervals = _build_opening_intervals(
        origination, ledger, versions, tolerance
    )
    intervals = union_by_name(
        opening_intervals, _build_change_intervals(origination, versions, tolerance)
    )

    covered_month_ends = F.filter(
        F.lit(month_ends).cast("array<date>"),
        lambda month_end: (F.isnull("since") | (F.col("since") <= month_end))
        & (F.isnull("until") | (month_end < F.col("until"))),
    )
    date_spine = create_literal_df(
        changes.sparkSession, product(month_ends, BASES), "month_end date, basis string"
    )
    return _aggregate_totals(
        union_by_name(
            intervals.withColumn("month_end", F.explode(covered_month_ends)), date_spine
        ),
        "month_end",
        "basis",
    )


def month_end_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Reconcile each month end twice: as known at the close, and as restated with late-arriving changes."""
    return compute_month_end_totals(
        *read_tables(spark, data_dir, ORIGINATION, LEDGER, LEDGER_CHANGES), tolerance
    )


def _build_change_versions(changes: DataFrame) -> DataFrame:
    """Return the changes in effect at any month end, per basis, with the validity interval ``[since, until)``."""
    changed_month_end = F.last_day("changed_at")
    received_month_end = F.last_day("received_at")
    valid_from_by_basis = F.create_map(
        F.lit("known"),
        F.greatest(changed_month_end, received_month_end),
        F.lit("restated"),
        changed_month_end,
    )
    dated_changes = changes.select(
        *LOAN_KEY,
        "changed_at",
        "change_id",
        "op",
        "saldocontable",
        F.explode(valid_from_by_basis).alias("basis", "since"),
    )
    # Deduplication leaves one change per key, basis and month, so the number of months bounds each window partition.
    version_window = Window.partitionBy(*LOAN_KEY, "basis").orderBy("since")
    return (
        get_latest_changes(dated_changes, by=[*LOAN_KEY, "basis", "since"])
        .withColumn(
            "is_newest",
            change_sort_key() == F.max(change_sort_key()).over(version_window),
        )
        .filter("is_newest")
        .select(
            *LOAN_KEY,
            "basis",
            "since",
            F.lead("since").over(version_window).alias("until"),
            "op",
            F.when(~is_delete(), F.col("saldocontable")).alias("saldocontable"),
        )
    )


def _build_opening_intervals(
    origination: DataFrame, ledger: DataFrame, versions: DataFrame, tolerance: float
) -> DataFrame:
    """Return opening ledger totals per validity interval. Each row is valid until its key's first change."""
    first_changes = versions.groupBy(*LOAN_KEY).agg(
        *(
            F.min(F.when(F.col("basis") == basis, F.col("since"))).alias(basis)
            for basis in BASES
        )
    )
    key_totals = _aggregate_totals(
        _add_measure_columns(reconcile(origination, ledger, tolerance)), *LOAN_KEY
    )
    intervals = _aggregate_totals(
        equi_join(key_totals, first_changes, LOAN_KEY, "left"), *BASES
    )
    return intervals.unpivot([*_COUNTS, *_AMOUNTS], list(BASES), "basis", "until")


def _build_change_intervals(
    origination: DataFrame, versions: DataFrame, tolerance: float
) -> DataFrame:
    """Reconcile each change against its key's approvals and sum per interval. Deletes with no approval are dropped."""
    approvals = origination.select(
        *LOAN_KEY, or_zero("importeaprobado").alias("importeaprobado")
    )
    joined = skew_join(versions, approvals, LOAN_KEY, "left").filter(
        ~is_delete() | F.isnotnull("importeaprobado")
    )
    return _aggregate_totals(
        _add_measure_columns(compare_amounts(joined, tolerance)),
        "basis",
        "since",
        "until",
    )


def _add_measure_columns(reconciled: DataFrame) -> DataFrame:
    return reconciled.withColumns(
        {
            "num_rows": F.lit(1),
            "num_mismatches": F.col("mismatch").cast("int"),
            "total_ledger": F.col("saldocontable"),
            "total_abs_difference": F.col("abs_difference"),
        }
    )


def _aggregate_totals(df: DataFrame, *group_cols: str) -> DataFrame:
    counts = (or_zero(F.sum(name)).alias(name) for name in _COUNTS)
    return df.groupBy(*group_cols).agg(
        *counts, *(total(name).alias(name) for name in _AMOUNTS)
    )
