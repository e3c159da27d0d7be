"""Ledger change data capture (CDC). The latest change per key wins, even with out-of-order or duplicate delivery."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.joins import equi_join, filter_by_keys
from tieout.sources.schemas import LOAN_KEY
from tieout.workspace import stage

# Changes are applied in this order. Ids are not chronological; they only break ties.
CHANGE_ORDER = ("changed_at", "change_id")


def change_sort_key() -> Column:
    return F.struct(*CHANGE_ORDER)


def is_delete() -> Column:
    return F.col("op") == "delete"


def get_latest_changes(changes: DataFrame, by: Sequence[str] = LOAN_KEY) -> DataFrame:
    """Return the latest change per key. Unlike a window, the aggregation reduces hot keys before the shuffle."""
    payload_columns = [
        name for name in changes.columns if name not in (*by, *CHANGE_ORDER)
    ]
    return (
        changes.groupBy(*by)
        .agg(F.max(F.struct(*CHANGE_ORDER, *payload_columns)).alias("winner"))
        .select(*by, "winner.*")
    )


def filter_unseen_changes(changes: DataFrame, seen: DataFrame) -> DataFrame:
    """Deduplicate ``changes`` and drop those whose id is already in ``seen``.

    Duplicates share the same ``changed_at``, so only the matching date range of ``seen`` is read.
    """
    change_date = F.to_date("changed_at")
    start_date, end_date_exclusive = changes.agg(
        F.min(change_date), F.max(change_date) + 1
    ).first()
    seen_in_range = seen.filter(
        (F.col("changed_at") >= start_date) & (F.col("changed_at") < end_date_exclusive)
    )
    return changes.distinct().join(
        filter_by_keys(seen_in_range, changes, ["change_id"]), "change_id", "anti"
    )


def filter_unapplied_changes(
    changes: DataFrame,
    get_applied: Callable[..., DataFrame],
    batch_column: str | None = None,
) -> DataFrame:
    """Return the latest change per key, unless it or a later change has already been applied.

    ``get_applied`` takes the keys and a ``where`` condition and returns their applied changes. If ``batch_column``
    orders the changes into batches, the latest change is taken per batch, and earlier batches count as applied.
    """
    latest = stage(
        get_latest_changes(
            changes, [*LOAN_KEY, batch_column] if batch_column else LOAN_KEY
        )
    )
    applied = get_applied(latest, where=F.isnotnull("change_id"))
    last_applied = applied.groupBy(*LOAN_KEY).agg(
        F.max(change_sort_key()).alias("_applied")
    )
    is_newer = F.isnull("_applied") | (change_sort_key() > F.col("_applied"))
    unapplied = equi_join(latest, last_applied, LOAN_KEY, "left").filter(is_newer)
    if batch_column:
        # Even a hot key has at most one row per batch, so window partitions stay small.
        earlier_batches = (
            Window.partitionBy(*LOAN_KEY)
            .orderBy(batch_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        unapplied = unapplied.withColumn(
            "_applied", F.max(change_sort_key()).over(earlier_batches)
        ).filter(is_newer)
    return unapplied.drop("_applied")
