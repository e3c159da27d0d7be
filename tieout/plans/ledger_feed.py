"""Tables maintained incrementally from the ledger's change data capture (CDC) feed.

Each key's rows store the metadata of the change that produced them, and a deleted key leaves a tombstone.
A change is applied only if it is newer, so late, overlapping and replayed batches are safe to merge.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.calendar import collect_distinct_dates
from tieout.operators.changes import is_delete, filter_unapplied_changes
from tieout.operators.joins import skew_join, find_hot_keys
from tieout.operators.reconcile import reconcile
from tieout.policy import TOLERANCE
from tieout.sinks.files import write_partitioned
from tieout.sinks.keyed import KeyedLog, KeyedTable
from tieout.sources.incremental import read_new_deliveries
from tieout.sources.schemas import LEDGER, LEDGER_CHANGES, LOAN_KEY, ORIGINATION
from tieout.sources.tables import read_table, read_tables
from tieout.workspace import (
    resolve_output_folder,
    create_scratch_folder,
    scratch_scope,
    stage,
)

logger = logging.getLogger(__name__)

Period = Literal["day", "week", "month", "quarter"]

_CHANGE_METADATA_COLUMNS = ("change_id", "changed_at", "received_at")
_CHANGE_METADATA_SCHEMA = (
    "change_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz"
)
_PERIOD_COLUMN = "_period"


class CdcTable(ABC):
    """Base class for a persisted table with the given ``schema``, updated by key from the ledger's CDC feed."""

    schema: str

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._table = KeyedTable(
            spark, path, f"{self.schema}, {_CHANGE_METADATA_SCHEMA}", LOAN_KEY
        )

    @abstractmethod
    def _opening_rows(self, ledger: DataFrame) -> DataFrame:
        """Return the initial snapshot, before any changes are applied."""

    @abstractmethod
    def _apply(self, changes: DataFrame, period_starts: Sequence[date]) -> None:
        """Replace the rows of the changed keys period by period. Expects one change per key and period."""

    def open(self, ledger: DataFrame) -> None:
        """Write the initial snapshot, unless the table already exists."""
        if self._table.next_batch_id() == 0:
            with scratch_scope(self.spark):
                self._table.replace(0, self._opening_rows(ledger))

    def merge(self, changes: DataFrame, period_start: Column | None = None) -> None:
        """Apply the changes as one batch, or as one batch per ``period_start`` date in order. Each batch is atomic.

        The changes and the stored tables are read once for all batches; each batch then reads only its own partition.
        """
        with scratch_scope(self.spark):
            if period_start is None:
                pending = filter_unapplied_changes(
                    changes, self._table.read_versions
                ).withColumn(_PERIOD_COLUMN, F.current_date())
            else:
                with_period = changes.withColumn(_PERIOD_COLUMN, period_start).dropna(
                    subset=_PERIOD_COLUMN
                )
                pending = filter_unapplied_changes(
                    with_period, self._table.read_versions, _PERIOD_COLUMN
                )
            pending = _stage_by_period(pending)
            if period_starts := collect_distinct_dates(pending, column=_PERIOD_COLUMN):
                self._apply(pending, period_starts)

    def catch_up(self, feed: DataFrame, period: Period = "month") -> None:
        """Merge all of ``feed`` in arrival order, one batch per calendar period."""
        self.merge(
            feed,
            (
                F.to_date("received_at")
                if period == "day"
                else F.trunc("received_at", period)
            ),
        )

    def follow(self, data_dir: str, period: Period = "month") -> None:
        """Merge the feed files this table has not yet processed, regardless of the age of their changes."""
        with read_new_deliveries(
            self.spark, data_dir, LEDGER_CHANGES, f"{self.path}/merged_files"
        ) as feed:
            self.catch_up(feed, period)

    def read(self) -> DataFrame:
        return self._table.read()

    def _write_batches(
        self,
        changes: DataFrame,
        period_starts: Sequence[date],
        build_rows: Callable[[Column], DataFrame],
    ) -> None:
        """Write one batch per period. ``build_rows`` receives the predicate that selects the period."""
        for period_start in period_starts:
            in_period = F.col(_PERIOD_COLUMN) == period_start
            with scratch_scope(self.spark):
                deletes = changes.filter(in_period & is_delete())
                self._table.replace(
                    self._table.next_batch_id(), build_rows(in_period), cleared=deletes
                )
            logger.info("Merged the batch of changes of %s", period_start)


class StoredLedger(CdcTable):
    """The current state of the ledger. ``change_id`` is null on rows unchanged since the initial snapshot."""

    schema = "loanid bigint, clienteid bigint, fecha date, saldocontable decimal(18,2), centrocosto string"

    def _opening_rows(self, ledger: DataFrame) -> DataFrame:
        return ledger

    def _apply(self, changes: DataFrame, period_starts: Sequence[date]) -> None:
        self._write_batches(
            changes,
            period_starts,
            lambda in_period: changes.filter(in_period & ~is_delete()),
        )


class StoredReconciliation(CdcTable):
    """The reconciliation of the current ledger against the origination snapshot taken when the table was created."""

    schema = """
        loanid bigint, clienteid bigint, importeaprobado decimal(18,2), saldocontable decimal(18,2),
        centrocosto string, difference decimal(19,2), mismatch boolean, _merge string
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        origination: DataFrame,
        tolerance: float = TOLERANCE,
    ) -> None:
        super().__init__(spark, path)
        self.origination = origination.select(*LOAN_KEY, "importeaprobado")
        self.tolerance = tolerance
        self._approvals = KeyedLog(
            spark, f"{path}/approvals", self.origination.schema, LOAN_KEY
        )

    def _opening_rows(self, ledger: DataFrame) -> DataFrame:
        return reconcile(
            self._approvals.append(0, self.origination), ledger, self.tolerance
        )

    def _apply(self, changes: DataFrame, period_starts: Sequence[date]) -> None:
        approvals = stage(self._approvals.read(only=changes))
        hot_key_counts = find_hot_keys(LOAN_KEY, approvals, changes)
        if period_starts[1:]:
            key_periods = changes.select(*LOAN_KEY, _PERIOD_COLUMN)
            approvals = _stage_by_period(
                skew_join(approvals, key_periods, LOAN_KEY, counts=hot_key_counts)
            )
        else:
            approvals = approvals.withColumn(_PERIOD_COLUMN, F.lit(period_starts[0]))
        if hot_key_counts is not None:
            # Within a batch, a key has all its approvals but only one change.
            hot_key_counts = hot_key_counts.withColumn(
                "_rows", F.array(F.col("_rows")[0], F.lit(1.0))
            )

        def reconcile_period(in_period: Column) -> DataFrame:
            books = approvals.filter(in_period), changes.filter(
                in_period & ~is_delete()
            )
            return reconcile(
                *books, self.tolerance, join=partial(skew_join, counts=hot_key_counts)
            )

        self._write_batches(changes, period_starts, reconcile_period)


def ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = "month",
) -> DataFrame:
    """Merge the CDC feed into the stored ledger, handling deletes, duplicates and late-arriving changes."""
    table = StoredLedger(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_ledger"
    )
    table.open(read_table(spark, data_dir, LEDGER))
    table.follow(data_dir, period)
    return table.read().drop("changed_at", "received_at")


def incremental_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = "month",
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Update the published reconciliation from the ledger's CDC feed, recomputing only the loans that changed."""
    origination, ledger = read_tables(spark, data_dir, ORIGINATION, LEDGER)
    path = f"{resolve_output_folder(spark, output_dir)}/current_reconciliation"
    table = StoredReconciliation(spark, path, origination, tolerance)
    table.open(ledger)
    table.follow(data_dir, period)
    return table.read().drop(*_CHANGE_METADATA_COLUMNS)


def _stage_by_period(df: DataFrame) -> DataFrame:
    return write_partitioned(
        df, create_scratch_folder(df.sparkSession), _PERIOD_COLUMN, keep_others=False
    )
