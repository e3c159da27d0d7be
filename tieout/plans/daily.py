"""Daily snapshot job and KPI history backfill.

Run dates are independent, so several can be processed in the same joins by adding the date to every join key.
When extracts are partitioned by ``run_date``, partition pruning limits each run to the dates it processes.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.calendar import collect_distinct_dates
from tieout.operators.reconcile import enrich
from tieout.policy import ANOMALY_QUANTILE, TOLERANCE
from tieout.reports.detail import flagged_detail
from tieout.reports.kpis import KPI_SCHEMA, kpis
from tieout.sinks.batches import BatchLog
from tieout.sinks.files import write_empty_partitions, write_partitioned
from tieout.sources.schemas import DAILY_FEEDS, LOAN_KEY
from tieout.sources.tables import read_tables
from tieout.workspace import resolve_output_folder, run_concurrently, scratch_scope

logger = logging.getLogger(__name__)

DATES_PER_STEP = 5


def build_daily_detail(
    extracts: Sequence[DataFrame],
    run_dates: Sequence[date],
    tolerance: float = TOLERANCE,
    quantile: float = ANOMALY_QUANTILE,
) -> DataFrame:
    """Build the detail report for each of ``run_dates`` from the origination, ledger and risk extracts."""
    filtered = (df.filter(F.col("run_date").isin(list(run_dates))) for df in extracts)
    return flagged_detail(
        enrich(*filtered, tolerance, within=["run_date"]), quantile, "run_date"
    )


def daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    tolerance: float = TOLERANCE,
    quantile: float = ANOMALY_QUANTILE,
) -> DataFrame:
    """Publish a snapshot of the detail report for one run date (by default, every date), and return all snapshots.

    Rerunning a date overwrites its partition, even if the new snapshot is empty, and leaves other dates unchanged.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/snapshots"
    extracts = read_tables(spark, data_dir, *DAILY_FEEDS)
    if run_date:
        extracts = [df.filter(F.col("run_date") == run_date) for df in extracts]
    *books, risk = extracts
    loan_dates, risk_dates = run_concurrently(
        spark,
        partial(collect_distinct_dates, *books),
        partial(collect_distinct_dates, risk),
    )
    with scratch_scope(spark):
        detail = build_daily_detail(extracts, loan_dates, tolerance, quantile)
        write_empty_partitions(
            detail,
            path,
            "run_date",
            set([run_date] if run_date else risk_dates) - set(loan_dates),
        )
        # Without the rebalance, every task would write a file for every date.
        rebalanced = (
            detail.hint("rebalance", "run_date") if len(loan_dates) > 1 else detail
        )
        snapshots = write_partitioned(rebalanced, path, "run_date", keep_others=True)
    result_columns = (
        "_merge",
        "difference",
        "abs_difference",
        "mismatch",
        "anomaly",
        "risk_mismatch_score",
    )
    return snapshots.select("run_date", *LOAN_KEY, "centrocosto", *result_columns)


def daily_backfill_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
    dates_per_step: int = DATES_PER_STEP,
    tolerance: float = TOLERANCE,
    quantile: float = ANOMALY_QUANTILE,
) -> DataFrame:
    """Backfill the KPI history for a range of run dates (by default, all dates), and return the full history.

    Each step commits the KPIs of a few dates as one batch, and that commit serves as their checkpoint.
    After an interruption, a restart processes only the uncommitted dates.
    """
    history = BatchLog(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/kpi_history",
        f"run_date date, {KPI_SCHEMA}",
    )
    extracts = read_tables(spark, data_dir, *DAILY_FEEDS)
    in_range = F.col("run_date").between(
        first_date or F.col("run_date"), last_date or F.col("run_date")
    )
    books = (df.filter(in_range) for df in extracts[:2])
    pending_dates = sorted(
        set(collect_distinct_dates(*books))
        - set(collect_distinct_dates(history.read()))
    )

    for start in range(0, len(pending_dates), dates_per_step):
        batch_dates = pending_dates[start : start + dates_per_step]
        with scratch_scope(spark):
            history.write(
                history.next_batch_id(),
                kpis(
                    build_daily_detail(extracts, batch_dates, tolerance, quantile),
                    "run_date",
                ),
            )
        logger.info(
            "KPI history complete for %s to %s", batch_dates[0], batch_dates[-1]
        )
    return history.read()
