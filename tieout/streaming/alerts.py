"""Alerts on ledger changes that put a loan out of tolerance."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.changes import is_delete, filter_unseen_changes
from tieout.operators.joins import skew_join
from tieout.operators.reconcile import attach_risk, compare_amounts, with_risk_score
from tieout.policy import TOLERANCE
from tieout.sinks.batches import BatchLog
from tieout.sources.incremental import LookupTable
from tieout.sources.schemas import LEDGER_CHANGES, LOAN_KEY, RISK, SCHEMAS
from tieout.sources.tables import stream_table
from tieout.streaming.gaps import build_approval_lookup
from tieout.streaming.runner import run_stream
from tieout.workspace import resolve_output_folder, run_concurrently, stage

ALERT_SCHEMA = """
    change_id bigint, loanid bigint, clienteid bigint, centrocosto string, changed_at timestamp_ntz,
    abs_difference decimal(19,2), risk_mismatch_score double
"""


def build_alerts(
    changes: DataFrame,
    approvals: DataFrame,
    ratings: DataFrame,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Join balance changes to their approvals and ratings, and return the mismatches with a risk score."""
    approvals, ratings = run_concurrently(
        changes.sparkSession, partial(stage, approvals), partial(stage, ratings)
    )
    mismatches = compare_amounts(
        skew_join(changes, approvals, LOAN_KEY, "left"), tolerance
    ).filter("mismatch")
    return with_risk_score(attach_risk(mismatches, ratings))


def stream_mismatch_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = TOLERANCE,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append a risk-scored alert as soon as a ledger change puts a loan out of tolerance."""
    folder = f"{resolve_output_folder(spark, output_dir)}/mismatch_alerts"
    change_log = BatchLog(spark, f"{folder}/journal", SCHEMAS[LEDGER_CHANGES])
    alerts = BatchLog(spark, f"{folder}/alerts", ALERT_SCHEMA)
    approvals = build_approval_lookup(spark, data_dir, folder)
    ratings = LookupTable(spark, data_dir, RISK, ["loanid"], ["pd", "lgd"], folder)

    def write_batch(batch_id: int, changes: DataFrame) -> None:
        new_changes = change_log.write(
            batch_id, filter_unseen_changes(changes, change_log.read(before=batch_id))
        )
        alerts.write(
            batch_id,
            build_alerts(
                new_changes,
                approvals.rows_for(new_changes),
                ratings.rows_for(new_changes),
                tolerance,
            ),
        )

    new_balances = stream_table(
        spark, data_dir, LEDGER_CHANGES, files_per_batch
    ).filter(~is_delete())
    run_stream(new_balances, write_batch, folder, interval)
    return alerts.read()
