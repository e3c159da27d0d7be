"""Track mismatch episodes: runs of consecutive changes during which a loan stayed out of tolerance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import exceeds_tolerance
from tieout.operators.changes import (
    CHANGE_ORDER,
    change_sort_key,
    filter_unseen_changes,
)
from tieout.operators.frames import union_by_name
from tieout.operators.joins import lookup
from tieout.operators.running_totals import running_totals
from tieout.policy import TOLERANCE
from tieout.sinks.keyed import KeyedLog, KeyedTable
from tieout.sources.schemas import LEDGER_CHANGES, LOAN_KEY
from tieout.sources.tables import stream_table
from tieout.streaming.gaps import build_approval_lookup, with_gap
from tieout.streaming.runner import run_stream
from tieout.workspace import resolve_output_folder, stage

_GAP_SCHEMA = "loanid bigint, clienteid bigint, changed_at timestamp_ntz, change_id bigint, gap decimal(19,2)"
EPISODE_SCHEMA = """
    first_change_id bigint, loanid bigint, clienteid bigint, opened_at timestamp_ntz, closed_at timestamp_ntz,
    num_changes bigint, max_abs_difference decimal(19,2)
"""


def find_episodes(changes: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Group deduplicated changes with a ``gap`` column into mismatch episodes (gaps and islands).

    All changes in an episode, including the closing one, have the same number of preceding in-tolerance changes.
    That count is computed as a running total, so even a hot key's history is distributed across tasks.
    """
    is_mismatch = exceeds_tolerance("gap", tolerance)
    with_close_counts = running_totals(
        changes.withColumn("closes", (~is_mismatch).cast("int")),
        CHANGE_ORDER,
        {"closes_so_far": "closes"},
        by=LOAN_KEY,
    )
    first_change = F.min(change_sort_key())
    return (
        with_close_counts.groupBy(
            *LOAN_KEY, (F.col("closes_so_far") - F.col("closes")).alias("closes_before")
        )
        .agg(
            first_change["change_id"].alias("first_change_id"),
            first_change["changed_at"].alias("opened_at"),
            F.max(F.when(~is_mismatch, F.col("changed_at"))).alias("closed_at"),
            F.count_if(is_mismatch).alias("num_changes"),
            F.max("gap").alias("max_abs_difference"),
        )
        .filter(F.col("num_changes") > 0)
        .drop("closes_before")
    )


def get_affected_history(
    history: DataFrame, new_changes: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the historical changes whose episodes ``new_changes`` may split, extend or close.

    A key's history is unaffected up to and including the last in-tolerance change that precedes all its new changes.
    """
    earliest_changes = new_changes.groupBy(*LOAN_KEY).agg(
        F.min(change_sort_key()).alias("earliest_arrival")
    )
    is_prior_close = ~exceeds_tolerance("gap", tolerance) & (
        change_sort_key() < F.col("earliest_arrival")
    )
    cutoffs = stage(
        lookup(history, earliest_changes, LOAN_KEY, "inner")
        .groupBy(*LOAN_KEY)
        .agg(F.max(F.when(is_prior_close, change_sort_key())).alias("settled_up_to"))
    )
    is_affected = F.isnull("settled_up_to") | (
        change_sort_key() > F.col("settled_up_to")
    )
    return (
        lookup(history, cutoffs, LOAN_KEY, "inner")
        .filter(is_affected)
        .select(*history.columns)
    )


def stream_mismatch_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = TOLERANCE,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track when each loan goes out of tolerance and when the mismatch is resolved, using the ledger change feed."""
    folder = f"{resolve_output_folder(spark, output_dir)}/mismatch_episodes"
    approvals = build_approval_lookup(spark, data_dir, folder)
    gap_log = KeyedLog(spark, f"{folder}/gaps", _GAP_SCHEMA, LOAN_KEY)
    episodes = KeyedTable(
        spark, f"{folder}/episodes", EPISODE_SCHEMA, ["first_change_id"]
    )

    def write_batch(batch_id: int, changes: DataFrame) -> None:
        history = gap_log.read(before=batch_id, only=changes)
        new_changes = stage(
            filter_unseen_changes(
                changes.drop("fecha", "centrocosto", "received_at"), history
            )
        )
        new_gaps = gap_log.append(batch_id, with_gap(new_changes, approvals))
        affected_history = (
            stage(get_affected_history(history, new_gaps, tolerance))
            if batch_id
            else history
        )
        stale_keys = affected_history.filter(
            exceeds_tolerance("gap", tolerance)
        ).select(F.col("change_id").alias("first_change_id"))
        episodes.replace(
            batch_id,
            find_episodes(union_by_name(new_gaps, affected_history), tolerance),
            cleared=stale_keys,
        )

    run_stream(
        stream_table(spark, data_dir, LEDGER_CHANGES, files_per_batch),
        write_batch,
        folder,
        interval,
    )
    return episodes.read()
