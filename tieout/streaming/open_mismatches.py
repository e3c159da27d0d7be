"""Maintain a streaming summary of currently open mismatches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import exceeds_tolerance, total
from tieout.operators.changes import is_delete, filter_unapplied_changes
from tieout.operators.frames import union_by_name
from tieout.policy import TOLERANCE
from tieout.sinks.batches import BatchLog
from tieout.sinks.keyed import KeyedTable
from tieout.sources.schemas import LEDGER_CHANGES, LOAN_KEY
from tieout.sources.tables import stream_table
from tieout.streaming.gaps import build_approval_lookup, with_gap
from tieout.streaming.runner import run_stream
from tieout.workspace import resolve_output_folder, stage

_POSITION_SCHEMA = """
    loanid bigint, clienteid bigint, changed_at timestamp_ntz, change_id bigint, op string, centrocosto string,
    gap decimal(19,2)
"""
SUMMARY_SCHEMA = "centrocosto string, num_keys bigint, num_mismatches bigint, total_abs_difference decimal(38,2)"


def adjust_summary(
    summary: DataFrame,
    old_positions: DataFrame,
    new_positions: DataFrame,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Update the summary incrementally by subtracting ``old_positions`` and adding ``new_positions``."""

    def compute_deltas(positions: DataFrame, sign: int) -> DataFrame:
        return positions.filter(~is_delete()).select(
            "centrocosto",
            F.lit(sign).alias("num_keys"),
            (sign * exceeds_tolerance("gap", tolerance).cast("int")).alias(
                "num_mismatches"
            ),
            (sign * F.col("gap")).alias("total_abs_difference"),
        )

    return (
        union_by_name(
            summary, compute_deltas(old_positions, -1), compute_deltas(new_positions, 1)
        )
        .groupBy("centrocosto")
        .agg(
            F.sum("num_keys").alias("num_keys"),
            F.sum("num_mismatches").alias("num_mismatches"),
            total("total_abs_difference").alias("total_abs_difference"),
        )
        .filter(F.col("num_keys") > 0)
    )


def stream_open_mismatches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = TOLERANCE,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the count and amount of open mismatches per cost centre for loans seen in the change feed.

    Each key's current position is persisted, so a micro-batch updates the summary using only its changed keys.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/open_mismatches"
    positions = KeyedTable(spark, f"{folder}/positions", _POSITION_SCHEMA, LOAN_KEY)
    summaries = BatchLog(spark, f"{folder}/summary", SUMMARY_SCHEMA)
    approvals = build_approval_lookup(spark, data_dir, folder)

    def write_batch(batch_id: int, changes: DataFrame) -> None:
        new_changes = filter_unapplied_changes(
            changes, partial(positions.read_versions, before=batch_id)
        )
        new_positions = stage(with_gap(new_changes, approvals))
        old_positions = positions.read(before=batch_id, only=new_positions)
        summaries.write(
            batch_id,
            adjust_summary(
                summaries.read_last(before=batch_id),
                old_positions,
                new_positions,
                tolerance,
            ),
        )
        positions.replace(batch_id, new_positions)

    run_stream(
        stream_table(spark, data_dir, LEDGER_CHANGES, files_per_batch),
        write_batch,
        folder,
        interval,
    )
    return summaries.read_last()
