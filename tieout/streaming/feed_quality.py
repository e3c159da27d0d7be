"""Streaming data quality metrics for the ledger change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.changes import is_delete, filter_unseen_changes
from tieout.operators.frames import sum_by, union_by_name
from tieout.sinks.batches import BatchLog
from tieout.sinks.keyed import KeyedTable
from tieout.sources.schemas import LEDGER_CHANGES, SCHEMAS
from tieout.sources.tables import stream_table
from tieout.streaming.runner import run_stream
from tieout.workspace import resolve_output_folder

_GROUP_KEYS = ("change_date", "centrocosto")
QUALITY_SCHEMA = """
    change_date date, centrocosto string, num_changes bigint, num_deletes bigint, num_negative_saldo bigint,
    num_missing_saldo bigint, num_late bigint
"""


def compute_daily_quality(changes: DataFrame) -> DataFrame:
    """Aggregate deduplicated changes into data quality counts by change date and cost centre."""
    change_date = F.to_date("changed_at")
    return changes.groupBy(change_date.alias("change_date"), "centrocosto").agg(
        F.count("*").alias("num_changes"),
        F.count_if(is_delete()).alias("num_deletes"),
        F.count_if(~is_delete() & (F.col("saldocontable") < 0)).alias(
            "num_negative_saldo"
        ),
        F.count_if(~is_delete() & F.isnull("saldocontable")).alias("num_missing_saldo"),
        F.count_if(F.to_date("received_at") > change_date).alias("num_late"),
    )


def stream_center_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor the ledger feed per day and cost centre for negative balances, missing balances and late arrivals."""
    folder = f"{resolve_output_folder(spark, output_dir)}/center_daily_quality"
    change_log = BatchLog(spark, f"{folder}/journal", SCHEMAS[LEDGER_CHANGES])
    counts = KeyedTable(spark, f"{folder}/counts", QUALITY_SCHEMA, _GROUP_KEYS)

    def write_batch(batch_id: int, changes: DataFrame) -> None:
        batch_counts = compute_daily_quality(
            change_log.write(
                batch_id,
                filter_unseen_changes(changes, change_log.read(before=batch_id)),
            )
        )
        counts.replace(
            batch_id,
            sum_by(
                union_by_name(
                    counts.read(before=batch_id, only=batch_counts), batch_counts
                ),
                *_GROUP_KEYS,
            ),
        )

    run_stream(
        stream_table(spark, data_dir, LEDGER_CHANGES, files_per_batch),
        write_batch,
        folder,
        interval,
    )
    return counts.read()
