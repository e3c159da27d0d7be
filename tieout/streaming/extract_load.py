"""Streaming ingestion of raw CSV extract lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.frames import sum_by, union_by_name
from tieout.sinks.batches import BatchLog
from tieout.sources.extract_lines import (
    get_accepted_rows,
    compute_control_totals,
    parse_feed,
    get_rejected_lines,
)
from tieout.sources.schemas import EXTRACT_LINES, FEEDS, SCHEMAS
from tieout.sources.tables import stream_table
from tieout.streaming.runner import run_stream
from tieout.workspace import resolve_output_folder, run_concurrently, stage

QUARANTINE_SCHEMA = "line_id bigint, feed string, file_name string, raw_line string, reason string, detail string"
CONTROL_SCHEMA = """
    feed string, file_name string, num_loaded bigint, num_rejected bigint, num_empty bigint, total_amount decimal(38,2)
"""


class FeedLoader:
    """Parse one feed's lines and append the results to its accepted, quarantine and control totals tables."""

    def __init__(self, spark: SparkSession, folder: str, feed: str) -> None:
        self.spark = spark
        self.feed = feed
        self.accepted = BatchLog(
            spark, f"{folder}/{feed}", f"line_id bigint, {SCHEMAS[feed].toDDL()}"
        )
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine/{feed}", QUARANTINE_SCHEMA
        )
        self.controls = BatchLog(spark, f"{folder}/line_counts/{feed}", CONTROL_SCHEMA)

    def write_batch(self, batch_id: int, lines: DataFrame) -> None:
        parsed_df = stage(parse_feed(lines, self.feed))
        run_concurrently(
            self.spark,
            lambda: self.accepted.write(
                batch_id, get_accepted_rows(parsed_df, self.feed)
            ),
            lambda: self.quarantine.write(batch_id, get_rejected_lines(parsed_df)),
            lambda: self.controls.write(
                batch_id, compute_control_totals(parsed_df, self.feed, "file_name")
            ),
        )


def stream_extract_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest extract lines exactly once as they arrive, and return the control totals for each file."""
    folder = f"{resolve_output_folder(spark, output_dir)}/extract_load"
    loaders = [FeedLoader(spark, folder, feed) for feed in FEEDS]

    def write_batch(batch_id: int, lines: DataFrame) -> None:
        run_concurrently(
            spark, *(partial(loader.write_batch, batch_id, lines) for loader in loaders)
        )

    run_stream(
        stream_table(spark, data_dir, EXTRACT_LINES, files_per_batch),
        write_batch,
        folder,
        interval,
    )
    # A file's lines may span several micro-batches, so sum the per-batch control totals.
    return sum_by(
        union_by_name(*(loader.controls.read() for loader in loaders)),
        "feed",
        "file_name",
    )
