"""Ingest raw CSV extracts. Invalid lines are quarantined with a rejection reason and never fail the load."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.frames import union_by_name
from tieout.operators.reconcile import enrich
from tieout.policy import TOLERANCE
from tieout.reports.concentration import CENTER, center_summary, tally
from tieout.sinks.files import write_csv, write_parquet, write_tables_by_value
from tieout.sources.extract_lines import (
    ACCEPTED,
    OUTCOME,
    QUARANTINE,
    get_accepted_rows,
    is_rejected,
    compute_control_totals,
    parse_feed,
    get_rejected_lines,
)
from tieout.sources.schemas import (
    EXTRACT_LINES,
    FEEDS,
    LEDGER,
    ORIGINATION,
    RISK,
    SCHEMAS,
)
from tieout.sources.tables import read_table
from tieout.workspace import resolve_output_folder, run_concurrently


class LoadResult(NamedTuple):
    """The outputs of loading one feed, read back from storage."""

    accepted: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def load_feed(lines: DataFrame, feed: str, folder: str) -> LoadResult:
    """Write the typed rows to ``<feed>/outcome=ok`` and the rejected lines to ``<feed>/outcome=quarantine``.

    Each line is parsed and written once, in a single pass that overwrites any previous load. Control totals go to
    ``line_counts/<feed>``. Once all three feeds are loaded, the folder can serve as the ``data_dir`` of other jobs.
    """
    status = F.col("status")
    classified = parse_feed(lines, feed).withColumns(
        {
            "reason": F.when(is_rejected(), status),
            OUTCOME: F.when(is_rejected(), QUARANTINE).otherwise(status),
        }
    )
    written = write_tables_by_value(
        classified.drop("status"), f"{folder}/{feed}", OUTCOME, (ACCEPTED, QUARANTINE)
    )
    parsed = written.withColumn("status", F.coalesce("reason", OUTCOME))
    return LoadResult(
        get_accepted_rows(parsed.filter(F.col(OUTCOME) == ACCEPTED), feed),
        get_rejected_lines(parsed.filter(F.col(OUTCOME) == QUARANTINE)),
        write_csv(compute_control_totals(parsed, feed), f"{folder}/line_counts/{feed}"),
    )


def load_origination_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw origination lines into a typed table, and return each line's status."""
    return _load_with_status(spark, data_dir, output_dir, ORIGINATION)


def load_ledger_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw ledger lines into a typed table, and return each line's status."""
    return _load_with_status(spark, data_dir, output_dir, LEDGER)


def load_risk_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw risk lines into a typed table, and return each line's status."""
    return _load_with_status(spark, data_dir, output_dir, RISK)


def raw_extract_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Load all raw feeds, write the reconciliation of the accepted rows, and return its summary by cost centre.

    Each reconciled row keeps the ids of its source lines.
    """
    lines = read_table(spark, data_dir, EXTRACT_LINES)
    folder = resolve_output_folder(spark, output_dir)
    origination, ledger, risk = run_concurrently(
        spark, *(partial(load_feed, lines, feed, folder) for feed in FEEDS)
    )
    enriched = enrich(
        origination.accepted,
        ledger.accepted,
        risk.accepted.withColumnRenamed("line_id", "line_id_risk"),
        tolerance,
    )
    reconciled = write_parquet(enriched, f"{folder}/reconciled")
    return write_csv(
        center_summary(tally(reconciled, CENTER)), f"{folder}/summary_metrics"
    )


def _load_with_status(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: str
) -> DataFrame:
    result = load_feed(
        read_table(spark, data_dir, EXTRACT_LINES),
        feed,
        resolve_output_folder(spark, output_dir),
    )
    statuses = union_by_name(
        result.accepted.withColumn("status", F.lit(ACCEPTED)),
        result.quarantine.withColumnRenamed("reason", "status"),
    )
    return statuses.select("line_id", "status", *SCHEMAS[feed].names)
