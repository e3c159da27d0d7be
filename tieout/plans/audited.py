"""Daily refresh of a published table, using only extracts that pass completeness checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import total
from tieout.operators.frames import create_literal_df, union_by_name
from tieout.operators.reconcile import enrich
from tieout.policy import TOLERANCE
from tieout.quality.deliveries import MAX_ROW_COUNT_CHANGE
from tieout.sinks.files import set_table_location, write_parquet
from tieout.sinks.keyed import KeyedTable
from tieout.sources.schemas import DAILY_FEEDS, FEEDS
from tieout.sources.tables import read_tables
from tieout.workspace import list_paths, resolve_output_folder, scratch_scope

logger = logging.getLogger(__name__)

AUDITED_TABLE = "audited_loans"

_LOG_SCHEMA = """
    run_date date, feed_rows array<bigint>, fingerprint string, failed_feeds string, published_date date,
    num_rows bigint, num_mismatches bigint, total_abs_difference decimal(38,2)
"""


class _AuditLogEntry(NamedTuple):
    """Audit record for one run date: input statistics and the state of the published table after the run."""

    run_date: date
    feed_rows: list[int]
    fingerprint: str
    failed_feeds: str
    published_date: date | None = None
    num_rows: int | None = None
    num_mismatches: int | None = None
    total_abs_difference: Decimal | None = None


def daily_audited_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    table: str = AUDITED_TABLE,
    tolerance: float = TOLERANCE,
    max_change: float = MAX_ROW_COUNT_CHANGE,
) -> DataFrame:
    """Validate and publish one run date (by default, all dates in order), and return the full audit log.

    A feed fails validation if it is empty, or if its row count has changed by more than ``max_change`` since the
    last accepted date. Each accepted date is written to its own folder before the catalog table is repointed to it,
    so a rejected or failed run leaves readers on the last good version. Rerunning an earlier date never rolls the
    table back.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/{table}"
    audit_log = KeyedTable(spark, f"{folder}/log", _LOG_SCHEMA, ["run_date"])
    entries = {row.run_date: _AuditLogEntry(*row) for row in audit_log.read().collect()}
    extracts = read_tables(spark, data_dir, *DAILY_FEEDS)

    def publish(day: date, fingerprint: str) -> tuple:
        path = f"{folder}/versions/{day}-{fingerprint}"
        if not list_paths(spark, f"{path}/_SUCCESS"):
            day_extracts = (df.filter(F.col("run_date") == day) for df in extracts)
            write_parquet(enrich(*day_extracts, tolerance, within=["run_date"]), path)
        is_latest = all(
            other.run_date <= day or other.failed_feeds for other in entries.values()
        )
        version_df = (
            set_table_location(spark, table, path)
            if is_latest
            else spark.read.parquet(path)
        )
        return version_df.select(
            F.max("run_date"),
            F.count("*"),
            F.count_if("mismatch"),
            total("abs_difference"),
        ).first()

    for day, row_counts, fingerprint in _summarize_deliveries(extracts, run_date):
        last_accepted = max(
            (e for e in entries.values() if e.run_date < day and not e.failed_feeds),
            default=None,
        )
        baseline_counts = last_accepted.feed_rows if last_accepted else row_counts
        failed_feeds = ",".join(
            feed
            for feed, row_count, baseline in zip(FEEDS, row_counts, baseline_counts)
            if row_count == 0
            or abs(row_count - baseline) > baseline * Decimal(str(max_change))
        )
        with scratch_scope(spark):
            published_stats = (
                (last_accepted[-4:] if last_accepted else ())
                if failed_feeds
                else publish(day, fingerprint)
            )
            entry = _AuditLogEntry(
                day, row_counts, fingerprint, failed_feeds, *published_stats
            )
            if entry != entries.get(day):
                audit_log.replace(
                    audit_log.next_batch_id(),
                    create_literal_df(spark, [entry], _LOG_SCHEMA),
                )
        entries[day] = entry
        logger.info(
            "%s: %s",
            day,
            f"held back for {failed_feeds}" if failed_feeds else "accepted",
        )
    return audit_log.read().drop("feed_rows", "fingerprint")


def _summarize_deliveries(
    extracts: Sequence[DataFrame], run_date: date | None
) -> list[tuple[date, list[int], str]]:
    """Return per-feed row counts and a fingerprint of all rows, for one run date or for all dates in order."""
    hashed = (df.select("run_date", F.xxhash64("*").alias("hash")) for df in extracts)
    row_hashes = union_by_name(
        *(df.withColumn("feed", F.lit(feed)) for feed, df in zip(FEEDS, hashed))
    )
    if run_date:
        row_hashes = row_hashes.filter(F.col("run_date") == run_date)
    summary = row_hashes.groupBy("run_date").agg(
        F.array(*(F.count_if(F.col("feed") == feed) for feed in FEEDS)),
        F.hex(F.xxhash64(F.sum(F.col("hash").cast("decimal(20,0)")))),
    )
    return sorted(map(tuple, summary.collect())) or (
        [(run_date, [0] * len(FEEDS), "")] if run_date else []
    )
