"""Incrementally join the approval and ledger entry streams.

Each micro-batch joins new approvals to all entries received so far, and new entries to approvals from earlier
batches. Each matched pair is therefore emitted exactly once, in the batch where its second record arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import integer_divide
from tieout.operators.frames import union_by_name
from tieout.operators.joins import skew_join, lookup
from tieout.operators.reconcile import compare_amounts
from tieout.policy import BOOKING_DAYS, TOLERANCE
from tieout.sinks.batches import BatchLog
from tieout.sinks.keyed import KeyedLog, KeyedTable
from tieout.sources.schemas import LEDGER, LOAN_KEY, ORIGINATION
from tieout.sources.tables import stream_table
from tieout.streaming.runner import run_stream
from tieout.workspace import resolve_output_folder, run_concurrently, stage

_APPROVAL_SCHEMA = "loanid bigint, clienteid bigint, fechadesembolso date, importeaprobado decimal(18,2)"
_ENTRY_SCHEMA = (
    "loanid bigint, clienteid bigint, fecha date, saldocontable decimal(18,2)"
)
MATCH_SCHEMA = f"{_APPROVAL_SCHEMA}, fecha date, saldocontable decimal(18,2), booked boolean, mismatch boolean"
# Approvals that share this key match the same entries, so they have the same booking status.
_APPROVAL_KEY = (*LOAN_KEY, "fechadesembolso")


def match_booked_approvals(
    approvals: DataFrame,
    entries: DataFrame,
    tolerance: float = TOLERANCE,
    booking_days: int = BOOKING_DAYS,
) -> DataFrame:
    """Join each approval to all ledger entries with the same loan key dated within the booking window.

    The join key includes a date bucket, so rows of a hot key that are years apart are never compared.
    """

    def to_date_bucket(date_col: Column) -> Column:
        return integer_divide(F.unix_date(date_col), booking_days + 1)

    disbursed_on = F.col("fechadesembolso")
    bucketed_approvals = approvals.withColumn(
        "period",
        F.explode(
            F.sequence(
                to_date_bucket(disbursed_on),
                to_date_bucket(disbursed_on + booking_days),
            )
        ),
    )
    bucketed_entries = entries.filter(F.isnotnull("fecha")).withColumn(
        "period", to_date_bucket(F.col("fecha"))
    )
    in_booking_window = F.datediff("fecha", disbursed_on).between(0, booking_days)
    matches = skew_join(
        bucketed_approvals, bucketed_entries, [*LOAN_KEY, "period"]
    ).filter(in_booking_window)
    return compare_amounts(matches, tolerance).withColumn("booked", F.lit(True))


def find_unbooked_approvals(
    approvals: DataFrame, matches: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the approvals that are still unmatched, with the same schema as ``matches``."""
    unmatched = lookup(
        approvals, matches.select(*_APPROVAL_KEY).distinct(), _APPROVAL_KEY, "anti"
    )
    return (
        compare_amounts(unmatched.to(matches.schema), tolerance)
        .withColumn("booked", F.lit(False))
        .to(matches.schema)
    )


def open_unbooked_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the table of approvals with no matching ledger entry yet. It is safe to read while the stream runs."""
    return KeyedTable(
        spark, f"{output_dir}/booking_match/unbooked", MATCH_SCHEMA, _APPROVAL_KEY
    )


def stream_booking_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = TOLERANCE,
    booking_days: int = BOOKING_DAYS,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Match the approval and ledger entry streams, and report loans not booked within the booking window.

    Each micro-batch appends its new matches, upserts unmatched approvals into the unbooked table (see
    ``open_unbooked_table``), and deletes those that are now booked, however late the entry arrived.
    """
    output_root = resolve_output_folder(spark, output_dir)
    folder = f"{output_root}/booking_match"
    unbooked = open_unbooked_table(spark, output_root)
    approvals = KeyedLog(spark, f"{folder}/approvals", _APPROVAL_SCHEMA, LOAN_KEY)
    entries = KeyedLog(spark, f"{folder}/entries", _ENTRY_SCHEMA, LOAN_KEY)
    matches = BatchLog(spark, f"{folder}/pairs", MATCH_SCHEMA)

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        new_approvals, new_entries = run_concurrently(
            spark,
            lambda: approvals.append(
                batch_id, batch_df.filter(F.col("book") == ORIGINATION)
            ),
            lambda: entries.append(batch_id, batch_df.filter(F.col("book") == LEDGER)),
        )
        # Look up keys in earlier batches only. Stage the results because the joins read them more than once.
        prior_entries, prior_approvals, prior_unbooked = run_concurrently(
            spark,
            lambda: stage(entries.read(batch_id, only=new_approvals)),
            lambda: stage(approvals.read(batch_id, only=new_entries)),
            lambda: stage(
                unbooked.read(batch_id, only=new_approvals).select(
                    *new_approvals.columns
                )
            ),
        )
        new_matches = union_by_name(
            match_booked_approvals(
                new_approvals,
                union_by_name(new_entries, prior_entries),
                tolerance,
                booking_days,
            ),
            match_booked_approvals(
                prior_approvals, new_entries, tolerance, booking_days
            ),
        )
        new_matches = matches.write(batch_id, new_matches)
        candidate_approvals = union_by_name(new_approvals, prior_unbooked)
        newly_booked = unbooked.read(batch_id, only=new_matches)
        unbooked.replace(
            batch_id,
            find_unbooked_approvals(candidate_approvals, new_matches, tolerance),
            cleared=newly_booked,
        )

    streams = (
        stream_table(spark, data_dir, feed, files_per_batch).withColumn(
            "book", F.lit(feed)
        )
        for feed in (ORIGINATION, LEDGER)
    )
    run_stream(union_by_name(*streams), write_batch, folder, interval)
    return union_by_name(matches.read(), unbooked.read())
