"""The journal of adjusting entries that holds open mismatches in a suspense account until the books agree."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero
from tieout.operators.calendar import group_with_previous_run, collect_distinct_dates
from tieout.operators.frames import create_literal_df, union_by_name
from tieout.operators.reconcile import compare_amounts
from tieout.policy import TOLERANCE
from tieout.sinks.batches import BatchLog
from tieout.sinks.keyed import KeyedTable
from tieout.sources.schemas import DAILY_LEDGER, DAILY_ORIGINATION, LOAN_KEY
from tieout.sources.tables import read_tables
from tieout.workspace import resolve_output_folder, scratch_scope

JOURNAL_SCHEMA = """
    run_date date, loanid bigint, clienteid bigint, centrocosto string, amount decimal(20,2),
    suspense_balance decimal(19,2)
"""


def build_adjusting_entries(
    daily_origination: DataFrame,
    daily_ledger: DataFrame,
    run_dates: Sequence[date],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the changes in suspense balance per key and cost centre between consecutive ``run_dates``.

    The balance is the difference between the key's latest approval and its latest ledger row, if that is a
    mismatch, and is posted to that row's cost centre. A mismatch that is corrected, disappears or moves is reversed.
    """
    approval = F.struct("fechadesembolso", "importeaprobado").alias("approval")
    entry = F.struct("fecha", "saldocontable", "centrocosto").alias("entry")
    combined = union_by_name(
        daily_origination.select("run_date", *LOAN_KEY, approval),
        daily_ledger.select("run_date", *LOAN_KEY, entry),
    ).filter(F.col("run_date").isin(list(run_dates)))
    latest = combined.groupBy("run_date", *LOAN_KEY).agg(
        F.max("approval").alias("approval"), F.max("entry").alias("entry")
    )
    balances = compare_amounts(
        latest.select("*", "approval.*", "entry.*"), tolerance
    ).filter("mismatch")
    previous_balance = or_zero(F.max("before"))
    current_balance = or_zero(F.max("after"))
    return (
        group_with_previous_run(
            balances, [*LOAN_KEY, "centrocosto"], F.col("difference"), run_dates
        )
        .agg(
            (current_balance - previous_balance).alias("amount"),
            current_balance.alias("suspense_balance"),
        )
        .filter(F.col("amount") != 0)
    )


def suspense_journal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Post adjusting entries for the run dates not yet in the stored journal, and return the whole journal.

    Posted dates are left unchanged, except that the date after a late arrival is restated to keep balances consistent.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/suspense_journal"
    journal = KeyedTable(spark, f"{folder}/entries", JOURNAL_SCHEMA, ["run_date"])
    # Entries become visible once their dates are recorded here.
    commit_log = BatchLog(spark, f"{folder}/posted_dates", "run_date date")
    books = read_tables(spark, data_dir, DAILY_ORIGINATION, DAILY_LEDGER)
    run_dates = collect_distinct_dates(*books)

    if new_dates := set(run_dates) - set(collect_distinct_dates(commit_log.read())):
        date_pairs = [
            pair
            for pair in zip([None, *run_dates], run_dates)
            if new_dates.intersection(pair)
        ]
        dates_to_post = [day for _, day in date_pairs]
        dates_to_read = sorted({day for pair in date_pairs for day in pair if day})
        entries = build_adjusting_entries(*books, dates_to_read, tolerance).filter(
            F.col("run_date").isin(dates_to_post)
        )
        dates_df = create_literal_df(spark, zip(dates_to_post), "run_date date")
        batch_id = commit_log.next_batch_id()
        with scratch_scope(spark):
            journal.replace(batch_id, entries, cleared=dates_df)
        commit_log.write(batch_id, dates_df.coalesce(1))
    return journal.read(before=commit_log.next_batch_id())
