"""Change data capture (CDC) from consecutive full snapshots of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import total
from tieout.operators.calendar import group_with_previous_run, collect_distinct_dates
from tieout.sources.schemas import DAILY_LEDGER, LEDGER, LOAN_KEY, SCHEMAS
from tieout.sources.tables import read_table


def diff_extracts(daily_ledger_df: DataFrame) -> DataFrame:
    """Return one row per run date and loan key whose rows changed since the previous run.

    Duplicates are significant and row order is ignored. Comparing the count of each distinct row is exact
    and avoids collecting all of a key's rows in one partition.
    """
    run_dates = collect_distinct_dates(daily_ledger_df)
    ledger_cols = SCHEMAS[LEDGER].names
    before, after = F.col("before"), F.col("after")
    change_kind = F.when(F.sum(before) == 0, "inserted").when(
        F.sum(after) == 0, "deleted"
    )
    return (
        group_with_previous_run(daily_ledger_df, ledger_cols, F.lit(True), run_dates)
        .agg(F.count(before).alias("before"), F.count(after).alias("after"))
        .filter(F.col("run_date").isin(run_dates[1:]))
        .groupBy("run_date", *LOAN_KEY)
        .agg(
            change_kind.when(F.bool_or(before != after), "updated").alias(
                "change_kind"
            ),
            F.sum(before).alias("rows_before"),
            F.sum(after).alias("rows_after"),
            total((after - before) * F.col("saldocontable")).alias("balance_change"),
        )
        .filter(F.isnotnull("change_kind"))
    )


def daily_ledger_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify loans inserted, deleted or updated between consecutive ledger snapshots."""
    return diff_extracts(read_table(spark, data_dir, DAILY_LEDGER))
