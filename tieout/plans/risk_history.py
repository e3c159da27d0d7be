"""A slowly changing dimension (SCD Type 2) history of each loan's risk metrics, merged from the daily extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import nan_to_null
from tieout.operators.calendar import collect_distinct_dates, with_adjacent_run_dates
from tieout.operators.frames import create_literal_df, union_by_name
from tieout.sinks.batches import BatchLog
from tieout.sinks.keyed import KeyedTable
from tieout.sources.schemas import DAILY_RISK
from tieout.sources.tables import read_table
from tieout.workspace import resolve_output_folder, scratch_scope, stage

_TRACKED_COLUMNS = ("pd", "lgd", "ead", "provision")
_VERSION_SCHEMA = """
    loanid bigint, valid_from date, valid_to date, pd double, lgd double, ead decimal(18,2), provision decimal(18,2)
"""


class RiskHistory:
    """An SCD Type 2 table with one row per range of consecutive run dates where a loan appears with the same metrics.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null while it is current.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._versions = KeyedTable(
            spark, f"{path}/versions", _VERSION_SCHEMA, ["loanid", "valid_from"]
        )
        # Commit log: a merge becomes visible once its dates are recorded here, after its versions are written.
        self._merged = BatchLog(spark, f"{path}/merged_dates", "run_date date")

    def read(self) -> DataFrame:
        return self._versions.read(before=self._merged.next_batch_id())

    def as_of(self, day: date) -> DataFrame:
        """Return the metrics from the latest run on or before ``day``, with the risk table's schema."""
        return (
            self.read()
            .filter(_is_valid_on(F.lit(day)))
            .select("loanid", *_TRACKED_COLUMNS)
        )

    def merge(self, extracts: DataFrame) -> None:
        """Merge the run dates that are not yet in the history, writing only the versions that change.

        If an extract arrives late, the runs after it are reconstructed from the stored versions and replayed.
        """
        merged_dates = collect_distinct_dates(self._merged.read())
        new_dates = sorted(set(collect_distinct_dates(extracts)) - set(merged_dates))
        if not new_dates:
            return
        replay_from = max(
            (day for day in merged_dates if day < new_dates[0]), default=new_dates[0]
        )
        replay_dates = [day for day in merged_dates if day >= replay_from]
        snapshots = _deduplicate_snapshots(
            extracts.filter(F.col("run_date").isin(new_dates))
        )

        batch_id = self._merged.next_batch_id()
        if replay_dates:
            affected = self.read().filter(
                F.isnull("valid_to") | (F.col("valid_to") > replay_from)
            )
            with scratch_scope(self.spark):
                existing = stage(affected)
                rebuilt = stage(
                    _versions(
                        union_by_name(
                            snapshots, _versions_to_snapshots(existing, replay_dates)
                        ),
                        sorted(replay_dates + new_dates),
                    )
                )
                self._versions.replace(
                    batch_id,
                    rebuilt.subtract(existing),
                    cleared=existing.subtract(rebuilt),
                )
        else:
            self._versions.replace(batch_id, _versions(snapshots, new_dates))
        self._merged.write(
            batch_id,
            create_literal_df(self.spark, zip(new_dates), "run_date date").coalesce(1),
        )


def risk_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the daily risk extracts into an SCD Type 2 history that supports point-in-time lookups."""
    history = RiskHistory(
        spark, f"{resolve_output_folder(spark, output_dir)}/risk_history"
    )
    history.merge(read_table(spark, data_dir, DAILY_RISK))
    return history.read()


def _is_valid_on(day: Column) -> Column:
    return (F.col("valid_from") <= day) & (
        F.isnull("valid_to") | (day < F.col("valid_to"))
    )


def _deduplicate_snapshots(extracts: DataFrame) -> DataFrame:
    """Return one snapshot per loan and run date, keeping the greatest metrics struct among duplicates."""
    return (
        nan_to_null(extracts.filter(F.isnotnull("loanid")))
        .groupBy("loanid", "run_date")
        .agg(F.max(F.struct(*_TRACKED_COLUMNS)).alias("figures"))
        .withColumn("since", F.col("run_date"))
    )


def _versions_to_snapshots(versions: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Explode versions into snapshots per run date. On the first date, ``since`` preserves ``valid_from``."""
    since = F.when(F.col("run_date") == run_dates[0], F.col("valid_from")).otherwise(
        F.col("run_date")
    )
    return versions.withColumn(
        "run_date", F.explode(F.filter(F.lit(list(run_dates)), _is_valid_on))
    ).select(
        "loanid",
        "run_date",
        F.struct(*_TRACKED_COLUMNS).alias("figures"),
        since.alias("since"),
    )


def _versions(snapshots: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    # A loan has one snapshot per run date, so the number of run dates bounds each window partition.
    loan_window = Window.partitionBy("loanid").orderBy("run_date")
    snapshot = F.struct("run_date", "figures")

    def is_same_version(adjacent_snapshot: Column, date_column: str) -> Column:
        return adjacent_snapshot.over(loan_window).eqNullSafe(
            F.struct(F.col(date_column).alias("run_date"), "figures")
        )

    return (
        with_adjacent_run_dates(snapshots, run_dates)
        .withColumns(
            {
                "is_first": ~is_same_version(F.lag(snapshot), "previous_date"),
                "is_last": ~is_same_version(F.lead(snapshot), "next_date"),
            }
        )
        .withColumn(
            "valid_from",
            F.max(F.when(F.col("is_first"), F.col("since"))).over(loan_window),
        )
        .filter("is_last")
        .select(
            "loanid", "valid_from", F.col("next_date").alias("valid_to"), "figures.*"
        )
    )
