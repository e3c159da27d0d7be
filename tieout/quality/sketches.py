"""Volume monitors built on fixed-size sketches, for when an exact count is not worth a full shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.operators.calendar import collect_distinct_dates
from tieout.sinks.keyed import KeyedTable
from tieout.sources.incremental import read_new_deliveries
from tieout.sources.schemas import DAILY_LEDGER, LEDGER
from tieout.sources.tables import read_table
from tieout.workspace import resolve_output_folder, scratch_scope

HEAVY_HITTER_SHARE = 0.002
_MERGE_SHARDS = 512

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_LOG2_REGISTERS = 14
_SKETCH_SCHEMA = (
    "run_date date, centrocosto string, num_rows bigint, loans binary, customers binary"
)


def find_heavy_hitter_loans(
    ledger: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return every loan id with more than ``share`` of the ledger's rows, and none with less than half of that.

    A single scan builds a frequent-items sketch whose count error is at most 3.5 * rows / counters.
    With 20 / ``share`` counters that is under 0.25 * ``share`` of the rows, so the threshold is 0.75 * ``share``.
    """
    num_counters = math.ceil(20 / share)
    top_k = math.ceil(2 / share)
    # Merge the per-task sketches in two stages so that no single task has to combine all of them.
    shards = (
        ledger.filter(F.isnotnull("loanid"))
        .withColumn("shard", F.spark_partition_id() % _MERGE_SHARDS)
        .groupBy("shard")
        .agg(
            F.expr(f"approx_top_k_accumulate(loanid, {num_counters})").alias("sketch"),
            F.count("*").alias("num_rows"),
        )
    )
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        # Group by a constant to handle empty input, because combining zero sketches raises an error.
        shards.groupBy(F.lit(LEDGER))
        .agg(top_items.alias("heaviest"), F.sum("num_rows").alias("total_rows"))
        .select(F.inline("heaviest").alias("loanid", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") > 0.75 * share * F.col("total_rows"))
    )


def frequent_ledger_loans(
    spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Cheaply detect heavy-hitter loan ids in the ledger that would dominate the reconciliation's totals."""
    return find_heavy_hitter_loans(read_table(spark, data_dir, LEDGER), share)


def build_hll_sketches(daily_ledger: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of loan and customer ids per run date and cost centre."""
    return daily_ledger.groupBy("run_date", "centrocosto").agg(
        F.count("*").alias("num_rows"),
        F.hll_sketch_agg("loanid", _LOG2_REGISTERS).alias("loans"),
        F.hll_sketch_agg("clienteid", _LOG2_REGISTERS).alias("customers"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts using only the sketches."""
    cumulative_window = Window.partitionBy("centrocosto").orderBy("run_date")

    def estimate(sketch: Column) -> Column:
        # An unmerged sketch's estimate depends on row order; a self-union makes it order-independent.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    merged = sketches.withColumns(
        {
            f"{name}_to_date": F.hll_union_agg(name).over(cumulative_window)
            for name in ("loans", "customers")
        }
    )
    return merged.withColumns(
        {
            name: estimate(F.col(name))
            for name, dtype in merged.dtypes
            if dtype == "binary"
        }
    )


def approx_distinct_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct loans and customers per cost centre.

    The sketches are persisted. Later runs rebuild them only for run dates that occur in new or changed files, so
    a date may be delivered in parts or redelivered.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/distinct_sketches"
    sketch_table = KeyedTable(spark, path, _SKETCH_SCHEMA, ["run_date"])
    with scratch_scope(spark), read_new_deliveries(
        spark, data_dir, DAILY_LEDGER, f"{path}/sketched_files"
    ) as new_rows:
        if run_dates := collect_distinct_dates(new_rows):
            extracts = read_table(spark, data_dir, DAILY_LEDGER).filter(
                F.col("run_date").isin(run_dates)
            )
            sketch_table.replace(
                sketch_table.next_batch_id(), build_hll_sketches(extracts)
            )
    return estimate_distinct_counts(sketch_table.read())
