"""Running totals over groups of any size.

A window function processes a whole group in one task. Here the rows are range-partitioned into blocks,
running totals are computed per block, and a group that spans blocks is offset by its sum in the preceding ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero
from tieout.operators.joins import equi_join
from tieout.workspace import stage

BLOCK_COLUMN = "_block"
_GLOBAL_GROUP_COLUMN = "_whole"


def assign_ordered_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition the rows into blocks of similar size, numbered in sort order in ``_block``.

    Spark samples the data to choose partition boundaries, so the result is staged to keep block assignments stable.
    """
    return stage(
        df.repartitionByRange(*order_by).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each ``name: column`` in ``sums``, add the column's running total per group, including the current row.

    ``order_by`` must be unique within a group. Aggregate ties first, which also keeps blocks balanced.
    """
    if not by:
        return running_totals(
            df.withColumn(_GLOBAL_GROUP_COLUMN, F.lit(True)),
            order_by,
            sums,
            [_GLOBAL_GROUP_COLUMN],
        ).drop(_GLOBAL_GROUP_COLUMN)

    blocks = assign_ordered_blocks(df, *by, *order_by)
    preceding_blocks = (
        Window.partitionBy(*by)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only the first group in a block can start in an earlier block, so at most one row per block is broadcast.
    offsets = (
        blocks.groupBy(BLOCK_COLUMN, *by)
        .agg(*(F.sum(column).alias(name) for name, column in sums.items()))
        .select(
            BLOCK_COLUMN,
            *by,
            F.count(BLOCK_COLUMN).over(preceding_blocks).alias("_earlier_blocks"),
            F.struct(
                *(F.sum(name).over(preceding_blocks).alias(name) for name in sums)
            ).alias("_carried"),
        )
        .filter(F.col("_earlier_blocks") > 0)
    )
    running_window = (
        Window.partitionBy(BLOCK_COLUMN, *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: or_zero(F.sum(column).over(running_window)) + or_zero(f"_carried.{name}")
        for name, column in sums.items()
    }
    return (
        equi_join(blocks, F.broadcast(offsets), [BLOCK_COLUMN, *by], "left")
        .withColumns(totals)
        .drop(BLOCK_COLUMN, "_earlier_blocks", "_carried")
    )
