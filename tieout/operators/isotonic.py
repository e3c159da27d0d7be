"""Isotonic regression of a rate, using the pool adjacent violators algorithm (PAVA).

The order in which violators are pooled does not affect the fit, so each batch of sorted points is pooled
independently and the results are merged in a tree reduction. Only pools are passed between levels. Their rates
are distinct fractions, so n trials produce at most about n^(2/3) pools, and in practice about n^(1/3).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.frames import union_by_name
from tieout.operators.kernels import pool_adjacent_violators
from tieout.operators.running_totals import BLOCK_COLUMN, assign_ordered_blocks

_BLOCKS_PER_MERGE = 32


def fit_isotonic_rates(
    points: DataFrame, x: str, trials: str, successes: str, into: str
) -> DataFrame:
    """Add the best non-decreasing fit of successes / trials over ``x`` as column ``into``. ``x`` must be unique."""
    blocks = assign_ordered_blocks(points, x)
    num_blocks = (blocks.agg(F.max(BLOCK_COLUMN)).first()[0] or 0) + 1

    initial_pools = blocks.select(
        F.col(x).alias("start"),
        F.col(BLOCK_COLUMN).alias("first_block"),
        F.col(BLOCK_COLUMN).alias("last_block"),
        F.col(trials).alias("trials"),
        F.col(successes).alias("successes"),
    )
    pools = (
        initial_pools.repartitionByRange("start")
        .sortWithinPartitions("start")
        .mapInPandas(partial(map, pool_adjacent_violators), initial_pools.schema)
    )
    blocks_per_group = 1
    while blocks_per_group <= num_blocks:
        blocks_per_group *= _BLOCKS_PER_MERGE
        pools = pools.groupBy(
            F.floor(F.col("first_block") / blocks_per_group)
        ).applyInPandas(pool_adjacent_violators, pools.schema)

    # Replicate each pool to the blocks it covers, then forward-fill its rate over the points.
    pool_starts = pools.select(
        F.col("start").alias(x),
        F.explode(F.sequence("first_block", "last_block")).alias(BLOCK_COLUMN),
        (F.col("successes") / F.col("trials")).alias("_pool_rate"),
    )
    return (
        union_by_name(blocks, pool_starts)
        .withColumn(
            into, F.max("_pool_rate").over(Window.partitionBy(BLOCK_COLUMN).orderBy(x))
        )
        .where(F.isnull("_pool_rate"))
        .drop(BLOCK_COLUMN, "_pool_rate")
    )
