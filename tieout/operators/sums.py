"""Distributed two-sum search: find two amounts that add up to a third, in groups of any size.

The distinct amounts of each group and period are sorted and split into blocks. A *tile* is a block of totals with two
blocks of addends whose ranges can sum to it. Within a tile, each addend's complement is looked up in memory. Runtime
grows with the product of the distinct amount counts, but the work is spread over tasks and no pair is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import integer_divide
from tieout.operators.frames import union_by_name
from tieout.operators.sizing import get_rows_per_task
from tieout.workspace import stage

_AMOUNTS_PER_BLOCK = 16_384
_LOOKUP_BATCH_SIZE = 1024
_ROLES = ("total", "smaller", "larger")


def find_pair_sums(
    totals: DataFrame, addends: DataFrame, by: Sequence[str], max_lag: int
) -> DataFrame:
    """Return the distinct ``totals`` that equal the sum of two positive ``addends`` from the same group.

    Addends must be dated 0 to ``max_lag`` days after the total. Both inputs have ``day`` and ``cents``, and
    ``addends`` also has an occurrence count in ``copies``. The result adds the ``smaller`` amount of a matching
    pair, and ``several``, which is true if more than one distinct pair of amounts matches.
    """

    def find_matches(tile: pd.DataFrame) -> pd.DataFrame:
        matches = np.array(list(_search_tile(tile, max_lag)), np.int64).reshape(-1, 2)
        return tile.loc[matches[:, 0], [*by, "day", "cents"]].assign(
            smaller=matches[:, 1]
        )

    keys = [*by, "period"]
    blocks = stage(_assign_blocks(totals, addends, by, max_lag))
    # Tiles are compute-heavy for their size, so set the partition count explicitly instead of leaving it to AQE.
    num_partitions = int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        blocks.join(_build_tiles(blocks, keys), [*keys, "is_total", "block"])
        .repartition(num_partitions, *keys, "tile")
        .groupBy(*keys, "tile")
        .applyInPandas(
            find_matches,
            blocks.select(*by, "day", "cents", F.col("cents").alias("smaller")).schema,
        )
        .groupBy(*by, "day", "cents")
        .agg(F.min("smaller").alias("smaller"), (F.count("*") > 1).alias("several"))
    )


def _assign_blocks(
    totals: DataFrame, addends: DataFrame, by: Sequence[str], max_lag: int
) -> DataFrame:
    """Deduplicate amounts per day and assign each a ``block``, replicating addends to every ``period`` they can match."""
    first_period, last_period = (
        integer_divide(F.col("day") - lag, max_lag + 1) for lag in (max_lag, 0)
    )
    amounts = union_by_name(
        totals.select(*by, "day", "cents")
        .distinct()
        .withColumns({"period": last_period, "is_total": F.lit(True)}),
        addends.where(F.col("cents") > 0)
        .groupBy(*by, "day", "cents")
        .agg(F.sum("copies").alias("copies"))
        .select(
            "*",
            F.explode(F.sequence(first_period, last_period)).alias("period"),
            F.lit(False).alias("is_total"),
        ),
    )
    rank = F.dense_rank().over(
        Window.partitionBy(*by, "period", "is_total").orderBy("cents")
    )
    return amounts.withColumn(
        "block",
        integer_divide(
            rank - 1, min(_AMOUNTS_PER_BLOCK, get_rows_per_task(totals.sparkSession))
        ),
    )


def _build_tiles(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return three rows per ``tile``, one for each block, with that block's ``role`` in the tile."""
    ranges = blocks.groupBy(*keys, "is_total", "block").agg(
        F.min("cents").alias("low"), F.max("cents").alias("high")
    )

    def select_ranges(role: str) -> DataFrame:
        role_ranges = ranges.where(F.col("is_total") == (role == "total"))
        return role_ranges.select(
            *keys,
            F.struct(
                F.lit(role).alias("role"), "is_total", "block", "low", "high"
            ).alias(role),
        )

    total, smaller, larger = map(F.col, _ROLES)
    return (
        select_ranges("total")
        .join(select_ranges("smaller"), keys)
        .where(smaller.low <= integer_divide(total.high, 2))
        .join(select_ranges("larger"), keys)
        .where(
            (smaller.block <= larger.block)
            & (larger.low <= F.try_subtract(total.high, smaller.low))
        )
        .where(larger.high >= F.greatest(total.low, F.lit(0)) - smaller.high)
        .withColumn("tile", F.concat_ws(":", total.block, smaller.block, larger.block))
        .select(*keys, "tile", F.inline(F.array(*_ROLES)))
    )


def _search_tile(tile: pd.DataFrame, max_lag: int) -> Iterator[tuple[int, int]]:
    """Yield (total's row index, smaller amount) for up to two matching pairs per total, enough to detect ambiguity."""
    totals, *addends = (tile[tile["role"] == role] for role in _ROLES)
    for day, day_totals in totals.groupby("day"):
        in_range = (pdf[pdf["day"].between(day, day + max_lag)] for pdf in addends)
        smaller, larger = (pdf.groupby("cents")["copies"].sum() for pdf in in_range)
        if smaller.empty or larger.empty:
            continue
        amounts = smaller.index.to_numpy(), larger.index.to_numpy(), larger.to_numpy()
        for row_index, total in day_totals["cents"].items():
            yield from (
                (row_index, amount)
                for amount in islice(_iter_amounts_with_complement(total, *amounts), 2)
            )


def _iter_amounts_with_complement(
    total: int, smaller: np.ndarray, larger: np.ndarray, counts: np.ndarray
) -> Iterator[int]:
    """Yield the sorted ``smaller`` amounts whose complement is in ``larger``. An exact half of ``total`` must occur twice."""
    start = smaller.searchsorted(max(total - int(larger[-1]), 0))
    end = smaller.searchsorted(max(min(total // 2, total - int(larger[0])), 0), "right")
    for batch_start in range(start, end, _LOOKUP_BATCH_SIZE):
        complements = (
            total - smaller[batch_start : min(batch_start + _LOOKUP_BATCH_SIZE, end)]
        )
        indices = larger.searchsorted(complements)
        for index in indices[larger[indices] == complements]:
            if total - larger[index] != larger[index] or counts[index] > 1:
                yield total - larger[index]
