"""Nearest-neighbour search by amount and date, without materializing the candidate pairs.

A band join would emit every candidate pair, which is quadratic for a customer with many similar loans.
Instead, targets are sorted by amount within grid cells of one day and a fixed amount range. Each probe is
joined once to every non-empty cell in range, and window functions compute its neighbours and match count.
The cost is linear in the number of points, and a cell's width in cents bounds its size regardless of group size.

An *item* has its grouping columns, an ``id``, a ``day`` number and an amount in ``cents``. Items that
differ only in id share a *point*.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero, integer_divide
from tieout.operators.frames import union_by_name


def aggregate_points(items: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate items into distinct points, each with its minimum ``id`` and its ``num_items``."""
    return items.groupBy(*by, "day", "cents").agg(
        F.min("id").alias("id"), F.count("*").alias("num_items")
    )


def find_nearest(
    probes: DataFrame,
    targets: DataFrame,
    by: Sequence[str],
    max_gap: int,
    lags: tuple[int, int],
    tie_break: Sequence[str] = ("id", "day", "cents"),
) -> DataFrame:
    """Return ``num_in_reach``, ``best`` and ``runner_up`` for each probe point that has targets in range.

    A target is in range if it is at most ``max_gap`` cents away and its day minus the probe's lies within
    ``lags``. ``best`` is the (gap, ``tie_break``...) struct of the nearest target point. If several tie on gap,
    ``runner_up`` is the next one in tie-break order.
    """
    day, cents = F.col("day"), F.col("cents")

    def to_cell(amount: Column) -> Column:
        return integer_divide(amount, 2 * max_gap + 1)

    def to_period(day_number: Column) -> Column:
        return integer_divide(day_number, lags[1] - lags[0] + 1)

    targets = targets.withColumns(
        {"cell": to_cell(cents), "target": F.struct("cents", "id", "day")}
    )
    target_cells = targets.select(
        *by, "cell", "day", to_period(day).alias("period")
    ).distinct()
    probe_cells = (
        probes.select(*by, "day", "cents")
        .withColumn(
            "cell",
            F.explode(F.sequence(to_cell(cents - max_gap), to_cell(cents + max_gap))),
        )
        .withColumn(
            "period",
            F.explode(F.sequence(to_period(day + lags[0]), to_period(day + lags[1]))),
        )
        .withColumnRenamed("day", "probe_day")
        .join(target_cells, [*by, "cell", "period"])
        .filter((day - F.col("probe_day")).between(*lags))
    )

    cell_window = Window.partitionBy(*by, "day", "cell")

    def count_items_up_to(offset: int) -> Column:
        return or_zero(
            F.sum("num_items").over(
                cell_window.orderBy(cents).rangeBetween(
                    Window.unboundedPreceding, offset
                )
            )
        )

    def build_sort_key(target: Column) -> Column:
        gap = F.abs(target["cents"] - cents)
        return F.when(
            gap <= max_gap,
            F.struct(
                gap.alias("gap"), *(target[name].alias(name) for name in tie_break)
            ),
        )

    windowed = union_by_name(targets, probe_cells).withColumns(
        {
            "num_in_reach": count_items_up_to(max_gap)
            - count_items_up_to(-max_gap - 1),
            "below": F.max("target").over(cell_window.orderBy(cents)),
            "above": F.min("target").over(cell_window.orderBy(cents.desc())),
        }
    )
    # The lists stay small: a probe collects two neighbours per cell, from at most two cells per day of the lag range.
    neighbours = F.sort_array(
        F.array_union(
            *(
                F.collect_list(build_sort_key(F.col(name)))
                for name in ("below", "above")
            )
        )
    )
    return (
        windowed.filter(F.isnotnull("probe_day") & (F.col("num_in_reach") > 0))
        .groupBy(*by, F.col("probe_day").alias("day"), "cents")
        .agg(
            F.sum("num_in_reach").alias("num_in_reach"),
            F.get(neighbours, 0).alias("best"),
            F.get(neighbours, 1).alias("runner_up"),
        )
    )
