"""Greedy one-to-one matching of left and right items, closest amounts first.

The result is equivalent to sorting all candidate pairs by (gap, left id, day, cents, right id, day, cents)
and accepting each pair whose items are both still unmatched, but that list is never materialized. Two items
that are each other's best match are always paired, so such pairs can be emitted independently and in any order:

- Most groups have a singleton side, whose item is paired with its best match in one aggregation.
- Any other group that fits in a task is matched entirely within that task.
- An oversized group is split into slices by amount, and each task emits the pairs that depend only on its slice.
  A distributed step then pairs mutual best matches across slices and drops items that have no candidates
  left. The two steps alternate until the rest of the group fits in a task.

Items are defined in ``tieout.operators.nearest``. They must be distinct and contain no nulls.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.frames import union_by_name
from tieout.operators.joins import lookup
from tieout.operators.kernels import pair_sorted_items
from tieout.operators.nearest import find_nearest, aggregate_points
from tieout.operators.running_totals import running_totals
from tieout.operators.sizing import get_rows_per_task
from tieout.workspace import delete_staged, stage, stage_result

ITEM_COLUMNS = ("id", "day", "cents")
_SIDES = {"left": True, "right": False}

# When each pair depends on the previous one, a round matches very few items. The slice size then grows, up to a cap.
_STALL_THRESHOLD = 0.9
_MAX_SLICE_GROWTH = 8


def pair_closest(
    items: DataFrame, by: Sequence[str], max_gap: int, max_lag: int
) -> DataFrame:
    """Pair left items (``is_left``) with right items of the same group.

    Paired items are at most ``max_gap`` cents apart, and the right one is 0 to ``max_lag`` days later. Returns the
    grouping columns with ``left_id``, ``left_day``, ``left_cents`` and their ``right_`` equivalents. ``items`` is
    read several times, so stage it first.
    """
    return stage_result(
        items.sparkSession,
        lambda: union_by_name(*_iter_pairing_rounds(items, by, max_gap, max_lag)),
    )


def explode_pairs(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one row per item, adding its ``is_left``, ``id``, ``day`` and ``cents``."""
    item_structs = (
        F.struct(
            F.lit(is_left).alias("is_left"),
            *(F.col(f"{side}_{name}").alias(name) for name in ITEM_COLUMNS),
        )
        for side, is_left in _SIDES.items()
    )
    return pairs.select("*", F.inline(F.array(*item_structs)))


def _iter_pairing_rounds(
    items: DataFrame, by: Sequence[str], max_gap: int, max_lag: int
) -> Iterator[DataFrame]:
    """Yield the pairs matched in each step, deleting staged intermediates once the next step's input is staged."""
    spark = items.sparkSession
    columns = [*by, "is_left", *ITEM_COLUMNS]
    slice_rows = initial_slice_rows = get_rows_per_task(spark)
    items = stage_result(spark, partial(_with_group_stats, items.select(*columns), by))
    prev_num_oversized = math.inf
    while True:
        is_oversized = (F.col("size") > slice_rows).alias("is_crowded")
        many_to_many = items.where(F.isnull("lone")).select(
            *by, is_oversized, "is_left", *ITEM_COLUMNS
        )
        num_many_to_many, num_oversized = many_to_many.select(
            F.count("*"), F.count_if("is_crowded")
        ).first()
        pairs = _pair_singletons(items, by, max_gap, max_lag)
        if num_many_to_many:
            pairs = union_by_name(
                pairs, _pair_in_tasks(many_to_many, by, max_gap, max_lag, slice_rows)
            )
        if not num_oversized:
            yield pairs
            return
        yield (pairs := stage(pairs))
        if num_oversized > _STALL_THRESHOLD * prev_num_oversized:
            slice_rows = min(2 * slice_rows, _MAX_SLICE_GROWTH * initial_slice_rows)
        prev_num_oversized = num_oversized

        unpaired = stage(
            _filter_unpaired(
                many_to_many.where("is_crowded").select(*columns), pairs, by
            )
        )
        candidates = stage_result(
            spark, partial(_with_preferred_matches, unpaired, by, max_gap, max_lag)
        )
        yield (
            pairs := stage_result(spark, partial(_pair_mutual_choices, candidates, by))
        )
        remaining = stage(_filter_unpaired(candidates.select(*columns), pairs, by))
        delete_staged(items, unpaired, candidates)
        items = stage_result(spark, partial(_with_group_stats, remaining, by))
        delete_staged(remaining)


def _with_group_stats(items: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep groups that have both sides, adding the group ``size`` and the item of a singleton side as ``lone``."""
    is_left = F.col("is_left")
    item = F.struct("is_left", *ITEM_COLUMNS)
    singletons = (
        F.when(F.count_if(side) == 1, F.max(F.when(side, item)))
        for side in (is_left, ~is_left)
    )
    size = F.when(F.min(is_left) != F.max(is_left), F.count("*"))
    group_stats = (
        items.groupBy(*by)
        .agg(size.alias("size"), F.coalesce(*singletons).alias("lone"))
        .where(F.isnotnull("size"))
    )
    return lookup(items, stage(group_stats), by, "inner")


def _pair_singletons(
    items: DataFrame, by: Sequence[str], max_gap: int, max_lag: int
) -> DataFrame:
    pair_columns = (
        F.when(F.col("is_left") == is_left, F.col(name))
        .otherwise(F.col("lone")[name])
        .alias(f"{side}_{name}")
        for side, is_left in _SIDES.items()
        for name in ITEM_COLUMNS
    )
    candidates = items.where(F.col("is_left") != F.col("lone.is_left")).select(
        *by, *pair_columns
    )
    gap = F.abs(F.col("left_cents") - F.col("right_cents"))
    in_range = candidates.where(
        (gap <= max_gap) & (F.col("right_day") - F.col("left_day")).between(0, max_lag)
    )
    best = F.min(F.struct(gap.alias("gap"), *candidates.drop(*by).columns))
    return (
        in_range.groupBy(*by).agg(best.alias("best")).select(*by, "best.*").drop("gap")
    )


def _filter_unpaired(
    items: DataFrame, pairs: DataFrame, by: Sequence[str]
) -> DataFrame:
    return items.join(explode_pairs(pairs), [*by, "is_left", *ITEM_COLUMNS], "anti")


def _pair_in_tasks(
    items: DataFrame, by: Sequence[str], max_gap: int, max_lag: int, slice_rows: int
) -> DataFrame:
    schema = items.select(
        *by,
        *(
            F.col(name).alias(f"{side}_{name}")
            for side in _SIDES
            for name in ITEM_COLUMNS
        ),
    ).schema
    return (
        items.repartitionByRange(
            *by, F.when(F.col("is_crowded"), F.struct("cents", "day", "id"))
        )
        .sortWithinPartitions(*by, "cents")
        .mapInPandas(
            partial(
                pair_sorted_items,
                max_gap=max_gap,
                max_lag=max_lag,
                slice_rows=slice_rows,
            ),
            schema,
        )
    )


def _with_preferred_matches(
    items: DataFrame, by: Sequence[str], max_gap: int, max_lag: int
) -> DataFrame:
    """Keep items that have a best match, adding the ``link`` to it and a ``wanted`` flag for mutual matches.

    ``wanted`` is true if the item's best matching point ranks it above the items of every other point.
    """
    points = stage(aggregate_points(items, [*by, "is_left"]))
    left = points.where("is_left")
    right = points.where("not is_left")
    probe_point = F.struct("day", "cents")
    best_point = F.struct("best.day", "best.cents")
    best_matches = stage(
        union_by_name(
            find_nearest(left, right, by, max_gap, (0, max_lag)).withColumns(
                {
                    "is_left": F.lit(True),
                    "link": F.struct(
                        probe_point.alias("left"), best_point.alias("right")
                    ),
                }
            ),
            find_nearest(right, left, by, max_gap, (-max_lag, 0)).withColumns(
                {
                    "is_left": F.lit(False),
                    "link": F.struct(
                        best_point.alias("left"), probe_point.alias("right")
                    ),
                }
            ),
        )
    )
    reverse_matches = best_matches.select(
        *by, "link", "is_left", F.col("runner_up").alias("rival")
    ).withColumns({"is_left": ~F.col("is_left"), "mutual": F.lit(True)})
    point_matches = best_matches.join(reverse_matches, [*by, "link", "is_left"], "left")
    outranks_runner_up = F.isnull("rival") | (
        F.struct("best.gap", *ITEM_COLUMNS) < F.col("rival")
    )
    candidates = lookup(items, point_matches, [*by, "is_left", "day", "cents"], "inner")
    return candidates.select(
        *items.columns, "link", (F.col("mutual") & outranks_runner_up).alias("wanted")
    )


def _pair_mutual_choices(choosers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pair the mutual best matches of each link in id order, so that many identical loans are matched in one step."""
    mutual_matches = choosers.where("wanted").withColumn("one", F.lit(1))
    ranked = running_totals(
        mutual_matches, ["id"], {"turn": "one"}, by=[*by, "is_left", "day", "cents"]
    )
    pair_columns = (
        F.max(F.when(F.col("is_left") == is_left, F.col(name))).alias(f"{side}_{name}")
        for side, is_left in _SIDES.items()
        for name in ITEM_COLUMNS
    )
    return (
        ranked.groupBy(*by, "link", "turn")
        .agg(*pair_columns)
        .drop("link", "turn")
        .dropna()
    )
