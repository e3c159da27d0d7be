"""Two sequential algorithms that run inside Spark tasks, on rows that Spark has partitioned and sorted.

This module is pickled by value, so executors do not need the package installed. It must therefore
not import anything from the package.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from math import inf
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_OUTPUT_BATCH = 10_000
_MAX_REMAINING_RATIO = 0.9
_POOL_AGGREGATIONS = {
    "start": "first",
    "first_block": "first",
    "last_block": "last",
    "trials": "sum",
    "successes": "sum",
}


class _Pool(NamedTuple):
    start: float
    first_block: int
    last_block: int
    trials: int
    successes: int


def pool_adjacent_violators(pools: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent pools until their rates are strictly increasing."""
    pools = pools.sort_values("start")
    previous_size = inf
    # Each vectorized merge of non-increasing runs roughly halves the pool count. The stack loop handles the rest.
    while len(pools) < _MAX_REMAINING_RATIO * previous_size:
        previous_size = len(pools)
        is_increasing = (pools["successes"] / pools["trials"]).diff() > 0
        pools = pools.groupby(is_increasing.cumsum().to_numpy()).agg(_POOL_AGGREGATIONS)
    stack: list[_Pool] = []
    for pool in map(_Pool._make, pools.itertuples(index=False)):
        while (
            stack
            and stack[-1].successes * pool.trials >= pool.successes * stack[-1].trials
        ):
            previous = stack.pop()
            trials = previous.trials + pool.trials
            successes = previous.successes + pool.successes
            pool = _Pool(
                previous.start, previous.first_block, pool.last_block, trials, successes
            )
        stack.append(pool)
    return pd.DataFrame(stack, columns=pools.columns)


def pair_sorted_items(
    batches: Iterable[pd.DataFrame], max_gap: int, max_lag: int, slice_rows: int
) -> Iterator[pd.DataFrame]:
    """Pair rows of (group..., is_oversized, is_left, id, day, cents) that are sorted by group and cents.

    At most ``slice_rows`` rows are buffered at a time, so an oversized group is processed in slices.
    """
    rows = (
        row for batch in batches for row in batch.itertuples(index=False, name=None)
    )
    pairs = (
        (*group_key, *pair)
        for (*group_key, is_oversized), group_rows in groupby(
            rows, key=lambda row: row[:-4]
        )
        for items in _chunks((row[-4:] for row in group_rows), slice_rows)
        for pair in _Slice(items, max_gap, max_lag, is_partial=is_oversized).pairs()
    )
    return map(pd.DataFrame, _chunks(pairs, _ROWS_PER_OUTPUT_BATCH))


class _Point(NamedTuple):
    is_left: bool
    day: int
    cents: int


class _Slice:
    """The unpaired items in a group, or in one amount range of it. Items at the same point are queued by id."""

    def __init__(
        self, items: list[tuple], max_gap: int, max_lag: int, is_partial: bool
    ) -> None:
        self.max_gap, self.max_lag = max_gap, max_lag
        self.lowest, self.highest = (
            (items[0][-1], items[-1][-1]) if is_partial else (-inf, inf)
        )
        self.queues: dict[_Point, list] = defaultdict(list)
        for is_left, item_id, day, cents in sorted(items, reverse=True):
            self.queues[_Point(is_left, day, cents)].append(item_id)
        self.amounts: dict[tuple[bool, int], list[int]] = defaultdict(list)
        for point in sorted(self.queues):
            self.amounts[point.is_left, point.day].append(point.cents)
        self.side_days = list(self.amounts)

    def pairs(self) -> Iterator[tuple]:
        """Follow nearest-neighbour chains and yield each pair of mutual nearest neighbours; such a pair is final.

        An item with no definite nearest neighbour stays unresolved, as does every item whose chain leads to it.
        """
        unresolved: set[_Point] = set()
        for start, queue in self.queues.items():
            chain: list[_Point] = []
            while start.is_left and queue and start not in unresolved:
                chain = chain or [start]
                nearest = self._first_choice(chain[-1])
                if nearest is None or nearest in unresolved:
                    unresolved.update(chain)
                elif len(chain) > 1 and nearest == chain[-2]:
                    right, left = sorted([chain.pop(), chain.pop()])
                    yield *self._take(left), *self._take(right)
                else:
                    chain.append(nearest)

    def _first_choice(self, point: _Point) -> _Point | None:
        """Return the nearest eligible match, or None if there is none or a better one could be outside the slice."""
        gap, _, day, cents = min(
            self._neighbours(point), default=(inf, None, None, None)
        )
        is_definite = (
            gap <= self.max_gap
            and self.lowest < point.cents - gap
            and point.cents + gap < self.highest
        )
        return _Point(not point.is_left, day, cents) if is_definite else None

    def _neighbours(self, point: _Point) -> Iterator[tuple]:
        """Yield (gap, id, day, cents) for the opposite side's next lower and higher item per day within ``max_lag``."""
        side = not point.is_left
        first_day = point.day if point.is_left else point.day - self.max_lag
        start = bisect_left(self.side_days, (side, first_day))
        end = bisect_right(self.side_days, (side, first_day + self.max_lag))
        for _, day in self.side_days[start:end]:
            amounts = self.amounts[side, day]
            position = bisect_left(amounts, point.cents)
            for cents in amounts[max(position - 1, 0) : position + 1]:
                yield abs(cents - point.cents), self.queues[side, day, cents][
                    -1
                ], day, cents

    def _take(self, point: _Point) -> tuple:
        queue = self.queues[point]
        amounts = self.amounts[point.is_left, point.day]
        if len(queue) == 1:
            del amounts[bisect_left(amounts, point.cents)]
        return queue.pop(), point.day, point.cents


def _chunks(values: Iterator, size: int) -> Iterator[list]:
    while chunk := list(islice(values, size)):
        yield chunk
