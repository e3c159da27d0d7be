"""Run date calendar helpers. The calendar grows with time, not portfolio size, so it can be collected and broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tieout.operators.frames import create_literal_df, union_by_name


def collect_distinct_dates(
    *frames: DataFrame, column: Column | str = "run_date"
) -> list[date]:
    """Collect the distinct non-null dates across all DataFrames, in ascending order."""
    dates = union_by_name(*(df.select(column) for df in frames)).dropna().distinct()
    return sorted(day for (day,) in dates.collect())


def with_adjacent_run_dates(df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Add each row's adjacent run dates as ``previous_date`` and ``next_date``, null where there is no such run."""
    padded = [None, *run_dates, None]
    adjacent_dates = zip(run_dates, padded, padded[2:])
    calendar = create_literal_df(
        df.sparkSession,
        adjacent_dates,
        "run_date date, previous_date date, next_date date",
    )
    return df.join(F.broadcast(calendar), "run_date")


def group_with_previous_run(
    df: DataFrame, keys: Sequence[str], value: Column, run_dates: Sequence[date]
) -> GroupedData:
    """Group each key's rows for a run date with its rows from the previous run, using one shuffle and no self-join.

    A row's ``value`` appears as ``after`` on its own run date and as ``before`` on the next, so aggregating both
    compares consecutive runs. Aggregates are null or 0 where the key is absent, as is ``before`` on the first run.
    """
    current_run = F.struct(
        "run_date", F.lit(None).alias("before"), value.alias("after")
    )
    next_run = F.struct(
        F.col("next_date").alias("run_date"),
        value.alias("before"),
        F.lit(None).alias("after"),
    )
    return (
        with_adjacent_run_dates(df, run_dates)
        .select(*keys, F.inline(F.array(current_run, next_run)))
        .filter(F.isnotnull("run_date"))
        .groupBy("run_date", *keys)
    )
