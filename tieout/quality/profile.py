"""Column statistics of the inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import nan_to_null, or_zero
from tieout.operators.frames import create_literal_df, union_by_name
from tieout.sources.schemas import FEEDS, SCHEMAS
from tieout.sources.tables import read_tables


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its missing count, exact distinct count and top value frequency.

    All columns share one scan and one shuffle, and values keep their original types.
    """
    column_name = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in columns))
    value_counts = (
        nan_to_null(df)
        .groupingSets([[name] for name in columns], *columns)
        .agg(column_name.alias("column_name"), F.count("*").alias("num_rows"))
    )
    non_null_count = F.coalesce(
        *(F.when(F.isnotnull(name), F.col("num_rows")) for name in columns)
    )
    counts = value_counts.select(
        "column_name", "num_rows", non_null_count.alias("present_rows")
    )
    all_columns = create_literal_df(df.sparkSession, zip(columns), "column_name string")
    return (
        union_by_name(counts, all_columns)
        .groupBy("column_name")
        .agg(
            or_zero(F.sum("num_rows")).alias("num_rows"),
            or_zero(F.sum(F.col("num_rows") - or_zero("present_rows"))).alias(
                "num_missing"
            ),
            F.count("present_rows").alias("num_distinct"),
            or_zero(F.max("present_rows")).alias("top_count"),
        )
    )


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every required input column before a run: missing count, distinct count and top value frequency."""
    profiles = (
        profile_columns(df, SCHEMAS[feed].names).select(
            F.lit(feed).alias("source"), "*"
        )
        for feed, df in zip(FEEDS, read_tables(spark, data_dir, *FEEDS))
    )
    return union_by_name(*profiles)
