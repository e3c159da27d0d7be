"""Helpers for creating, combining and aggregating DataFrames."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by on the key can often replace an outer join. It takes one shuffle, treats
    null like any other key, and map-side aggregation reduces hot keys before the shuffle.
    """
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames
    )


def sum_by(partial_totals: DataFrame, *by: str) -> DataFrame:
    """Group on the ``by`` columns and sum every other column, keeping its name."""
    return partial_totals.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in partial_totals.drop(*by).columns)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small constant DataFrame as a local relation, which needs no Python worker and has a known size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
