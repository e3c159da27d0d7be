"""Null-safe equi-joins that handle data skew by salting hot keys.

Adaptive query execution splits a skewed partition only on the preserved side of a one-sided join, and never in
a full outer join, which is the join a reconciliation needs. Keys that would produce too many rows for one task
are therefore detected up front and salted: each row goes to one salt bucket, and the matching rows on the other
side are replicated to every bucket.
"""

from __future__ import annotations

import contextlib
import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from types import EllipsisType

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.operators.frames import union_by_name
from tieout.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    get_rows_per_task,
)
from tieout.workspace import stage

# Larger key lists are staged and shuffle-joined instead of broadcast.
MAX_BROADCAST_KEYS = 10_000
SALT_COLUMN = "_row_salt"

# Up to this size, counting all keys is faster than sampling them first.
_COUNTED_DIRECTLY_BYTES = 64 << 20
# The sample is sized for 24 expected hits per hot key. The chance of fewer than 4 is one in ten million.
_EXPECTED_HITS, _SUSPECT_HITS = 24, 4
# Salt buckets are hash-partitioned, so several small buckets per task balance the load better than one each.
_SALT_BUCKETS_PER_TASK = 8


def equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, returning each key column once. For inputs with few rows per key."""
    right_names = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(name)) for key, name in right_names.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_names), condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, name) for key, name in right_names.items()}
        )
    return joined.drop(*right_names.values())


def lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an ``equi_join`` of ``df``, which may have hot keys, to a lookup ``table`` with few rows per key.

    ``how`` is inner, left, semi or anti. A table within Spark's broadcast threshold needs no shuffle.
    Otherwise ``df`` is first scanned for hot keys, so its key columns should be cheap to read.
    """
    hot_keys = (
        None if fits_broadcast(table) else _HotKeys.of(keys, find_hot_keys(keys, df))
    )
    if hot_keys is None:
        return equi_join(df, table, keys, how)
    return hot_keys.join(df, table, how).drop("_left_copies", "_right_copies")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``keys_df``. If ``keys_df`` is small, ``df`` is not shuffled."""
    return lookup(df, keys_df.select(*keys).distinct(), keys, "semi")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None | EllipsisType = ...,
) -> DataFrame:
    """Run an ``equi_join`` where both sides may have hot keys; ``how`` is inner, left, right or full.

    Unless ``counts`` holds the result of ``find_hot_keys``, both sides' keys are scanned first, which should be cheap.
    """
    broadcastable = {
        "inner": (left, right),
        "left": (right,),
        "right": (left,),
        "full": (),
    }[how]
    if counts is ...:
        counts = (
            None
            if any(map(fits_broadcast, broadcastable))
            else find_hot_keys(keys, left, right)
        )
    return salted_join(left, right, keys, how, counts)


def find_hot_keys(
    keys: Sequence[str], *sides: DataFrame, paired_by: Sequence[str] = ()
) -> DataFrame | None:
    """Return the keys whose per-side counts (``_rows``) multiply to more than the per-task limit, or None if none do.

    A hot key's count is at least the n-th root of the limit on one of the n sides. Large inputs are therefore
    sampled to find the candidate keys worth counting, and the other keys are never shuffled.

    With ``paired_by``, one count serves two joins over three sides: the first two on those columns plus the keys,
    then their result with the third on the keys alone. ``_first_join`` indicates the join in which a key is hot.
    """
    spark = sides[0].sparkSession
    rows_per_task = get_rows_per_task(spark)
    key_dfs = (
        side.select(*keys, *(paired_by if index < 2 else ()))
        for index, side in enumerate(sides)
    )
    tagged = union_by_name(
        *(side.withColumn("_side", F.lit(index)) for index, side in enumerate(key_dfs))
    )
    fraction = _EXPECTED_HITS / rows_per_task ** (1 / len(sides))
    if (
        fraction < 1
        and estimate_size_bytes(tagged.drop(*paired_by)) > _COUNTED_DIRECTLY_BYTES
    ):
        sample_counts = tagged.sample(fraction=fraction, seed=0).groupBy(*keys).count()
        candidate_keys = _materialize_keys(
            sample_counts.filter(F.col("count") >= _SUSPECT_HITS).select(*keys)
        )
        if candidate_keys is None:
            return None
        tagged = equi_join(tagged, candidate_keys, keys, "semi")
    if paired_by:
        return _materialize_keys(
            _count_for_two_joins(tagged, keys, paired_by).filter(
                _joined_row_count(2) > rows_per_task
            )
        )
    return _materialize_keys(
        _count_by_side(tagged, keys, len(sides)).filter(
            _joined_row_count(len(sides)) > rows_per_task
        )
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    counts: DataFrame | None,
) -> DataFrame:
    """Run ``skew_join`` with ``counts`` from ``find_hot_keys``. A count may be overestimated, unless it is truly 0."""
    hot_keys = _HotKeys.of(keys, counts)
    if hot_keys is None:
        return equi_join(left, right, keys, how)
    # A row is replicated only if its key exists on the other side, so it has a match in some salt bucket.
    # Drop replicas in empty buckets so they are not reported as unmatched rows.
    is_matched = F.isnotnull("_left_copies") & F.isnotnull("_right_copies")
    is_unreplicated = F.coalesce("_left_copies", "_right_copies") == 1
    return (
        hot_keys.join(left, right, how)
        .filter(is_matched | is_unreplicated)
        .drop("_left_copies", "_right_copies")
    )


def with_salt(df: DataFrame) -> DataFrame:
    """Add ``SALT_COLUMN`` to distinguish identical rows, so that a second join can distribute them as the first did."""
    return df.withColumn(SALT_COLUMN, _salt(df))


@dataclass(frozen=True)
class _HotKeys:
    """Keys too large for one task. ``table`` holds their salt bucket counts, ``_left_slices`` and ``_right_slices``."""

    keys: Sequence[str]
    table: DataFrame

    @classmethod
    def of(cls, keys: Sequence[str], counts: DataFrame | None) -> _HotKeys | None:
        if counts is None:
            return None
        rows_per_task = get_rows_per_task(counts.sparkSession)
        max_buckets = _SALT_BUCKETS_PER_TASK * int(
            counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

        def get_bucket_count(row_count: Column) -> Column:
            num_buckets = F.ceil(
                F.least(
                    row_count / rows_per_task * _SALT_BUCKETS_PER_TASK,
                    F.lit(max_buckets),
                )
            )
            return F.when(row_count > rows_per_task, num_buckets).otherwise(1)

        left, right = (F.greatest(F.get("_rows", side), F.lit(1)) for side in (0, 1))
        # The larger side's bucket count depends on the output size, the smaller side's only on its own size.
        left_buckets = get_bucket_count(
            F.when(left >= right, left * right).otherwise(left)
        ).alias("_left_slices")
        right_buckets = get_bucket_count(
            F.when(left < right, left * right).otherwise(right)
        ).alias("_right_slices")
        return cls(keys, counts.select(*keys, left_buckets, right_buckets))

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """Join on the keys and grid cell. ``_left_copies`` and ``_right_copies`` hold each row's replication factor."""
        left = self._place(left, "left", "right")
        right = self._place(right, "right", "left")
        return equi_join(left, right, [*self.keys, "_cell"], how).drop("_cell")

    def _place(self, df: DataFrame, side: str, other: str) -> DataFrame:
        """Salt and replicate one side across each hot key's grid of left by right buckets. Other keys get cell 0."""
        salted = df.withColumn("_salt", _salt(df))
        cell = F.col("_left_slice") * F.col("_right_slices") + F.col("_right_slice")
        return (
            equi_join(salted, self.table, self.keys, "left")
            .withColumn(f"_{side}_slice", F.pmod("_salt", f"_{side}_slices"))
            .withColumn(
                f"_{other}_slice",
                F.explode_outer(F.sequence(F.lit(0), F.col(f"_{other}_slices") - 1)),
            )
            .withColumn("_cell", F.coalesce(cell, F.lit(0)))
            .withColumn(f"_{side}_copies", F.coalesce(f"_{other}_slices", F.lit(1)))
            .drop(
                "_salt", "_left_slice", "_right_slice", "_left_slices", "_right_slices"
            )
        )


def _count_by_side(tagged: DataFrame, keys: Sequence[str], num_sides: int) -> DataFrame:
    counts = [
        F.count_if(F.col("_side") == index).cast("double") for index in range(num_sides)
    ]
    return tagged.groupBy(*keys).agg(F.array(*counts).alias("_rows"))


def _count_for_two_joins(
    tagged: DataFrame, keys: Sequence[str], paired_by: Sequence[str]
) -> DataFrame:
    """Count rows per key for both joins. The second join's counts roll up the first's, whose shuffle Spark reuses."""
    first_counts = _count_by_side(
        tagged.filter(F.col("_side") < 2), [*keys, *paired_by], 2
    )
    second_inputs = union_by_name(
        first_counts.select(*keys, _joined_row_count(2).alias("_pairs")),
        tagged.filter(F.col("_side") == 2),
    )
    second_counts = second_inputs.groupBy(*keys).agg(
        F.array(F.sum("_pairs"), F.count("_side")).alias("_rows")
    )
    return union_by_name(
        first_counts.withColumn("_first_join", F.lit(True)),
        second_counts.withColumn("_first_join", F.lit(False)),
    )


def _joined_row_count(num_sides: int) -> Column:
    """Return a key's output row count in a full outer join, given its per-side counts in ``_rows``."""
    return functools.reduce(
        operator.mul,
        (F.greatest(F.col("_rows")[n], F.lit(1)) for n in range(num_sides)),
    )


def _materialize_keys(keys: DataFrame) -> DataFrame | None:
    """Materialize ``keys`` so that both join sides and any task retries see the same set. Return None if empty."""
    arrow_table = keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if arrow_table.num_rows > MAX_BROADCAST_KEYS:
        return stage(keys)
    return (
        F.broadcast(keys.sparkSession.createDataFrame(arrow_table, keys.schema))
        if arrow_table.num_rows
        else None
    )


def _salt(df: DataFrame) -> Column:
    """Return a salt that varies across a key's rows, even identical ones, and is deterministic across task retries.

    A random number or row counter would not be deterministic, because row order can change after a shuffle. The
    salt hashes the first available of: the existing salt columns, the partition id and Parquet row index, or
    the partition id and decimal columns.
    """
    if salt_columns := [name for name in df.columns if name.startswith(SALT_COLUMN)]:
        return F.hash(*salt_columns)
    with contextlib.suppress(AnalysisException):
        file_metadata = df.metadataColumn("_metadata")
        if "row_index" in df.select(file_metadata).schema[0].dataType.names:
            return F.hash(F.spark_partition_id(), file_metadata["row_index"])
    return F.hash(
        F.spark_partition_id(),
        *(f"`{name}`" for name, dtype in df.dtypes if dtype.startswith("decimal")),
    )
