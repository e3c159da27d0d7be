from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, collect_rows
from tieout.llm.tables import (
    BROADCAST_BYTES_SETTING,
    lookup_join,
    select_most_frequent,
    sample_by_key,
    split_by_bloom_filter,
    skew_join,
    sparse_join,
)
from tieout.operators.sizing import ROWS_PER_TASK_SETTING
from tieout.workspace import stage


def create_session_with_limit(spark, limit):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, str(limit))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (10_000, False)])
def test_broadcast_uses_measured_size_regardless_of_compression(
    spark, length, is_broadcast
):
    session = create_session_with_limit(spark, 200_000)
    lookup_df = stage(
        session.range(100, numPartitions=1).withColumn(
            "text", F.repeat(F.lit("x"), length)
        )
    )
    assert (
        "Broadcast" in get_executed_plan(skew_join(session.range(5), lookup_df, "id"))
    ) == is_broadcast


@pytest.mark.parametrize(
    "limit", [8, 2_000, 2_000_000], ids=["shuffled", "screened", "broadcast"]
)
def test_sparse_join_is_exact_for_every_strategy(spark, limit):
    df = create_session_with_limit(spark, limit).range(5_000)
    lookup_df = stage(df.filter("id % 10 = 0"))
    assert_same_rows(
        collect_rows(sparse_join(df, lookup_df, "id", "semi")), zip(range(0, 5_000, 10))
    )
    assert_same_rows(
        collect_rows(sparse_join(df, lookup_df, "id", "anti")),
        [(n,) for n in range(5_000) if n % 10],
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df, lookup_df: skew_join(df, lookup_df, "id"),
        lambda df, lookup_df: sparse_join(df, lookup_df, "id", "inner"),
        lambda df, lookup_df: lookup_join(
            add_conflicting_columns(df, "_salt", "_cell", "_row_salt", "twice"),
            F.col("id"),
            lookup_df,
        ),
    ],
    ids=["skew_join", "sparse_join", "attach"],
)
def test_hot_key_is_spread_across_partitions_when_table_exceeds_broadcast_limit(
    spark, join
):
    session = create_session_with_limit(spark, 100)
    session.conf.set(ROWS_PER_TASK_SETTING, "1000")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = stage(
        session.range(90_000, numPartitions=2).selectExpr("if(id % 3 = 0, 0, id) AS id")
    )
    joined_df = join(
        skewed_df, stage(session.range(90_000).withColumn("twice", F.col("id") * 2))
    )
    partition_counts = collect_rows(
        joined_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("twice") == F.col("id") * 2)
        )
    )
    partition_sizes = [count for _, count in partition_counts]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 2 * 90_000 / 8


def test_bloom_filter_has_few_false_positives(spark):
    candidates_df, excluded_df = split_by_bloom_filter(
        spark.range(20_000), stage(spark.range(1_000)), "id"
    )
    assert 1_000 <= candidates_df.count() == 20_000 - excluded_df.count() < 1_400


def test_key_sampling_and_most_frequent_selection_respect_limits(spark):
    df = spark.range(3_000).withColumn("value", F.col("id") % 1_000)
    lowest_hash_df = (
        df.select("value").distinct().orderBy(F.xxhash64("value")).limit(20)
    )
    assert_same_rows(
        collect_rows(sample_by_key(df, "value", 20).select("value")),
        collect_rows(lowest_hash_df) * 3,
    )
    row_count, min_value = (
        select_most_frequent(df, "value", 1_000)
        .select(F.count("*"), F.min("value"))
        .first()
    )
    assert 500 < row_count == 3 * (1_000 - min_value) <= 1_000
