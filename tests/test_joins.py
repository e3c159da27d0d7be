"""Tests that salting hot keys redistributes rows across partitions without changing join results."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    count_rows_read,
)
from tieout import enrich, reconcile, stage
from tieout.operators import joins
from tieout.operators.frames import create_literal_df
from tieout.operators.joins import skew_join, lookup
from tieout.operators.sizing import ROWS_PER_TASK_SETTING

# Covers hot keys on the left, right and both sides, unmatched hot keys, a hot null key, and non-skewed keys.
LEFT_COUNTS = {1: 40, 2: 1, 3: 20, 4: 30, None: 25, 6: 1, 7: 1}
RIGHT_COUNTS = {1: 2, 2: 40, 3: 20, 5: 30, None: 1, 6: 1, 8: 1}


def make_join_rows(counts):
    return [(key, i % 3) for key, count in counts.items() for i in range(count)]


def nested_loop_join(left, right, how):
    rows = [
        (key, left_value, right_value)
        for key, left_value in left
        for right_key, right_value in right
        if key == right_key
    ]
    if how in ("left", "full"):
        rows += [
            (key, left_value, None)
            for key, left_value in left
            if key not in dict(right)
        ]
    if how in ("right", "full"):
        rows += [
            (key, None, right_value)
            for key, right_value in right
            if key not in dict(left)
        ]
    return rows


def assert_matches_nested_loop_join(spark, left, right, how):
    joined_df = skew_join(
        create_literal_df(spark, left, "k int, mine int"),
        create_literal_df(spark, right, "k int, theirs int"),
        ["k"],
        how,
    )
    assert joined_df.columns == ["k", "mine", "theirs"]
    assert_same_rows(collect_rows(joined_df), nested_loop_join(left, right, how))


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_hot_keys_on_either_side(strained_spark, how):
    assert_matches_nested_loop_join(
        strained_spark, make_join_rows(LEFT_COUNTS), make_join_rows(RIGHT_COUNTS), how
    )


def test_hot_keys_exceeding_broadcast_limit(strained_spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    input_dfs = (
        create_literal_df(strained_spark, make_join_rows(counts), "k int, v int")
        for counts in (LEFT_COUNTS, RIGHT_COUNTS)
    )
    assert_same_rows(
        collect_rows(joins.find_hot_keys(["k"], *input_dfs).select("k")),
        zip([1, 2, 3, 4, 5, None]),
    )
    assert_matches_nested_loop_join(
        strained_spark,
        make_join_rows(LEFT_COUNTS),
        make_join_rows(RIGHT_COUNTS),
        "full",
    )


key_counts = st.dictionaries(
    st.sampled_from([None, 1, 2, 3]), st.sampled_from([1, 2, 13, 60])
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(left=key_counts, right=key_counts)
def test_arbitrary_key_distributions(strained_spark, left, right):
    assert_matches_nested_loop_join(
        strained_spark, make_join_rows(left), make_join_rows(right), "full"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup(strained_spark, how):
    rows = make_join_rows(LEFT_COUNTS)
    lookup_rows = [(key, 9) for key in RIGHT_COUNTS]
    result_df = lookup(
        create_literal_df(strained_spark, rows, "k int, mine int"),
        create_literal_df(strained_spark, lookup_rows, "k int, theirs int"),
        ["k"],
        how,
    )
    if how in ("semi", "anti"):
        expected = [row for row in rows if (row[0] in RIGHT_COUNTS) == (how == "semi")]
    else:
        expected = nested_loop_join(rows, lookup_rows, how)
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("in_one_file", [False, True])
@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_duplicate_rows_are_spread_across_partitions(spark, hot_side, in_one_file):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "1000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    uniform_df = session.range(0, 90_000, numPartitions=32).toDF("k")
    skewed_df = uniform_df.select(
        F.when(F.col("k") % 3 == 0, 0).otherwise(F.col("k")).alias("k")
    )
    if in_one_file:
        skewed_df = stage(skewed_df.coalesce(1))
    input_dfs = (
        (skewed_df, uniform_df) if hot_side == "left" else (uniform_df, skewed_df)
    )

    joined_df = skew_join(*input_dfs, ["k"], "full")
    partition_sizes = [
        count
        for _, count in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]

    assert sum(partition_sizes) == 119_999
    assert max(partition_sizes) < 22_500


@pytest.mark.parametrize("sampled", [False, True])
@pytest.mark.parametrize(
    ("key", "approvals", "entries"), [("NULL", 3000, 3000), ("-1", 1, 5_000_000)]
)
def test_hot_loans_are_spread_across_partitions_at_default_task_size(
    spark, monkeypatch, key, approvals, entries, sampled
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    if sampled:
        monkeypatch.setattr(joins, "_COUNTED_DIRECTLY_BYTES", 0)

    def create_feed_df(num_hot_rows, *columns):
        loan_id_expr = f"if(id < {num_hot_rows}, {key}, id - {num_hot_rows}) AS loanid"
        return stage(
            session.range(50_000 + num_hot_rows, numPartitions=2).selectExpr(
                loan_id_expr, *columns
            )
        )

    origination_df = create_feed_df(
        approvals, "loanid AS clienteid", "1.00 AS importeaprobado"
    )
    ledger_df = create_feed_df(entries, "loanid AS clienteid", "1.00 AS saldocontable")
    for joined_df in (
        reconcile(origination_df, ledger_df),
        enrich(
            origination_df, ledger_df, create_feed_df(1, "0.1d AS pd", "0.1d AS lgd")
        ),
    ):
        partition_sizes = [
            count
            for _, count in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
        assert sum(partition_sizes) == 50_000 + approvals * entries
        assert max(partition_sizes) <= 2 * sum(partition_sizes) / 8


def create_source_dfs(spark, origination_keys, ledger_keys, risk_keys):
    def create_feed_df(keys, schema, *columns):
        return stage(create_literal_df(spark, keys, schema).selectExpr("*", *columns))

    return (
        create_feed_df(
            origination_keys, "loanid int, clienteid int", "2.00 AS importeaprobado"
        ),
        create_feed_df(
            ledger_keys, "loanid int, clienteid int", "1.00 AS saldocontable"
        ),
        create_feed_df(zip(risk_keys), "loanid int", "0.1d AS pd", "0.1d AS lgd"),
    )


@pytest.mark.parametrize("sampled", [False, True])
def test_keys_are_counted_once_for_both_joins(spark, monkeypatch, sampled):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "20000")
    if sampled:
        monkeypatch.setattr(joins, "_COUNTED_DIRECTLY_BYTES", 0)
    source_dfs = create_source_dfs(session, [(1, 1)] * 200, [(1, 1)] * 200, [1])
    assert (
        count_rows_read(session, lambda: enrich(*source_dfs))
        == (2 if sampled else 1) * 401
    )


def test_null_loan_ids_of_different_customers_are_not_salted(strained_spark):
    keys = [(None, customer_id) for customer_id in range(10)]
    assert "_cell" not in get_executed_plan(
        enrich(*create_source_dfs(strained_spark, keys, keys, [None]))
    )


@pytest.mark.parametrize("match_nulls", [True, False])
def test_salting_both_joins_preserves_null_duplicate_and_unmatched_keys(
    spark, strained_spark, match_nulls
):
    origination_keys = [
        *[(1, 1)] * 20,
        (1, 2),
        (2, None),
        (None, 1),
        (None, None),
        (3, 1),
        *((4, n) for n in range(15)),
    ]
    ledger_keys = [
        (1, 1),
        (1, 3),
        *[(2, None)] * 20,
        (None, 1),
        (None, 2),
        *[(5, 1)] * 20,
    ]
    risk_keys = [1, 1, 4, *[3, 6, None] * 20]
    unsalted_df, salted_df = (
        enrich(
            *create_source_dfs(session, origination_keys, ledger_keys, risk_keys),
            match_nulls=match_nulls,
        )
        for session in (spark, strained_spark)
    )
    assert_same_rows(collect_rows(salted_df), collect_rows(unsalted_df))


def test_shuffle_file_loss_does_not_drop_or_duplicate_rows(strained_spark):
    def randomize_row_order(batches):
        return (batch.sample(frac=1) for batch in batches)

    source_df = strained_spark.range(0, 300, numPartitions=6).selectExpr(
        "0 as k", "cast(id as decimal(9,0)) as mine"
    )
    left_df = source_df.mapInPandas(randomize_row_order, source_df.schema)
    joined_rdd = skew_join(
        left_df,
        create_literal_df(strained_spark, [(0, 1)], "k int, theirs int"),
        ["k"],
        "full",
    ).rdd
    sc = strained_spark.sparkContext

    rows_before_loss = sc.runJob(joined_rdd, list, [0])
    sc._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        sc.getConf().get("spark.executor.id")
    )
    rows_after_loss = sc.runJob(joined_rdd, list, [1, 2])

    assert rows_before_loss and rows_after_loss
    assert_same_rows(
        rows_before_loss + rows_after_loss, [(0, number, 1) for number in range(300)]
    )
