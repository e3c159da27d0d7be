from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_plan_scales, assert_same_rows, collect_rows
from tieout.llm.sharding import (
    SlotMapStore,
    assign_shards,
    rebalance,
    shard_assignment,
    write_shards,
)


def create_skewed_corpus(spark, n_rows):
    """Create a corpus in which a third of the rows have identical text and another third have a null ``doc_id``."""
    text_expr = "if(id % 3 = 0, 'a copy', concat(id, repeat('x', id % 500))) AS text"
    return spark.range(n_rows).selectExpr(
        "if(id % 3 = 1, NULL, id) AS doc_id", text_expr, "id"
    )


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def assert_balanced(sharded_df, n_shards, tolerance=0.01):
    sizes = dict(collect_rows(sharded_df.groupBy("shard").sum("size")))
    assert sizes == pytest.approx(
        dict.fromkeys(range(n_shards), sum(sizes.values()) / n_shards), rel=tolerance
    )
    assert_contiguous_slots(sharded_df)


def test_assigns_unique_slot_to_each_edge_case_row(either_spark):
    rows = [*EDGE_CASE_ROWS, (1, "é" * 2_000_000, "long")]
    sharded_df = assign_shards(
        add_conflicting_columns(
            create_documents_df(either_spark, rows),
            "slot",
            "shard",
            "size",
            "first_slot",
        ),
        3,
    )
    expected = [
        (
            *row,
            len((row[1] or "").encode()) + 1,
            zlib.crc32((row[1] or "").encode()),
            "my key",
        )
        for row in rows
    ]
    assert_same_rows(
        collect_rows(
            sharded_df.select("doc_id", "text", "source", "size", "text_crc32", "key")
        ),
        expected,
    )
    assert_contiguous_slots(sharded_df)


def test_distributes_heavily_duplicated_record_across_all_shards(either_spark):
    hot_key_df = either_spark.range(3000).selectExpr(
        "7L AS doc_id", "repeat('x', 300) AS text", "greatest(id, 2900) AS id"
    )
    docs = add_conflicting_columns(
        create_skewed_corpus(either_spark, 6000).union(hot_key_df),
        "record",
        "first",
        "number",
    )
    sharded_df = assign_shards(docs, 8, virtual_slots=512)
    assert_same_rows(
        collect_rows(sharded_df.select("doc_id", "text", "id")),
        collect_rows(docs.select("doc_id", "text", "id")),
    )
    assert_balanced(sharded_df, 8)
    assert (
        sharded_df.groupBy("virtual_slot").count().select(F.max("count")).first()[0]
        < 50
    )


def test_rebalancing_updates_slot_map_with_limited_data_movement(spark, tmp_path):
    def run_sharding(n_rows, n_shards):
        sharded_df = assign_shards(
            create_skewed_corpus(spark, n_rows),
            n_shards,
            str(tmp_path),
            virtual_slots=2048,
        )
        assert_balanced(sharded_df, n_shards)
        return dict(collect_rows(sharded_df.select("id", "shard")))

    def get_moved_ids(before, after):
        return [row_id for row_id in before if before[row_id] != after[row_id]]

    initial = run_sharding(9000, 8)
    rerun = run_sharding(9000, 8)
    scaled_out = run_sharding(9000, 9)
    appended = run_sharding(10_000, 9)
    scaled_in = run_sharding(10_000, 8)
    assert initial == rerun
    assert {scaled_out[row_id] for row_id in get_moved_ids(rerun, scaled_out)} == {
        8
    } and len(get_moved_ids(rerun, scaled_out)) < 9000 / 8
    assert len(get_moved_ids(scaled_out, appended)) < 9000 * 0.03
    assert {appended[row_id] for row_id in get_moved_ids(appended, scaled_in)} == {8}
    store = SlotMapStore(spark, str(tmp_path))
    assert [
        store.read(version).select(F.max("shard")).first()[0]
        for version in store.versions()
    ] == [7, 7, 8, 8, 7]
    with pytest.raises(ValueError, match="fixed"):
        assign_shards(
            create_skewed_corpus(spark, 10), 8, str(tmp_path), virtual_slots=1024
        )


def test_skips_partially_written_slot_map_version(spark, tmp_path):
    (tmp_path / "version=1").mkdir()
    assert (
        collect_rows(
            assign_shards(
                create_documents_df(spark, []), 4, str(tmp_path), virtual_slots=64
            )
        )
        == []
    )
    store = SlotMapStore(spark, str(tmp_path))
    assert store.versions() == [2]
    assert_same_rows(
        collect_rows(store.read(2).groupBy("shard").count()),
        [(shard, 16) for shard in range(4)],
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-1, 6), st.integers(0, 1000)), min_size=5, max_size=60
    ),
    st.integers(1, 5),
)
def test_shard_imbalance_is_bounded_by_largest_virtual_slot(slots, n_shards):
    slot_to_shard, sizes = np.array(slots).T
    loads = np.bincount(
        rebalance(slot_to_shard, sizes, n_shards, tolerance=0), sizes, n_shards
    )
    assert len(loads) == n_shards and np.ptp(loads) <= sizes.max()


def test_write_shards_preserves_rows_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(create_skewed_corpus(spark, 500), 4)
    write_shards(sharded_df, f"{tmp_path}/shards")
    assert_same_rows(
        collect_rows(
            spark.read.parquet(f"{tmp_path}/shards").select(sharded_df.columns)
        ),
        collect_rows(sharded_df),
    )
    slots = collect_rows(
        spark.read.parquet(f"{tmp_path}/shards/shard=2").select("slot")
    )
    assert slots == sorted(slots)


def test_sample_produces_sixteen_balanced_shards(spark, sample_dir):
    result = shard_assignment(spark, sample_dir)
    assert_plan_scales(result)
    assert_balanced(result, 16)
    assert collect_rows(result.select("law", "grown_shard").distinct()) == [
        ("bytes", None)
    ]
