"""Tests for scratch storage and incrementally written tables."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.portfolios import append_table_file
from tests.support import (
    assert_same_rows,
    list_data_files,
    get_executed_plan,
    collect_rows,
    crash_during_write,
)
from tieout.operators.frames import create_literal_df
from tieout.sinks.batches import BatchLog
from tieout.sinks.keyed import KeyedLog, KeyedTable
from tieout.sources.incremental import LookupTable
from tieout.sources.schemas import LOAN_KEY, ORIGINATION
from tieout.workspace import (
    CHECKPOINT_DIR_SETTING,
    delete_staged,
    run_concurrently,
    scratch_scope,
    get_checkpoint_folder,
    stage,
    stage_result,
)


def make_stub_session(master, settings):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_requires_explicit_checkpoint_dir():
    assert (
        get_checkpoint_folder(
            make_stub_session("yarn", {CHECKPOINT_DIR_SETTING: "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    assert Path(get_checkpoint_folder(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_folder(make_stub_session("yarn", {}))


def get_first_input_file(rows):
    return Path(urlparse(rows.inputFiles()[0]).path)


def get_input_folders(rows):
    return {"/".join(Path(file).parts[-4:-1]) for file in rows.inputFiles()}


def test_stage_result_removes_intermediates_and_persists_until_deleted(spark):
    step_dfs = []
    result_df = stage_result(
        spark,
        lambda: step_dfs.append(stage(spark.range(3))) or step_dfs[0].filter("id > 0"),
    )
    assert result_df.count() == 2 and not get_first_input_file(step_dfs[0]).exists()
    delete_staged(result_df)
    assert not get_first_input_file(result_df).exists()
    with pytest.raises(KeyError):
        delete_staged(spark.range(1))


def test_scratch_scope_deletes_only_files_staged_in_scope(spark):
    outer_file = get_first_input_file(stage(spark.range(3)))
    with scratch_scope(spark):
        (inner_file,) = map(
            get_first_input_file, run_concurrently(spark, lambda: stage(spark.range(3)))
        )
        assert inner_file.exists()
        assert inner_file.is_relative_to(urlparse(get_checkpoint_folder(spark)).path)
    assert outer_file.exists()
    assert not inner_file.parent.exists()


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), "id bigint")
    assert collect_rows(log.read()) == []
    log.write(0, spark.range(2))
    with crash_during_write("log", 1):
        log.write(1, spark.range(2, 4))
    assert (log.batch_ids(), log.read().count()) == ([0], 2)

    log.write(1, spark.range(2, 4))
    log.write(1, spark.range(2, 4))
    assert_same_rows(collect_rows(log.read()), zip(range(4)))
    assert_same_rows(collect_rows(log.read_last()), zip(range(2, 4)))


def test_keyed_table_matches_dict_model_across_compactions_and_retries(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k int, v int", ["k"], merge_every=2)
    rng, model, expected = random.Random(2), {}, []
    for batch_id in range(8):
        updates = {
            key: [batch_id] * rng.randrange(3)
            for key in rng.sample([None, 1, 2, 3, 4], 3)
        }
        df = create_literal_df(
            spark,
            [(key, v) for key, values in updates.items() for v in values],
            "k int, v int",
        )
        for _ in range(2 if batch_id == 4 else 1):
            table.replace(
                batch_id, df, cleared=create_literal_df(spark, zip(updates), "k int")
            )
            assert_same_rows(collect_rows(table.read(before=batch_id)), expected)
        model |= updates
        expected = [(key, v) for key, values in model.items() for v in values]

    assert_same_rows(collect_rows(table.read()), expected)
    keys_df = create_literal_df(spark, [(None,), (2,)], "k int")
    assert_same_rows(
        collect_rows(table.read(only=keys_df)),
        [row for row in expected if row[0] in (None, 2)],
    )
    remaining_folders = {
        str(folder.relative_to(tmp_path)) for folder in tmp_path.glob("*/*")
    }
    assert remaining_folders == {
        "merged/batch=3",
        "merged/batch=5",
        "changes/batch=6",
        "changes/batch=7",
    }


def test_superseded_folders_from_previous_run_are_listed_but_not_deleted(
    spark, tmp_path
):
    previous_log, current_log = (
        KeyedLog(spark, str(tmp_path), "id bigint", ["id"], merge_every=2)
        for _ in range(2)
    )
    for batch_id, log in enumerate(
        [previous_log, current_log, current_log, current_log]
    ):
        log.append(batch_id, spark.range(batch_id, batch_id + 2))
    assert [Path(folder).name for folder in current_log.superseded_folders()] == [
        "batch=0"
    ]
    assert_same_rows(collect_rows(previous_log.read()), zip([0, 1, 1, 2, 2, 3, 3, 4]))


def test_point_lookup_reads_one_bucket_per_batch(bucketing_spark, tmp_path):
    table = KeyedTable(bucketing_spark, str(tmp_path), "k bigint, v bigint", ["k"])
    table.replace(
        0, bucketing_spark.range(3000).selectExpr("nullif(id, 0) AS k", "id AS v")
    )
    table.replace(
        1,
        bucketing_spark.range(1, 600, numPartitions=1).selectExpr(
            "id AS k", "-id AS v"
        ),
    )
    assert len(get_input_folders(table.read())) >= 20

    for key, value in [(7, -7), (2500, 2500), (None, 0)]:
        result_df = table.read(
            only=create_literal_df(bucketing_spark, [(key,)], "k int")
        )
        assert collect_rows(result_df) == [(key, value)]
        assert len(
            get_input_folders(result_df)
        ) == 2 and "EqualTo(_hash," in get_executed_plan(result_df)
    assert (
        collect_rows(table.read(only=create_literal_df(bucketing_spark, [], "k int")))
        == []
    )


def test_lookup_table_prunes_buckets_and_refreshes_when_source_changes(
    bucketing_spark, tmp_path
):
    data_dir = str(tmp_path)
    approvals = LookupTable(
        bucketing_spark,
        data_dir,
        ORIGINATION,
        LOAN_KEY,
        ["importeaprobado"],
        f"{data_dir}/out",
    )
    keys_df = create_literal_df(
        bucketing_spark, [(7, 1)], "loanid bigint, clienteid bigint"
    )
    append_table_file(
        tmp_path,
        ORIGINATION,
        [(loan_id, 1, None, loan_id, "A") for loan_id in range(2000)],
    )
    result_df = approvals.rows_for(keys_df)
    cache_files = list_data_files(tmp_path / "out")
    assert collect_rows(result_df) == [(7, 1, 7)] and len(
        result_df.inputFiles()
    ) == 1 < len(cache_files)
    assert (
        collect_rows(approvals.rows_for(keys_df)) == [(7, 1, 7)]
        and list_data_files(tmp_path / "out") == cache_files
    )

    append_table_file(tmp_path, ORIGINATION, [(7, 1, None, 99, "A")])
    assert_same_rows(collect_rows(approvals.rows_for(keys_df)), [(7, 1, 7), (7, 1, 99)])
    assert not cache_files & list_data_files(tmp_path / "out")
