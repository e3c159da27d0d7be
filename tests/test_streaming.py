"""Tests that streaming jobs meet their specs regardless of batching, arrival order and restarts."""

from __future__ import annotations

import contextlib
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from tests.portfolios import RandomPortfolioGenerator, append_table_file, write_tables
from tests.support import (
    assert_meets_spec,
    assert_same_rows,
    list_data_files,
    get_executed_plan,
    collect_rows,
    crash_during_write,
)
from tieout import streaming
from tieout.jobs import JOBS
from tieout.sinks.batches import BatchLog
from tieout.sources.schemas import EXTRACT_LINES, LEDGER, LEDGER_CHANGES, ORIGINATION
from tieout.streaming.booking import open_unbooked_table

# Maps each job to its streaming source tables and the last table written in each micro-batch.
STREAMS = {
    "stream_mismatch_alerts": ([LEDGER_CHANGES], "alerts"),
    "stream_center_daily_quality": ([LEDGER_CHANGES], "counts/changes"),
    "stream_open_mismatches": ([LEDGER_CHANGES], "positions/changes"),
    "stream_mismatch_episodes": ([LEDGER_CHANGES], "episodes/changes"),
    "stream_booking_match": ([ORIGINATION, LEDGER], "unbooked/changes"),
    "stream_extract_load": ([EXTRACT_LINES], "line_counts/riesgo"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_handles_out_of_order_input_and_mid_batch_failure(
    bucketing_spark, tmp_path, name
):
    streaming_tables, last_sink = STREAMS[name]
    tables = RandomPortfolioGenerator(seed=2).tables()
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_tables(
        data_dir,
        {
            table: rows
            for table, rows in tables.items()
            if table not in streaming_tables
        },
    )

    def append_and_run(*parts):
        for table in streaming_tables:
            for part in parts:
                append_table_file(data_dir, table, tables[table][part::3])
        return JOBS[name](
            bucketing_spark, str(data_dir), str(output_dir), files_per_batch=1
        )

    with crash_during_write(last_sink, 1):
        append_and_run(0, 1)
    assert_meets_spec(append_and_run(), name, data_dir)
    assert_meets_spec(append_and_run(2), name, data_dir)


def test_late_arriving_changes_split_extend_and_close_episodes(spark, tmp_path):
    data_dir = write_tables(tmp_path, {ORIGINATION: [(1, 1, None, 5000, "A")]})

    def append_and_collect_episodes(*changes):
        timestamps = (f"2025-04-{day:02d} 00:00:00" for day, _ in changes)
        rows = [
            (day, "upsert", 1, 1, None, balance, "Sur", ts, ts)
            for (day, balance), ts in zip(changes, timestamps)
        ]
        append_table_file(tmp_path, LEDGER_CHANGES, rows)
        df = streaming.stream_mismatch_episodes(spark, data_dir, f"{tmp_path}/out")
        return collect_rows(
            df.selectExpr(
                "first_change_id", "day(closed_at)", "num_changes", "max_abs_difference"
            )
        )

    assert_same_rows(
        append_and_collect_episodes((2, 1000), (6, 2000)), [(2, None, 2, 4000)]
    )
    assert_same_rows(
        append_and_collect_episodes((4, 5000)), [(2, 4, 1, 4000), (6, None, 1, 3000)]
    )
    assert_same_rows(
        append_and_collect_episodes((1, 0), (7, 4000)),
        [(1, 4, 2, 5000), (6, 7, 1, 3000)],
    )


@contextlib.contextmanager
def run_streaming_job(spark, job, out):
    """Run a job in the background until the context exits, yielding a function that waits for a batch to commit."""

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 90
        while not any(out.rglob(f"commits/{batch_id}")):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, interval="1 second")
        try:
            yield wait_for_batch
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()


def test_interval_trigger_processes_new_files(spark, tmp_path):
    changes = RandomPortfolioGenerator(seed=3).tables()[LEDGER_CHANGES]
    output_dir = tmp_path / "out"
    job = partial(
        streaming.stream_center_daily_quality, spark, str(tmp_path), str(output_dir)
    )

    append_table_file(tmp_path, LEDGER_CHANGES, changes[::2])
    with run_streaming_job(spark, job, output_dir) as wait_for_batch:
        wait_for_batch(0)
        append_table_file(tmp_path, LEDGER_CHANGES, changes[1::2])
        wait_for_batch(1)

    files_before = list_data_files(output_dir)
    assert_meets_spec(job(), "stream_center_daily_quality", tmp_path)
    assert list_data_files(output_dir) == files_before


def test_unbooked_loans_are_reported_while_the_stream_runs(spark, tmp_path):
    def collect_unbooked_loans():
        return sorted(
            collect_rows(
                open_unbooked_table(spark, str(output_dir))
                .read()
                .select("loanid", "importeaprobado")
            )
        )

    output_dir = tmp_path / "out"
    append_table_file(
        tmp_path,
        ORIGINATION,
        [(loan_id, 1, "2025-01-01", 5000, "A") for loan_id in (1, 2, 3)],
    )
    append_table_file(
        tmp_path,
        LEDGER,
        [(1, 1, "2025-01-31", 5000, "Sur"), (2, 1, "2025-02-01", 5000, "Sur")],
    )
    with run_streaming_job(
        spark,
        partial(streaming.stream_booking_match, spark, str(tmp_path), str(output_dir)),
        output_dir,
    ) as wait_for_batch:
        wait_for_batch(0)
        assert collect_unbooked_loans() == [(2, 5000), (3, 5000)]
        append_table_file(tmp_path, LEDGER, [(3, 1, "2025-01-02", 5000, "Sur")])
        wait_for_batch(1)
        assert collect_unbooked_loans() == [(2, 5000)]
        append_table_file(
            tmp_path,
            ORIGINATION,
            [(loan_id, 1, "2025-01-01", 7000, "A") for loan_id in (1, 2)],
        )
        wait_for_batch(2)
        assert collect_unbooked_loans() == [(2, 5000), (2, 7000)]


def test_booking_batch_avoids_semi_join_on_its_own_keys(
    strained_spark, tmp_path, messy_dir, monkeypatch
):
    original_write, plans = BatchLog.write, {}

    def capture_plan_and_write(log, batch_id, df):
        plans[log.path.rpartition("booking_match/")[2]] = get_executed_plan(df)
        return original_write(log, batch_id, df)

    monkeypatch.setattr(BatchLog, "write", capture_plan_and_write)
    matched_df = streaming.stream_booking_match(
        strained_spark, messy_dir, str(tmp_path)
    )
    assert_meets_spec(matched_df, "stream_booking_match", messy_dir)
    assert [
        table for table in ("pairs", "unbooked/changes") if "LeftSemi" in plans[table]
    ] == []
