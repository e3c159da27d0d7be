"""Test helpers for comparing results with their SQL specifications and simulating job crashes."""

from __future__ import annotations

import contextlib
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tieout.sinks.batches import BatchLog
from tieout.sources.schemas import SCHEMAS
from tieout.specs import load_spec_sql

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def query(data_dir: str | Path, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_meets_spec(
    result_df: DataFrame, spec_name: str, data_dir: str | Path
) -> None:
    """Assert that the result's columns, types and rows match the SQL specification run on the same tables."""
    sql = load_spec_sql(spec_name)
    expected_schema = [
        (column, dtype.lower())
        for column, dtype, *_ in query(data_dir, f"DESCRIBE {sql}")
    ]
    assert result_df.dtypes == [
        (column, _SPARK_TYPE_NAMES.get(dtype, dtype))
        for column, dtype in expected_schema
    ]
    assert_same_rows(collect_rows(result_df), query(data_dir, sql))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_plan_scales(df: DataFrame) -> None:
    """Assert no Cartesian products, nested loop joins, row-at-a-time Python UDFs or single-partition windows."""
    plan = get_executed_plan(df)
    assert not re.search(r"CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan
    assert not re.search(
        r"Window .*\n(.* Sort .*\n)?.*Exchange SinglePartition", plan
    ), plan


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of rows its tasks read from files."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextlib.contextmanager
def crash_during_write(table: str, batch_id: int) -> Iterator[None]:
    """Inject and expect a crash while writing the given batch, leaving its data files without a _SUCCESS marker."""
    original_write = BatchLog.write

    def write_or_crash(
        log: BatchLog, current_batch_id: int, df: DataFrame
    ) -> DataFrame:
        if current_batch_id == batch_id and log.path.endswith(table):
            writer = df.to(log.schema).write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            )
            writer.parquet(f"{log.path}/batch={batch_id}")
            raise SimulatedCrash("stopped on purpose")
        return original_write(log, current_batch_id, df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(BatchLog, "write", write_or_crash)
        yield


def list_data_files(directory: Path) -> set[Path]:
    """Return all part files. Spark generates unique file names, so an unchanged set means nothing was rewritten."""
    return set(directory.rglob("part-*"))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
