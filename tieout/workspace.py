"""Shared scratch storage that survives executor loss.

Intermediate results are written as Parquet under the shared folder set by ``spark.checkpoint.dir``.
Each result is written to a new subfolder, and only those subfolders are ever deleted.
"""

from __future__ import annotations

import atexit
import contextlib
import contextvars
import shutil
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scoped_folders: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar(
    "scoped_folders", default=None
)
_staged_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
        )
    temp_folder = tempfile.mkdtemp(prefix="tieout-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder, deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = f"{get_checkpoint_folder(spark)}/tieout-{uuid.uuid4().hex}"
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    scoped_folders = _scoped_folders.get()
    if scoped_folders is None:
        file_system.deleteOnExit(path)
    else:
        scoped_folders.append(folder)
    return folder


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so they do not accumulate in long-running jobs."""
    scoped_folders: list[str] = []
    token = _scoped_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scoped_folders:
            remove_own_folder(spark, folder)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, or a new scratch folder for callers that only need the returned rows."""
    return str(output_dir).rstrip("/") if output_dir else create_scratch_folder(spark)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and return a DataFrame that reads from it.

    Like a checkpoint, this truncates the lineage and survives executor loss. It also enables downstream
    column pruning and gives Spark accurate size statistics for planning broadcast joins.
    """
    return _write_and_reread(rows, create_scratch_folder(rows.sparkSession))


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate results it staged."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        return _write_and_reread(compute(), folder)


def delete_staged(*staged_dfs: DataFrame) -> None:
    """Delete the folders backing DataFrames returned by ``stage`` or ``stage_result``.

    Only call this once nothing reads from those DataFrames.
    """
    for df in staged_dfs:
        remove_own_folder(df.sparkSession, _staged_folders.pop(df))


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. The caller must have created it during this run."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.delete(path, True)


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on any file system that Spark can read."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def resolve_absolute_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of ``location``, as Spark's writers resolve it.

    The catalog would otherwise resolve a relative path against its warehouse directory.
    """
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]


def _write_and_reread(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(folder)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _staged_folders[staged_df] = folder
    return staged_df


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
