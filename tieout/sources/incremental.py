"""Incremental file reads and key lookups that avoid repeated full scans of an input table."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.joins import filter_by_keys
from tieout.operators.sizing import get_bucket_bytes, estimate_size_bytes
from tieout.sinks.batches import BatchLog
from tieout.sinks.keyed import KeyedLog
from tieout.sources.tables import read_table, resolve_table_path
from tieout.workspace import remove_own_folder

_FILE_VERSION_COLUMNS = ("file_path", "file_size", "file_modification_time")


def list_table_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """List the path, size and modification time of a table's files without opening them."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(resolve_table_path(spark, data_dir, table))
    )
    return files.select(
        *(F.col("_metadata")[name].alias(name) for name in _FILE_VERSION_COLUMNS)
    )


@contextlib.contextmanager
def read_new_deliveries(
    spark: SparkSession, data_dir: str, table: str, record_path: str
) -> Iterator[DataFrame]:
    """Yield rows from files added or modified since the last successful ``with`` block for this ``record_path``.

    Detection uses file metadata only, not row contents such as dates. After a failure the same files are reprocessed.
    """
    files = list_table_files(spark, data_dir, table)
    file_log = BatchLog(spark, record_path, files.schema.toNullable())
    has_processed_files = file_log.next_batch_id() > 0
    # Collect the file list before reading the table, so an unread file is never marked as processed.
    new_files = files.subtract(file_log.read()).toArrow()
    df = read_table(spark, data_dir, table)
    is_new = (
        df.metadataColumn("_metadata")["file_path"].isin(
            new_files["file_path"].to_pylist()
        )
        if has_processed_files
        else True
    )
    yield df.filter(F.lit(is_new))
    if new_files.num_rows:
        file_log.write(
            file_log.next_batch_id(),
            spark.createDataFrame(new_files, file_log.schema).coalesce(1),
        )


class LookupTable:
    """An input table that each micro-batch queries for a small set of loan keys.

    If it is larger than one bucket, the selected columns are cached in a ``KeyedLog`` under ``folder``. The cache is
    rebuilt whenever the source files change.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        keys: Sequence[str],
        values: Sequence[str],
        folder: str,
    ) -> None:
        self._source = (spark, data_dir, table)
        self._keys = keys
        self._values = values
        self._path = f"{folder}/lookups/{table}"
        self._own_copy: str | None = None

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the key and value columns of rows whose key appears in ``keys_df``."""
        spark = keys_df.sparkSession
        source_df = read_table(*self._source).select(*self._keys, *self._values)
        if estimate_size_bytes(source_df) <= get_bucket_bytes(spark):
            return filter_by_keys(source_df, keys_df, self._keys)
        version = (
            list_table_files(*self._source)
            .select(F.hex(F.bit_xor(F.xxhash64(*_FILE_VERSION_COLUMNS))))
            .first()[0]
        )
        path = f"{self._path}/files={version}"
        cache = KeyedLog(spark, path, source_df.schema, self._keys)
        if cache.next_batch_id() == 0:
            cache.append(0, source_df)
            if self._own_copy:
                remove_own_folder(spark, self._own_copy)
            self._own_copy = path
        return cache.read(only=keys_df)
