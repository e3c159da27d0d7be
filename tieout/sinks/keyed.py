"""Incremental tables with key lookups, so that read cost scales with batch size rather than table size.

A large batch is partitioned into buckets by a hash of the first key, and every file is sorted by that hash. A lookup
reads only the buckets for its keys, and Parquet page statistics skip most of the data in them. Batches use tiered
compaction: every 16 are merged into one, every 16 of those into one, and so on. Both write amplification and the
number of segments a reader opens are therefore logarithmic in the number of batches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tieout.operators.frames import create_literal_df, union_by_name
from tieout.operators.joins import lookup, filter_by_keys
from tieout.operators.sizing import get_bucket_bytes, estimate_size_bytes
from tieout.sinks.batches import BATCH_COLUMN, BatchLog
from tieout.workspace import list_paths, remove_own_folder, stage

_BUCKET = "bucket"
_HASH = "_hash"
_CLEARED = "_cleared"
_MAX_BUCKET_BITS = 14
# Above this many keys, a lookup hits nearly every bucket, so bucket pruning would save nothing.
_MAX_LISTED_KEYS = 50_000


class _BucketedLog(BatchLog):
    """A hash-bucketed batch log whose bucket count scales with batch size. With n buckets, IDs run from n to 2n - 1."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType, key: str
    ) -> None:
        super().__init__(spark, path, schema)
        self.key_hash: Column = F.shiftrightunsigned(
            F.xxhash64(F.col(key).cast(self.schema[key].dataType)), 1
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if estimate_size_bytes(df) > get_bucket_bytes(self.spark):
            df = stage(df)
        num_buckets = 2 ** min(
            _MAX_BUCKET_BITS,
            (estimate_size_bytes(df) // get_bucket_bytes(self.spark)).bit_length(),
        )
        df = df.withColumns(
            {_HASH: self.key_hash, _BUCKET: num_buckets + self.key_hash % num_buckets}
        )
        if num_buckets > 1:
            df = df.hint("rebalance", _BUCKET)
        return df.sortWithinPartitions(_BUCKET, _HASH).write.partitionBy(_BUCKET)

    def read_batches(
        self, batch_ids: Sequence[int], hashes: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given batches, optionally pruned to rows whose ``key_hash`` is in ``hashes``."""
        folders = [self.folder(batch_id) for batch_id in batch_ids]
        if hashes is not None:
            bucket_ids = {
                str(2**bits + value % 2**bits)
                for bits in range(_MAX_BUCKET_BITS + 1)
                for value in hashes
            }
            bucket_paths = (
                path
                for folder in folders
                for path in list_paths(self.spark, f"{folder}/{_BUCKET}=*")
            )
            folders = [
                path for path in bucket_paths if path.rpartition("=")[2] in bucket_ids
            ]
        schema = f"{self.schema.toDDL()}, {BATCH_COLUMN} bigint"
        if not folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(
            f"{schema}, {_HASH} bigint, {_BUCKET} int"
        ).option("basePath", self.path)
        df = reader.parquet(*folders)
        return (
            df.filter(f"{_HASH} IN ({', '.join(map(str, hashes))})") if hashes else df
        ).drop(_HASH, _BUCKET)


class KeyedLog:
    """An append-only table that supports lookups by ``keys``.

    Directories superseded by compaction are deleted only if this instance wrote them. Those from earlier runs are
    never read again, and ``superseded_folders`` lists them for cleanup by the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        merge_every: int = 16,
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self.merge_every = merge_every
        self._changes = _BucketedLog(spark, f"{path}/changes", schema, self.keys[0])
        self._merges = _BucketedLog(spark, f"{path}/merged", schema, self.keys[0])
        self._own_folders: set[str] = set()

    def next_batch_id(self) -> int:
        return self._changes.next_batch_id()

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one batch and read it back. Only earlier batches are compacted, so this one is safe to retry."""
        for folder in self._own_folders.intersection(self.superseded_folders()):
            remove_own_folder(self.spark, folder)
            self._own_folders.remove(folder)
        written = self._write(self._changes, batch_id, df)
        end_id = batch_id - 1
        segments = [
            seg
            for seg in self._live_parts(before=batch_id)
            if seg[1] > end_id - self._span(end_id)
        ]
        if len(segments) > 1:
            self._write(self._merges, end_id, self._combine(segments, only=None))
        return written

    def read(
        self, before: float = math.inf, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table. Use ``before`` to exclude the latest batch, and ``only`` to filter to a DataFrame's keys."""
        return self._combine(self._live_parts(before), only)

    def superseded_folders(self) -> list[str]:
        segments = [
            (log, batch_id)
            for log in (self._changes, self._merges)
            for batch_id in log.batch_ids()
        ]
        live_segments = self._live_parts(math.inf)
        return [
            log.folder(batch_id)
            for log, batch_id in segments
            if (log, batch_id) not in live_segments
        ]

    def _write(self, log: BatchLog, batch_id: int, df: DataFrame) -> DataFrame:
        self._own_folders.add(log.folder(batch_id))
        return log.write(batch_id, df)

    def _span(self, end_id: int) -> int:
        """Return the number of batches covered by a compaction ending at batch ``end_id``."""
        span = 1
        while end_id >= 0 and (end_id + 1) % (span * self.merge_every) == 0:
            span *= self.merge_every
        return span

    def _live_parts(self, before: float) -> list[tuple[_BucketedLog, int]]:
        """Return the minimal list of segments (raw or compacted batches) that covers all batches, oldest first."""
        merged_ids = self._merges.batch_ids(before)
        segments = []
        covered_from = math.inf
        for batch_id in sorted(
            {*merged_ids, *self._changes.batch_ids(before)}, reverse=True
        ):
            if batch_id < covered_from:
                segments.append(
                    (
                        self._merges if batch_id in merged_ids else self._changes,
                        batch_id,
                    )
                )
                covered_from = (
                    batch_id
                    + 1
                    - (self._span(batch_id) if batch_id in merged_ids else 1)
                )
        return segments[::-1]

    def _combine(
        self, segments: Sequence[tuple[_BucketedLog, int]], only: DataFrame | None
    ) -> DataFrame:
        return self._stored(segments, only).drop(BATCH_COLUMN)

    def _stored(
        self,
        segments: Sequence[tuple[_BucketedLog, int]],
        only: DataFrame | None,
        predicate: Column | None = None,
    ) -> DataFrame:
        def scan(hashes: Sequence[int] | None) -> DataFrame:
            logs = (self._merges, self._changes)
            df = union_by_name(
                *(
                    log.read_batches([i for src, i in segments if src is log], hashes)
                    for log in logs
                )
            )
            return df if predicate is None else df.filter(predicate)

        df = scan(None)
        if only is None:
            return df
        if estimate_size_bytes(df) > get_bucket_bytes(self.spark):
            hashes = (
                only.select(self._changes.key_hash)
                .distinct()
                .limit(_MAX_LISTED_KEYS + 1)
                .toArrow()[0]
            )
            if len(hashes) <= _MAX_LISTED_KEYS:
                df = scan(hashes.to_pylist())
        return filter_by_keys(df, only, self.keys)


class KeyedTable(KeyedLog):
    """A merge-on-read table where each batch replaces all rows for the keys it contains, and writes only those keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        merge_every: int = 16,
    ) -> None:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        super().__init__(
            spark,
            path,
            StructType([*schema, StructField(_CLEARED, BooleanType())]),
            keys,
            merge_every,
        )

    def replace(
        self, batch_id: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows for its keys, and delete any other keys in ``cleared`` using tombstones."""
        changes = [df.withColumn(_CLEARED, F.lit(False))]
        if cleared is not None:
            changes.append(cleared.withColumn(_CLEARED, F.lit(True)))
        self.append(batch_id, union_by_name(*changes))

    def read(
        self, before: float = math.inf, only: DataFrame | None = None
    ) -> DataFrame:
        return super().read(before, only).filter(~F.col(_CLEARED)).drop(_CLEARED)

    def read_versions(
        self, only: DataFrame, before: float = math.inf, predicate: Column | None = None
    ) -> DataFrame:
        """Read all stored versions of the keys in ``only``: current rows, tombstones and uncompacted superseded rows.

        Unlike a filter on the result, ``predicate`` also reduces the data scanned to detect hot keys.
        """
        return self._stored(self._live_parts(before), only, predicate).drop(
            BATCH_COLUMN, _CLEARED
        )

    def _combine(
        self, segments: Sequence[tuple[_BucketedLog, int]], only: DataFrame | None
    ) -> DataFrame:
        df = self._stored(segments, only)
        # The oldest segment holds most of the table and supersedes nothing. As long as the newer segments are small,
        # their keys are broadcast, which avoids shuffling the oldest one.
        if segments[1:]:
            latest = (
                self._stored(segments[1:], only)
                .groupBy(*self.keys)
                .agg(F.max(BATCH_COLUMN).alias("_latest"))
            )
            df = lookup(df, latest, self.keys).filter(
                F.col(BATCH_COLUMN) == F.coalesce("_latest", BATCH_COLUMN)
            )
        return df.drop(BATCH_COLUMN, "_latest")
