"""Parquet tables written incrementally in batches.

Each batch is written to its own partition directory, ``batch=<id>``, and is committed only once Spark has written
the ``_SUCCESS`` marker. Rewriting a batch overwrites its directory, so a job that retries its last batch after a
failure neither loses nor duplicates rows. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tieout.operators.frames import create_literal_df
from tieout.workspace import list_paths

BATCH_COLUMN = "batch"


class BatchLog:
    """An append-only table."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batch_ids(self, before: float = math.inf) -> list[int]:
        """Return the committed batch IDs less than ``before``, in ascending order."""
        markers = list_paths(self.spark, f"{self.path}/{BATCH_COLUMN}=*/_SUCCESS")
        ids = (
            int(marker.split("/")[-2].removeprefix(f"{BATCH_COLUMN}="))
            for marker in markers
        )
        return sorted(batch_id for batch_id in ids if batch_id < before)

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one batch and return a DataFrame that reads it back."""
        writer = self._writer(df.to(self.schema)).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.folder(batch_id)
        )
        return self.read_batches([batch_id]).drop(BATCH_COLUMN)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read all committed batches, optionally limited to IDs less than ``before``."""
        return self.read_batches(self.batch_ids(before)).drop(BATCH_COLUMN)

    def read_last(self, before: float = math.inf) -> DataFrame:
        """Read only the latest batch, for tables where each batch is a full snapshot."""
        return self.read_batches(self.batch_ids(before)[-1:]).drop(BATCH_COLUMN)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LongType())])
        if not batch_ids:
            return create_literal_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self.folder, batch_ids))
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write
