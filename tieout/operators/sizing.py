"""Size limits for tasks and storage buckets, and DataFrame size estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.tieout.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

BUCKET_BYTES_SETTING = "spark.tieout.bucketBytes"
DEFAULT_BUCKET_BYTES = 128 << 20


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key or group is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_bucket_bytes(spark: SparkSession) -> int:
    """Return the size in bytes above which a keyed table is split into multiple buckets."""
    return int(spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark will broadcast the frame by itself, under ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is roughly accurate for stored data but far too high after a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
