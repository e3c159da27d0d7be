"""Writers for reports and tables that are overwritten on rerun. Returned DataFrames read from the written output."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.frames import create_literal_df
from tieout.sources.csv_files import CSV_DIALECT, CSV_READ_OPTIONS
from tieout.workspace import resolve_absolute_path, list_paths, remove_own_folder


def write_csv(df: DataFrame, path: str, headers: Iterable[str] = ()) -> DataFrame:
    """Write a directory of CSV files with header rows. Sort order is preserved across files, in file name order.

    A column named as the lowercase form of an entry in ``headers`` is written with that entry's casing.
    """
    renamed = (
        df.withColumnsRenamed({header.lower(): header for header in headers})
        if headers
        else df
    )
    renamed.write.mode("overwrite").options(**CSV_DIALECT).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**CSV_READ_OPTIONS).csv(path)


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per row."""
    df.write.mode("overwrite").json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame, path: str, partition_col: str, keep_others: bool
) -> DataFrame:
    """Write Parquet partitioned by ``partition_col`` in a single pass.

    With ``keep_others``, use dynamic partition overwrite to replace only the partitions present in ``df``.
    """
    mode = "dynamic" if keep_others else "static"
    df.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(
        partition_col
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_empty_partitions(
    template_df: DataFrame, path: str, partition_col: str, values: Iterable[object]
) -> None:
    """Overwrite the given partitions with empty tables, since a partitioned write skips values that have no rows."""
    empty_df = create_literal_df(
        template_df.sparkSession, [], template_df.drop(partition_col).schema
    )
    for value in values:
        empty_df.write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")


def write_tables_by_value(
    df: DataFrame, path: str, partition_col: str, values: Iterable[str]
) -> DataFrame:
    """Overwrite ``path`` with one table per partition value, writing empty tables for any ``values`` without rows."""
    written = write_partitioned(df, path, partition_col, keep_others=False)
    missing_values = [
        value
        for value in values
        if not list_paths(df.sparkSession, f"{path}/{partition_col}={value}")
    ]
    write_empty_partitions(df, path, partition_col, missing_values)
    return written


def publish_table(
    df: DataFrame, name: str, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Create or replace a catalog table at ``path``, in any format that the session has a connector for.

    Spark clears a directory before overwriting it, so replacement data is first written to a sibling staging
    directory, and the table points there while ``path`` is rewritten. If either write fails, the table has all the old
    rows or all the new. If the second fails, the staging directory is kept because the table still points to it.
    """
    spark = df.sparkSession
    if not list_paths(spark, path):
        df.write.save(path, table_format)
        return _register_table(df, name, path, table_format)

    staging_path = f"{path.rstrip('/')}-spare-{uuid.uuid4().hex}"
    try:
        df.write.save(staging_path, table_format)
    except Exception:
        remove_own_folder(spark, staging_path)
        raise
    _register_table(df, name, staging_path, table_format).write.save(
        path, table_format, mode="overwrite"
    )
    published = _register_table(df, name, path, table_format)
    remove_own_folder(spark, staging_path)
    return published


def set_table_location(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Atomically point a catalog table at a fully written Parquet directory, creating the table if needed."""
    path = resolve_absolute_path(spark, path)
    if spark.catalog.tableExists(name):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
            args={"name": name, "path": path},
        )
    else:
        spark.catalog.createTable(name, path, source="parquet")
    return spark.table(name)


def _register_table(
    df: DataFrame, name: str, path: str, table_format: str
) -> DataFrame:
    """Point the table at ``path``, where ``df`` was written. Recreate it only if the schema or format changed."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        details = spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", args={"name": name}
        ).collect()
        if spark.table(name).dtypes == df.dtypes and any(
            row[:2] == ("Provider", table_format) for row in details
        ):
            return set_table_location(spark, name, path)
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    return spark.catalog.createTable(
        name, resolve_absolute_path(spark, path), source=table_format, schema=df.schema
    )
