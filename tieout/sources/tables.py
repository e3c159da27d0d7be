"""Read tables from a data directory: ``<table>.parquet`` or ``<table>.csv`` (file or directory), or a loaded feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.sources.csv_files import CsvFormat, read_csv
from tieout.sources.extract_lines import ACCEPTED, OUTCOME, QUARANTINE_COLUMNS
from tieout.sources.schemas import (
    DEFAULT_DIMENSION_FEEDS,
    FEEDS,
    LOAN_KEY,
    SCHEMAS,
    MissingColumnsError,
    require_columns,
)
from tieout.workspace import list_paths, run_concurrently

_ACCEPTED_PARTITION_SUFFIX = f"/{OUTCOME}={ACCEPTED}"


def resolve_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    paths = [
        f"{data_dir}/{table}{suffix}"
        for suffix in (".parquet", ".csv", _ACCEPTED_PARTITION_SUFFIX)
    ]
    return next((path for path in paths if list_paths(spark, path)), paths[0])


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, validating and casting its required columns and passing extra columns through.

    CSV parsing options come from the session config; see ``CsvFormat.of_session``.
    """
    path = resolve_table_path(spark, data_dir, table)
    if path.endswith(".csv"):
        return read_csv(spark, path, table, CsvFormat.of_session(spark))
    df = spark.read.parquet(path)
    return conform(
        (
            df.drop(*QUARANTINE_COLUMNS)
            if path.endswith(_ACCEPTED_PARTITION_SUFFIX)
            else df
        ),
        table,
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables with ``read_table``, listing their files concurrently."""
    dfs = run_concurrently(
        spark, *(partial(read_table, spark, data_dir, table) for table in tables)
    )
    return assign_dimensions_to_feeds(*dfs) if tables == FEEDS else dfs


def assign_dimensions_to_feeds(
    origination: DataFrame, ledger: DataFrame, risk: DataFrame
) -> list[DataFrame]:
    """Return the three feeds with the risk grade and cost centre columns each in exactly one feed.

    On a conflict, the default feed takes precedence, then feed order. Other copies are suffixed with their feed name.
    """
    feeds = dict(zip(FEEDS, (origination, ledger, risk)))
    for name, default_feed in DEFAULT_DIMENSION_FEEDS.items():
        source_feeds = [
            feed
            for feed in dict.fromkeys([default_feed, *FEEDS])
            if name in feeds[feed].columns
        ]
        if not source_feeds:
            raise MissingColumnsError(
                f"{default_feed} lacks required columns: {name}, and no other feed has it"
            )
        feeds |= {
            feed: feeds[feed].withColumnRenamed(name, f"{name}_{feed}")
            for feed in source_feeds[1:]
        }
    return list(feeds.values())


def conform(df: DataFrame, table: str) -> DataFrame:
    """Conform a DataFrame to the schema of ``table``. Loan and customer IDs are only join keys, so are not cast."""
    require_columns(table, df.columns)
    df = df.toDF(*(name.lower() for name in df.columns))
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in SCHEMAS[table]
        if field.name in set(df.columns) - set(LOAN_KEY)
        and df.schema[field.name].dataType != field.dataType
    }
    return df.withColumns(casts) if casts else df


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the existing and newly added files of a Parquet table using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob pattern also supports single-file tables.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
