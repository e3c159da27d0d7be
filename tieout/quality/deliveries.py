"""Header and completeness checks on source extracts, meant to run before the reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import decimal_lit, or_zero
from tieout.operators.calendar import collect_distinct_dates, with_adjacent_run_dates
from tieout.operators.frames import create_literal_df, union_by_name
from tieout.sources.extract_lines import has_content, header_names
from tieout.sources.schemas import DAILY_FEEDS, EXTRACT_LINES, FEEDS, SCHEMAS
from tieout.sources.tables import read_table, read_tables

MAX_ROW_COUNT_CHANGE = 0.1


def check_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its missing and extra columns, and whether the required ones are in order."""
    required_columns = F.coalesce(
        *(F.when(F.col("feed") == feed, F.lit(SCHEMAS[feed].names)) for feed in FEEDS)
    )
    actual_columns = header_names()
    return (
        lines.filter(F.col("feed").isin(*FEEDS))
        .groupBy("feed", "file_name", "header_line")
        .agg(F.count_if(has_content()).alias("num_lines"))
        .select(
            "feed",
            "file_name",
            "header_line",
            F.array_join(
                F.sort_array(F.array_except(required_columns, actual_columns)), ","
            ).alias("missing_columns"),
            F.array_join(
                F.sort_array(F.array_except(actual_columns, required_columns)), ","
            ).alias("extra_columns"),
            (
                F.slice(actual_columns, 1, F.size(required_columns)) == required_columns
            ).alias("in_order"),
            "num_lines",
        )
    )


def extract_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which delivered files have missing, extra or reordered columns."""
    return check_headers(read_table(spark, data_dir, EXTRACT_LINES))


def check_feed_completeness(
    origination: DataFrame,
    ledger: DataFrame,
    risk: DataFrame,
    max_change: float = MAX_ROW_COUNT_CHANGE,
) -> DataFrame:
    """Compare each feed's volume on every run date with the previous run, including dates where it has no rows.

    ``alert`` flags an extract that is empty or whose relative change in row count exceeds ``max_change``.
    """
    feed_rows = union_by_name(
        *(
            df.select("run_date", F.lit(feed).alias("feed"), "loanid")
            for feed, df in zip(FEEDS, (origination, ledger, risk))
        )
    )
    run_dates = collect_distinct_dates(feed_rows)
    last_seen = F.lag("run_date").over(
        Window.partitionBy("feed", "loanid").orderBy("run_date")
    )
    loans = with_adjacent_run_dates(
        feed_rows.groupBy("run_date", "feed", "loanid").count(), run_dates
    ).withColumn(
        "stayed", F.isnotnull("loanid") & (last_seen == F.col("previous_date"))
    )
    date_spine = create_literal_df(
        feed_rows.sparkSession, zip(run_dates), "run_date date"
    )
    extract_counts = (
        union_by_name(
            loans, date_spine.withColumn("feed", F.explode(F.lit(list(FEEDS))))
        )
        .groupBy("run_date", "feed")
        .agg(
            or_zero(F.sum("count")).alias("num_rows"),
            F.count("loanid").alias("num_distinct_loans"),
            F.count_if("stayed").alias("num_stayed"),
        )
    )

    feed_window = Window.partitionBy("feed").orderBy("run_date")
    num_rows = F.col("num_rows")
    previous_rows = F.lag("num_rows").over(feed_window)
    exceeds_max_change = F.coalesce(
        F.abs(num_rows - previous_rows) > previous_rows * decimal_lit(max_change),
        F.lit(False),
    )
    return extract_counts.select(
        "run_date",
        "feed",
        "num_rows",
        "num_distinct_loans",
        previous_rows.alias("previous_rows"),
        (F.lag("num_distinct_loans").over(feed_window) - F.col("num_stayed")).alias(
            "num_lost_loans"
        ),
        ((num_rows == 0) | exceeds_max_change).alias("alert"),
    )


def daily_feed_completeness(
    spark: SparkSession, data_dir: str, max_change: float = MAX_ROW_COUNT_CHANGE
) -> DataFrame:
    """Detect missing, truncated or duplicated daily extracts before they distort the reconciliation."""
    return check_feed_completeness(
        *read_tables(spark, data_dir, *DAILY_FEEDS), max_change
    )
