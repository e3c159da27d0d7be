"""Parse and validate raw CSV lines against their source file's header, without failing the job on bad records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import total
from tieout.functions.text import csv_fields, null_if_missing, parse_value, unquote
from tieout.sources.schemas import CONTROL_AMOUNT_COLUMNS, SCHEMAS

ACCEPTED = "ok"
EMPTY = "empty"
BAD_HEADER = "bad_header"
BAD_LINE = "bad_line"
BAD_VALUE = "bad_value"

# A loaded feed is partitioned by outcome: ``ok``, ``empty``, or ``quarantine`` for all rejected lines.
OUTCOME, QUARANTINE = "outcome", "quarantine"
QUARANTINE_COLUMNS = ("feed", "file_name", "raw_line", "reason", "detail")


def header_names() -> Column:
    return F.split(F.lower("header_line"), ",")


def has_content() -> Column:
    return F.coalesce(F.col("raw_line") != "", F.lit(False))


def is_rejected() -> Column:
    return F.col("status").isin(BAD_HEADER, BAD_LINE, BAD_VALUE)


def parse_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Parse a feed, returning each line with a ``status`` and, if accepted, the feed's required columns.

    The first matching status is used: ``empty``; ``bad_header`` if the header lacks a required column;
    ``bad_line`` for malformed quoting or more fields than the header; ``bad_value`` if a value cannot be cast
    to its type; otherwise ``ok``. Short lines are padded with nulls. Only rejected lines retain their
    ``raw_line``, and ``detail`` describes the validation error.
    """
    schema = SCHEMAS[feed]
    raw_cols = {name: f"_{name}" for name in schema.names}
    positions = {
        raw_col: F.array_position("_names", name).cast("int") - 1
        for name, raw_col in raw_cols.items()
    }
    # Use one projection per step. Nested expressions would be duplicated in the generated code
    # and exceed the JVM method size limit.
    typed_df = (
        lines.filter(F.col("feed") == feed)
        .withColumns(
            {"_names": header_names(), "_fields": csv_fields(F.col("raw_line"))}
        )
        .withColumns(
            {
                raw_col: F.get("_fields", position)
                for raw_col, position in positions.items()
            }
        )
        .withColumns(
            {raw_col: unquote(F.col(raw_col)) for raw_col in raw_cols.values()}
        )
        .withColumns(
            {raw_col: null_if_missing(F.col(raw_col)) for raw_col in raw_cols.values()}
        )
        .withColumns(
            {
                name: parse_value(F.col(raw_col), schema[name].dataType)
                for name, raw_col in raw_cols.items()
            }
        )
    )
    invalid_cols = (
        F.when(F.isnotnull(raw_col) & F.isnull(name), name)
        for name, raw_col in raw_cols.items()
    )
    has_extra_fields = F.size("_fields") > F.size("_names")
    error_details = {
        BAD_HEADER: F.array_join(F.array_except(F.lit(schema.names), "_names"), ","),
        BAD_LINE: F.when(F.isnull("_fields"), "broken quoting").when(
            has_extra_fields, "surplus fields"
        ),
        BAD_VALUE: F.concat_ws(",", *invalid_cols),
    }
    validation_status = F.coalesce(
        *(F.when(F.col(error) != "", error) for error in error_details), F.lit(ACCEPTED)
    )
    status = F.col("status")
    return (
        typed_df.withColumns(error_details)
        .withColumn("status", F.when(has_content(), validation_status).otherwise(EMPTY))
        .select(
            "line_id",
            "feed",
            "file_name",
            "status",
            F.coalesce(
                *(F.when(status == error, F.col(error)) for error in error_details)
            ).alias("detail"),
            F.when(is_rejected(), F.col("raw_line")).alias("raw_line"),
            *(
                F.when(status == ACCEPTED, F.col(name)).alias(name)
                for name in schema.names
            ),
        )
    )


def get_accepted_rows(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Return a feed's accepted rows with typed columns. ``line_id`` traces each row to its source line."""
    return parsed_df.filter(F.col("status") == ACCEPTED).select(
        "line_id", *SCHEMAS[feed].names
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with the columns needed to correct and resubmit them."""
    return (
        parsed_df.filter(is_rejected())
        .withColumn("reason", F.col("status"))
        .select("line_id", *QUARANTINE_COLUMNS)
    )


def compute_control_totals(
    parsed_df: DataFrame, feed: str, *group_cols: str
) -> DataFrame:
    """Compute line counts by outcome and the total amount loaded, for reconciliation with the source system."""
    totals = parsed_df.groupBy(*group_cols).agg(
        F.count_if(F.col("status") == ACCEPTED).alias("num_loaded"),
        F.count_if(is_rejected()).alias("num_rejected"),
        F.count_if(F.col("status") == EMPTY).alias("num_empty"),
        total(CONTROL_AMOUNT_COLUMNS[feed]).alias("total_amount"),
    )
    return totals.select(F.lit(feed).alias("feed"), "*")
