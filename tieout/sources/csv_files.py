"""Read CSV files with a header row into typed DataFrames."""

from __future__ import annotations

import csv
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType, StringType

from tieout.functions.text import EXPORT_MARKERS, MISSING_MARKERS, null_if_missing
from tieout.sources.schemas import LOAN_KEY, SCHEMAS, require_columns

# RFC 4180: quotes are escaped by doubling, quoted fields may span lines, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    **CSV_DIALECT,
    "multiLine": "true",
    "mode": "FAILFAST",
    # Validate every file's header instead of mapping its fields by position.
    "enforceSchema": "false",
    # With a null marker that never occurs, an empty field is null while "" stays an empty string.
    "nullValue": "\u0000",
}

CSV_SETTINGS_PREFIX = "spark.tieout.csv."

# Spark stores the raw record in this column when its field count differs from the header's.
_MALFORMED_RECORD_COLUMN = "_uneven_record"
_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"'


@dataclass(frozen=True)
class CsvFormat:
    """Parsing options for a set of CSV files.

    Attributes:
        date_format: A Spark date pattern. Defaults to ISO dates, ignoring any time component.
        text_ids: Read loan and customer IDs as strings, such as "L-0042", rather than integers.
        verbatim_text: In string columns, preserve markers such as "NA" and treat only empty fields as null.
        lenient: Convert malformed values to null instead of failing the job.
        line_breaks: Allow line breaks in quoted fields. Disable to let Spark split a file across tasks.
    """

    date_format: str | None = None
    text_ids: bool = False
    verbatim_text: bool = False
    lenient: bool = False
    line_breaks: bool = True

    @classmethod
    def of_session(cls, spark: SparkSession) -> CsvFormat:
        """Build the format from session config, one key per attribute, e.g. ``spark.tieout.csv.text_ids=true``."""
        settings = {
            field.name: spark.conf.get(CSV_SETTINGS_PREFIX + field.name, None)
            for field in fields(cls)
        }
        date_format = settings.pop("date_format")
        return cls(
            date_format,
            **{
                name: value.lower() == "true"
                for name, value in settings.items()
                if value
            },
        )


def read_csv(
    spark: SparkSession, path: str, table: str, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, using the schema of ``table``.

    Columns are matched by name, ignoring case and order. Extra columns follow the required ones, as strings.
    Line endings may be LF, CRLF or mixed, and blank lines are skipped. Short rows are padded with nulls; a row
    with more fields than the header fails the job. Quotes inside unquoted fields are preserved.
    """
    header = _read_first_header(spark, path)
    require_columns(table, header)
    # A fixed lineSep yields the same records with or without multiLine. CRLF leaves a trailing CR to strip.
    options = {
        "multiLine": csv_format.line_breaks,
        "lineSep": "\n",
        "header": False,
        "columnPruning": False,
    }
    positional_cols = [f"_{index}" for index in range(len(header))]
    schema = ", ".join(
        f"{name} string" for name in [*positional_cols, _MALFORMED_RECORD_COLUMN]
    )
    reader = spark.read.options(**CSV_READ_OPTIONS | options)
    raw_df = reader.csv(
        path,
        schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_MALFORMED_RECORD_COLUMN,
    )

    output_cols = [
        name
        for name in dict.fromkeys([*SCHEMAS[table].names, *header])
        if name and name in header
    ]
    aliases = {positional_cols[header.index(name)]: name for name in output_cols}
    # Use one projection per step. Nested expressions are inlined at every use, exceeding the JVM method size limit.
    strip_exprs = (_strip_trailing_cr(F.col(col)).alias(col) for col in aliases)
    nullify_exprs = (
        _nullify_missing(table, name, F.col(col), csv_format).alias(col)
        for col, name in aliases.items()
    )
    cast_exprs = (
        _cast_or_raise(table, name, F.col(col), csv_format).alias(name)
        for col, name in aliases.items()
    )
    return (
        raw_df.filter(_is_data_row(table, header, positional_cols))
        .select(*strip_exprs)
        .select(*nullify_exprs)
        .select(*cast_exprs)
    )


def _read_first_header(spark: SparkSession, path: str) -> list[str]:
    first_line = spark.read.text(path).filter(F.col("value").rlike(r"\S")).first()
    return next(csv.reader([first_line.value.lower()])) if first_line else []


def _strip_trailing_cr(field: Column) -> Column:
    return F.when(~field.endswith("\r"), field).when(
        field != "\r", F.rtrim(field, F.lit("\r"))
    )


def _is_data_row(table: str, header: list[str], positional_cols: list[str]) -> Column:
    """Return a predicate that excludes blank lines and header rows. Extra fields or a reordered header fail the job."""
    malformed_record = F.col(_MALFORMED_RECORD_COLUMN)
    values = F.transform(F.array(*positional_cols), _strip_trailing_cr)

    def fail(reason: str) -> Column:
        return F.raise_error(
            F.concat(
                F.lit(f"{table}: {reason}: "),
                F.coalesce(malformed_record, F.concat_ws(",", values)),
            )
        )

    delimiter_count = F.regexp_count(
        F.regexp_replace(malformed_record, _QUOTED_FIELD, ""), F.lit(",")
    )
    normalized_values = F.transform(
        values,
        lambda text: F.lower(F.ltrim(F.coalesce(text, F.lit("")), F.lit("\N{BOM}"))),
    )
    first_col, second_col = SCHEMAS[table].names[:2]
    # Fast path: nearly every data row has a digit in its first required column, which avoids checking every field.
    has_digit = F.coalesce(
        F.col(positional_cols[header.index(first_col)]).rlike("[0-9]"), F.lit(False)
    )
    is_header = (
        ~has_digit
        & F.array_contains(normalized_values, first_col)
        & F.array_contains(normalized_values, second_col)
    )
    return (
        F.when(has_digit & malformed_record.isNull(), True)
        .when(
            is_header,
            F.when(normalized_values == F.lit(header), False).otherwise(
                fail("header does not conform")
            ),
        )
        .when(malformed_record.isNull(), True)
        .when(delimiter_count >= len(header), fail("more fields than the header"))
        .otherwise(malformed_record.rlike(r"\S"))
    )


def _resolve_data_type(table: str, name: str, csv_format: CsvFormat) -> DataType:
    schema = SCHEMAS[table]
    use_declared_type = name in schema.names and not (
        csv_format.text_ids and name in LOAN_KEY
    )
    return schema[name].dataType if use_declared_type else StringType()


def _nullify_missing(
    table: str, name: str, field: Column, csv_format: CsvFormat
) -> Column:
    if (
        csv_format.verbatim_text
        and _resolve_data_type(table, name, csv_format) == StringType()
    ):
        return field
    return null_if_missing(field, MISSING_MARKERS + EXPORT_MARKERS)


def _cast_or_raise(
    table: str, name: str, text: Column, csv_format: CsvFormat
) -> Column:
    data_type = _resolve_data_type(table, name, csv_format)
    if data_type == StringType():
        return text

    value = _cast(text, data_type, csv_format.date_format)
    if csv_format.lenient:
        return value
    error_message = F.concat(
        F.lit(f"{table}.{name} is not a valid {data_type.simpleString()}: "), text
    )
    return F.coalesce(value, F.when(text.isNotNull(), F.raise_error(error_message)))


def _cast(text: Column, data_type: DataType, date_format: str | None) -> Column:
    if isinstance(data_type, DateType) and date_format:
        return F.try_to_date(text, date_format)
    if isinstance(data_type, LongType):
        # Tools that store nullable integer columns as floats export the ID 101 as 101.0.
        return F.coalesce(
            text.try_cast(data_type),
            F.regexp_replace(text, r"\.0+$", "").try_cast(data_type),
        )
    return text.try_cast(data_type)
