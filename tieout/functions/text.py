"""Column expressions for parsing raw text into typed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, DoubleType, LongType

# Strings that represent null in source files.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")
# Additional null markers found in exports from spreadsheets and statistics tools.
EXPORT_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "n/a",
)

# Matches one RFC 4180 field. Possessive quantifiers keep long fields from overflowing the regex stack.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_CSV_LINE_PATTERN = rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"
_ID_PATTERN = r"\A[0-9]++\z"
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Accented Latin letters and their ASCII equivalents.
_ACCENTED = "áàâäãéèêëíìîïóòôöõúùûüñç"
_UNACCENTED = "aaaaaeeeeiiiiooooouuuunc"


def csv_fields(line: Column) -> Column:
    """Split an RFC 4180 line into fields, preserving quotes. Return null if the quoting is malformed.

    ``from_csv`` is unsuitable because it requires the same column order for all rows and silently repairs
    malformed quoting.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def null_if_missing(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    return F.when(~F.array_contains(F.lit(list(markers)), text), text)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null if it is invalid.

    Stricter than a cast, which would accept "-12" as an ID, "2024" as a date and "1d" as a number.
    Monetary amounts are rounded half away from zero.
    """
    if isinstance(data_type, LongType):
        return F.when(text.rlike(_ID_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DateType):
        return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        number = text.try_cast(data_type)
        return F.when(
            text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
        )
    if isinstance(data_type, DecimalType):
        # Casting "1e-999999999" directly to decimal would process a billion digits.
        is_negligible = F.abs(text.try_cast("double")) < 10.0 ** -(data_type.scale + 1)
        return F.when(
            text.rlike(_NUMBER_PATTERN),
            F.when(is_negligible, "0").otherwise(text).try_cast(data_type),
        )
    return text.try_cast(data_type)


def normalize_label(label: Column | str) -> Column:
    """Lowercase a label and strip accents and extra whitespace so variants compare equal. Return null if blank."""
    unaccented = F.translate(
        F.regexp_replace(F.lower(label), r"\p{M}", ""), _ACCENTED, _UNACCENTED
    )
    return F.nullif(F.trim(F.regexp_replace(unaccented, r"[\s\p{Z}]+", " ")), F.lit(""))
