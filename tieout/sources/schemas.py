"""Required schemas for the input tables. Column names are the lowercased source system names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ORIGINATION = "originacion"
LEDGER = "contabilidad"
RISK = "riesgo"
FEEDS = (ORIGINATION, LEDGER, RISK)

DAILY_ORIGINATION = "originacion_daily"
DAILY_LEDGER = "contabilidad_daily"
DAILY_RISK = "riesgo_daily"
DAILY_FEEDS = (DAILY_ORIGINATION, DAILY_LEDGER, DAILY_RISK)

EXTRACT_LINES = "extract_lines"
LEDGER_CHANGES = "ledger_changes"
LOAN_OUTCOMES = "loan_outcomes"
ORDERS = "orders"
ORDER_LINES = "lineitem"

# Composite join key (loan ID, customer ID) for matching approvals to the ledger.
LOAN_KEY = ("loanid", "clienteid")

# Default source feeds for the risk grade and cost centre. Any of the three feeds may provide either column.
DEFAULT_DIMENSION_FEEDS = {"riesgoasignado": ORIGINATION, "centrocosto": LEDGER}

# The amount column summed for each feed's control total.
CONTROL_AMOUNT_COLUMNS = {
    ORIGINATION: "importeaprobado",
    LEDGER: "saldocontable",
    RISK: "ead",
}

_ID = LongType()
_DATE = DateType()
_MONEY = DecimalType(18, 2)
_RATE = DoubleType()
_TEXT = StringType()

_ORIGINATION_FIELDS = dict(
    loanid=_ID,
    clienteid=_ID,
    fechadesembolso=_DATE,
    importeaprobado=_MONEY,
    riesgoasignado=_TEXT,
)
_LEDGER_FIELDS = dict(
    loanid=_ID, clienteid=_ID, fecha=_DATE, saldocontable=_MONEY, centrocosto=_TEXT
)
_RISK_FIELDS = dict(loanid=_ID, pd=_RATE, lgd=_RATE, ead=_MONEY, provision=_MONEY)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    ORIGINATION: _build_schema(**_ORIGINATION_FIELDS),
    LEDGER: _build_schema(**_LEDGER_FIELDS),
    RISK: _build_schema(**_RISK_FIELDS),
    DAILY_ORIGINATION: _build_schema(run_date=_DATE, **_ORIGINATION_FIELDS),
    DAILY_LEDGER: _build_schema(run_date=_DATE, **_LEDGER_FIELDS),
    DAILY_RISK: _build_schema(run_date=_DATE, **_RISK_FIELDS),
    EXTRACT_LINES: _build_schema(
        line_id=_ID, feed=_TEXT, file_name=_TEXT, header_line=_TEXT, raw_line=_TEXT
    ),
    LEDGER_CHANGES: _build_schema(
        change_id=_ID,
        op=_TEXT,
        **_LEDGER_FIELDS,
        changed_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
    ),
    LOAN_OUTCOMES: _build_schema(loanid=_ID, defaulted=IntegerType()),
    ORDERS: _build_schema(o_orderkey=_ID, o_totalprice=DoubleType()),
    ORDER_LINES: _build_schema(l_orderkey=_ID, l_extendedprice=DoubleType()),
}


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def require_columns(table: str, actual_columns: Iterable[str]) -> None:
    """Raise if required columns are missing, ignoring case and order. Dimensions any feed may provide are optional."""
    names = {name.lower() for name in actual_columns} | (
        DEFAULT_DIMENSION_FEEDS.keys() if table in FEEDS else set()
    )
    missing = [name for name in SCHEMAS[table].names if name not in names]
    if missing:
        raise MissingColumnsError(
            f"{table} lacks required columns: {', '.join(missing)}"
        )
