"""Test portfolios. All loans, customers and corrupted lines are synthetic."""

from __future__ import annotations

import csv
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tieout.sources.schemas import (
    DAILY_FEEDS,
    EXTRACT_LINES,
    FEEDS,
    LEDGER,
    LEDGER_CHANGES,
    LOAN_OUTCOMES,
    ORDER_LINES,
    ORDERS,
    ORIGINATION,
    RISK,
    SCHEMAS,
)

NAN = float("nan")

# One loan per edge case: the tolerance, bucket boundaries, null keys, orphan records and a duplicate key.
EDGE_CASE_CSV = {
    ORIGINATION: """LoanID,ClienteID,FechaDesembolso,ImporteAprobado,RiesgoAsignado
1,101,2024-01-01,10000,A
2,102,2024-01-02,10000,A
3,103,2024-01-03,10000,B
4,104,2024-01-04,5000,B
5,105,2024-01-05,800,C
7,107,2024-01-07,3000,C
8,,2024-01-08,4000,D
9,109,2024-01-09,6000,D
10,110,,,
11,111,2024-01-11,-2000,A
,112,2024-01-12,1500,B
""",
    LEDGER: """LoanID,ClienteID,Fecha,SaldoContable,CentroCosto
1,101,2024-02-01,10000,Madrid
2,102,2024-02-01,9000,Madrid
3,103,2024-02-01,11001,Málaga
6,106,2024-02-01,7000,Bilbao
7,999,2024-02-01,3000,Bilbao
8,,2024-02-01,4000,Sevilla
9,109,2024-02-01,6000,Madrid
9,109,2024-03-01,2000,Madrid
10,110,2024-02-01,-500,Málaga
11,111,2024-02-01,,Málaga
,112,2024-02-01,1500,Madrid
""",
    RISK: """LoanID,PD,LGD,EAD,Provision
1,0,0.5,10000,0
2,0.01,0.5,10000,50
3,0.03,0.4,10000,120
4,0.07,0.5,5000,175
6,1.0,0.5,7000,3500
7,0.0701,,3000,100
8,1.5,0.5,,100
9,0.02,0.25,6000,-1
10,,0.5,100,
11,-0.1,0.5,100,10
,0.05,0.5,1500,10
""",
}


def create_arrow_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    """Cast rows to the table's schema. Dates, timestamps and amounts may be given as strings or plain numbers."""
    schema, rows = to_arrow_schema(SCHEMAS[table]), list(rows)
    string_columns = (
        [None if row[i] is None else str(row[i]) for row in rows]
        for i in range(len(schema))
    )
    return pa.table(
        [
            pa.array(column, pa.string()).cast(field.type)
            for column, field in zip(string_columns, schema)
        ],
        schema=schema,
    )


def create_table_df(
    spark: SparkSession, table: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), SCHEMAS[table])


def append_table_file(data_dir: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Append the rows to a table in the data directory as a new Parquet file."""
    arrow_table = create_arrow_table(table, rows)
    if table in (ORIGINATION, LEDGER):
        notes = (None, None, 'said "call back",\nthen left', " padded ")
        arrow_table = arrow_table.append_column(
            "nota",
            pa.array((notes[i % 4] for i in range(len(arrow_table))), pa.string()),
        )
    path = data_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, path / f"part-{len(list(path.iterdir())):03d}.parquet")


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Sequence]], files: int = 1
) -> str:
    for table, rows in tables.items():
        for file_index in range(files):
            append_table_file(data_dir, table, rows[file_index::files])
    return str(data_dir)


def write_csv_files(data_dir: Path, files: Mapping[str, str]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, text in files.items():
        (data_dir / f"{table}.csv").write_text(text, encoding="utf-8", newline="")
    return str(data_dir)


def build_edge_case_tables() -> dict[str, list]:
    return {
        table: [
            [field or None for field in row]
            for row in csv.reader(text.splitlines()[1:])
        ]
        for table, text in EDGE_CASE_CSV.items()
    }


def build_empty_tables() -> dict[str, list]:
    return {table: [] for table in SCHEMAS}


class RandomPortfolioGenerator:
    """Generate low-cardinality random tables to cover combinations of ties, duplicates, nulls and boundary values.

    The data is skewed: one key has a third of the ledger and change rows, and one customer has most orphan records.
    """

    AMOUNTS = (
        "0",
        "24.13",
        "1024.13",
        "1024.14",
        "1000",
        "2000",
        "2500.50",
        "3000",
        "-500",
        "-2000",
        "250000",
    )
    CENTERS = (
        "Norte",
        "norte",
        "Norte ",
        "Río",
        "Ri\u0301o",
        'Canal "B", Sur',
        " ",
        "",
        "NA",
    )
    RATES = (
        0.0,
        -0.0,
        0.005,
        0.01,
        0.02,
        0.03,
        0.07,
        0.0701,
        0.45,
        1.0,
        4.5,
        -0.1,
        NAN,
    )
    RUN_DATES = tuple(date(2025, 3, day) for day in (20, 21, 24, 25, 26, 27))
    HOT_KEY = (7, 3)

    def __init__(self, seed: int, size: int = 240) -> None:
        self.random = random.Random(seed)
        self.size = size

    def tables(self) -> dict[str, list]:
        row_factories = (self.approval, self.entry, self.rating)
        tables = {
            feed: self.with_copies([make_row() for _ in range(self.size)])
            for feed, make_row in zip(FEEDS, row_factories)
        }
        for feed, make_row in zip(DAILY_FEEDS, row_factories):
            tables[feed] = self.daily_extracts(make_row)
        change_ids = self.random.sample(range(10 * self.size), self.size)
        prices = (0.005, 1.005, -2.675, 999.995, 1500.0, 12345.678, NAN, float("inf"))
        return tables | {
            LEDGER_CHANGES: self.with_copies(
                [self.change(change_id) for change_id in change_ids]
            ),
            EXTRACT_LINES: [
                (line_id, *self.delivered_line()) for line_id in range(2 * self.size)
            ],
            LOAN_OUTCOMES: [
                (loan_id, self.random.choice((0, 0, 1)))
                for loan_id in range(0, self.size, 2)
            ],
            ORDERS: [(order_id, self.pick(prices)) for order_id in range(30)],
            ORDER_LINES: [
                (self.random.randrange(5, 35), self.pick(prices)) for _ in range(60)
            ],
        }

    def pick(self, values: Sequence, null_rate: float = 0.06) -> object:
        return None if self.random.random() < null_rate else self.random.choice(values)

    def with_copies(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def key(self) -> tuple:
        loan_id = self.random.randrange(self.size // 2)
        if self.random.random() < 0.25:
            return self.random.randrange(10**6), -1
        return self.pick([loan_id], 0.03), self.pick(
            [loan_id // 2] * 9 + [loan_id // 2 + 1], 0.03
        )

    def amount(self) -> object:
        return self.pick(
            [
                *self.AMOUNTS,
                *(Decimal(self.random.randrange(400_000)) / 100 for _ in range(5)),
            ]
        )

    def day(self) -> object:
        return self.pick(
            [
                date(2024, 1, 20) + timedelta(days)
                for days in (0, 0, 1, 12, 30, 31, 61, -19742)
            ]
        )

    def approval(self) -> tuple:
        return (
            *self.key(),
            self.day(),
            self.amount(),
            self.pick(("A", "B", "C", "D", "a", " ")),
        )

    def entry(self) -> tuple:
        key = self.HOT_KEY if self.random.random() < 1 / 3 else self.key()
        return *key, self.day(), self.amount(), self.pick(self.CENTERS)

    def rating(self) -> tuple:
        pd = self.pick(
            [*self.RATES, *(round(self.random.random() ** 3, 3) for _ in range(8))]
        )
        return self.key()[0], pd, self.pick(self.RATES), self.amount(), self.amount()

    def daily_extracts(self, make_row) -> list:
        """Generate daily snapshots where most rows carry over, some skip a day, and one extract is missing."""
        rows, extracts = [make_row() for _ in range(self.size // 3)], []
        missing_date = self.random.choice(self.RUN_DATES)
        for run_date in self.RUN_DATES:
            rows = [make_row() if self.random.random() < 0.15 else row for row in rows]
            extracts += [
                (run_date, *row)
                for row in rows
                if run_date != missing_date and self.random.random() < 0.9
            ]
        return self.with_copies(extracts)

    def change(self, change_id: int) -> tuple:
        start = self.random.choice(
            (datetime(2025, 4, 30), datetime(2025, 5, 30), datetime(2025, 8, 1))
        )
        changed_at = start + timedelta(hours=self.random.choice((0, 12, 24)))
        received_at = changed_at + timedelta(
            hours=self.random.choice((0, 0, 1, 12, 24, 1000))
        )
        return (
            change_id,
            self.random.choice(("upsert",) * 4 + ("delete",)),
            *self.entry(),
            changed_at,
            received_at,
        )

    def delivered_line(self) -> tuple:
        """Generate a CSV line with its feed, file name and header. Some lines are intentionally malformed."""
        feed, make_row = self.random.choice(
            list(zip(FEEDS, (self.approval, self.entry, self.rating)))
        )
        columns = SCHEMAS[feed].names
        file_number, header = self.random.choice(
            list(
                enumerate(
                    (
                        columns,
                        columns[::-1],
                        [*columns, "nota"],
                        ["nota", *columns],
                        columns[1:],
                    )
                )
            )
        )
        values = dict(zip(columns, make_row()), nota='a "remark", with a comma')
        edge_case_values = (
            "",
            "NA",
            "None",
            " 12.345 ",
            "-.005",
            "1e3",
            "007",
            "12,5",
            "5%",
            "2024-02-30",
            "1/2/2024",
            " ",
        )
        fields = [
            (
                self.random.choice(edge_case_values)
                if values[column] is None or self.random.random() < 0.05
                else str(values[column])
            )
            for column in header
        ]
        quoted_fields = (
            (
                '"' + field.replace('"', '""') + '"'
                if set(field) & set('",') or self.random.random() < 0.1
                else field
            )
            for field in fields
        )
        line = ",".join(quoted_fields)
        malformed_lines = (
            "",
            None,
            line + ",x",
            line + '"',
            '"' + line,
            line.rpartition(",")[0],
            ",".join(header),
        )
        raw_line = (
            self.random.choice(malformed_lines) if self.random.random() < 0.2 else line
        )
        source_feed = feed if self.random.random() < 0.98 else "other"
        return (
            source_feed,
            f"{feed}_{file_number}.csv",
            ",".join(header).title(),
            raw_line,
        )
