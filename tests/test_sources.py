"""Tests for reading tables, CSV files and raw extract lines. All malformed data is synthetic."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.portfolios import EDGE_CASE_CSV, NAN, create_table_df, write_csv_files
from tests.support import assert_same_rows, collect_rows
from tieout import CsvFormat, conform, read_csv, read_table
from tieout.operators.frames import create_literal_df
from tieout.sinks.files import write_csv
from tieout.sources.extract_lines import parse_feed
from tieout.sources.schemas import (
    EXTRACT_LINES,
    FEEDS,
    LEDGER,
    RISK,
    MissingColumnsError,
)

HEADER = "LoanID,ClienteID,Fecha,SaldoContable,CentroCosto"
DAY = date(2024, 2, 29)


def load_ledger_csv(spark, folder, text, **format_options):
    write_csv_files(folder, {LEDGER: text})
    return read_csv(
        spark, f"{folder}/{LEDGER}.csv", LEDGER, CsvFormat(**format_options)
    )


def test_csv_and_parquet_yield_same_schema_and_rows(spark, tmp_path, edge_dir):
    csv_dir = write_csv_files(tmp_path, EDGE_CASE_CSV)
    for feed in FEEDS:
        csv_df = read_table(spark, csv_dir, feed)
        parquet_df = read_table(spark, edge_dir, feed).drop("nota")
        assert csv_df.dtypes == parquet_df.dtypes
        assert_same_rows(collect_rows(csv_df), collect_rows(parquet_df))


def test_resolves_columns_by_name_and_parses_null_markers(spark, tmp_path):
    text = (
        "\ufeffNota,CENTROCOSTO,SaldoContable,fecha,ClienteID,LoanID\r\n"
        '"two\nlines", Sur ,1.005,2024-02-29 10:30:00,101.0,007\r\n'
        "None,NA,#N/A,null,nan,\r\n"
    )
    ledger_df = load_ledger_csv(spark, tmp_path, text)
    assert ledger_df.columns == [
        "loanid",
        "clienteid",
        "fecha",
        "saldocontable",
        "centrocosto",
        "nota",
    ]
    assert collect_rows(ledger_df) == [
        (7, 101, DAY, Decimal("1.01"), " Sur ", "two\nlines"),
        (None,) * 6,
    ]


@pytest.mark.parametrize(
    "line",
    ["1,2,2024-02-29,12 EUR,Sur", "1,2,2023-02-29,12,Sur", "1.5,2,2024-02-29,12,Sur"],
)
def test_malformed_value_raises_unless_lenient(spark, tmp_path, line):
    with pytest.raises(PySparkException, match="contabilidad.* is not a valid"):
        load_ledger_csv(spark, tmp_path, f"{HEADER}\n{line}\n").collect()
    (row,) = collect_rows(
        load_ledger_csv(spark, tmp_path, f"{HEADER}\n{line}\n", lenient=True)
    )
    assert row.count(None) == 1


def test_format_options(spark, tmp_path):
    options = dict(
        date_format="dd/MM/yyyy", text_ids=True, verbatim_text=True, line_breaks=False
    )
    ledger_df = load_ledger_csv(
        spark, tmp_path, f"{HEADER}\nL-01,007,29/02/2024,NA,NA\n", **options
    )
    assert collect_rows(ledger_df) == [("L-01", "007", DAY, None, "NA")]


@pytest.mark.parametrize(
    "csv_format", [CsvFormat(), CsvFormat("MM/dd/yyyy", text_ids=True)]
)
@pytest.mark.parametrize("feed", FEEDS)
def test_csv_codegen_stays_within_jit_method_size_limit(
    spark, tmp_path, capsys, feed, csv_format
):
    """HotSpot does not JIT-compile methods larger than 8,000 bytes, however often they run."""
    read_csv(
        spark,
        f"{write_csv_files(tmp_path, EDGE_CASE_CSV)}/{feed}.csv",
        feed,
        csv_format,
    ).explain("codegen")
    sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert sizes and all(0 < size <= 8000 for size in sizes), sizes


IRREGULAR_CSV_LINES = '1,1,,1,Sur\r\n2,1,,1,"a,b"\r\n  \n\n\r\n3,1,,1\n4,1,,1\r\n5,1,,1,Canal 5"\n6,1,,1,\r\n \t\r\n7\n8,1,,1, x '
IRREGULAR_CSV_CENTERS = [
    (1, "Sur"),
    (2, "a,b"),
    (3, None),
    (4, None),
    (5, 'Canal 5"'),
    (6, None),
    (7, None),
    (8, " x "),
]


@pytest.mark.parametrize("line_breaks", [True, False])
@pytest.mark.parametrize(
    ("num_rows", "line_end"), [(10, "\n"), (10, "\r\n"), (250_000, "\n")]
)
def test_irregular_lines_parse_consistently_across_sizes_and_modes(
    spark, tmp_path, num_rows, line_end, line_breaks
):
    text = (
        f"{HEADER}{line_end}"
        + f"1000000001,5000000002,2024-02-29,12.50,Sur{line_end}" * num_rows
        + IRREGULAR_CSV_LINES
    )
    ledger_df = load_ledger_csv(
        spark, tmp_path, text, line_breaks=line_breaks, verbatim_text=True
    )
    assert (ledger_df.rdd.getNumPartitions() > 1) == (num_rows > 10 and not line_breaks)
    counts = collect_rows(ledger_df.groupBy("loanid", "centrocosto").count())
    assert_same_rows(
        counts,
        [(1000000001, "Sur", num_rows), *((*row, 1) for row in IRREGULAR_CSV_CENTERS)],
    )


@pytest.mark.parametrize("line_breaks", [True, False])
@pytest.mark.parametrize("line", ["1,2,,1,Sur,", '1,2,,1,"a,b",c,d'])
def test_extra_fields_raise_despite_column_pruning(spark, tmp_path, line, line_breaks):
    with pytest.raises(PySparkException, match="more fields than the header"):
        load_ledger_csv(
            spark, tmp_path, f"{HEADER}\n{line}\n", line_breaks=line_breaks
        ).select("loanid").collect()


def test_accepts_files_with_different_header_case_and_line_endings(spark, tmp_path):
    write_csv_files(
        tmp_path,
        {"a": f"{HEADER}\n1,2,,,x\n", "b": f"\ufeff{HEADER.upper()}\r\n2,1,,,x\r\n"},
    )
    ledger_df = read_csv(spark, str(tmp_path), LEDGER)
    assert_same_rows(
        collect_rows(ledger_df.select("loanid", "centrocosto")), [(1, "x"), (2, "x")]
    )


def test_rejects_files_with_inconsistent_headers(spark, tmp_path):
    swapped_header = HEADER.replace("LoanID,ClienteID", "ClienteID,LoanID")
    write_csv_files(
        tmp_path, {"a": f"{HEADER}\n1,2,,,\n", "b": f"{swapped_header}\n2,1,,,\n"}
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="header does not conform"
    ):
        read_csv(spark, str(tmp_path), LEDGER).collect()


def test_error_lists_missing_columns(spark, tmp_path):
    with pytest.raises(
        MissingColumnsError,
        match="contabilidad lacks required columns: clienteid, fecha",
    ):
        load_ledger_csv(spark, tmp_path, "LoanID,SaldoContable,CentroCosto\n1,2,Sur\n")


def test_conform_accepts_different_column_types_and_case(spark):
    schema = "LoanID string, PD double, LGD float, EAD double, Provision double"
    conformed_df = conform(
        create_literal_df(spark, [("L1", None, 0.5, 10.005, NAN)], schema), RISK
    )
    assert collect_rows(conformed_df) == [("L1", None, 0.5, Decimal("10.01"), None)]


def test_csv_report_round_trip_is_lossless(spark, tmp_path):
    texts = [None, "", " ", " a ", "NA", '"', '""', 'a,"b"', "a\nb", "a\r\nb", "a\rb"]
    texts += ["\\", '\\"', "#", "Málaga", "x" * 30_000]
    rows = [(text, DAY, Decimal("-0.10"), 0.1 + 0.2, True) for text in texts] + [
        (None,) * 5
    ]
    df = create_literal_df(
        spark,
        rows,
        "text string, day date, amount decimal(38,2), rate double, flag boolean",
    )
    assert_same_rows(collect_rows(write_csv(df, str(tmp_path / "report"))), rows)


CSV_LINE_CASES = [
    (HEADER, "1,2,2024-02-29,10.5,Sur", "ok", (1, 2, DAY, Decimal("10.50"), "Sur")),
    (
        HEADER,
        '"001","2","2024-02-29","  -10.005 "," a,""b"" "',
        "ok",
        (1, 2, DAY, Decimal("-10.01"), ' a,"b" '),
    ),
    (HEADER, 'NA,"None",null,"",nan', "ok", (None,) * 5),
    (HEADER, "1,2,,+.5e2", "ok", (1, 2, None, Decimal("50.00"), None)),
    (HEADER, "1,2,,1e-999999999, ", "ok", (1, 2, None, Decimal("0.00"), " ")),
    (
        HEADER,
        '1,2,,,"' + '""x,' * 20_000 + '"',
        "ok",
        (1, 2, None, None, '"x,' * 20_000),
    ),
    (
        "nota,centrocosto,SALDOCONTABLE,Fecha,ClienteID,LoanID",
        "x,Sur,1,,2,3",
        "ok",
        (3, 2, None, 1, "Sur"),
    ),
    (HEADER, "", "empty", None),
    ("LoanID", None, "empty", None),
    (
        "LoanID,ClienteID, Fecha,SaldoContable",
        '"broken',
        "bad_header",
        "fecha,centrocosto",
    ),
    (HEADER, '1,2,,1,"Sur', "bad_line", "broken quoting"),
    (HEADER, '1,2,,1,Canal "B"', "bad_line", "broken quoting"),
    (HEADER, '1,2,,1,"Sur" ', "bad_line", "broken quoting"),
    (HEADER, "x,2,,1,Sur,", "bad_line", "surplus fields"),
    (HEADER, HEADER, "bad_value", "loanid,clienteid,fecha,saldocontable"),
    (
        HEADER,
        "-1, 2,2024-2-29,1 EUR,Sur",
        "bad_value",
        "loanid,clienteid,fecha,saldocontable",
    ),
    (HEADER, '1,2,2023-02-29,"1,50",Sur', "bad_value", "fecha,saldocontable"),
    (HEADER, "99999999999999999999,2,,1e16,Sur", "bad_value", "loanid,saldocontable"),
    (HEADER, "1,2,,Infinity,Sur", "bad_value", "saldocontable"),
]


def test_parse_feed_validates_each_line_independently(spark):
    lines = [
        (line_id, LEDGER, "f.csv", header, line)
        for line_id, (header, line, *_) in enumerate(CSV_LINE_CASES)
    ]
    parsed_rows = sorted(
        parse_feed(create_table_df(spark, EXTRACT_LINES, lines), LEDGER).collect()
    )
    for row, (_, line, status, expected) in zip(
        parsed_rows, CSV_LINE_CASES, strict=True
    ):
        assert row.status == status, line
        assert row[-5:] == (expected if status == "ok" else (None,) * 5)
        assert (row.detail, row.raw_line) == (
            (expected, line) if status.startswith("bad") else (None, None)
        )
