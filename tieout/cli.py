"""Command-line interface: ``tieout JOB DATA_DIR [options]``. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from typing import Any

from tieout.jobs import JOBS
from tieout.session import build_session
from tieout.sources.csv_files import CSV_SETTINGS_PREFIX, CsvFormat

OPTION_HELP = {
    "booking_days": "days after disbursement within which the ledger should book a loan",
    "clusters": "number of kinds of mismatch",
    "count": "customers to list per centre",
    "date_format": "Spark pattern of the dates in the files, if they are not ISO dates",
    "date_pattern": "Spark pattern of the other lender's dates",
    "dates_per_step": "run dates to work on and commit together",
    "files_per_batch": "most input files in one micro-batch",
    "first_date": "first run date to include, YYYY-MM-DD",
    "id_type": "what the other lender's loan and customer ids are",
    "interval": 'keep running, and look for new input this often, such as "10 minutes"',
    "last_date": "last run date to include, YYYY-MM-DD",
    "lenient": "read a malformed value as missing instead of stopping",
    "levels": "quantiles to report, from 0 to 1",
    "line_breaks": "fields may hold line breaks, so that a file cannot be split over tasks",
    "list_empty_buckets": "also list PD buckets without rows",
    "max_change": "share by which a feed's row count may move between runs without an alert",
    "max_in_reach": "most rows in a booking period among which one of several pairs that add up is still chosen",
    "max_passes": "most times to remove extremes",
    "output_dir": "folder to write to; without it nothing is kept",
    "percents": "percentages of the total difference to reach",
    "period": "span of receipt times merged as one batch",
    "points": "selection points to spread over the money at stake",
    "quantile": "quantile above which a value is an anomaly",
    "run_date": "the one date to run, YYYY-MM-DD, instead of all",
    "runs": "runs to project ahead",
    "share": "share of the ledger's rows above which a loan floods it",
    "sigmas": "standard deviations above the mean beyond which a value is removed",
    "source_headers": "spell the written headers as the source systems do, such as LoanID",
    "table": "name of the table in the catalog",
    "table_format": "storage format of the table",
    "text_ids": "loan and customer ids are text rather than numbers",
    "tolerance": "largest difference at which two amounts still agree",
    "tolerances": "tolerances to compare",
    "verbatim_text": 'in text columns, take markers such as "NA" as values',
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tieout").setLevel(logging.INFO)

    csv_options = _get_option_values(CsvFormat, args).items()
    csv_settings = {
        CSV_SETTINGS_PREFIX + name: str(value)
        for name, value in csv_options
        if value is not None
    }
    spark = build_session(f"tieout {args.job}", csv_settings | dict(args.conf))
    job = JOBS[args.job]
    result_df = job(spark, args.data_dir, **_get_option_values(job, args))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tieout", description="Reconcile a loan portfolio on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder, not the screen",
        )
        subparser.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting",
        )
        _add_options(subparser, job)
        _add_options(subparser.add_argument_group("format of CSV inputs"), CsvFormat)
    return parser


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, type_hint, default in _iter_options(function):
        flag = f"--{name.replace('_', '-')}"
        kwargs = {
            "default": default,
            "help": OPTION_HELP[name] + ("" if default is None else " (%(default)s)"),
        }
        if type_hint is bool:
            parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
        elif typing.get_origin(type_hint) is Sequence:
            parser.add_argument(
                flag, type=typing.get_args(type_hint)[0], nargs="+", **kwargs
            )
        elif typing.get_origin(type_hint) is typing.Literal:
            parser.add_argument(flag, choices=typing.get_args(type_hint), **kwargs)
        else:
            parser.add_argument(
                flag,
                type=date.fromisoformat if type_hint is date else type_hint,
                **kwargs,
            )


def _get_option_values(function: Callable, args: argparse.Namespace) -> dict[str, Any]:
    return {name: getattr(args, name) for name, _, _ in _iter_options(function)}


def _iter_options(function: Callable) -> Iterator[tuple[str, Any, Any]]:
    """Yield the name, type and default of each optional parameter.

    ``csv_format`` is skipped because jobs receive it through the Spark session config.
    """
    type_hints = typing.get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.default is not parameter.empty and name != "csv_format":
            hint = type_hints[name]
            yield name, (
                typing.get_args(hint)[0] if isinstance(hint, types.UnionType) else hint
            ), parameter.default


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
