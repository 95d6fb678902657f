"""Prepare and summarise workforce data on Spark."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from crewbook.operators.columns import SchemaError
from crewbook.plans.catalog import discover_queries, publishes_tables
from crewbook.plans.leave.holidays import load_holiday_list
from crewbook.plans.leave.records import load_leave_export
from crewbook.plans.pay.imports import PayrollImportStore
from crewbook.plans.profile.export import export_profile
from crewbook.plans.profile.queries import attrition_training_snapshots
from crewbook.session import build_session
from crewbook.sources.csv_records import MalformedCsvError
from crewbook.sources.exports import LossyImportError, audit_exports, import_exports
from crewbook.sources.inputs import read_table, read_tables
from crewbook.sources.store import Table
from crewbook.sources.time_forms import (
    COMMON_FORMATS,
    DAY_OR_MONTH_FIRST_FORMATS,
    LEAVE_DATE_COLS,
    DateTimeFormats,
    standardise_exports,
)
from crewbook.streaming.catalog import STREAM_JOBS
from crewbook.streaming.feeds import FILES_PER_BATCH

log = logging.getLogger("crewbook")

_CSV_LOADERS = {"leaves": load_leave_export, "holidays": load_holiday_list}


def _list_queries() -> None:
    streams = {name: job.function for name, job in STREAM_JOBS.items()}
    commands = {"run": discover_queries(), "load": _CSV_LOADERS, "stream": streams}
    lines = [
        f"{command + ' ' + name:<32} {function.__doc__.splitlines()[0]}\n"
        for command, functions in commands.items()
        for name, function in functions.items()
    ]
    print("".join(lines), end="")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = discover_queries()[args.name]
    if publishes_tables(query):
        query(spark, args.data, args.out)
    else:
        Table(spark, f"{args.out}/{args.name}").replace(query(spark, args.data))


def _forms(args: argparse.Namespace) -> DateTimeFormats:
    return DateTimeFormats(args.clocks, args.dates, args.any_case)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    export_profile(
        spark,
        args.input,
        args.out,
        with_leave=args.with_leave,
        keep=args.keep,
        export_headers=args.export_headers,
        forms=_forms(args),
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    formats = _forms(args)
    totals_df = import_exports(
        spark, args.input, args.out, formats, args.quarantine, args.most_lost
    )
    Table(spark, f"{args.out}/control_totals").replace(totals_df)


def _audit_import(spark: SparkSession, args: argparse.Namespace) -> None:
    audit_df = audit_exports(spark, args.input, args.data, _forms(args))
    Table(spark, f"{args.out}/import_audit").replace(audit_df)


def _standardise(spark: SparkSession, args: argparse.Namespace) -> None:
    attendance, leaves = read_tables(spark, args.data, "attendance", "leaves")
    date_formats = (
        args.dates
        or (DAY_OR_MONTH_FIRST_FORMATS if args.by_evidence else COMMON_FORMATS).dates
    )
    formats = DateTimeFormats(args.clocks, date_formats, args.any_case)
    if args.by_evidence:
        formats = formats.ranked(leaves, LEAVE_DATE_COLS)
    format_counts_df = standardise_exports(attendance, leaves, args.out, formats)
    Table(spark, f"{args.out}/time_forms").replace(format_counts_df)


def _merge_payroll(spark: SparkSession, args: argparse.Namespace) -> None:
    employees = read_table(spark, args.data, "employees")
    payroll_store = PayrollImportStore(spark, args.out)
    payroll_store.merge(args.csv)
    Table(spark, f"{args.out}/average_pay").replace(payroll_store.averages(employees))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    attrition_training_snapshots(spark, args.data, args.out, args.months)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    _CSV_LOADERS[args.name](spark, args.csv, args.out)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAM_JOBS[args.name]
    job.run(spark, args.feeds, args.data, args.out, args.every, args.files_per_batch)


def _parse_fraction(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise argparse.ArgumentTypeError(f"{text} is not a share from 0 to 1")
    return float(text)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crewbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs and reports")

    def add_command(
        name: str, action, summary: str, choices=None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary)
        subparser.set_defaults(action=action)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="NAME", help="see `crewbook list`"
            )
        subparser.add_argument(
            "--out", required=True, help="folder for the published tables"
        )
        subparser.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
        return subparser

    run_cmd = add_command(
        "run", _run_query, "run a job or report on Parquet tables", discover_queries()
    )

    export_cmd = add_command(
        "export", _export, "turn the five CSV exports into the profile CSV"
    )
    import_cmd = add_command(
        "import", _import, "turn the five CSV exports into tables for `run`"
    )
    audit_cmd = add_command(
        "audit-import", _audit_import, "show what importing the exports would change"
    )
    for subparser in (export_cmd, import_cmd, audit_cmd):
        subparser.add_argument(
            "--input", required=True, help="folder of the raw <table>.csv"
        )
        subparser.add_argument(
            "--clocks", nargs="+", default=[], help="clock patterns, as in 'h:mm a'"
        )
        subparser.add_argument(
            "--dates", nargs="+", default=[], help="date patterns, as in d.M.yyyy"
        )
    export_cmd.add_argument(
        "--with-leave", action="store_true", help="add the four leave counts"
    )
    export_cmd.add_argument(
        "--keep", nargs="+", default=[], help="further employee columns to include"
    )
    export_cmd.add_argument(
        "--export-headers",
        action="store_true",
        help="name columns in the style of the exports",
    )
    import_cmd.add_argument(
        "--quarantine",
        action="store_true",
        help="set records of the wrong length aside and go on",
    )
    import_cmd.add_argument(
        "--most-lost",
        type=_parse_fraction,
        help="stop if more than this share of a table's rows would go",
    )

    standardise_cmd = add_command(
        "standardise", _standardise, "bring clock times and dates into one form"
    )
    standardise_cmd.add_argument(
        "--clocks", nargs="+", default=COMMON_FORMATS.clocks, help="accepted patterns"
    )
    standardise_cmd.add_argument("--dates", nargs="+", help="accepted patterns")
    standardise_cmd.add_argument(
        "--by-evidence",
        action="store_true",
        help="let each column show if its day comes first",
    )
    for subparser in (export_cmd, import_cmd, audit_cmd, standardise_cmd):
        subparser.add_argument(
            "--any-case", action="store_true", help="also read `am` and `JAN`"
        )

    payroll_cmd = add_command(
        "merge-payroll", _merge_payroll, "add the new payslips of one CSV export"
    )
    payroll_cmd.add_argument(
        "--csv", required=True, help="the file, or a folder of parts"
    )

    backfill_cmd = add_command(
        "backfill", _backfill, "replace some months of the training snapshots"
    )
    backfill_cmd.add_argument(
        "--months", nargs="+", required=True, help="as in 2022-03"
    )

    for subparser in (run_cmd, audit_cmd, standardise_cmd, payroll_cmd, backfill_cmd):
        subparser.add_argument("--data", required=True, help="folder of the raw tables")

    load_cmd = add_command(
        "load", _load, "load one CSV export into a typed table", _CSV_LOADERS
    )
    load_cmd.add_argument("--csv", required=True, help="the file, or a folder of parts")

    stream_cmd = add_command("stream", _stream, "follow a feed", STREAM_JOBS)
    stream_cmd.add_argument(
        "--feeds", required=True, help="folder with one subfolder per feed"
    )
    stream_cmd.add_argument(
        "--data", required=True, help="folder of the static <table>.parquet"
    )
    stream_cmd.add_argument(
        "--every", help="interval such as '5 minutes'; else catch up and stop"
    )
    stream_cmd.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(build_session(args.master), args)
    except (
        SchemaError,
        MalformedCsvError,
        LossyImportError,
        FileNotFoundError,
    ) as error:
        parser.exit(1, f"crewbook: {error}\n")
    log.info("done; the output is under %s", args.out)
