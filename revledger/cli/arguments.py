"""Command-line argument parsing and command dispatch."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from revledger.cli.commands import JOBS, REPORTS, STREAMS, Command
from revledger.operators.scd2 import Versioning
from revledger.queries.index import get_builtin_queries
from revledger.schemas import (
    EXTRA_INFO,
    HISTORY,
    LANDING,
    PRODUCT_ITEM,
    PURCHASE,
    RUN_ATTEMPTS,
    SNAPSHOT,
)
from revledger.session import build_session
from revledger.sources.history import read_history
from revledger.sources.parquet import read_parquet, write_atomically
from revledger.sources.snapshots import SnapshotTable
from revledger.sources.tables import ChangeLogs, read_table
from revledger.streaming.batches import read_stream

# DataFrame parameters, mapped to the table definition used to read the location given in their option.
TABLES = {
    "purchases": PURCHASE,
    "items": PRODUCT_ITEM,
    "extra_info": EXTRA_INFO,
    "changes": PURCHASE,
    "lines": LANDING,
    "history": HISTORY,
    "seed": HISTORY,
    "snapshots": SNAPSHOT,
    "attempts": RUN_ATTEMPTS,
}
LOG_TABLE_OPTIONS = ("purchases", "items", "extra_info")

# All other parameters, mapped to their option's type converter and help text.
VALUE_OPTIONS = {
    "data_dir": (str, "folder that holds each table as <name>.parquet"),
    "output": (str, "folder of the snapshots"),
    "root": (str, "folder in which the job keeps its data from run to run"),
    "target": (str, "folder to create"),
    "metrics": (str, "folder of the stage metrics"),
    "location": (str, "folder of the table's files"),
    "name": (str, "name of the catalog table"),
    "prefix": (str, "start of the names of the catalog tables"),
    "view": (str, "name of a catalog view to keep pointed at the history"),
    "all_rows": (bool, "also take in the rows filed after the day that is loaded"),
    "keep_partitions": (
        bool,
        "cluster within each snapshot_date and keep those partitions",
    ),
    "subsidiary": (str, "exact name of the subsidiary"),
    "interval": (str, "keep running with a batch this often, such as '1 minute'"),
    "run_time": (
        datetime.fromisoformat,
        "when the run starts; it loads the day before (default: now)",
    ),
    "day": (date.fromisoformat, "yyyy-mm-dd"),
    "today": (date.fromisoformat, "last day that has been loaded"),
    "first": (date.fromisoformat, "first day of the period"),
    "last": (date.fromisoformat, "last day of the period"),
    "seen_on": (date.fromisoformat, "day of the past view"),
    "reported_on": (date.fromisoformat, "day of the past view"),
    "filed_after": (date.fromisoformat, "take only rows filed after this day"),
    "versioning": (Versioning, "open versions where figures 'changed', or 'always'"),
    "year": (int, "year of the ranking"),
    "n": (int, "length of the ranking"),
    "days": (int, "number of days that make the baseline"),
    "tolerance": (float, "part of the baseline by which a day may differ"),
    "settled_after": (int, "age in days from which a day counts as complete"),
    "deadline": (int, "minutes that the run may take"),
    "keep": (int, "number of newest versions that must stay readable"),
    "buckets": (int, "number of buckets; the same on every run"),
    "file_bytes": (int, "size up to which files are merged"),
    "rows_per_file": (int, "rows to aim for in a file"),
    "min_files": (int, "least number of files"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that the process exits non-zero and the scheduler can retry."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"revledger {args.kind} {args.command}"
    )
    parameters = inspect.signature(args.function).parameters
    result = args.function(
        **{name: _resolve_argument(spark, args, name) for name in parameters}
    )
    if args.kind == "stream":
        result.awaitTermination()
    elif args.kind != "job":
        _output_result(result, args)
    elif isinstance(result, list):
        print(*result, sep="\n")


def build_parser() -> ArgumentParser:
    """Build the parser for ``KIND COMMAND [options]``."""
    parser = ArgumentParser(
        prog="revledger", description="An auditable revenue history from change logs."
    )
    kind_parsers = parser.add_subparsers(dest="kind", required=True)
    for kind, help_text, functions in (
        ("job", "compute and store", JOBS),
        ("stream", "keep stored tables up to date as files arrive", STREAMS),
        ("report", "run a report or check with parameters of your own", REPORTS),
        ("query", "run a ready-made query", get_builtin_queries()),
    ):
        command_parsers = kind_parsers.add_parser(kind, help=help_text).add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )
        for name, function in functions.items():
            doc = inspect.getdoc(function)
            subparser = command_parsers.add_parser(
                name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
            )
            _add_options(subparser, function)
            if kind in ("report", "query"):
                subparser.add_argument(
                    "--save-to", help="write all rows to this new Parquet folder"
                )
                subparser.add_argument(
                    "--show",
                    type=int,
                    default=50,
                    help="otherwise print this many rows",
                )
                subparser.add_argument(
                    "--expect-none",
                    action="store_true",
                    help="end with an error if there are rows",
                )
    return parser


def _add_options(parser: ArgumentParser, function: Command) -> None:
    parser.set_defaults(function=function)
    for parameter in inspect.signature(function).parameters.values():
        default = (
            datetime.now().replace(microsecond=0)
            if parameter.name == "run_time"
            else parameter.default
        )
        default_kwargs = (
            {"required": True} if default is parameter.empty else {"default": default}
        )
        for name in {"spark": (), "logs": LOG_TABLE_OPTIONS}.get(
            parameter.name, (parameter.name,)
        ):
            converter, help_text = (
                (str, f"where to read {TABLES[name].name}")
                if name in TABLES
                else VALUE_OPTIONS[name]
            )
            type_kwargs = (
                {"action": "store_true"} if converter is bool else {"type": converter}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                help=help_text,
                **type_kwargs,
                **default_kwargs,
            )


def _resolve_argument(spark: SparkSession, args: Namespace, name: str) -> object:
    if name == "spark":
        return spark
    if name == "logs":
        return ChangeLogs(
            *(_resolve_argument(spark, args, option) for option in LOG_TABLE_OPTIONS)
        )
    value = getattr(args, name)
    if name not in TABLES or value is None:
        return value
    if args.kind == "stream":
        return read_stream(spark, value, TABLES[name])
    if TABLES[name] is SNAPSHOT and "/" in value and SnapshotTable(spark, value).days():
        return SnapshotTable(spark, value)
    return (
        read_history(spark, value)
        if TABLES[name] is HISTORY
        else read_table(spark, value, TABLES[name])
    )


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.save_to:
        write_atomically(result_df, args.save_to)
        result_df = read_parquet(result_df.sparkSession, result_df.schema, args.save_to)
    else:
        result_df.show(args.show, truncate=False)
    if args.expect_none and not result_df.isEmpty():
        raise SystemExit(f"{args.command} has found rows")
