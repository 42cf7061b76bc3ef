"""Run the jobs from a shell or a scheduler."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallybook.catalog import discover_jobs
from tallybook.operators.discovery import parse_file_names
from tallybook.plans.ingest import (
    load_folder,
    get_log_names_for_slots,
    run_incremental_load,
)
from tallybook.plans.maintain_archive import repair_archive
from tallybook.plans.purge import purge_tracks, list_superseded_paths
from tallybook.session import session_builder
from tallybook.sinks.archive import Archive
from tallybook.sinks.database import DatabaseTotals
from tallybook.sinks.totals import ParquetTotals, TotalsTarget
from tallybook.sources.landing import LandingFolder
from tallybook.streaming.files import watch_landing_folder

_OPTIONS = {
    "--landing": {
        "required": True,
        "help": "the folder into which the *.json.gz logs are dropped",
    },
    "--archive": {"required": True, "help": "the folder of the Parquet archive"},
    "--totals": {
        "required": True,
        "help": "the folder of the running totals, or a JDBC URL",
    },
    "--table": {
        "default": "impression_totals",
        "help": "the table, if the totals are in a database",
    },
    "--jdbc-properties": {
        "type": Path,
        "help": "a JSON file of connection properties, such as user and password",
    },
    "--free-framing": {
        "action": "store_true",
        "help": "let JSON values share or span lines; set damaged files aside",
    },
    "--run": {"help": "a label for this run in the ledger"},
    "--slot": {
        "nargs": "+",
        "metavar": "UTC_TIME",
        "help": "take only the logs of these run times (20250310T014000)",
    },
    "--progress": {
        "required": True,
        "help": "the folder in which the stream keeps its progress",
    },
    "--every": {
        "help": "keep looking at this interval ('1 minute'); by default take what is there and end"
    },
    "--quarantine": {
        "required": True,
        "help": "the folder in which unreadable files are listed",
    },
    "--ids": {"required": True, "help": "a Parquet table with the column track_id"},
    "--data": {"required": True, "help": "the folder of the input tables"},
    "--target": {
        "help": "the folder of the tables that the job writes; by default a scratch folder"
    },
    "--output": {
        "help": "a new folder for the result as Parquet; by default its first rows are shown"
    },
}
_TOTALS_OPTIONS = ("--totals", "--table", "--jdbc-properties")


def _build_totals_target(spark: SparkSession, args: argparse.Namespace) -> TotalsTarget:
    if not args.totals.startswith("jdbc:"):
        return ParquetTotals(spark, args.totals)
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else None
    )
    return DatabaseTotals(spark, args.totals, args.table, properties)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive the unprocessed logs and add them to the totals."""
    log_names = (
        get_log_names_for_slots(LandingFolder(spark, args.landing), args.slot)
        if args.slot
        else None
    )
    options = {"names": log_names, "free_framing": args.free_framing, "run": args.run}
    run_incremental_load(
        spark, args.landing, args.archive, _build_totals_target(spark, args), **options
    )


def _cmd_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive and load logs as they land."""
    options = {"every": args.every, "free_framing": args.free_framing, "run": args.run}
    query = watch_landing_folder(
        spark,
        args.landing,
        args.archive,
        _build_totals_target(spark, args),
        args.progress,
        **options,
    )
    query.awaitTermination()


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive the unprocessed logs without updating the totals."""
    run_incremental_load(
        spark, args.landing, args.archive, None, free_framing=args.free_framing
    )


def _cmd_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a folder of concatenated or multiline JSON logs to the totals without archiving them."""
    load_folder(
        spark,
        args.landing,
        _build_totals_target(spark, args),
        args.quarantine,
        args.run,
    )


def _cmd_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild faulty archives from the logs that are still in the landing folder."""
    _write_or_show(
        repair_archive(
            spark, args.landing, args.archive, free_framing=args.free_framing
        ),
        args.output,
    )


def _cmd_purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Purge tracking ids from the Parquet totals and the archive, and list the superseded files."""
    totals = ParquetTotals(spark, args.totals)
    archive = Archive(spark, args.archive)
    purge_tracks(spark.read.parquet(args.ids), totals, archive)
    _write_or_show(list_superseded_paths(totals, archive), args.output)


def _cmd_take_over(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a unique key to an existing database table so it can be used as a load target."""
    if not isinstance(totals := _build_totals_target(spark, args), DatabaseTotals):
        raise SystemExit("take-over needs a JDBC URL as --totals.")
    totals.take_over()


def _cmd_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the current totals, or write them out as plain Parquet."""
    _write_or_show(_build_totals_target(spark, args).read(), args.output)


def _cmd_manifest(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the entries of a landing folder with the metadata parsed from their names."""
    _write_or_show(
        parse_file_names(LandingFolder(spark, args.landing).listing()), args.output
    )


def _cmd_job(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {"target": args.target} if "target" in args else {}
    _write_or_show(args.job(spark, args.data, **options), args.output)


def _add_command(
    subparsers, name: str, doc_source, options: Sequence[str], **defaults
) -> None:
    description = inspect.getdoc(doc_source)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for option in options:
        subparser.add_argument(option, **_OPTIONS[option])
    subparser.set_defaults(**defaults)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallybook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, action, options in (
        (
            "run",
            _cmd_run,
            (
                "--landing",
                "--archive",
                *_TOTALS_OPTIONS,
                "--run",
                "--free-framing",
                "--slot",
            ),
        ),
        (
            "watch",
            _cmd_watch,
            (
                "--landing",
                "--archive",
                *_TOTALS_OPTIONS,
                "--run",
                "--free-framing",
                "--progress",
                "--every",
            ),
        ),
        ("archive", _archive, ("--landing", "--archive", "--free-framing")),
        ("load", _cmd_load, ("--landing", *_TOTALS_OPTIONS, "--run", "--quarantine")),
        (
            "repair",
            _cmd_repair,
            ("--landing", "--archive", "--free-framing", "--output"),
        ),
        ("purge", _cmd_purge, ("--ids", "--totals", "--archive", "--output")),
        ("take-over", _cmd_take_over, _TOTALS_OPTIONS),
        ("export", _cmd_export, (*_TOTALS_OPTIONS, "--output")),
        ("manifest", _cmd_manifest, ("--landing", "--output")),
    ):
        _add_command(subparsers, name, action, options, action=action)
    job_parser = subparsers.add_parser("job", help="Run a job over a data folder.")
    job_subparsers = job_parser.add_subparsers(required=True, metavar="NAME")
    for name, job in discover_jobs().items():
        target_options = (
            ["--target"] if "target" in inspect.signature(job).parameters else []
        )
        _add_command(
            job_subparsers,
            name,
            job,
            ("--data", "--output", *target_options),
            action=_cmd_job,
            job=job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallybook").setLevel(logging.INFO)
    args.action(session_builder().getOrCreate(), args)
