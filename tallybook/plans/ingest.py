"""Jobs that ingest gzip JSON files from a landing folder into the archive and the running totals."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, when

from tallybook.functions.times import parse_run_timestamp, format_slot_label
from tallybook.operators.archiving import DROPPED_FIELDS, to_archive_rows
from tallybook.operators.cleaning import (
    OBJECT,
    clean_lines,
    line_rejection_reason,
    parse_lines,
    to_impressions,
)
from tallybook.operators.discovery import match_files_to_slots, find_pending_files
from tallybook.operators.joins import broadcast_if_small
from tallybook.operators.rollup import combine, roll_up
from tallybook.scratch import materialize, temporary_table
from tallybook.sinks.archive import Archive
from tallybook.sinks.store import Store, Table
from tallybook.sinks.totals import TotalsTarget
from tallybook.sources.folders import parsing_in_even_tasks
from tallybook.sources.gzip_json import UNREADABLE
from tallybook.sources.landing import LandingFolder, collect_names, name_table

log = logging.getLogger(__name__)

UNREADABLE_FILES = Table("unreadable_files", "file_name string")


@dataclass
class RunReport:
    """Counts of the files and rows that a run has committed so far."""

    files_archived: int = 0
    rows_archived: int = 0
    lines_rejected: int = 0
    files_loaded: int = 0
    rollup_rows: int = 0
    files_unreadable: int = 0


def run_incremental_load(
    spark: SparkSession,
    landing_folder: str,
    archive_folder: str | Archive,
    totals: TotalsTarget | None,
    *,
    names: Sequence[str] | None = None,
    free_framing: bool = False,
    dropped_fields: Collection[str] = DROPPED_FIELDS,
    run: str | None = None,
    on_commit: Callable[[RunReport], None] = log.debug,
) -> RunReport:
    """Run the scheduled load: archive the unprocessed logs and add their rollup to the totals.

    The archive and the totals are each updated in one commit, regardless of run size, which also records the processed
    files. Pending work is derived from those two file lists, so a run interrupted at any point can simply be retried.

    Args:
        totals: the sink for the rollup; if ``None``, the logs are only archived.
        names: the log file names to consider; defaults to all logs in the folder.
        free_framing: allow JSON values to share or span lines. A corrupt file is then quarantined instead of failing
            the run, and stays pending until a valid copy replaces it.
        dropped_fields: the log fields to exclude from the archive.
        run: a label for this run in the totals ledger.
        on_commit: called after each commit to the archive or the totals.
    """
    landing = LandingFolder(spark, landing_folder)
    report = RunReport()
    archive = (
        Archive(spark, archive_folder)
        if isinstance(archive_folder, str)
        else archive_folder
    )
    if totals:
        totals.create()
    pending_logs = _list_pending_logs(
        landing.logs() if names is None else name_table(spark, names), archive, totals
    )
    if not pending_logs:
        log.info("No logs are pending.")
        return report

    pending_names = [file.file_name for file in pending_logs]
    validated = validate_lines(
        landing.read_values(pending_names)
        if free_framing
        else landing.read_lines(pending_names)
    )
    if all(file.archived for file in pending_logs):
        validated = validated.drop("payload")
    with parsing_in_even_tasks(spark), temporary_table(
        validated if totals else validated.drop("fields")
    ) as lines:
        corrupt_names = set(
            collect_names(lines.filter(col("reason") == UNREADABLE))
            if free_framing
            else ()
        )
        if corrupt_names:
            archive.quarantine(name_table(spark, sorted(corrupt_names)))
            report.files_unreadable = len(corrupt_names)
        readable_logs = [
            file for file in pending_logs if file.file_name not in corrupt_names
        ]

        def select_batch(names: list[str]) -> tuple[DataFrame, DataFrame]:
            files = name_table(spark, names)
            if len(names) < len(readable_logs):
                return files, lines.join(
                    broadcast_if_small(files), "file_name", "left_semi"
                )
            # A corrupt file's only row is its UNREADABLE marker, so a filter is enough to exclude it.
            return files, (
                lines.filter(~col("reason").eqNullSafe(UNREADABLE))
                if corrupt_names
                else lines
            )

        if unarchived := [
            file.file_name for file in readable_logs if not file.archived
        ]:
            files, batch_lines = select_batch(unarchived)
            report.rows_archived, report.lines_rejected = archive.add(
                files, *split_valid_and_rejected(batch_lines, dropped_fields)
            )
            report.files_archived = len(unarchived)
            on_commit(report)
        if unloaded := [file.file_name for file in readable_logs if not file.loaded]:
            files, batch_lines = select_batch(unloaded)
            rollup = roll_up(to_impressions(batch_lines.filter(col("kind") == OBJECT)))
            report.rollup_rows, report.files_loaded = totals.add(
                rollup, _to_source_rows(files, run)
            ), len(unloaded)
            on_commit(report)
    log.info("Finished: %s", report)
    return report


def _list_pending_logs(
    logs: DataFrame, archive: Archive, totals: TotalsTarget | None
) -> list[Row]:
    """Return the names of the logs that still need processing, with their ``archived`` and ``loaded`` flags."""
    files = find_pending_files(logs, archive.inherited_files).select("file_name")
    files = files.join(
        archive.files().withColumn("archived", lit(True)), "file_name", "left"
    )
    if totals:
        loaded = totals.ledger().select(
            col("source").alias("file_name"), lit(True).alias("loaded")
        )
        files = files.join(loaded, "file_name", "left")
    else:
        files = files.withColumn("loaded", lit(True))
    pending = files.filter(col("archived").isNull() | col("loaded").isNull())
    return sorted(pending.collect(), key=lambda file: file.file_name)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and add the archive's rejection ``reason``, if any. A null payload marks a corrupt file."""
    reason = (
        when(col("payload").isNull(), UNREADABLE)
        .otherwise(line_rejection_reason())
        .alias("reason")
    )
    return parse_lines(lines).select("file_name", "payload", "kind", "fields", reason)


def split_valid_and_rejected(
    validated: DataFrame, dropped_fields: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    """Split validated lines into archive rows and rejected lines."""
    valid_objects = validated.filter((col("kind") == OBJECT) & col("reason").isNull())
    return to_archive_rows(valid_objects, dropped_fields), validated.dropna(
        subset="reason"
    )


def _to_source_rows(files: DataFrame, run: str | None) -> DataFrame:
    return files.select(
        col("file_name").alias("source"), lit(run).cast("string").alias("run")
    )


def load_folder(
    spark: SparkSession,
    landing_folder: str,
    totals: TotalsTarget,
    quarantine_folder: str,
    run: str | None = None,
) -> int:
    """Load a folder of logs into the totals without archiving them. Returns the rollup row count.

    JSON values may share or span lines. A corrupt file is skipped, listed in the quarantine table and left out of
    the ledger, so that the next load picks up a valid copy delivered under the same name.
    """
    totals.create()
    landing = LandingFolder(spark, landing_folder)
    names = collect_names(
        landing.logs().join(
            totals.ledger(), col("file_name") == col("source"), "left_anti"
        )
    )
    if not names:
        return 0
    # Keep each corrupt file as a separate group in the rollup, so the logs are read only once.
    values = landing.read_values(names).withColumn(
        "file_name", when(col("kind") == UNREADABLE, col("file_name"))
    )
    with parsing_in_even_tasks(spark):
        rollup = materialize(
            roll_up(
                to_impressions(parse_lines(values), "file_name", "kind"),
                "file_name",
                "kind",
            )
        )
    with Store(spark, quarantine_folder).transaction() as quarantine:
        num_corrupt = quarantine.replace(
            UNREADABLE_FILES, rollup.dropna(subset="file_name").hint("rebalance")
        )
    readable = name_table(spark, names).join(
        quarantine.read(UNREADABLE_FILES), "file_name", "left_anti"
    )
    num_rows = totals.add(
        rollup.filter(col("kind") == OBJECT).drop("file_name", "kind"),
        _to_source_rows(readable, run),
    )
    log.info(
        "Loaded %d rollup rows from %d files; %d more are unreadable.",
        num_rows,
        len(names) - num_corrupt,
        num_corrupt,
    )
    return num_rows


def _list_slot_files(landing: LandingFolder, requests: DataFrame) -> DataFrame:
    """List the logs for the requested slots, using a glob to skip other files during the folder listing."""
    slots = (
        requests.select(
            format_slot_label(parse_run_timestamp("ts_nodash")).alias("slot")
        )
        .dropna()
        .distinct()
        .collect()
    )
    logs = (
        landing.logs("*{" + ",".join(row.slot for row in slots) + "}*")
        if slots
        else name_table(landing.spark, [])
    )
    return match_files_to_slots(requests, logs)


def get_log_names_for_slots(
    landing: LandingFolder, run_times: Sequence[str]
) -> list[str]:
    """The logs named for the local minutes of UTC run times such as ``20250310T014000``."""
    requests = name_table(landing.spark, run_times).toDF("ts_nodash")
    return collect_names(_list_slot_files(landing, requests))


def roll_up_slots(
    spark: SparkSession, landing_folder: str, requests: DataFrame
) -> DataFrame:
    """Compute the rollup for each requested ``slot``, reading only the logs whose names match it.

    ``requests`` holds UTC run times such as ``20250310T014000`` in ``ts_nodash``.
    """
    landing = LandingFolder(spark, landing_folder)
    slot_files = _list_slot_files(landing, requests)
    rollup_by_file = roll_up(
        clean_lines(landing.read_lines(collect_names(slot_files)), "file_name"),
        "file_name",
    )
    return combine(rollup_by_file.join(slot_files, "file_name"), "slot")
