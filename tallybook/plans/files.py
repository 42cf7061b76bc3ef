"""Jobs that use only the landing folder's file listing, without reading file contents."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators.discovery import (
    parse_file_names,
    match_files_to_slots,
    find_pending_files,
)
from tallybook.sources.tables import read_table


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landing entry with its stem, whether it is a completed log, and the time slot in its name."""
    return parse_file_names(read_table(spark, data_dir, "landing_files"))


def unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed logs that have no archive file and are pending for the next run."""
    return find_pending_files(
        read_table(spark, data_dir, "landing_files"),
        read_table(spark, data_dir, "archive_files"),
    )


def slot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the logs matching the local minute of each requested run, with the request count."""
    return match_files_to_slots(
        read_table(spark, data_dir, "run_requests"),
        read_table(spark, data_dir, "landing_files"),
    )
