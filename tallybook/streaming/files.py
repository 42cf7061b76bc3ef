"""Streaming jobs that watch the landing folder.

The stream contains the names of new files. Each micro-batch filters out processed files and reads the rest,
so processed files are never decompressed and no batch has to list a folder.
"""

import hashlib
import logging
import time
from collections.abc import Callable
from threading import Thread

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallybook.operators.cleaning import filter_json_objects
from tallybook.plans.ingest import run_incremental_load
from tallybook.sinks.archive import Archive
from tallybook.sinks.store import Store, Table, Transaction
from tallybook.sinks.totals import TotalsTarget
from tallybook.sources.folders import Folder
from tallybook.sources.landing import LandingFolder, collect_names
from tallybook.streaming.sink import start_micro_batches, write_to_store

log = logging.getLogger(__name__)

RAW_OBJECTS = Table("raw_objects", "file_name string, payload string")
_FILES_PER_TRIGGER = 100_000
_MIN_POLL_INTERVAL_SECONDS = 0.2


def ingest_raw_objects(
    spark: SparkSession,
    landing_folder: str,
    archive_folder: str,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the JSON objects of each unprocessed log to ``RAW_OBJECTS`` exactly once, as the log arrives."""
    landing = LandingFolder(spark, landing_folder)
    archive = Archive(spark, archive_folder)

    def process_batch(files_df: DataFrame, txn: Transaction) -> None:
        if file_names := collect_names(archive.unarchived(files_df)):
            txn.append(RAW_OBJECTS, filter_json_objects(landing.read_lines(file_names)))

    Store(spark, target).create(RAW_OBJECTS)
    return _start_landing_query(
        landing,
        target,
        lambda df: write_to_store(df, target, process_batch, every),
        every,
    )


def watch_landing_folder(
    spark: SparkSession,
    landing_folder: str,
    archive_folder: str,
    totals: TotalsTarget,
    checkpoint_dir: str,
    every: str | None = None,
    **options,
) -> StreamingQuery:
    """Archive and load logs as they arrive. This is the streaming equivalent of the scheduled job.

    ``options`` are passed to ``run_incremental_load``, which tracks processed files, so batch replays are idempotent.
    """
    landing = LandingFolder(spark, landing_folder)
    archive = Archive(spark, archive_folder)

    def process_batch(files_df: DataFrame, _: int) -> None:
        run_incremental_load(
            spark,
            landing_folder,
            archive,
            totals,
            names=collect_names(files_df),
            **options,
        )

    totals.create()
    return _start_landing_query(
        landing,
        checkpoint_dir,
        lambda df: start_micro_batches(df, checkpoint_dir, process_batch, every),
        every,
    )


def _start_landing_query(
    landing: LandingFolder,
    state_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query over the ``file_name`` of every new log.

    Spark's file source skips names that start with ``_`` or ``.``. While the query runs, a small marker file is
    written for each hidden log, and the markers are read as a second source.
    """
    spark = landing.spark
    marker_path = f"{state_dir}/hidden_logs"
    marker_folder = Folder(spark, marker_path)
    marker_folder.create()

    def write_markers() -> None:
        hidden_logs = {
            hashlib.sha256(name.encode()).hexdigest(): name
            for name in landing.hidden_log_names()
        }
        for marker_name in hidden_logs.keys() - marker_folder.names():
            marker_folder.publish_text(marker_name, hidden_logs[marker_name])

    def poll_hidden_logs() -> None:
        interval = (
            spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
                every
            ).intervalMs()
            / 1000
        )
        while query.isActive:
            try:
                write_markers()
            except Py4JJavaError:
                log.exception("Could not look for hidden logs; trying again.")
            time.sleep(max(interval, _MIN_POLL_INTERVAL_SECONDS))

    write_markers()
    query = start_query(
        landing.arrivals(_FILES_PER_TRIGGER).union(
            spark.readStream.text(marker_path, wholetext=True)
        )
    )
    if every:
        Thread(target=poll_hidden_logs, daemon=True).start()
    return query
