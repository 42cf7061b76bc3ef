"""Jobs that verify, repair, compact and backfill from the Parquet archive."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    least,
    lit,
)

from tallybook.functions.basics import parse_integer, sum_or_zero
from tallybook.functions.file_names import archive_stem, is_log, log_stem
from tallybook.functions.vietnamese import canonical_tones
from tallybook.operators.archiving import DROPPED_FIELDS, core_columns
from tallybook.operators.cleaning import (
    IMPRESSION_FIELDS,
    filter_json_objects,
    record_rejection_reason,
)
from tallybook.operators.joins import broadcast_if_small
from tallybook.plans.ingest import validate_lines, split_valid_and_rejected
from tallybook.schema import ROLLUP_KEY
from tallybook.scratch import (
    materialize_with_metrics,
    new_scratch_path,
    temporary_table,
)
from tallybook.sinks.archive import Archive
from tallybook.sinks.store import Store, Table, day_label
from tallybook.sources.landing import LandingFolder, collect_names, name_table
from tallybook.sources.tables import read_log_lines, read_table

log = logging.getLogger(__name__)


def compare_with_logs(
    files: DataFrame, lines: DataFrame, archived: DataFrame
) -> DataFrame:
    """Reconcile the archived rows of each ``file_name`` with the rows expected from its lines, counting duplicates."""
    files = broadcast_if_small(
        files.select("file_name", log_stem("file_name").alias("source_stem"))
    )
    objects = filter_json_objects(
        lines.join(files, "file_name"), fields=dict.fromkeys(IMPRESSION_FIELDS)
    )
    valid_objects = objects.filter(
        record_rejection_reason(
            col("fields.fluentd_time"), col("fields.region")
        ).isNull()
    )
    expected = valid_objects.select("source_stem", *core_columns(col("fields")))
    actual = archived.join(files, "source_stem", "left_semi").select(*expected.columns)
    row_counts = (
        expected.withColumn("is_expected", lit(True))
        .union(actual.withColumn("is_expected", lit(False)))
        .groupBy(*expected.columns)
        .agg(
            count_if("is_expected").alias("expected"),
            count_if(~col("is_expected")).alias("archived"),
        )
    )
    matched_count = least("expected", "archived")
    counts_by_stem = row_counts.groupBy("source_stem").agg(
        F.sum("expected").alias("expected_rows"),
        F.sum("archived").alias("archived_rows"),
        F.sum(col("expected") - matched_count).alias("missing_rows"),
        F.sum(col("archived") - matched_count).alias("extra_rows"),
    )
    report = (
        files.join(counts_by_stem, "source_stem", "left").drop("source_stem").fillna(0)
    )
    return report.withColumn(
        "verified", (col("missing_rows") == 0) & (col("extra_rows") == 0)
    )


def archive_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each archived log that is still in the landing folder, before it is deleted."""
    archived_stems = read_table(spark, data_dir, "archive_files").select(
        archive_stem("file_name").alias("stem")
    )
    logs = read_table(spark, data_dir, "landing_files").filter(is_log("file_name"))
    return compare_with_logs(
        logs.join(archived_stems, log_stem("file_name") == col("stem"), "left_semi"),
        read_log_lines(spark, data_dir),
        read_table(spark, data_dir, "archived_impressions"),
    )


def repair_archive(
    spark: SparkSession,
    landing_folder: str,
    archive_folder: str,
    *,
    free_framing: bool = False,
    dropped_fields: Collection[str] = DROPPED_FIELDS,
) -> DataFrame:
    """Rebuild, in one commit, each archived log that is still in the landing folder and fails verification.

    Returns ``(source_stem, rows_before, rows_after)`` for each rebuilt log. Files of other stems are not modified,
    unarchived logs are not read, and corrupt logs are skipped. Pass the same options used to archive the logs.
    """
    landing = LandingFolder(spark, landing_folder)
    archive = Archive(spark, archive_folder)
    logs = landing.logs()
    read_logs = landing.read_values if free_framing else landing.read_lines
    names = collect_names(logs.join(archive.unarchived(logs), "file_name", "left_anti"))
    with temporary_table(read_logs(names).select("file_name", "payload")) as lines:
        readable = name_table(spark, names).join(
            lines.filter(col("payload").isNull()), "file_name", "left_anti"
        )
        report = compare_with_logs(readable, lines, archive.rows()).withColumn(
            "source_stem", log_stem("file_name")
        )
        mismatched, metrics = materialize_with_metrics(
            report.filter(~col("verified")), logs=count("*")
        )
        if metrics["logs"]:
            validated = validate_lines(
                lines.join(broadcast_if_small(mismatched), "file_name", "left_semi")
            )
            archive.replace(
                mismatched.select("source_stem"),
                *split_valid_and_rejected(validated, dropped_fields),
            )
    log.info("Rebuilt %d of %d archived logs.", metrics["logs"], len(names))
    return mismatched.selectExpr(
        "source_stem", "archived_rows AS rows_before", "expected_rows AS rows_after"
    )


def compact_by_day(archived: DataFrame, store: Store) -> Table:
    """Overwrite the store's copy of the archive, partitioning by day rather than by log. Returns the table."""
    table = Table(
        "archive_by_day",
        archived.schema.toNullable().toDDL(),
        partition=lambda: day_label(col("date").cast("date")),
    )
    with store.transaction() as txn:
        txn.replace(table, archived)
    return table


def archive_compaction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compact the archive's small files into a few per day, and return daily statistics for the compacted copy."""
    store = Store(spark, target or new_scratch_path(spark, "archive-by-day"))
    table = compact_by_day(read_table(spark, data_dir, "archived_impressions"), store)
    return (
        store.read(table)
        .withColumn("data_file", input_file_name())
        .groupBy("date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_stem").alias("stems"),
            sum_or_zero(array_size("tags")).alias("tag_count"),
            F.sum("distance_km").cast("decimal(20,2)").alias("distance_sum"),
            count_distinct("data_file").alias("data_files"),
        )
    )


def roll_up_archive(archived: DataFrame) -> DataFrame:
    """Roll up archived rows by the archive's UTC day, including the number of source logs per key."""
    normalized = archived.withColumns(
        {
            "search_term": canonical_tones("search_term"),
            "region": col("region").cast("int"),
        }
    )
    return normalized.groupBy(*ROLLUP_KEY).agg(
        F.max(parse_integer("position")).alias("max_position"),
        count("*").alias("count_event"),
        count_distinct("source_stem").alias("source_files"),
    )


def archive_rollup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a daily rollup from the archive, for logs that no longer exist."""
    return roll_up_archive(read_table(spark, data_dir, "archived_impressions"))
