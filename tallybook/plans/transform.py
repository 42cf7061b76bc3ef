"""Jobs that clean log records and roll them up by day."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallybook.functions import times
from tallybook.functions.basics import is_non_empty, sum_or_zero
from tallybook.functions.file_names import is_log
from tallybook.operators.cleaning import (
    BLANK,
    MALFORMED,
    OBJECT,
    SKIPPED,
    clean_lines,
    clean_records,
    parse_lines,
    to_impressions,
)
from tallybook.operators.reporting import log_observed_metrics
from tallybook.operators.rollup import roll_up, zero_bad_measures
from tallybook.schema import ROLLUP_KEY
from tallybook.sources.tables import read_log_lines, read_records, read_table

log = logging.getLogger(__name__)


def roll_up_lines(lines: DataFrame) -> DataFrame:
    """Aggregate raw log lines into the daily rollup.

    Counts of values, skipped values and malformed lines are logged after an action runs on the result.
    Non-object lines stay in the aggregation as one group per kind, so the counts need no second scan.
    """

    def count_lines(*kinds: str) -> Column:
        return sum_or_zero(when(col("kind").isin(*kinds), col("count_event")))

    rollup = log_observed_metrics(
        roll_up(to_impressions(parse_lines(lines), "kind"), "kind"),
        log,
        "Read %(values)d values and skipped %(skipped)d of them; %(malformed)d lines are malformed.",
        values=count_lines(OBJECT, SKIPPED),
        skipped=count_lines(SKIPPED),
        malformed=count_lines(MALFORMED),
    )
    return rollup.filter(col("kind") == OBJECT).drop("kind")


def daily_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impressions and max position per day, visitor, page, search term, block, region and platform."""
    return roll_up_lines(read_log_lines(spark, data_dir))


def clean_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged JSON object into a typed impression with its source file and line number."""
    return clean_lines(read_log_lines(spark, data_dir), "file_name", "line_no")


def impression_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup from records that are already parsed into columns."""
    return roll_up(clean_records(read_records(spark, data_dir)))


def event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's timestamp and its date in its own offset (for the totals) and in UTC (for the archive)."""
    event_ts = times.event_instant("fluentd_time")
    return read_records(spark, data_dir).select(
        "record_id",
        event_ts.alias("instant"),
        times.event_day("fluentd_time").alias("day"),
        times.event_midnight("fluentd_time").alias("date"),
        times.event_midnight_text("fluentd_time").alias("date_iso"),
        times.to_archive_date(event_ts).alias("utc_day"),
    )


def count_by_file(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each file's lines by kind, objects with a missing or invalid timestamp, and rollup rows."""
    has_timestamp = is_non_empty("fields.fluentd_time").alias("timed")
    impressions = to_impressions(parse_lines(lines), "file_name", "kind", has_timestamp)
    group_counts = impressions.groupBy("file_name", "kind", *ROLLUP_KEY).agg(
        count("*").alias("lines"), count_if("timed").alias("timed")
    )
    is_object = col("kind") == OBJECT
    kinds = {
        "blank": BLANK,
        "objects": OBJECT,
        "skipped": SKIPPED,
        "malformed": MALFORMED,
    }
    file_counts = group_counts.groupBy("file_name").agg(
        F.sum("lines").alias("lines"),
        *(
            F.sum(when(col("kind") == kind, col("lines"))).alias(name)
            for name, kind in kinds.items()
        ),
        F.sum(when(is_object, col("lines") - col("timed"))).alias("missing_times"),
        F.sum(when(col("date").isNull(), col("timed"))).alias("bad_times"),
        count_if(is_object).alias("rollup_rows"),
    )
    return files.select("file_name").join(file_counts, "file_name", "left").fillna(0)


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a run would read, skip and produce for each landed log file."""
    log_files = read_table(spark, data_dir, "landing_files").filter(is_log("file_name"))
    return count_by_file(log_files, read_log_lines(spark, data_dir))


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace invalid measures in the delivered rollup rows with 0, for consumers that reject nulls."""
    return zero_bad_measures(read_table(spark, data_dir, "rollup_batches"))
