"""Reports on the completeness, latency and frequency of log delivery."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bit_xor,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    lit,
    shiftright,
    struct,
    unix_seconds,
    when,
)

from tallybook.functions.basics import (
    evaluate_once,
    is_non_empty,
    parse_integer,
    wide_hash_columns,
)
from tallybook.functions.file_names import series
from tallybook.functions.times import (
    event_day,
    event_instant,
    to_local_date,
    utc_day,
    extract_date_part,
)
from tallybook.functions.vietnamese import canonical_tones
from tallybook.operators.discovery import parse_file_names
from tallybook.operators.inference import count_field_types
from tallybook.operators.joins import null_safe_join
from tallybook.scratch import materialize
from tallybook.sources.tables import read_log_lines, read_records, read_table

_LINE_BUCKET_BITS = 14


def _with_event_timestamp(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "instant", evaluate_once(event_instant("fluentd_time"))
    ).dropna(subset="instant")


def compute_content_digests(lines: DataFrame) -> DataFrame:
    """Compute each file's line count (``lines``) and an order-sensitive ``digest`` of its payloads.

    Row numbers are assigned within bounded ``line_no`` buckets, so no task sorts a whole file. Payloads are
    hashed first, so only the hashes are shuffled.
    """
    lines = lines.withColumn("stretch", shiftright("line_no", _LINE_BUCKET_BITS))
    offset = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("stretch")
    ) - col("count")
    bucket_offsets = (
        lines.groupBy("file_name", "stretch")
        .count()
        .select("file_name", "stretch", offset.alias("before"))
    )
    row_number = col("before") + F.row_number().over(
        Window.partitionBy("file_name", "stretch").orderBy("line_no")
    )
    hashed = lines.select(
        "file_name", "stretch", "line_no", *wide_hash_columns("payload")
    )
    return (
        hashed.join(bucket_offsets, ["file_name", "stretch"])
        .withColumn("place", row_number)
        .groupBy("file_name")
        .agg(
            count("*").alias("lines"),
            struct(
                *(
                    bit_xor(hash_col)
                    for hash_col in wide_hash_columns("place", "hash0", "hash1")
                )
            ).alias("digest"),
        )
    )


def find_duplicate_files(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return files whose content duplicates an earlier file, with the name of the first copy to land."""
    files = materialize(
        compute_content_digests(lines).join(
            listing.select("file_name", "landed_at"), "file_name"
        )
    )
    original_file = F.min(struct("landed_at", "file_name"))["file_name"].alias(
        "original"
    )
    matched = null_safe_join(
        files, files.groupBy("lines", "digest").agg(original_file), ["lines", "digest"]
    )
    return matched.filter(col("file_name") != col("original")).select(
        "file_name", "original", "lines"
    )


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logs redelivered under another name, which name-based discovery would double-count."""
    return find_duplicate_files(
        read_table(spark, data_dir, "landing_files"),
        read_table(spark, data_dir, "log_lines"),
    )


def find_delivery_gaps(
    listing: DataFrame, gap_threshold: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between consecutive time slots in each collector's log series."""
    threshold_seconds = gap_threshold.total_seconds()
    logs = parse_file_names(listing).filter(
        col("is_log") & col("slot_time").isNotNull()
    )
    # Buckets are as wide as the threshold, so longer gaps cross a boundary. Each bucket's first and last slot suffice.
    buckets = logs.groupBy(
        series("file_name").alias("series"),
        floor(unix_seconds("slot_time") / threshold_seconds),
    ).agg(F.min("slot_time").alias("gap_end"), F.max("slot_time").alias("last"))
    gaps = buckets.withColumn(
        "gap_start", lag("last").over(Window.partitionBy("series").orderBy("gap_end"))
    )
    gap_seconds = unix_seconds("gap_end") - unix_seconds("gap_start")
    gap_minutes = floor(gap_seconds / 60).alias("gap_minutes")
    return gaps.filter(gap_seconds > threshold_seconds).select(
        "series", "gap_start", "gap_end", gap_minutes
    )


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report intervals of more than six hours for which a collector delivered no logs."""
    return find_delivery_gaps(read_table(spark, data_dir, "landing_files"))


def summarize_field_history(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarize occurrences, file counts, and first and last landing times per field and JSON type."""
    type_counts = (
        count_field_types(lines).dropna(subset="field").join(listing, "file_name")
    )
    return type_counts.groupBy("field", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        count("*").alias("files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.min(struct("landed_at", "file_name"))["file_name"].alias("first_file"),
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when log fields appear or change type, as an early warning of incompatible archive schemas."""
    return summarize_field_history(
        read_table(spark, data_dir, "landing_files"), read_log_lines(spark, data_dir)
    )


def compute_duplicate_inflation(records: DataFrame) -> DataFrame:
    """Compare total and distinct record counts per day and platform, ignoring ``record_id`` and ``received_at``."""
    duplicate_counts = records.groupBy(
        *records.drop("record_id", "received_at").columns
    ).agg(count("*").alias("copies"))
    return duplicate_counts.groupBy(
        event_day("fluentd_time").alias("day"), "platform"
    ).agg(
        F.sum("copies").alias("records"),
        count("*").alias("distinct_records"),
        avg("copies").alias("inflation"),
        F.max("copies").alias("max_copies"),
    )


def resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate records inflate the impression counts."""
    return compute_duplicate_inflation(read_records(spark, data_dir))


def compute_arrival_curve(records: DataFrame) -> DataFrame:
    """Compute the count and cumulative share of records received per local event date and number of days late."""
    event_date = to_local_date("instant")
    days_late = greatest(datediff(to_local_date("received_at"), event_date), lit(0))
    grouped = _with_event_timestamp(records).groupBy(
        event_date.alias("event_day"), days_late.alias("days_late")
    )
    day_window = Window.partitionBy("event_day")
    cumulative_share = F.sum("records").over(day_window.orderBy("days_late")) / F.sum(
        "records"
    ).over(day_window)
    return grouped.agg(count("*").alias("records")).withColumn(
        "complete_share", cumulative_share
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delay of each day's impressions, to show when its totals can be considered complete."""
    return compute_arrival_curve(read_records(spark, data_dir))


def compare_local_and_utc_days(records: DataFrame) -> DataFrame:
    """Count each day's records by local date (in the record's own offset) and by UTC date, plus the mismatches."""
    date_pairs = _with_event_timestamp(records).groupBy(
        extract_date_part("fluentd_time").alias("own"), utc_day("instant").alias("utc")
    )
    day_counts = date_pairs.count().withColumn(
        "calendar_day", explode(array_distinct(array("own", "utc")))
    )
    is_local = col("calendar_day") == col("own")
    is_utc = col("calendar_day") == col("utc")
    conditions = {
        "local_records": is_local,
        "utc_records": is_utc,
        "moved_out": ~is_utc,
        "moved_in": ~is_local,
    }
    return day_counts.groupBy("calendar_day").agg(
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
    )


def day_boundary_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily counts between the totals (each record's local date) and the archive (UTC date)."""
    return compare_local_and_utc_days(read_records(spark, data_dir))


def missing_positions(records: DataFrame) -> DataFrame:
    """Count the positions missing between 1 and each list's max position, per page, block and platform."""
    placement_cols = ["page_id", "block_id", "platform"]
    impressions = (
        records.filter(is_non_empty("track_id"))
        .withColumn("position", parse_integer("position"))
        .withColumn("day", evaluate_once(event_day("fluentd_time")))
        .filter(col("day").isNotNull() & (col("position") >= 1))
        .withColumn("search_term", canonical_tones("search_term"))
    )
    list_stats = impressions.groupBy(
        *placement_cols, "day", "track_id", "search_term"
    ).agg(
        F.max("position").alias("deepest"),
        (F.max("position") - count_distinct("position")).alias("missing"),
    )
    return list_stats.groupBy(*placement_cols).agg(
        count("*").alias("lists"),
        count_if(col("missing") > 0).alias("lists_with_gaps"),
        F.sum("missing").alias("missing_positions"),
        (F.sum("missing") / F.sum("deepest")).alias("loss_rate"),
    )


def position_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate log record loss from gaps in each list's logged positions."""
    return missing_positions(read_records(spark, data_dir))
