"""Jobs that validate, migrate, repair and apply retention to the running totals."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    isnull,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tallybook.functions.basics import fingerprint, is_non_empty
from tallybook.functions.times import to_local_date, to_local_week_start
from tallybook.functions.vietnamese import canonical_tones
from tallybook.operators.cleaning import clean_records
from tallybook.operators.rollup import combine, measure_merge_exprs, roll_up
from tallybook.plans.load import import_totals
from tallybook.schema import ROLLUP_KEY
from tallybook.sinks.store import UNDATED, Table, day_label
from tallybook.sinks.totals import TOTALS, ParquetTotals
from tallybook.sources.tables import read_records, read_table

log = logging.getLogger(__name__)

_WEEKLY_KEY = ("week", "page_id", "search_term", "block_id", "region", "platform")

WEEKLY_TOTALS = Table(
    "weekly_totals",
    "week date, page_id string, search_term string, block_id string, region int, platform string, "
    "tracks bigint, max_position int, count_event bigint",
    partition=lambda: day_label(col("week")),
    merge=lambda df: df.groupBy(*_WEEKLY_KEY).agg(
        F.sum("tracks").alias("tracks"), *measure_merge_exprs()
    ),
)
# Fingerprints of the (weekly key, track) pairs already counted in the partially expired week.
_COUNTED_VISITORS = Table(
    "counted_visitors",
    "week date, visitor string",
    partition=lambda: day_label(col("week")),
)


def find_duplicate_keys(totals: DataFrame) -> DataFrame:
    """Return the keys that appear in multiple rows, with their merged measures."""
    key_stats = totals.groupBy(*ROLLUP_KEY).agg(
        count("*").alias("row_count"),
        count_distinct(struct("max_position", "count_event")).alias("distinct_rows"),
        *measure_merge_exprs(),
    )
    has_null = greatest(*(isnull(name) for name in ROLLUP_KEY)).alias("has_null_key")
    return key_stats.filter(col("row_count") > 1).select(
        *ROLLUP_KEY,
        "row_count",
        "distinct_rows",
        has_null,
        "max_position",
        "count_event",
    )


def totals_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys in the stored totals that would violate a unique constraint."""
    return find_duplicate_keys(read_table(spark, data_dir, "stored_totals"))


def combine_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored totals with duplicate keys merged into one row each."""
    return combine(read_table(spark, data_dir, "stored_totals"))


def normalize_term_tones(totals: ParquetTotals, *, new_style: bool) -> tuple[int, int]:
    """Normalize search terms to one tone style and merge colliding keys. Returns the row counts before and after."""
    with totals.store.transaction() as txn:
        existing = txn.read(TOTALS)
        normalized = existing.withColumn(
            "search_term", canonical_tones("search_term", new_style=new_style)
        )
        row_counts = existing.count(), txn.replace(TOTALS, combine(normalized))
    log.info("The totals had %d rows and now have %d.", *row_counts)
    return row_counts


def totals_rekey_new_style(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Migrate a working copy of the stored totals to new-style tone marks."""
    totals = import_totals(spark, data_dir, target, merge_keys=False)
    normalize_term_tones(totals, new_style=True)
    return totals.read()


def restate_days(
    totals: ParquetTotals, impressions: DataFrame, first_day: date, last_day: date
) -> int:
    """Overwrite the totals for a range of local days with the rollup of clean impressions. Returns its row count.

    Partitions for other days are neither read nor written.
    """
    days = [
        (first_day + timedelta(offset)).isoformat()
        for offset in range((last_day - first_day).days + 1)
    ]
    rollup = roll_up(
        impressions.filter(
            to_local_date("date").between(first_day.isoformat(), last_day.isoformat())
        )
    )
    with totals.store.transaction() as txn:
        return txn.replace(TOTALS, rollup, days)


def totals_restate_days(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_day: date = date(2025, 3, 17),
    last_day: date = date(2025, 3, 23),
) -> DataFrame:
    """Restate incorrectly loaded days of the stored totals from the extracted records."""
    totals = import_totals(spark, data_dir, target, merge_keys=False)
    restate_days(
        totals, clean_records(read_records(spark, data_dir)), first_day, last_day
    )
    return totals.read()


def roll_up_expired_totals(
    totals: ParquetTotals, retention: timedelta = timedelta(weeks=4)
) -> int:
    """Move rows dated more than ``retention`` before the latest row into weekly totals without visitor ids.

    Both tables are updated in one commit. Each visitor is counted once even if a week expires over several runs.
    The exception is late rows that arrive after their week has fully expired, which count as new visitors.
    Returns the number of weekly rows changed.
    """
    with totals.store.transaction() as txn:
        txn.create(WEEKLY_TOTALS)
        days = sorted(set(txn.partitions(TOTALS)) - {UNDATED})
        if not days:
            return 0
        cutoff_ts = timestamp_micros(
            unix_micros(F.max("date")) - retention // timedelta(microseconds=1)
        )
        latest_partition = txn.read(TOTALS, days[-1:])
        cutoff_micros, cutoff_day, cutoff_week = latest_partition.agg(
            unix_micros(cutoff_ts),
            day_label(to_local_date(cutoff_ts)),
            day_label(to_local_week_start(cutoff_ts)),
        ).first()
        affected_days = [day for day in days if day <= cutoff_day]
        is_expired = unix_micros("date") < cutoff_micros
        expired = (
            txn.read(TOTALS, affected_days)
            .filter(is_expired)
            .withColumn("week", to_local_week_start("date"))
            .withColumn("visitor", fingerprint(*_WEEKLY_KEY, "track_id"))
            .join(
                txn.read(_COUNTED_VISITORS).withColumnRenamed("week", "counted_in"),
                "visitor",
                "left",
            )
        )
        is_new = is_non_empty("track_id") & col("counted_in").isNull()
        track_count = count_distinct(when(is_new, col("visitor"))).alias("tracks")
        weekly_rollup = expired.groupBy(*_WEEKLY_KEY).agg(
            track_count, *measure_merge_exprs()
        )

        new_visitors = (
            expired.filter(is_new & (col("week") == cutoff_week))
            .select("week", "visitor")
            .distinct()
        )
        expired_weeks = [
            week for week in txn.partitions(_COUNTED_VISITORS) if week < cutoff_week
        ]
        txn.replace(_COUNTED_VISITORS, new_visitors, expired_weeks)
        txn.replace(
            TOTALS, txn.read(TOTALS, [cutoff_day]).filter(~is_expired), affected_days
        )
        return txn.append(WEEKLY_TOTALS, weekly_rollup)


def totals_age_out(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Retain the last four weeks of the stored totals, and return the weekly totals of the expired rows."""
    totals = import_totals(spark, data_dir, target, merge_keys=False)
    roll_up_expired_totals(totals)
    return totals.store.read(WEEKLY_TOTALS)
