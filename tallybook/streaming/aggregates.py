"""Streaming jobs that incrementally maintain aggregate tables.

Events can arrive weeks late, and some have future timestamps that would advance a watermark past valid rows.
The output table therefore holds the state: each micro-batch appends a partial aggregate, and the table's
merge function combines them on read or during compaction.
"""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.basics import (
    evaluate_once,
    is_non_empty,
    parse_integer,
    sum_or_zero,
)
from tallybook.functions.times import event_instant, utc_day
from tallybook.functions.vietnamese import canonical_tones
from tallybook.operators.cleaning import clean_lines
from tallybook.operators.rollup import roll_up
from tallybook.operators.timeline import (
    VISIT_GAP_SECONDS,
    assign_visits,
    aggregate_event_spans,
    select_tracked_events,
)
from tallybook.scratch import materialize_with_metrics
from tallybook.sinks.store import Store, Table, Transaction, day_label
from tallybook.sinks.totals import TOTALS
from tallybook.streaming.sink import write_to_store

log = logging.getLogger(__name__)


def _sessionize_spans(spans_df: DataFrame) -> DataFrame:
    return (
        assign_visits(spans_df, VISIT_GAP_SECONDS)
        .groupBy("track_id", timestamp_seconds("visit").alias("visit_start"))
        .agg(
            timestamp_seconds(F.max("end")).alias("visit_end"),
            F.sum("impressions").alias("impressions"),
        )
    )


def _merge_visits(visits: DataFrame) -> DataFrame:
    return _sessionize_spans(
        visits.withColumns(
            {"start": unix_seconds("visit_start"), "end": unix_seconds("visit_end")}
        )
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    return windows.groupBy("window_start", "term").agg(
        F.sum("impressions").alias("impressions"),
        F.max("max_position").alias("max_position"),
    )


def _merge_hourly_metrics(hours: DataFrame) -> DataFrame:
    group_keys = ("arrival_hour", "platform")
    return hours.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in hours.drop(*group_keys).columns)
    )


VISITS = Table(
    "visits",
    "track_id string, visit_start timestamp, visit_end timestamp, impressions bigint",
    merge=_merge_visits,
)
TERM_WINDOWS = Table(
    "term_windows",
    "window_start timestamp, term string, impressions bigint, max_position int",
    partition=lambda: day_label(utc_day("window_start")),
    merge=_merge_windows,
)
QUALITY = Table(
    "quality",
    "arrival_hour timestamp, platform string, records bigint, missing_times bigint, bad_times bigint, "
    "bad_positions bigint, bad_regions bigint, late_records bigint",
    partition=lambda: day_label(trunc(utc_day("arrival_hour"), "month")),
    merge=_merge_hourly_metrics,
)


def _arrival_delay_exceeds(threshold: timedelta) -> Column:
    return unix_micros("received_at") - unix_micros("instant") > threshold // timedelta(
        microseconds=1
    )


def keep_totals(
    lines: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate a stream of log lines into ``TOTALS``. Events count toward their event date, however late they arrive."""
    Store(lines.sparkSession, target).create(TOTALS)

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.append(TOTALS, roll_up(batch_df))

    return write_to_store(clean_lines(lines), target, process_batch, every)


def keep_visits(
    records: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize a stream of records into ``VISITS``. A late record may extend a visit or merge two visits."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.append(
            VISITS,
            _sessionize_spans(aggregate_event_spans(batch_df, VISIT_GAP_SECONDS)),
        )

    return write_to_store(select_tracked_events(records), target, process_batch, every)


def keep_term_windows(
    records: DataFrame,
    target: str,
    too_late: timedelta = timedelta(hours=2),
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate canonical terms into ``TERM_WINDOWS`` over one-hour event-time windows that slide every 15 minutes.

    Lateness is based on each record's own arrival time, so it does not depend on micro-batch boundaries.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        quarter_hours_df, late_metrics = materialize_with_metrics(
            batch_df.groupBy(
                window("instant", "15 minutes").alias("quarter"), "term", "is_late"
            ).agg(
                count("*").alias("impressions"), F.max("position").alias("max_position")
            ),
            rows=sum_or_zero(when(col("is_late"), col("impressions"))),
        )
        log.info("Left out %(rows)d records that came too late.", late_metrics)
        windows_df = quarter_hours_df.filter(~col("is_late")).withColumn(
            "hour", window("quarter.start", "1 hour", "15 minutes")
        )
        txn.append(
            TERM_WINDOWS,
            _merge_windows(windows_df.withColumn("window_start", col("hour.start"))),
        )

    timestamped_df = records.filter(is_non_empty("search_term")).withColumn(
        "instant", evaluate_once(event_instant("fluentd_time"))
    )
    searches_df = timestamped_df.dropna(subset="instant").select(
        "instant",
        canonical_tones("search_term").alias("term"),
        parse_integer("position").alias("position"),
        _arrival_delay_exceeds(too_late).alias("is_late"),
    )
    return write_to_store(searches_df, target, process_batch, every)


def monitor_quality(
    records: DataFrame,
    target: str,
    late: timedelta = timedelta(hours=1),
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate data quality metrics into ``QUALITY`` by arrival hour and platform."""
    has_time = coalesce(is_non_empty("fluentd_time"), lit(False))
    metric_conditions = {
        "records": lit(True),
        "missing_times": ~has_time,
        "bad_times": has_time & col("instant").isNull(),
        "bad_positions": col("position").isNotNull()
        & parse_integer("position").isNull(),
        "bad_regions": col("region").isNotNull()
        & parse_integer("region", "tinyint").isNull(),
        "late_records": _arrival_delay_exceeds(late),
    }

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        hourly_df = batch_df.groupBy(window("received_at", "1 hour"), "platform").agg(
            *(
                count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
        txn.append(
            QUALITY,
            hourly_df.select(
                col("window.start").alias("arrival_hour"),
                "platform",
                *metric_conditions
            ),
        )

    return write_to_store(
        records.withColumn("instant", event_instant("fluentd_time")),
        target,
        process_batch,
        every,
    )
