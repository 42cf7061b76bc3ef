"""Per-visitor event ordering and sessionization.

Devices without tracking share one id, so the data can be heavily skewed towards a single track. No window here
spans all of a track's rows: they are first reduced within short time buckets, which bounds the rows per track
by the number of buckets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    lit,
    shiftright,
    struct,
    unix_seconds,
    when,
)

from tallybook.functions.basics import evaluate_once, is_non_empty
from tallybook.functions.times import event_instant

# Inactivity timeout: a longer gap between two impressions ends a visit.
VISIT_GAP_SECONDS = 1800

_ID_RANGE_BITS = 16
_TIME_BUCKET_SECONDS = 600


def select_tracked_events(records: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``track_id``, the event time as epoch ``second``, and ``columns`` from records with a track and a time."""
    epoch_second = evaluate_once(unix_seconds(event_instant("fluentd_time"))).alias(
        "second"
    )
    return (
        records.filter(is_non_empty("track_id"))
        .select("track_id", epoch_second, *columns)
        .dropna(subset="second")
    )


def period(seconds: int) -> Column:
    """Return the index of the time bucket of length ``seconds`` that contains an event's ``second``."""
    return floor(col("second") / seconds)


def with_previous_event(events: DataFrame, value_col: str, keep: Column) -> DataFrame:
    """Add each event's ``previous`` event in its track, ordered by ``second`` and then the unique ``record_id``.

    ``previous`` is a struct of ``second`` and ``value_col``. Returns the events that satisfy ``keep``, plus
    each track's first event (``previous`` is null) and last event (``is_last``).

    Adjacent events are resolved in three passes: within one second and a bounded id range, within ten minutes, and
    over the whole track. Only the first and last events of each bucket are compared again in the next pass.
    """
    event = struct("second", value_col)
    is_boundary = col("previous").isNull() | col("is_last")
    events = events.withColumns(
        {"previous": when(lit(False), event), "is_last": lit(True)}
    )
    for bucket in (
        [col("second"), shiftright("record_id", _ID_RANGE_BITS)],
        [period(_TIME_BUCKET_SECONDS)],
        [],
    ):
        resolved_salt = when(~is_boundary, col("record_id"))
        window = Window.partitionBy("track_id", *bucket, resolved_salt).orderBy(
            "second", "record_id"
        )
        events = events.withColumns(
            {
                "previous": coalesce("previous", lag(event).over(window)),
                "is_last": col("is_last") & lead("record_id").over(window).isNull(),
            }
        ).filter(is_boundary | keep)
    return events


def assign_visits(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``visit``, the first second of the visit that each ``(track_id, start, end)`` span belongs to.

    A span is an interval with no gap longer than ``gap_seconds``, such as a track's events within one ``period`` of
    that length. Spans may overlap.
    """
    window = Window.partitionBy("track_id").orderBy("start")
    gap = col("start") - F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_visit_starts = spans.withColumn(
        "visit", when(gap <= gap_seconds, None).otherwise(col("start"))
    )
    return with_visit_starts.withColumn("visit", F.max("visit").over(window))


def aggregate_event_spans(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate events into ``start``, ``end`` and ``impressions`` per track and ``period`` of ``gap_seconds``."""
    return events.groupBy("track_id", period(gap_seconds).alias("period")).agg(
        F.min("second").alias("start"),
        F.max("second").alias("end"),
        count("*").alias("impressions"),
    )
