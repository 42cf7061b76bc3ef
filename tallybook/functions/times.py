"""Column expressions for event times, run times and file slots, all independent of the session time zone."""

from datetime import time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_add,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from tallybook.functions.basics import ColumnOrName, as_column

# Vietnam uses UTC+7 all year (no DST).
LOCAL_OFFSET = timedelta(hours=7)
DAY_SECONDS = 86_400

# Example: 2025-03-10 08:40:12 +0700. Fields may be unpadded. The offset (at most 18 hours) may be Z or contain a colon.
_EVENT_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    r" (?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
    r" (?:[+-](?:(?:0[0-9]|1[0-7]):?[0-5][0-9]|18:?00)|Z)\z"
)
# Example: 20250310T014000
_COMPACT_TIME_PATTERN = (
    r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})\z"
)


def event_instant(text: ColumnOrName) -> Column:
    """Parse an event time with a UTC offset into a timestamp, or null if it is malformed or out of range."""
    text = as_column(text)
    return when(text.rlike(_EVENT_TIME_PATTERN), text.try_cast("timestamp"))


def extract_date_part(text: ColumnOrName) -> Column:
    """Extract the date from an already validated time string, without time zone conversion."""
    return substring_index(text, " ", 1).try_cast("date")


def event_day(text: ColumnOrName) -> Column:
    """Return the event date in the record's own UTC offset, or null if the time is missing or invalid."""
    return when(as_column(text).rlike(_EVENT_TIME_PATTERN), extract_date_part(text))


def event_midnight(text: ColumnOrName) -> Column:
    """Truncate an event time to midnight in its own UTC offset. Used as the ``date`` column of the totals."""
    midnight = concat(
        substring_index(text, " ", 1), lit(" 0:0:0 "), substring_index(text, " ", -1)
    )
    return when(
        as_column(text).rlike(_EVENT_TIME_PATTERN), midnight.try_cast("timestamp")
    )


def event_midnight_text(text: ColumnOrName) -> Column:
    """Format ``event_midnight`` as ISO 8601 with the original offset. Returns null if missing and ``''`` if invalid."""
    raw_offset = substring_index(text, " ", -1)
    offset = when(
        raw_offset.rlike("[1-9]"),
        concat_ws(":", raw_offset.substr(1, 3), raw_offset.substr(-2, 2)),
    ).otherwise("+00:00")
    midnight = concat(event_day(text).cast("string"), lit("T00:00:00"), offset)
    return coalesce(midnight, when(as_column(text) != "", ""))


def to_local_date(timestamp: ColumnOrName, offset: timedelta = LOCAL_OFFSET) -> Column:
    """Convert a timestamp to a date at a fixed UTC offset."""
    return date_from_unix_date(
        floor((unix_seconds(timestamp) + offset.total_seconds()) / DAY_SECONDS)
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    return to_local_date(timestamp, timedelta(0))


def to_archive_date(
    timestamp: ColumnOrName, offset: timedelta = timedelta(0)
) -> Column:
    """Truncate a timestamp to midnight (UTC by default) as ``timestamp_ntz``, for the archive's ``date`` column."""
    return to_local_date(timestamp, offset).cast("timestamp_ntz")


def to_local_week_start(
    timestamp: ColumnOrName, offset: timedelta = LOCAL_OFFSET
) -> Column:
    """Return the Monday on or before the timestamp's local date."""
    return trunc(to_local_date(timestamp, offset), "week")


def parse_run_timestamp(text: ColumnOrName) -> Column:
    """Parse a scheduler's compact UTC time into a timestamp, or null if it is malformed or out of range."""
    text = as_column(text)
    iso_text = regexp_replace(text, _COMPACT_TIME_PATTERN, "$1-$2-$3 $4:$5:$6Z")
    return when(text.rlike(_COMPACT_TIME_PATTERN), iso_text.try_cast("timestamp"))


def format_slot_label(
    timestamp: ColumnOrName, offset: timedelta = LOCAL_OFFSET
) -> Column:
    """The local minute of an instant as file names carry it, such as ``20250310_0840``."""
    seconds = unix_seconds(timestamp) + int(offset.total_seconds())
    local_time = timestamp_add(
        "SECOND", seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    # Avoid date_format: it uses the session time zone and would shift times that fall in a DST gap.
    return translate(
        regexp_replace(local_time.cast("string"), r":..\z", ""), " -:", "_"
    )


def slot_instant(label: ColumnOrName, offset: timedelta = LOCAL_OFFSET) -> Column:
    """Parse a slot label into a timestamp, or null if it is invalid. Inverse of ``format_slot_label``."""
    as_utc = parse_run_timestamp(concat(translate(label, "_", "T"), lit("00")))
    return timestamp_seconds(unix_seconds(as_utc) - int(offset.total_seconds()))


def next_run_date(
    timestamp: ColumnOrName, run_time: time, offset: timedelta = LOCAL_OFFSET
) -> Column:
    """Return the local date of the first daily run at or after ``timestamp``, given the local ``run_time``."""
    just_before = timestamp_micros(unix_micros(timestamp) - 1)
    since_midnight = timedelta(
        hours=run_time.hour, minutes=run_time.minute, seconds=run_time.second
    )
    return date_add(to_local_date(just_before, offset - since_midnight), 1)
