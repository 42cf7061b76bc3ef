"""Discover which files in the landing directory a run should process."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode

from tallybook.functions import file_names
from tallybook.functions.times import (
    parse_run_timestamp,
    slot_instant,
    format_slot_label,
)


def parse_file_names(listing: DataFrame) -> DataFrame:
    """Parse the stem, log flag and time slot from each ``file_name`` in a directory listing."""
    slot = file_names.first_slot("file_name")
    return listing.select(
        "file_name",
        file_names.file_stem("file_name").alias("stem"),
        file_names.is_log("file_name").alias("is_log"),
        slot.alias("slot"),
        slot_instant(slot).alias("slot_time"),
        *listing.drop("file_name").columns,
    )


def find_pending_files(listing: DataFrame, archive_listing: DataFrame) -> DataFrame:
    """Return the log files in a landing listing whose ``stem`` has no match in the archive listing."""
    logs = listing.filter(file_names.is_log("file_name")).withColumn(
        "stem", file_names.log_stem("file_name")
    )
    archived = archive_listing.select(
        file_names.archive_stem("file_name").alias("stem")
    )
    return logs.join(archived, "stem", "left_anti").select(
        "file_name", "stem", *listing.drop("file_name").columns
    )


def match_files_to_slots(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Match the local time slot of each requested UTC run time to the log files whose names contain it.

    Extracting the slot labels from the file names turns a substring match into an equi-join.
    """
    slots = requests.groupBy(
        format_slot_label(parse_run_timestamp("ts_nodash")).alias("slot")
    ).agg(count("*").alias("requests"))
    logs = listing.filter(file_names.is_log("file_name"))
    file_slots = logs.select(
        explode(file_names.all_slots("file_name")).alias("slot"), "file_name"
    )
    return file_slots.join(slots, "slot")
