"""Column expressions that parse the names of landing and archive files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
)

from tallybook.functions.basics import ColumnOrName, as_column

LOG_SUFFIX = ".json.gz"

_SLOT_PATTERN = "[0-9]{8}_[0-9]{4}"


def is_log(name: ColumnOrName) -> Column:
    return as_column(name).endswith(LOG_SUFFIX)


def log_stem(name: ColumnOrName) -> Column:
    """Strip the ``.json.gz`` suffix from a log file name."""
    return left(name, length(name) - len(LOG_SUFFIX))


def file_stem(name: ColumnOrName) -> Column:
    """Strip up to two extensions from a file name. Leading dots are not treated as extension separators."""
    return regexp_replace(name, r"(?s)\A(\.*[^.].*?)(?:\.[^.]*){1,2}\z", "$1")


def archive_stem(name: ColumnOrName) -> Column:
    """Strip the last extension from an archive file name to get the stem it marks as processed."""
    return regexp_replace(name, r"\.[^.]*\z", "")


def first_slot(name: ColumnOrName) -> Column:
    """Extract the first ``YYYYMMDD_hhmm`` slot label from a file name, or null if there is none."""
    return regexp_substr(name, lit(_SLOT_PATTERN))


def all_slots(name: ColumnOrName) -> Column:
    """Extract all distinct slot labels from a file name, including overlapping matches."""
    return array_distinct(regexp_extract_all(name, lit(f"(?=({_SLOT_PATTERN}))")))


def series(name: ColumnOrName) -> Column:
    """Extract the prefix before the first slot label, which identifies the collector."""
    return regexp_extract(name, rf"(?s)\A(.*?){_SLOT_PATTERN}", 1)
