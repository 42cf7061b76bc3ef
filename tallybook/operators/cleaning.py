"""Parse raw log lines into typed impression records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallybook.functions.basics import evaluate_once, parse_integer
from tallybook.functions.strict_json import is_blank, is_json_value, parse_object
from tallybook.functions.times import event_instant, event_midnight
from tallybook.functions.vietnamese import canonical_tones

# Values of the ``kind`` column. A skipped line is valid JSON but not an object.
OBJECT = "object"
BLANK = "blank"
SKIPPED = "skipped"
MALFORMED = "malformed"

# Impression fields and their defaults for missing keys. An explicit null stays null.
IMPRESSION_FIELDS = {
    "fluentd_time": None,
    "track_id": "",
    "page_id": "",
    "block_id": "",
    "search_term": "",
    "position": None,
    "region": "0",
    "platform": "",
}


def _with_parsed_fields(
    lines: DataFrame, fields: Mapping[str, str | None]
) -> DataFrame:
    parsed = lines.withColumn("fields", parse_object("payload", fields))
    return parsed.withColumn("fields", evaluate_once(col("fields")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify each ``payload`` by ``kind`` and parse JSON objects into a ``fields`` struct of raw strings."""
    kind = (
        when(col("fields").isNotNull(), OBJECT)
        .when(is_blank("payload"), BLANK)
        .when(is_json_value("payload"), SKIPPED)
        .otherwise(MALFORMED)
    )
    return _with_parsed_fields(lines, IMPRESSION_FIELDS).withColumn("kind", kind)


def filter_json_objects(
    lines: DataFrame, fields: Mapping[str, str | None] | None = None
) -> DataFrame:
    """Keep lines containing exactly one JSON object, adding a struct of the requested ``fields`` or their defaults."""
    return _with_parsed_fields(lines, fields or {}).filter(col("fields").isNotNull())


def _typed_columns(prefix: str) -> list[Column]:
    """Build typed impression columns from raw string columns whose names start with ``prefix``."""
    return [
        event_midnight(f"{prefix}fluentd_time").alias("date"),
        *(col(f"{prefix}{name}") for name in ("track_id", "page_id", "block_id")),
        canonical_tones(f"{prefix}search_term").alias("search_term"),
        *(
            parse_integer(f"{prefix}{name}").alias(name)
            for name in ("position", "region")
        ),
        col(f"{prefix}platform"),
    ]


def to_impressions(parsed: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Select ``passthrough_cols`` followed by the typed impression columns. Invalid values become null."""
    return parsed.select(*passthrough_cols, *_typed_columns("fields."))


def clean_lines(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one typed impression for each line that contains a JSON object."""
    return to_impressions(
        filter_json_objects(lines, IMPRESSION_FIELDS), *passthrough_cols
    )


def clean_records(records: DataFrame) -> DataFrame:
    """Convert records already extracted into string columns to typed impressions, preserving nulls."""
    return records.select(*_typed_columns(""))


def record_rejection_reason(time: Column, region: Column) -> Column:
    """Return the reason a record cannot be archived, or null if it is valid. Missing values are allowed."""
    return when(time.isNotNull() & event_instant(time).isNull(), "bad_time").when(
        region.isNotNull() & parse_integer(region, "tinyint").isNull(), "bad_region"
    )


def line_rejection_reason() -> Column:
    """Return the reason a parsed line cannot be archived, or null if it is valid or blank."""
    return (
        when(col("kind") == MALFORMED, MALFORMED)
        .when(col("kind") == SKIPPED, "not_object")
        .otherwise(
            record_rejection_reason(col("fields.fluentd_time"), col("fields.region"))
        )
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be parsed or archived, with their rejection ``reason``."""
    classified = parse_lines(lines).select(
        *lines.columns, evaluate_once(line_rejection_reason()).alias("reason")
    )
    return classified.filter(col("reason").isNotNull())
