"""Convert log lines into cleaned rows for the Parquet archive."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    lit,
    map_filter,
    map_from_entries,
    struct,
    to_variant_object,
    variant_get,
    when,
)
from pyspark.sql.types import StructType

from tallybook.functions import strict_json
from tallybook.functions.basics import evaluate_once, parse_integer
from tallybook.functions.file_names import log_stem
from tallybook.functions.times import to_archive_date, event_instant
from tallybook.schema import ARCHIVE_SCHEMA

# Log fields excluded from the archive.
DROPPED_FIELDS = (
    "HTTP_HOST",
    "event_name",
    "fluentd_time",
    "utm_term",
    "parent_dish_id",
)

# Storage schema of the archive. All extra fields go in the ``further`` map, where each value keeps its own type.
# Rows written by an external system have ``cleaned`` set to false: their missing strings are null instead of ``''``.
STORED_SCHEMA = f"{ARCHIVE_SCHEMA}, further map<string,variant>, cleaned boolean"

_TEXT_FIELDS = (
    "track_id",
    "page_id",
    "block_id",
    "search_term",
    "position",
    "region",
    "platform",
    "app_version",
)
_TYPED_FIELDS = ("shop_id", "sponsored", "distance_km", "tags", "device")


def _text(record: Column | Mapping[str, Column], name: str) -> Column:
    return coalesce(record[name], lit("")).alias(name)


def core_columns(record: Column | Mapping[str, Column]) -> list[Column]:
    """Build the core archive columns from a struct or map of an impression's raw string fields.

    The date is in UTC, the region is narrowed to a tinyint, missing strings become ``''``, and the search
    term is not normalized.
    """
    return [
        to_archive_date(event_instant(record["fluentd_time"])).alias("date"),
        *(
            _text(record, name)
            for name in ("track_id", "page_id", "block_id", "search_term", "position")
        ),
        parse_integer(record["region"], "tinyint").alias("region"),
        _text(record, "platform"),
    ]


def to_archive_rows(
    valid_lines: DataFrame, dropped_fields: Collection[str] = DROPPED_FIELDS
) -> DataFrame:
    """Convert valid ``(file_name, payload)`` rows to ``STORED_SCHEMA``, keeping extra fields not in ``dropped_fields``.

    Duplicate keys use the last value. A typed column is null unless that value has the right JSON type and is in range.
    """
    fields = col("fields")
    text_cols = {
        name: strict_json.value_to_text(strict_json.get_tagged_value(fields, name))
        for name in ("fluentd_time", *_TEXT_FIELDS)
    }
    shop, sponsored, distance, tags, device = (
        strict_json.get_tagged_value(fields, name) for name in _TYPED_FIELDS
    )
    known_fields = [*_TEXT_FIELDS, *_TYPED_FIELDS, *dropped_fields]
    extra_fields = map_filter(
        fields, lambda key, _: ~strict_json.strip_tag(key).isin(known_fields)
    )
    parsed = strict_json.parse_exact_fields("payload", rounded=["distance_km"])
    return valid_lines.select(
        "file_name", evaluate_once(parsed).alias("fields")
    ).select(
        log_stem("file_name").alias("source_stem"),
        *core_columns(text_cols),
        when(shop.rlike(r"\A-?[0-9]+\z"), shop.try_cast("bigint")).alias("shop_id"),
        _text(text_cols, "app_version"),
        when(sponsored.isin("true", "false"), sponsored == "true").alias("sponsored"),
        when(distance.rlike(r"\A-?[0-9]"), distance.try_cast("decimal(6,2)")).alias(
            "distance_km"
        ),
        strict_json.parse_string_array(tags).alias("tags"),
        strict_json.parse_string_fields(device, "platform", "model").alias("device"),
        strict_json.to_variant_map(extra_fields).alias("further"),
        lit(True).alias("cleaned"),
    )


def external_to_archive_rows(
    df: DataFrame, columns: Iterable[tuple[str, Column]] | None = None
) -> DataFrame:
    """Convert externally archived rows with a ``source_stem`` to ``STORED_SCHEMA`` without cleaning them.

    ``columns`` holds ``(name, expression)`` pairs and defaults to the columns of ``df``; a name may appear once per
    type. Missing columns are null, and values that cannot be cast to the archive's type are kept in ``further``.
    """
    if columns is None:
        columns = [
            (name, df[index])
            for index, name in enumerate(df.columns)
            if name != "source_stem"
        ]
    _, *data_fields = StructType.fromDDL(ARCHIVE_SCHEMA)
    # Columns that already match the archive schema skip the expensive round trip through a variant.
    field_signatures = {field.simpleString() for field in data_fields}
    matched_cols = {field.name: lit(None).cast(field.dataType) for field in data_fields}
    entries = []
    for name, value in columns:
        if (
            name in matched_cols
            and df.select(value.alias(name)).schema[0].simpleString()
            in field_signatures
        ):
            matched_cols[name] = coalesce(value, matched_cols[name])
        else:
            entries.append(
                when(value.isNotNull(), struct(lit(name), _as_variant(value)))
            )
    non_null_entries = array_compact(
        array(*entries).cast("array<struct<key:string,value:variant>>")
    )
    values = col("values")
    passthrough_cols = [value.alias(name) for name, value in matched_cols.items()]
    typed_cols = {
        field.name: coalesce(field.name, values[field.name].try_cast(field.dataType))
        for field in data_fields
    }
    populated_names = array_compact(
        array(*(when(col(name).isNotNull(), name) for name in typed_cols))
    )
    return (
        df.select(
            "source_stem",
            *passthrough_cols,
            map_from_entries(non_null_entries).alias("values"),
        )
        .withColumns(typed_cols)
        .withColumn(
            "further",
            map_filter(values, lambda name, _: ~array_contains(populated_names, name)),
        )
        .select("source_stem", *typed_cols, "further", lit(False).alias("cleaned"))
    )


def _as_variant(value: Column) -> Column:
    """Convert a column to a variant. Unlike a cast, this supports structs and maps as well as scalars."""
    return variant_get(to_variant_object(array(value)), "$[0]", "variant")
