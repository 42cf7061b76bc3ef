"""Schema inference for JSON log records."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    expr,
    inline,
    inline_outer,
    map_entries,
    schema_of_variant_agg,
    to_variant_object,
)
from pyspark.sql.types import ArrayType, DataType, NullType, StructType, VariantType

from tallybook.functions.basics import quote_identifier
from tallybook.functions.strict_json import (
    json_type,
    deduplicate_map_keys,
    parse_tagged_fields,
    strip_tag,
)
from tallybook.operators.cleaning import filter_json_objects

# Matches a quoted identifier (left unchanged) or the OBJECT keyword (STRUCT in column DDL) in a variant schema.
_OBJECT_KEYWORD_PATTERN = re.compile(r"(`[^`]*`)|\bOBJECT<")


def count_field_types(lines: DataFrame) -> DataFrame:
    """Return ``(file_name, field, json_type, occurrences)`` counts for the lines that contain a JSON object.

    Each file also has a row with a null ``field`` that holds its total object count.
    """
    parsed = filter_json_objects(lines).select(
        "file_name", parse_tagged_fields("payload").alias("fields")
    )
    object_marker = expr(
        "array(named_struct('key', string(null), 'value', string(null)))"
    )
    entries = parsed.select(
        "file_name",
        concat(map_entries(deduplicate_map_keys("fields")), object_marker).alias(
            "entries"
        ),
    )
    grouped = entries.select("file_name", inline_outer("entries")).groupBy(
        "file_name", "key", json_type("value")
    )
    return (
        grouped.count()
        .withColumn("key", strip_tag("key"))
        .toDF("file_name", "field", "json_type", "occurrences")
    )


def expand_fields(
    df: DataFrame, fields_col: str, reserved: Iterable[str] = ()
) -> DataFrame:
    """Replace ``fields_col``, a variant object or map of variants, with one column per key, using inferred types."""
    field_types = infer_field_types(df, fields_col)
    other_cols = df.drop(fields_col).columns
    if not field_types:
        return df.drop(fields_col)
    names = column_names(field_types, taken=[*other_cols, *reserved])
    fields_ddl = ",".join(
        f"{quote_identifier(field)}:{ddl}" for field, ddl in field_types.items()
    )
    is_variant = isinstance(df.schema[fields_col].dataType, VariantType)
    struct_col = (
        col(fields_col) if is_variant else to_variant_object(fields_col)
    ).try_cast(f"struct<{fields_ddl}>")
    return df.select(*other_cols, inline(array(struct_col))).toDF(
        *other_cols, *(names[field] for field in field_types)
    )


def infer_field_types(df: DataFrame, fields_col: str) -> dict[str, str]:
    """Infer a common DDL type for the values of each key in ``fields_col``, a variant object or map of variants."""
    entries = df.select(
        explode_outer(col(fields_col).cast("map<string,variant>"))
    ).filter(col("key").isNotNull())
    schemas = sorted(
        entries.groupBy("key").agg(schema_of_variant_agg("value")).collect()
    )
    ddl_by_field = {
        name: _OBJECT_KEYWORD_PATTERN.sub(lambda match: match[1] or "STRUCT<", schema)
        for name, schema in schemas
    }
    return {
        name: _to_column_ddl(DataType.fromDDL(ddl))
        for name, ddl in ddl_by_field.items()
    }


def _to_column_ddl(dtype: DataType) -> str:
    """Return a type's DDL, using JSON strings for mixed or null types and for empty or case-ambiguous structs."""
    if isinstance(dtype, ArrayType):
        return f"array<{_to_column_ddl(dtype.elementType)}>"
    if isinstance(dtype, StructType) and 0 < len(dtype) == len(
        {name.lower() for name in dtype.names}
    ):
        return (
            "struct<"
            + ",".join(
                f"{quote_identifier(field.name)}:{_to_column_ddl(field.dataType)}"
                for field in dtype
            )
            + ">"
        )
    return (
        "string"
        if isinstance(dtype, (StructType, VariantType, NullType))
        else dtype.simpleString()
    )


def column_names(fields: Iterable[str], taken: Iterable[str]) -> dict[str, str]:
    """Map fields to unique column names, appending underscores on collision. Spark names are case-insensitive."""
    used_names = {"", *(name.lower() for name in taken)}
    names = {}
    for field in sorted(fields, key=lambda name: (name != name.lower(), name)):
        name = field
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names[field] = name
    return names
