"""Strict JSON parsing that runs entirely in the JVM.

Spark's parser stops after the first value, so it accepts ``{"a": 1} junk`` and silently drops the second of
two objects on a line. It also treats a missing key as an explicit null. Rewriting the input solves both::

    {"region": null}   ->   {"region": "0", "platform": "", "region": null, "_seal": "<hash of the text>"}

Duplicate keys resolve to their last value, so the prepended defaults apply only to missing keys. The trailing
``_seal`` sentinel is parsed only if the object ends at the input's final brace.
"""

import json
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    concat,
    concat_ws,
    exists,
    expr,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    transform_keys,
    transform_values,
    try_parse_json,
    when,
)

from tallybook.functions.basics import ColumnOrName, as_column, let, quote_identifier

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damage",
}
_STRING_TAG = " "
_NUMBER_PATTERN = "-?[0-9][0-9.eE+-]*+"
_ZERO_PATTERN = r"(^|[,:\[])0($|[,\]}])"
# Starting at the previous match, skip strings and plain integers up to the next number the parser would reformat.
_UP_TO_FRACTION_PATTERN = rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?[0-9]++(?![.eE]))*+)({_NUMBER_PATTERN})'


def parse_object(text: str, fields: Mapping[str, str | None]) -> Column:
    """Parse the given top-level ``fields`` into a struct, or return null unless the input is exactly one JSON object.

    ``text`` is a column name or SQL expression, and ``fields`` maps each field name to its default when missing.
    Strings are unescaped, explicit nulls stay null, and other values are returned as JSON text with their original
    number formatting. Select the result as a separate column so that Spark parses the input only once.
    """
    prefix = f"substring_index({text}, '{{', 1)"
    suffix = f"substring_index({text}, '}}', -1)"
    body_length = f"octet_length({text}) - octet_length({prefix} || {suffix}) - 2"
    # Slice as binary to avoid scanning for character boundaries.
    body = expr(
        f"string(substring(binary({text}), octet_length({prefix}) + 2, {body_length}))"
    )
    defaults = json.dumps(
        {"_seal": ""}
        | {name: value for name, value in fields.items() if value is not None}
    )[:-1]
    comma = expr(f"""if(contains({text}, '"'), ',', '')""")
    sentinel = expr(f"string(xxhash64({text}))")
    parsed = from_json(
        concat(lit(defaults), comma, body, lit(',"_seal":"'), sentinel, lit('"}')),
        ", ".join(
            f"{quote_identifier(name)} string" for name in (*fields, "_seal", "_damage")
        ),
        _STRICT_JSON_OPTIONS,
    )
    has_outer_braces = expr(f"{body_length} >= 0") & is_blank(
        expr(f"{prefix} || {suffix}")
    )

    def null_if_invalid(record: Column) -> Column:
        is_valid = (
            record["_damage"].isNull()
            & (record["_seal"] == sentinel)
            & has_outer_braces
        )
        return when(
            is_valid,
            _with_exact_numbers(expr(text), record, fields) if fields else record,
        )

    return let(parsed, null_if_invalid)


def _with_exact_numbers(
    text: Column, record: Column, field_names: Collection[str]
) -> Column:
    """Reparse the rare records whose numbers may have been reformatted, since Spark parses decimals as doubles."""
    values = {name: record[name] for name in field_names}
    joined = concat_ws(",", *values.values())
    has_negative_zero = joined.rlike(_ZERO_PATTERN) & text.rlike("-0[^0-9]")
    needs_reparse = (
        joined.contains(".") | joined.contains("Infinity") | has_negative_zero
    )

    def build_exact_struct(field_map: Column) -> Column:
        return struct(
            *(
                coalesce(field_map[_STRING_TAG + name], value).alias(name)
                for name, value in values.items()
            )
        )

    exact_values = transform_values(
        parse_exact_fields(text), lambda _, value: value_to_text(value)
    )
    return when(needs_reparse, let(exact_values, build_exact_struct)).otherwise(
        record.dropFields("_seal", "_damage")
    )


def is_json_value(text: str) -> Column:
    """Check that non-blank text is exactly one JSON value. Nothing else parses both after a key and in an array."""
    as_field = f"""'{{"":' || {text} || '}}'"""
    as_array = f"""'{{"":[' || {text} || ']}}'"""
    return (
        parse_object(as_field, {}).isNotNull() & parse_object(as_array, {}).isNotNull()
    )


def is_blank(text: ColumnOrName) -> Column:
    return as_column(text).rlike(r"\A[ \t\r\n]*\z")


def _tag_strings(text: ColumnOrName) -> Column:
    return replace(
        replace(text, lit('"'), lit(f'"{_STRING_TAG}')),
        lit(f'\\"{_STRING_TAG}'),
        lit('\\"'),
    )


def parse_tagged_fields(text: ColumnOrName) -> Column:
    """Parse a valid JSON object into a map of its top-level fields, tagging strings to distinguish ``"7"`` from ``7``.

    The tag is a space inserted after every unescaped quote. It is ignored between tokens but becomes a prefix of
    every key and string. Read the entries with ``get_tagged_value``, ``json_type`` and ``strip_tag``.
    """
    return from_json(_tag_strings(text), "map<string,string>")


def parse_exact_fields(text: ColumnOrName, rounded: Collection[str] = ()) -> Column:
    """Parse like ``parse_tagged_fields``, but keep the last value per key and preserve number formatting.

    If the parser may have reformatted a number, the object is reparsed with such numbers quoted but not tagged.
    Fields listed in ``rounded`` do not trigger a reparse.
    """

    def needs_reparse(entry: Column) -> Column:
        is_candidate = ~entry["value"].startswith(_STRING_TAG) & ~entry["key"].isin(
            [_STRING_TAG + name for name in rounded]
        )
        return is_candidate & entry["value"].rlike(
            rf"[0-9]\.[0-9]|Infinity|{_ZERO_PATTERN}"
        )

    def restore_exact_numbers(fields: Column) -> Column:
        reparsed = from_json(
            regexp_replace(_tag_strings(text), _UP_TO_FRACTION_PATTERN, '$1"$2"'),
            "map<string,string>",
        )
        return when(exists(map_entries(fields), needs_reparse), reparsed).otherwise(
            fields
        )

    return let(
        let(parse_tagged_fields(text), restore_exact_numbers),
        lambda fields: deduplicate_map_keys(fields),
    )


def deduplicate_map_keys(fields: ColumnOrName) -> Column:
    """Deduplicate the keys of a parsed map, keeping the last value for each key."""
    fields = as_column(fields)
    keys = map_keys(fields)
    entries = reverse(map_entries(fields))
    last_entries = F.filter(
        entries,
        lambda entry, index: array_position(reverse(keys), entry["key"]) == index + 1,
    )
    return when(size(array_distinct(keys)) == size(keys), fields).otherwise(
        map_from_entries(last_entries)
    )


def get_tagged_value(fields: ColumnOrName, key: str) -> Column:
    return as_column(fields)[_STRING_TAG + key]


def strip_tag(value: ColumnOrName) -> Column:
    """Strip the tag from a tagged key or string. Returns null for other JSON types."""
    value = as_column(value)
    return when(value.startswith(_STRING_TAG), substr(value, lit(len(_STRING_TAG) + 1)))


def value_to_text(value: Column) -> Column:
    """Return a tagged string without its tag, or any other value as JSON text."""
    as_json = regexp_replace(
        value, rf'(?<!\\)(?:(")[{_STRING_TAG}]|"({_NUMBER_PATTERN})")', "$1$2"
    )
    return coalesce(strip_tag(value), as_json)


def to_variant_map(fields: Column) -> Column:
    """Convert the output of ``parse_exact_fields`` to a map of variants.

    Variant objects cannot have duplicate keys, so values that contain them fall back to strings.
    """

    def to_variant(value: Column) -> Column:
        text = value_to_text(value)
        return coalesce(
            when(~value.startswith(_STRING_TAG), try_parse_json(text)),
            text.cast("variant"),
        )

    return transform_keys(
        transform_values(fields, lambda _, value: to_variant(value)),
        lambda key, _: strip_tag(key),
    )


def parse_string_array(value: Column) -> Column:
    """Parse a tagged array, replacing non-string elements with null. Returns null for other JSON types."""
    return when(
        value.startswith("["),
        transform(from_json(value, "array<string>"), lambda item: strip_tag(item)),
    )


def parse_string_fields(value: Column, *field_names: str) -> Column:
    """Parse the given fields of a tagged object, replacing non-strings with null. Returns null for other JSON types."""

    def extract_strings(fields: Column) -> Column:
        return struct(
            *(
                strip_tag(get_tagged_value(fields, name)).alias(name)
                for name in field_names
            )
        )

    parsed = from_json(
        value,
        ", ".join(
            f"{quote_identifier(_STRING_TAG + name)} string" for name in field_names
        ),
    )
    return when(value.startswith("{"), let(parsed, extract_strings))


def json_type(value: ColumnOrName) -> Column:
    """Return a tagged value's JSON type. Numbers with a decimal point or exponent are ``fraction``, others ``integer``."""
    value = as_column(value)
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("fraction")
    )
