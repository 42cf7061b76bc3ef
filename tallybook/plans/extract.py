"""Jobs that extract JSON values and fields from the logs and report invalid input."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    map_keys,
    size,
    struct,
    to_variant_object,
    try_parse_json,
    when,
)

from tallybook.functions.basics import sum_or_zero
from tallybook.functions.strict_json import (
    parse_exact_fields,
    deduplicate_map_keys,
    parse_tagged_fields,
    get_tagged_value,
    to_variant_map,
    strip_tag,
)
from tallybook.operators.cleaning import (
    MALFORMED,
    find_invalid_lines,
    filter_json_objects,
)
from tallybook.operators.inference import count_field_types, expand_fields
from tallybook.operators.joins import broadcast_if_small, null_safe_join
from tallybook.operators.reporting import log_observed_metrics
from tallybook.plans.files import unprocessed_files
from tallybook.scratch import materialize, new_scratch_path
from tallybook.sinks.store import Store, Table
from tallybook.sources.gzip_json import UNREADABLE, extract_values
from tallybook.sources.tables import read_log_lines, read_table, repartition_small_scan

log = logging.getLogger(__name__)

REJECTED_LINES = Table(
    "rejected_lines", "file_name string, line_no bigint, payload string, reason string"
)


def gzip_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every top-level JSON value from the gzip files, plus one ``unreadable`` row per corrupt file.

    Both counts are logged once the result has been read.
    """
    files = repartition_small_scan(
        read_table(spark, data_dir, "gzip_files"), "file_name"
    )
    is_corrupt = col("kind") == UNREADABLE
    values = log_observed_metrics(
        extract_values(files),
        log,
        "Read %(values)d JSON values; %(damaged)d files are unreadable.",
        values=count_if(~is_corrupt),
        damaged=count_if(is_corrupt),
    )
    fields = when(col("kind") == "object", parse_tagged_fields("payload"))
    return (
        values.withColumn("fields", fields)
        .withColumn("fields", deduplicate_map_keys("fields"))
        .select(
            "file_name",
            "value_no",
            "kind",
            col("payload").alias("value"),
            array_size(map_keys("fields")).alias("field_count"),
            strip_tag(get_tagged_value("fields", "search_term")).alias("search_term"),
        )
    )


def parse_all_fields(lines: DataFrame) -> DataFrame:
    """Return one row per JSON object: the non-payload columns, then a typed column for every field of any object."""
    metadata_cols = lines.drop("payload").columns
    # Only objects with duplicate keys fail to parse as a single variant; those are converted field by field.
    fields = coalesce(
        try_parse_json("payload"),
        to_variant_object(to_variant_map(parse_exact_fields("payload"))),
    )
    return expand_fields(
        filter_json_objects(lines).select(*metadata_cols, fields.alias("payload")),
        "payload",
    )


def inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all log objects into one wide table. Fields with mixed types are read as strings."""
    return parse_all_fields(read_log_lines(spark, data_dir))


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer each field's type per file, and count the objects in which it is non-null, null or absent."""
    type_counts = materialize(count_field_types(lines))
    object_counts = type_counts.filter(col("field").isNull()).select(
        "file_name", col("occurrences").alias("objects")
    )
    is_non_null = col("json_type") != "null"
    field_stats = (
        type_counts.filter(col("field").isNotNull())
        .groupBy("file_name", "field")
        .agg(
            array_sort(collect_set(when(is_non_null, col("json_type")))).alias("types"),
            sum_or_zero(when(is_non_null, col("occurrences"))).alias("filled"),
            sum_or_zero(when(~is_non_null, col("occurrences"))).alias("nulls"),
        )
    )
    common_type = (
        when(size("types") == 0, "null")
        .when(size("types") == 1, col("types")[0])
        .when(col("types") == lit(["fraction", "integer"]), "fraction")
        .otherwise("mixed")
    )
    absent_count = col("objects") - col("filled") - col("nulls")
    return null_safe_join(field_stats, object_counts, ["file_name"]).select(
        "file_name",
        "field",
        common_type.alias("inferred_type"),
        "filled",
        "nulls",
        absent_count.alias("absent"),
    )


def inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each log file, distinguishing absent keys from explicit nulls."""
    return infer_file_schemas(read_log_lines(spark, data_dir))


def rejected_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each line that cannot be parsed or archived to a rejects table, with its source and rejection reason."""
    store = Store(spark, target or new_scratch_path(spark, "rejects"))
    with store.transaction() as txn:
        txn.replace(
            REJECTED_LINES,
            find_invalid_lines(read_log_lines(spark, data_dir)).hint("rebalance"),
        )
    return store.read(REJECTED_LINES)


def validate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate each file strictly: any malformed line fails extraction, and any invalid line fails archiving."""
    error_stats = (
        find_invalid_lines(
            lines.join(
                broadcast_if_small(files.select("file_name")), "file_name", "left_semi"
            )
        )
        .groupBy("file_name")
        .agg(
            count("*").alias("faults"),
            count_if(col("reason") == MALFORMED).alias("malformed"),
            F.min(struct("line_no", "reason")).alias("first"),
        )
    )
    return (
        files.join(error_stats, "file_name", "left")
        .fillna(0, ["faults", "malformed"])
        .select(
            "file_name",
            "faults",
            (col("malformed") == 0).alias("can_extract"),
            (col("faults") == 0).alias("can_archive"),
            col("first.line_no").alias("first_line"),
            col("first.reason").alias("first_reason"),
        )
    )


def strict_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each unprocessed log file and report its first error."""
    return validate_files(
        unprocessed_files(spark, data_dir), read_log_lines(spark, data_dir)
    )
