import json
import logging
from contextlib import suppress
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallybook.operators.cleaning import clean_lines
from tallybook.operators.rollup import combine, roll_up
from tallybook.plans.extract import parse_all_fields, inferred_scan
from tallybook.plans.transform import daily_impressions, roll_up_lines
from tallybook.sources.tables import read_table
from tests.support import (
    data_folder,
    collect_dicts,
    wait_until,
    make_log_lines_df,
    format_log_time,
    local_midnight,
    rows,
    write_tables,
)


def test_missing_keys_get_defaults_and_nulls_are_preserved(spark):
    lines_df = make_log_lines_df(
        spark, {}, {"track_id": None, "region": None, "search_term": None}
    )
    assert rows(clean_lines(lines_df)) == [
        (None, None, "", "", None, None, None, ""),
        (None, "", "", "", "", None, 0, ""),
    ]


def test_rollup_merges_tone_variants_and_compares_positions_numerically(spark):
    impressions = [("hoà", "9"), ("hòa", 10), ("hòa", "n/a"), ("Hòa", None)]
    records = [
        {"fluentd_time": format_log_time(0), "search_term": term, "position": pos}
        for term, pos in impressions
    ]
    lines_df = make_log_lines_df(spark, *records)
    actual = rows(
        roll_up(clean_lines(lines_df)),
        "date",
        "search_term",
        "max_position",
        "count_event",
    )
    assert actual == [
        (local_midnight(10), "Hòa", None, 1),
        (local_midnight(10), "hòa", 10, 3),
    ]


def test_non_object_lines_are_counted_but_excluded_from_rollup(spark, caplog):
    with caplog.at_level(logging.INFO, "tallybook"):
        rollup_df = roll_up_lines(
            make_log_lines_df(spark, {}, {}, "42", "[{}]", "null", "{bad", "{} {}", "")
        )
        assert rows(rollup_df, "count_event") == [(2,)]
        assert wait_until(
            lambda: "Read 5 values and skipped 3 of them; 2 lines are malformed."
            in caplog.messages
        )


def test_daily_impressions_logs_counts(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path, log_lines=[("a", 1, "{}"), ("a", 2, "7"), ("a", 3, "{")]
    )
    with caplog.at_level(logging.INFO, "tallybook"):
        daily_impressions(spark, data_dir).write.parquet(str(tmp_path / "rollup"))
        assert wait_until(
            lambda: "Read 2 values and skipped 1 of them; 1 lines are malformed."
            in caplog.messages
        )


def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark):
    literals = [
        "12345678.5",
        "1e400",
        "0.12345678901234567891",
        "0.12345678901234567892",
        "-0",
        "1.50",
        "1E+2",
    ]
    literals += ['[1.0,"2.0",{"a \\" b":-0}]']
    lines_df = make_log_lines_df(
        spark,
        *(
            f'{{"track_id": 1, "page_id": "v1.0", "track_id": {value}}}'
            for value in literals
        ),
    )
    actual = rows(
        clean_lines(lines_df, "line_no"), "line_no", "track_id", "page_id", "region"
    )
    assert actual == [
        (line_no, value, "v1.0", 0) for line_no, value in enumerate(literals, 1)
    ]


def test_only_field_with_duplicate_nested_key_falls_back_to_string(spark):
    parsed_df = parse_all_fields(
        make_log_lines_df(
            spark,
            '{"count": 1, "paid": true, "device": {"model": "m"}, "twice": {"k": 1, "k": 2}}',
        )
    )
    assert parsed_df.dtypes[2:] == [
        ("count", "bigint"),
        ("device", "struct<model:string>"),
        ("paid", "boolean"),
        ("twice", "string"),
    ]


def test_schema_inference_has_no_field_limit(spark):
    parsed_df = parse_all_fields(
        make_log_lines_df(spark, {f"key{n}": n for n in range(10_001)})
    )
    assert len(parsed_df.columns) == 2 + 10_001
    assert rows(parsed_df.select("key0", "key10000")) == [(0, 10_000)]


@settings(max_examples=3, deadline=None, database=None)
@given(batches=st.integers(2, 9), seed=st.integers(0, 99))
def test_merged_batch_rollups_match_full_rollup(spark, odd_folder, batches, seed):
    lines_df = read_table(spark, odd_folder, "log_lines").withColumn(
        "batch", F.hash("line_no", lit(seed)) % batches
    )
    assert rows(combine(roll_up(clean_lines(lines_df, "batch"), "batch"))) == rows(
        roll_up(clean_lines(lines_df))
    )


def test_inferred_scan_preserves_all_sample_log_values(spark):
    data_dir, expected = data_folder("sf0.01"), {}
    for name, line_no, payload in rows(read_table(spark, data_dir, "log_lines")):
        with suppress(ValueError):
            if isinstance(value := json.loads(payload, parse_float=Decimal), dict):
                expected[name, line_no] = value
    actual = {
        (row.pop("file_name"), row.pop("line_no")): row
        for row in collect_dicts(inferred_scan(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert expected[key].keys() <= row.keys()
        assert all(
            value in (expected[key].get(name), str(expected[key].get(name)))
            for name, value in row.items()
        )


def test_schema_inference_preserves_numeric_values(spark):
    literals = ["100.0", "0.001", "0.0", "-7", "123456789012345678901234.5"]
    parsed_df = parse_all_fields(
        make_log_lines_df(
            spark,
            *(f'{{"exact": {number}, "float": {number}e2}}' for number in literals),
        )
    )
    assert rows(parsed_df, "exact", "float") == sorted(
        (Decimal(number), float(f"{number}e2")) for number in literals
    )


def test_infers_compatible_column_type_for_every_field(spark):
    parsed_df = parse_all_fields(
        make_log_lines_df(
            spark,
            {
                "count": 1,
                "mixed": 1,
                "VOID": None,
                "nested": {"a b": [1], "OBJECT": {}},
                "line_no": True,
            },
            {
                "count": 2,
                "mixed": "a",
                "Count": 1.5,
                "nested": {"VARIANT": "x"},
                "odd`.name": [],
            },
            {"cases": {"a": 1, "A": 2}},
            '{"twice": {"k": 1, "k": 2}}',
            "[1]",
        )
    )
    assert dict(parsed_df.dtypes) == {
        "file_name": "string",
        "line_no": "bigint",
        "Count_": "decimal(2,1)",
        "VOID": "string",
        "cases": "string",
        "count": "bigint",
        "line_no_": "boolean",
        "mixed": "string",
        "nested": "struct<OBJECT:string,VARIANT:string,a b:array<bigint>>",
        "odd`.name": "array<string>",
        "twice": "string",
    }
    assert rows(parsed_df, "line_no", "count", "mixed", "twice") == [
        (1, 1, "1", None),
        (2, 2, "a", None),
        (3, None, None, None),
        (4, None, None, '{"k":1,"k":2}'),
    ]
    assert collect_dicts(parsed_df.filter("line_no = 1"))[0]["nested"] == {
        "OBJECT": "{}",
        "VARIANT": None,
        "a b": [1],
    }
