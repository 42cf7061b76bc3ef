"""Tests for gzip JSON extraction and the landing folder. The corrupt files are synthetic."""

import gzip
import json
import logging
import random

import pytest

from tallybook.plans.extract import gzip_extract
from tallybook.sources import gzip_json
from tallybook.sources.landing import LandingFolder
from tallybook.sources.tables import read_table
from tests.support import (
    BASE_TIME,
    data_folder,
    wait_until,
    make_df,
    get_query_plan,
    rows,
    decode_gzip_json,
    write_log,
    write_tables,
)

EDGE_CASE_FILE_NAMES = [
    "_a.json.gz",
    ".b.json.gz",
    "c:d.json.gz",
    "ghi chú+[1]{x}*%20'.json.gz",
    "_k=v.json.gz",
    "plain.json.gz",
]


def _extract(spark, **contents: bytes):
    return gzip_json.extract_values(
        make_df(spark, "file_name string, content binary", contents.items())
    )


def test_extracts_concatenated_json_across_lines_and_gzip_members(spark, tmp_path):
    raw_json = '{"search_term":"hoà","a":1,"a":2}{}\r\n[1,\n 2] 3 "x"true null{\n "search_term": 5\n}'.encode()
    content = gzip.compress(raw_json[:19]) + gzip.compress(raw_json[19:])
    values_df = gzip_extract(
        spark, write_tables(tmp_path, gzip_files=[("f", BASE_TIME, content)])
    )
    assert rows(values_df, "value_no", "kind", "field_count", "search_term") == [
        (1, "object", 2, "hoà"),
        (2, "object", 0, None),
        (3, "array", None, None),
        (4, "number", None, None),
        (5, "string", None, None),
        (6, "boolean", None, None),
        (7, "null", None, None),
        (8, "object", 1, None),
    ]


def test_extraction_is_lazy_and_logs_counts_after_action(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path,
        gzip_files=[
            ("a", BASE_TIME, gzip.compress(b"{} 1 []")),
            ("b", BASE_TIME, b"junk"),
        ],
    )
    with caplog.at_level(logging.INFO, "tallybook"):
        values_df = gzip_extract(spark, data_dir)
        assert "MapInArrow" in get_query_plan(
            values_df
        ) and "ExistingRDD" not in get_query_plan(values_df)
        assert len(values_df.collect()) == 4
        assert wait_until(
            lambda: "Read 3 JSON values; 1 files are unreadable." in caplog.messages
        )


def test_extraction_matches_reference_decoder_on_sample_files(spark):
    expected = []
    for name, content in rows(
        read_table(spark, data_folder("sf0.1"), "gzip_files"), "file_name", "content"
    ):
        values = decode_gzip_json(content)
        expected += (
            [(name, 0, None)]
            if values is None
            else [(name, *entry) for entry in enumerate(values, 1)]
        )
    actual = rows(gzip_extract(spark, data_folder("sf0.1")))
    assert [
        (name, value_no, payload and json.loads(payload))
        for name, value_no, _, payload, *_ in actual
    ] == expected
    for (*_, field_count, term), (*_, value) in zip(actual, expected):
        raw_term = value.get("search_term") if isinstance(value, dict) else None
        assert field_count == (len(value) if isinstance(value, dict) else None)
        assert term == (raw_term if isinstance(raw_term, str) else None)


def test_corrupt_file_yields_one_unreadable_row_without_affecting_other_files(spark):
    valid_gzip = gzip.compress(b'{"a": 1}\n' * 50)
    corrupt_files = {
        "cut": valid_gzip[:-12],
        "checksum": valid_gzip[:-8] + b"\0\0\0\0" + valid_gzip[-4:],
        "plain": b'{"a": 1}',
        "trailing": valid_gzip + b"junk",
    }
    for i, suffix in enumerate([b'"\xff"', b"{", b"NaN", b"{},{}", b'"a']):
        corrupt_files[f"text{i}"] = gzip.compress(b"{} " + suffix)
    values_df = _extract(
        spark,
        sound=gzip.compress(b"1"),
        none=b"",
        blank=gzip.compress(b" \n"),
        **corrupt_files,
    )
    assert rows(values_df) == sorted(
        [
            ("sound", 1, "number", "1"),
            *((name, 0, "unreadable", None) for name in corrupt_files),
        ]
    )


def test_decodes_large_files_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(gzip_json, "_PIECE_CHARACTERS", 7)
    monkeypatch.setattr(gzip_json, "_HELD_VALUES", 10)
    rng = random.Random(2)
    samples = [
        {"t": "phở 🍜" * 9, "n": [1.5e-7, None]},
        -12345.678e30,
        10**40,
        True,
        'a"b\\',
        [],
        None,
    ]
    payloads = [
        json.dumps(
            rng.choice(samples), indent=rng.choice([None, 2]), ensure_ascii=n % 2
        )
        for n in range(500)
    ]
    content = "".join(
        payload + rng.choice([" ", "\r\n", " " * 40]) for payload in payloads
    ).encode()
    values_df = _extract(
        spark, long=gzip.compress(content), spoiled=gzip.compress(content + b"{")
    )
    assert rows(values_df, "file_name", "value_no", "payload") == [
        *(("long", value_no, payload) for value_no, payload in enumerate(payloads, 1)),
        ("spoiled", 0, None),
    ]


@pytest.mark.parametrize("large_file_bytes", [1, 10_000])
def test_reads_only_requested_files_with_edge_case_names(
    spark, tmp_path, monkeypatch, large_file_bytes
):
    monkeypatch.setattr("tallybook.sources.landing.LARGE_FILE_BYTES", large_file_bytes)
    folder = tmp_path / "thư mục"
    for name in EDGE_CASE_FILE_NAMES:
        write_log(folder, name, {"name": name}, "1\r")
    (folder / "damaged.json.gz").write_bytes(b"not gzip")
    (folder / "empty.json.gz").touch()
    landing = LandingFolder(spark, str(folder))
    names = [*EDGE_CASE_FILE_NAMES, "empty.json.gz"]
    object_rows = [(name, json.dumps({"name": name})) for name in EDGE_CASE_FILE_NAMES]
    assert rows(landing.read_lines(names)) == sorted(
        object_rows + [(name, "1\r") for name in EDGE_CASE_FILE_NAMES]
    )
    assert rows(landing.read_values(names), "file_name", "payload") == sorted(
        object_rows + [(n, "1") for n in EDGE_CASE_FILE_NAMES]
    )
    assert rows(landing.read_lines([])) == rows(landing.read_values([])) == []


def test_listing_includes_empty_and_hidden_files(spark, tmp_path):
    sizes = {
        "a b.json.gz": 3,
        "empty.json.gz": 0,
        "_done": 1,
        ".lock": 0,
        "b.JSON.GZ": 2,
    }
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(b"x" * size)
    landing = LandingFolder(spark, str(tmp_path))
    assert rows(landing.listing(), "file_name", "size_bytes") == sorted(sizes.items())
    assert rows(landing.logs()) == [("a b.json.gz",), ("empty.json.gz",)]


def test_listings_are_filtered_and_paginated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallybook.sources.folders._NAMES_PER_PAGE", 2)
    for name in [*EDGE_CASE_FILE_NAMES, ".json.gz", "line\nbreak.json.gz", "_done"]:
        (tmp_path / name).touch()
    landing = LandingFolder(spark, str(tmp_path))
    assert landing.logs().count() == len(EDGE_CASE_FILE_NAMES) + 2
    assert rows(landing.logs("*{lain,:}*")) == [("c:d.json.gz",), ("plain.json.gz",)]
    assert landing.hidden_log_names() == [
        ".b.json.gz",
        ".json.gz",
        "_a.json.gz",
        "_k=v.json.gz",
    ]


def test_missing_landing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LandingFolder(spark, str(tmp_path / "missing"))
