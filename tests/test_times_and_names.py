from datetime import date, datetime, time, timedelta

import pytest

from tallybook.functions import file_names, times
from tallybook.functions.basics import fingerprint, parse_integer
from tests.support import evaluate_column_function, make_df, utc


def test_derives_dates_from_valid_timestamps(spark):
    cases = {
        "2024-08-30 08:40:12 +0700": (
            utc(2024, 8, 29, 17),
            "2024-08-30T00:00:00+07:00",
            datetime(2024, 8, 30),
        ),
        "2024-08-30 01:00:00 +07:00": (
            utc(2024, 8, 29, 17),
            "2024-08-30T00:00:00+07:00",
            datetime(2024, 8, 29),
        ),
        "2024-08-29 18:00:00 Z": (
            utc(2024, 8, 29),
            "2024-08-29T00:00:00+00:00",
            datetime(2024, 8, 29),
        ),
        "2024-2-29 0:0:0 -0000": (
            utc(2024, 2, 29),
            "2024-02-29T00:00:00+00:00",
            datetime(2024, 2, 29),
        ),
        "2025-3-9 23:59:59 -0030": (
            utc(2025, 3, 9, 0, 30),
            "2025-03-09T00:00:00-00:30",
            datetime(2025, 3, 10),
        ),
        "1969-12-31 23:00:00 +1800": (
            utc(1969, 12, 30, 6),
            "1969-12-31T00:00:00+18:00",
            datetime(1969, 12, 31),
        ),
    }
    date_functions = (
        times.event_midnight,
        times.event_midnight_text,
        lambda text: times.to_archive_date(times.event_instant(text)),
    )
    assert list(
        zip(
            *(
                evaluate_column_function(spark, function, cases)
                for function in date_functions
            )
        )
    ) == list(cases.values())


def test_missing_and_invalid_timestamps(spark):
    invalid = [
        *(
            "junk",
            "2025-03-10",
            "2025-03-10 08:00:00",
            "2025-03-10T08:00:00+07:00",
            "2025-03-10 08:00:00.5 +0700",
        ),
        *(
            "2025-02-29 08:00:00 Z",
            "2025-03-10 24:00:00 Z",
            "2025-03-10 08:00:60 Z",
            "0000-03-10 08:00:00 Z",
        ),
        *(
            "2025-03-10 08:00:00 +1801",
            "2025-03-10 08:00:00 +0760",
            "2025-03-10 08:00:00 +07",
            "2025-03-10 8:0:0 z",
        ),
        *(
            "2025-03-10  08:00:00 Z",
            " 2025-03-10 08:00:00 Z",
            "2025-03-10 08:00:00 Z\n",
            "٢٠٢٥-03-10 08:00:00 Z",
        ),
    ]
    for function in (times.event_instant, times.event_day, times.event_midnight):
        assert set(evaluate_column_function(spark, function, [*invalid, "", None])) == {
            None
        }
    assert evaluate_column_function(
        spark, times.event_midnight_text, [*invalid, "", None]
    ) == [""] * len(invalid) + [None, None]


def test_archive_date_supports_utc_offset(spark):
    def to_local_archive_date(text):
        return times.to_archive_date(times.event_instant(text), timedelta(hours=7))

    assert evaluate_column_function(
        spark, to_local_archive_date, ["2024-08-30 01:00:00 +0700"]
    ) == [datetime(2024, 8, 30)]


def test_slot_labels(spark):
    cases = {
        "20240830T014059": "20240830_0840",
        "20241231T170000": "20250101_0000",
        "20250308T193000": "20250309_0230",
        **dict.fromkeys(
            [
                "20250230T000000",
                "20250310T240000",
                "20250310T0140",
                "20250310T014000\n",
                "",
                None,
            ]
        ),
    }
    assert evaluate_column_function(
        spark,
        lambda text: times.format_slot_label(times.parse_run_timestamp(text)),
        cases,
    ) == list(cases.values())
    assert evaluate_column_function(
        spark, times.slot_instant, ["20250309_0230", "20250309_2460"]
    ) == [utc(2025, 3, 8, 19, 30), None]


def test_file_arriving_at_scheduled_time_is_assigned_to_that_run(spark):
    arrival_times = [
        utc(2025, 3, 10, 1, 40),
        utc(2025, 3, 10, 1, 40, 0, 1),
        utc(2025, 3, 9, 18),
    ]
    run_dates = evaluate_column_function(
        spark,
        lambda timestamp: times.next_run_date(timestamp, time(8, 40)),
        arrival_times,
        "timestamp",
    )
    assert run_dates == [date(2025, 3, 10), date(2025, 3, 11), date(2025, 3, 10)]


def test_parse_integer(spark):
    cases = {"7": 7, "007": 7, " +2 ": 2, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    cases |= dict.fromkeys(
        ["2147483648", "2.5", "2.0", "1e2", "- 1", "\t1", "1\n", "٣", "+", "", None]
    )
    assert evaluate_column_function(spark, parse_integer, cases) == list(cases.values())
    assert evaluate_column_function(
        spark, lambda text: parse_integer(text, "tinyint"), ["127", "-128", "128"]
    ) == [127, -128, None]


def test_fingerprint_distinguishes_nulls_and_column_positions(spark):
    pairs = [("x", None), (None, "x"), ("x", ""), ("", "x"), ("x ", ""), (None, None)]
    assert (
        make_df(spark, "a string, b string", pairs)
        .select(fingerprint("a", "b"))
        .distinct()
        .count()
        == 6
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (file_names.file_stem, {"a.b.json.gz": "a.b", "notes.txt": "notes", "a": "a"}),
        (
            file_names.file_stem,
            {".lock": ".lock", "..a.b": "..a", ".json.gz": ".json", "a..": "a"},
        ),
        (
            file_names.log_stem,
            {"a.b.json.gz": "a.b", ".json.gz": "", "🍜.json.gz": "🍜"},
        ),
        (
            file_names.archive_stem,
            {"a.b.parquet": "a.b", "a.parquet.tmp": "a.parquet", "a": "a"},
        ),
        (
            file_names.first_slot,
            {"x120250310_08401": "20250310_0840", "2025031_0840": None},
        ),
        (
            file_names.all_slots,
            {"20250310_08401111_2222": ["20250310_0840", "08401111_2222"], "none": []},
        ),
        (
            file_names.series,
            {"🍜.c1.20250310_0840.20250311_0840": "🍜.c1.", "20250310_0840": ""},
        ),
    ],
)
def test_file_name_parsing(spark, function, cases):
    assert evaluate_column_function(spark, function, cases) == list(cases.values())
