"""Edge-case tests for each job, with hand-calculated expected results. The invalid log lines are synthetic."""

import math
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from tallybook.catalog import discover_jobs
from tests.support import (
    BASE_TIME,
    to_log_line,
    format_log_time,
    local_midnight,
    with_record_defaults,
    rows,
    write_tables,
)

SECONDS_PER_DAY = 86_400
MARCH = {day: date(2025, 3, day) for day in range(1, 32)}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, *columns: str, impressions=(), **tables) -> list[tuple]:
        return rows(
            discover_jobs()[job_name](
                spark,
                write_tables(
                    tmp_path, impressions=with_record_defaults(impressions), **tables
                ),
            ),
            *columns,
        )

    return run_job


def make_record_at(offset_seconds: int, track_id: str | None = "t", **fields) -> dict:
    return {
        "fluentd_time": format_log_time(offset_seconds),
        "track_id": track_id,
        **fields,
    }


def after(seconds: int) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def total(day: int | None, count: int | None = 1, **fields) -> dict:
    return {"date": day and local_midnight(day), "count_event": count, **fields}


def logs(**payloads_by_stem: list) -> dict:
    """Build the landing_files and log_lines tables for log files that arrive one second apart."""
    return {
        "landing_files": [
            (f"{stem}.json.gz", 1, after(index))
            for index, stem in enumerate(payloads_by_stem)
        ],
        "log_lines": [
            (f"{stem}.json.gz", line_no, to_log_line(payload))
            for stem, payloads in payloads_by_stem.items()
            for line_no, payload in enumerate(payloads, 1)
        ],
    }


def test_session_splits_only_when_gap_exceeds_1800_seconds(run):
    records = [
        make_record_at(0, page_id="home", search_term="hoà", position="9"),
        make_record_at(1800, search_term="hòa", position="10"),
    ]
    assert run(
        "visit_sessions",
        impressions=[
            *records,
            make_record_at(3601, page_id="cart"),
            make_record_at(5, ""),
        ],
    ) == [
        ("t", after(0), after(1800), 2, 1, 10, "home", None),
        ("t", after(3601), after(3601), 1, 0, None, "cart", "cart"),
    ]


def test_record_without_page_extends_session_but_adds_no_transition(run):
    records = [
        make_record_at(0, page_id="home"),
        make_record_at(1, page_id="home"),
        make_record_at(1801),
        make_record_at(3601, page_id="cart"),
        make_record_at(5402, page_id="home"),
    ]
    assert run("page_transitions", impressions=records) == [
        (None, "home", 2, 1.0),
        ("cart", None, 1, 1.0),
        ("home", None, 1, 0.5),
        ("home", "cart", 1, 0.5),
    ]


def test_refinement_window_is_300_seconds_inclusive(run):
    searches = [
        (0, "t", "pho"),
        (300, "t", "hoà"),
        (310, "t", "hòa"),
        (611, "t", "bún"),
        (0, "u", "pho"),
        (0, "u", "hòa"),
    ]
    records = [
        make_record_at(offset_seconds, track_id, search_term=term)
        for offset_seconds, track_id, term in searches
    ]
    assert run("search_refinements", impressions=records) == [
        ("pho", "hòa", 2, 2, 150.0)
    ]


def test_attribution_window_is_24_hours_inclusive(run):
    records = [
        make_record_at(-1),
        make_record_at(0),
        make_record_at(0, utm_term="first"),
        make_record_at(0, utm_term="last"),
        make_record_at(SECONDS_PER_DAY),
        make_record_at(SECONDS_PER_DAY + 1),
    ]
    assert run("campaign_attribution", impressions=records) == [
        (MARCH[10], None, 1, 1),
        (MARCH[10], "last", 3, 1),
        (MARCH[11], None, 1, 1),
        (MARCH[11], "last", 1, 1),
    ]


def test_flags_crawlers_only_above_120_records_in_60_seconds(run):
    records = (
        [make_record_at(0, "fast")] * 120
        + [make_record_at(59, "fast")]
        + [make_record_at(0, "slow")] * 120
        + [make_record_at(60, "slow")] * 120
    )
    assert run("crawler_tracks", impressions=records) == [
        ("fast", 121, 121, after(0), True),
        ("slow", 240, 120, after(0), False),
    ]


def test_delivery_gap_must_exceed_six_hours(run):
    file_names = [
        "a.20250310_0800.json.gz",
        "a.20250310_1400.json.gz",
        "a.20250310_2001.json.gz",
    ]
    file_names += ["a.20250310_1700.json.gz.tmp", "b.20250310_1700.json.gz"]
    assert run(
        "delivery_gaps", landing_files=[(name, 0, BASE_TIME) for name in file_names]
    ) == [("a.", after(6 * 3600), after(12 * 3600 + 60), 361)]


def test_local_and_utc_dates_match_from_7am_local_time(run):
    assert run(
        "day_boundary_shift", impressions=[make_record_at(-3601), make_record_at(-3600)]
    ) == [(MARCH[9], 0, 1, 0, 1), (MARCH[10], 2, 1, 1, 0)]


def test_lateness_is_in_local_calendar_days_and_never_negative(run):
    records = [
        make_record_at(0, received_at=after(delay))
        for delay in (-SECONDS_PER_DAY, 16 * 3600 - 1, 16 * 3600, 3 * SECONDS_PER_DAY)
    ]
    assert run("late_arrivals", impressions=records) == [
        (MARCH[10], 0, 2, 0.5),
        (MARCH[10], 1, 1, 0.75),
        (MARCH[10], 3, 1, 1.0),
    ]


def test_duplicate_position_does_not_fill_gap(run):
    records = [
        make_record_at(0, position=position)
        for position in ("1", " 1", "+4", "0", "2.5")
    ] + [make_record_at(0, "u", position="1")]
    assert run("position_gaps", impressions=records) == [
        (None, None, None, 2, 1, 2, 0.4)
    ]


def test_duplicate_detection_ignores_arrival_time_but_distinguishes_empty_from_null(
    run,
):
    records = [
        make_record_at(0),
        make_record_at(0, received_at=after(9)),
        make_record_at(0, page_id=""),
        {"fluentd_time": "junk"},
    ]
    assert run("resent_records", impressions=records) == [
        (None, None, 1, 1, 1.0, 1),
        (MARCH[10], None, 3, 2, 1.5, 2),
    ]


def test_duplicate_files_require_same_lines_in_same_order(run):
    tables = logs(
        z=["1", ""], a=["1", ""], swapped=["", "1"], shorter=["1"], empty=[], void=[]
    )
    assert run("duplicate_files", **tables) == [("a.json.gz", "z.json.gz", 2)]


def test_schema_drift_uses_last_value_of_duplicate_json_key(run):
    assert run(
        "schema_drift", **logs(z=[{"k": 1}], a=['{"k": "x", "k": 2}', {"k": None}])
    ) == [
        ("k", "integer", 2, 2, after(0), after(1), "z.json.gz"),
        ("k", "null", 1, 1, after(1), after(1), "a.json.gz"),
    ]


def test_schema_inference_only_widens_integer_to_fraction(run):
    result = run(
        "inferred_schema",
        **logs(a=['{"n": 1, "m": 1, "v": null}', '{"n": 1e2, "m": "1"}', {}, "[1]"]),
    )
    assert [row[1:] for row in result] == [
        ("m", "mixed", 2, 0, 1),
        ("n", "fraction", 2, 0, 1),
        ("v", "null", 0, 1, 2),
    ]


INVALID_PAYLOADS = [
    " ",
    {"region": " -128 "},
    {"region": 128},
    {"fluentd_time": "", "region": "x"},
    "null",
    "{} x",
]


def test_rejected_line_reports_first_matching_reason(run):
    result = run("rejected_lines", "line_no", "reason", **logs(a=INVALID_PAYLOADS))
    assert result == [
        (3, "bad_region"),
        (4, "bad_time"),
        (5, "not_object"),
        (6, "malformed"),
    ]


def test_only_malformed_lines_prevent_extraction(run):
    tables = logs(
        a=INVALID_PAYLOADS, b=INVALID_PAYLOADS[3:5], blank=[""], done=INVALID_PAYLOADS
    )
    assert run(
        "strict_file_check", archive_files=[("done.parquet", BASE_TIME)], **tables
    ) == [
        ("a.json.gz", 4, False, False, 3, "bad_region"),
        ("b.json.gz", 2, True, False, 1, "bad_time"),
        ("blank.json.gz", 0, True, True, None, None),
    ]


def test_empty_timestamp_counts_as_missing_not_invalid(run):
    result = run(
        "batch_counts",
        **logs(
            a=[
                *INVALID_PAYLOADS,
                {"fluentd_time": "junk", "region": "128"},
                make_record_at(0),
            ],
            empty=[],
        ),
    )
    assert result == [
        ("a.json.gz", 8, 1, 5, 1, 1, 3, 1, 4),
        ("empty.json.gz", *[0] * 8),
    ]


def test_rollup_truncates_to_midnight_in_each_records_utc_offset(run):
    records = [
        make_record_at(-8 * 3600, position="9"),
        make_record_at(16 * 3600 - 1, position="10"),
        {"fluentd_time": "2025-03-10 01:00:00 Z"},
    ]
    result = run(
        "impression_rollup", "date", "max_position", "count_event", impressions=records
    )
    assert result == [(local_midnight(10), 10, 2), (after(-3600), None, 1)]


def test_coerces_invalid_integer_measures_to_zero(run):
    raw_values = ["007", "-1", " +2 ", "2.5", "2147483648", "", None]
    batches = [
        {"batch_id": batch_id, "attempt": 1, "max_position": raw_value}
        for batch_id, raw_value in enumerate(raw_values)
    ]
    result = run(
        "coerce_measures",
        "batch_id",
        "max_position",
        "count_event",
        rollup_batches=batches,
    )
    assert result == [
        (batch_id, value, 0) for batch_id, value in enumerate([7, -1, 2, 0, 0, 0, 0])
    ]


def test_null_keys_match_each_other_but_not_empty_keys(run):
    totals = [
        total(1, None),
        total(1, 2),
        total(1, 2),
        total(1, region=0),
        total(1, page_id=""),
    ]
    assert [row[7:] for row in run("totals_key_violations", stored_totals=totals)] == [
        (3, 2, True, None, 4)
    ]


def test_backfill_normalizes_terms_and_counts_source_files(run):
    records = [
        ("a", "hoà", "9"),
        ("a", "hòa", " 10"),
        ("b", "hòa", "11.0"),
        ("b", "", ""),
    ]
    records = [
        dict(zip(("source_stem", "search_term", "position"), row)) for row in records
    ]
    result = run("archive_rollup_backfill", archived_impressions=records)
    assert [(row[3], *row[7:]) for row in result] == [
        ("", None, 1, 1),
        ("hòa", 10, 3, 2),
    ]


def test_exposure_weight_halves_at_position_three(run):
    shop_records = [
        {
            "position": "1",
            "sponsored": True,
            "distance_km": Decimal("0.01"),
            "tags": ["b", None, "B"],
        }
    ]
    shop_records += [
        {"position": "3", "distance_km": Decimal("0.02"), "tags": ["b"]},
        {"position": "0"},
    ]
    records = [{"shop_id": 1, **row} for row in shop_records] + [
        {"shop_id": 2},
        {"position": "1"},
    ]
    assert run("shop_exposure", archived_impressions=records) == [
        (None, 1, 3, 1, approx(1.5), approx(0.015), ["B", "b"]),
        (None, 2, 1, 0, 0, None, []),
    ]


def test_dish_ranking_keeps_top_ten_but_computes_shares_over_all_dishes(run):
    records = [{"search_term": "a", "parent_dish_id": dish_id} for dish_id in range(11)]
    records += [
        {"search_term": "a", "parent_dish_id": 10, "position": position}
        for position in ("2", "5", "-1", "", "x")
    ]
    expected_tied_rows = [
        ("a", rank, rank - 2, 1, 1 / 16, None, None) for rank in range(2, 11)
    ]
    assert run("term_dish_ranking", impressions=records) == [
        ("a", 1, 10, 6, 6 / 16, 2, 3.5),
        *expected_tied_rows,
    ]


def test_autocomplete_requires_two_visitors_and_limits_prefixes_to_ten_characters(run):
    records = [
        make_record_at(0, track_id, search_term="Đậu  hũ chiên") for track_id in "tu"
    ] + [make_record_at(0, search_term="dưa")] * 2
    assert run("autocomplete_index", impressions=records) == [
        ("dau hu chi"[:length], 1, "Đậu  hũ chiên", 2) for length in range(1, 11)
    ]


def test_collocation_requires_five_searches_but_score_includes_rarer_bigrams(run):
    records = [
        make_record_at(0, track_id, search_term=" Trà\tsữa") for track_id in "abcde"
    ] + [make_record_at(0, track_id, search_term="bún bò") for track_id in "abcdd"]
    assert run("syllable_collocations", impressions=records) == [
        ("trà", "sữa", 5, approx(math.log2(9 / 5)))
    ]


def test_classifies_spelling_variants_by_encoding_and_tone_placement(run):
    decomposed = unicodedata.normalize("NFD", "hòa")
    records = [
        {"search_term": term} for term in ("hòa", "hòa", "hoà", decomposed, "Hòa")
    ]
    assert run(
        "term_spelling_variants",
        "spelling_rank",
        "spelling",
        "share",
        "kind",
        impressions=records,
    ) == [
        (1, "hòa", 0.5, "canonical"),
        (2, "hoà", 0.25, "tone_placement"),
        (3, decomposed, 0.25, "encoding"),
    ]


def test_unaccented_term_maps_to_most_frequent_canonical_term(run):
    records = [
        {"search_term": term}
        for term in ("hoà", "hòa", "hóa", " HOA", "hoa", "hoa", "pizza", " ")
    ]
    assert run("unaccented_term_map", impressions=records) == [
        ("hoa", 6, 3, "hòa", 2),
        ("pizza", 1, 1, None, 0),
    ]


def test_term_ranking_breaks_ties_by_code_point_and_keeps_top_ten(run):
    totals = [total(1, search_term=term) for term in "abcdefghiZ"]
    totals += [
        total(1, count, search_term=term, track_id=track_id)
        for count, term, track_id in [(2, "hoà", "t"), (None, "hòa", "")]
    ]
    result = run(
        "top_terms_daily",
        "term_rank",
        "term",
        "impressions",
        "tracks",
        stored_totals=totals,
    )
    assert result == [
        (1, "hòa", 2, 1),
        *((rank, term, 1, 0) for rank, term in enumerate("Zabcdefgh", 2)),
    ]


def test_trending_terms_compare_calendar_weeks_starting_monday(run):
    searches = [
        (9, "t", "up"),
        (9, "t", "flat"),
        (10, "t", "flat"),
        (10, "t", "up"),
        (16, "u", "up"),
        (24, "t", "up"),
    ]
    totals = [
        total(day, track_id=track_id, search_term=term)
        for day, track_id, term in searches
    ]
    assert run("trending_terms", stored_totals=totals) == [
        (MARCH[10], 1, "up", 2, 1, 7 / 6),
        (MARCH[24], 1, "up", 1, 0, 1.2),
    ]


def test_retention_weeks_start_on_monday(run):
    totals = [
        total(day, None, track_id=track_id)
        for day, track_id in [(3, "u"), (9, "t"), (10, "t"), (10, ""), (None, "v")]
    ]
    assert run("visitor_retention", stored_totals=totals) == [
        (MARCH[3], 0, 2, 2, 1.0),
        (MARCH[3], 1, 1, 2, 0.5),
    ]


def test_cube_level_distinguishes_null_region_from_all_regions(run):
    totals = [total(1, 2, region=1, track_id="t"), total(1, None, track_id="t")]
    result = run(
        "traffic_cube", "level", "region", "impressions", "tracks", stored_totals=totals
    )
    expected_by_region_bit = {0: [(None, 0, 1), (1, 2, 1)], 4: [(None, 2, 1)]}
    assert result == [
        (level, *row)
        for level in range(16)
        for row in expected_by_region_bit[level & 4]
    ]


def test_scroll_depth_uses_max_position_per_list(run):
    totals = [
        total(1, track_id=track_id, max_position=position)
        for track_id, position in [("t", 2), ("t", 10), ("u", 4), ("v", 0)]
    ]
    result = run("scroll_depth_funnel", "depth", "lists", "share", stored_totals=totals)
    assert result == [
        (depth, 2, share)
        for depth, share in {
            1: 1,
            2: 1,
            3: 1,
            5: 0.5,
            10: 0.5,
            20: 0,
            50: 0,
            100: 0,
        }.items()
    ]


def test_daily_trend_fills_missing_days_and_requires_full_seven_day_window(run):
    totals = [total(1, 7), total(8, 14), total(9, 7)]
    result = run(
        "platform_daily_trend",
        "day",
        "impressions",
        "mean_7d",
        "week_ratio",
        stored_totals=totals,
    )
    assert result[:6] == [
        (MARCH[day], 7 * (day == 1), None, None) for day in range(1, 7)
    ]
    assert result[6:] == [
        (MARCH[7], 0, 1.0, None),
        (MARCH[8], 14, 2.0, 2.0),
        (MARCH[9], 7, 3.0, None),
    ]


def test_volume_exactly_four_deviations_from_baseline_is_normal(run):
    totals = [
        total(day, 98 + 4 * (day % 2), region=region)
        for day in range(1, 15)
        for region in (1, 2, 3)
    ]
    result = run(
        "volume_anomalies",
        stored_totals=[*totals, total(15, 108, region=1), total(15, 109, region=2)],
    )
    assert result == [
        (region, MARCH[15], count, 100, 2, flag)
        for region, count, flag in [(1, 108, "normal"), (2, 109, "high"), (3, 0, "low")]
    ]
