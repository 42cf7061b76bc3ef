"""Compare the sketch-based approximate reports with exact counts."""

import random
from collections import Counter, defaultdict

import pytest

from tallybook.functions.basics import parse_integer
from tallybook.functions.times import event_day, to_local_date
from tallybook.functions.vietnamese import canonical_tones
from tallybook.reports import estimates
from tallybook.sources.tables import read_table
from tests.support import (
    data_folder,
    format_log_time,
    local_midnight,
    with_record_defaults,
    rows,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "odd", "wide"])
def data_dir(request, odd_folder, tmp_path_factory):
    """Return an input directory. The "wide" tables have too many distinct values for the sketches to be exact."""
    if request.param != "wide":
        return odd_folder if request.param == "odd" else data_folder("sf0.01")
    rng = random.Random(7)
    records = (
        {
            "fluentd_time": format_log_time(0),
            "track_id": f"t{n}",
            "search_term": (
                f"rare {n}" if n % 2 else f"common {int(rng.paretovariate(0.5))}"
            ),
            "parent_dish_id": n // 3,
        }
        for n in range(90_000)
    )
    totals = (
        {
            "date": local_midnight(1 + n % 31),
            "track_id": f"t{n // 2}",
            "max_position": n % 7919,
        }
        for n in range(90_000)
    )
    return write_tables(
        tmp_path_factory.mktemp("wide"),
        impressions=with_record_defaults(records),
        stored_totals=totals,
    )


def _approx_count(values):
    distinct_count = len(set(values) - {None, ""})
    return pytest.approx(distinct_count, rel=0.05, abs=2 if distinct_count else 0)


def test_daily_reach(spark, data_dir):
    impressions_df = read_table(spark, data_dir, "impressions").withColumns(
        {
            "day": event_day("fluentd_time"),
            "region": parse_integer("region"),
            "term": canonical_tones("search_term"),
        }
    )
    groups = defaultdict(list)
    for day, region, *values in rows(
        impressions_df, "day", "region", "track_id", "term", "parent_dish_id"
    ):
        groups[day, region].append(values)
    expected = [
        (*key, len(group), *map(_approx_count, zip(*group)))
        for key, group in groups.items()
    ]
    assert rows(estimates.approx_daily_reach(spark, data_dir)) == expected


def test_rolling_reach(spark, data_dir):
    totals_df = read_table(spark, data_dir, "stored_totals").withColumn(
        "day", to_local_date("date")
    )
    daily_tracks = defaultdict(set)
    for platform, day, track in rows(totals_df, "platform", "day", "track_id"):
        if day and track:
            daily_tracks[platform, day].add(track)

    def compute_reach(platform, end_day, window_days):
        track_sets = [
            tracks
            for (track_platform, day), tracks in daily_tracks.items()
            if track_platform == platform and 0 <= (end_day - day).days < window_days
        ]
        return _approx_count(set().union(*track_sets))

    expected = [
        (*key, *(compute_reach(*key, window_days) for window_days in (1, 7, 28)))
        for key in daily_tracks
    ]
    assert rows(estimates.approx_rolling_reach(spark, data_dir)) == expected


def test_depth_quantiles(spark, data_dir):
    totals_df = read_table(spark, data_dir, "stored_totals").dropna(
        subset="max_position"
    )
    groups = defaultdict(list)
    for *key, depth in rows(
        totals_df, "page_id", "block_id", "platform", "max_position"
    ):
        groups[tuple(key)].append(depth)
    actual = rows(estimates.approx_depth_quantiles(spark, data_dir))
    assert [row[:4] for row in actual] == [
        (*key, len(depths)) for key, depths in groups.items()
    ]
    for row, depths in zip(actual, groups.values()):
        for value, quantile in zip(row[4:], (0.5, 0.9, 0.99)):
            assert value in depths
            assert sum(depth < value for depth in depths) <= (quantile + 0.005) * len(
                depths
            )
            assert sum(depth <= value for depth in depths) >= (quantile - 0.005) * len(
                depths
            )


def test_frequent_terms(spark, data_dir):
    terms_df = read_table(spark, data_dir, "impressions").select(
        canonical_tones("search_term")
    )
    exact_counts = Counter(term for (term,) in rows(terms_df) if term)
    approx_counts = dict(rows(estimates.approx_frequent_terms(spark, data_dir)))
    total_searches = exact_counts.total()
    assert approx_counts.keys() >= {
        term for term, count in exact_counts.items() if count >= 0.002 * total_searches
    }
    for term, count in approx_counts.items():
        assert (
            abs(count - exact_counts[term])
            <= 0.001 * total_searches
            <= exact_counts[term]
        )
