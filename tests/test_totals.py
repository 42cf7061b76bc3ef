import logging
import uuid
from datetime import date, timedelta

import duckdb
import pytest
from tallybook.plans.maintain_totals import (
    WEEKLY_TOTALS,
    roll_up_expired_totals,
    totals_rekey_new_style,
    totals_restate_days,
)
from tallybook.schema import TOTALS_SCHEMA
from tallybook.sinks.totals import ParquetTotals
from tests.support import make_df, local_midnight, rows, write_tables

MEASURES = ("track_id", "max_position", "count_event")


def test_retention_moves_only_expired_rows_to_weekly_totals(spark, tmp_path):
    latest_date = local_midnight(31) + timedelta(hours=7)
    cutoff = latest_date - timedelta(weeks=4)
    retained_rows = [
        {"date": day, "count_event": 1} for day in (None, cutoff, cutoff, latest_date)
    ]
    expired_rows = [
        {"date": day, "track_id": "t", "count_event": 1}
        for day in (cutoff - timedelta(microseconds=1), local_midnight(2))
    ]
    totals = ParquetTotals(spark, str(tmp_path))
    totals.start_from(
        make_df(spark, TOTALS_SCHEMA, retained_rows + expired_rows), merge_keys=False
    )
    assert [roll_up_expired_totals(totals), roll_up_expired_totals(totals)] == [2, 0]
    assert rows(totals.read(), "date") == [(row["date"],) for row in retained_rows]
    assert rows(totals.store.read(WEEKLY_TOTALS), "week", "tracks") == [
        (date(2025, 2, 24), 1),
        (date(2025, 3, 3), 1),
    ]


def test_rekeying_merges_spelling_variants_and_logs_row_counts(spark, tmp_path, caplog):
    stored_rows = [
        {"search_term": term, "max_position": n, "count_event": n}
        for n, term in enumerate(["hòa", "hoà", ""], 1)
    ]
    with caplog.at_level(logging.INFO, "tallybook"):
        migrated_df = totals_rekey_new_style(
            spark, write_tables(tmp_path, stored_totals=stored_rows)
        )
    assert rows(migrated_df, "search_term", "max_position", "count_event") == [
        ("", 3, 3),
        ("hoà", 2, 3),
    ]
    assert "The totals had 3 rows and now have 2." in caplog.messages
