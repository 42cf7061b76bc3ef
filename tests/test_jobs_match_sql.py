"""Check that every job with a SQL equivalent returns the same rows as its query."""

import pytest

from tallybook.catalog import discover_jobs
from tallybook.sql import has_sql
from tests.support import assert_matches_sql, data_folder

JOBS_WITH_SQL = [
    pytest.param(job, id=name) for name, job in discover_jobs().items() if has_sql(job)
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, job):
    assert_matches_sql(spark, job, data_folder("sf0.001"))


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, job, odd_folder):
    assert_matches_sql(spark, job, odd_folder)


@pytest.mark.parametrize("name", discover_jobs())
def test_returns_no_rows_on_empty_tables(spark, name, empty_folder):
    assert discover_jobs()[name](spark, empty_folder).collect() == []
