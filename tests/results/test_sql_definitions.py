"""Test that each job with a SQL definition returns the same rows, column names and types as that query."""

import pytest

from logmirror.catalog import sql_definitions, table_jobs
from tests.support import assert_same_table, run_duckdb_sql

DEFINITIONS = sql_definitions()


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
@pytest.mark.parametrize("job", sorted(DEFINITIONS))
def test_job_matches_sql_definition(result, job, data_dir):
    expected = run_duckdb_sql(DEFINITIONS[job], data_dir)
    assert len(expected) > 0
    assert_same_table(result, expected)


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize("job", sorted(table_jobs()))
def test_job_returns_no_rows_for_empty_tables(result):
    assert len(result) == 0
