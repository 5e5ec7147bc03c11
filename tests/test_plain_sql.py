"""Test that each job with a plain SQL reference query returns the same rows as that query."""

import pytest

from funnelrank.catalog import JOBS
from funnelrank.plain_sql import load_statement, find_sql_files
from tests.comparing import assert_matches_sql, run_selected_cases

JOBS_WITH_SQL = [name for name in JOBS if name in find_sql_files()]


@pytest.fixture(scope="module")
def row_counts(request, spark, sample_data, awkward_data, empty_data):
    data_dirs = {"sample": sample_data, "awkward": awkward_data, "empty": empty_data}

    def compare_with_sql(job: str, data: str) -> int:
        return assert_matches_sql(
            JOBS[job](spark, data_dirs[data]), load_statement(job), data_dirs[data]
        )

    yield from run_selected_cases(request, compare_with_sql)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(row_counts, job, data):
    assert row_counts(job=job, data=data) > 0 or data == "empty"
