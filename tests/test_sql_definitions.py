"""Test that every job with a SQL definition returns exactly the same result as that query."""

import pytest

from lotcast.jobs import JOBS
from lotcast.sql_definitions import list_sql_jobs
from tests.helpers import assert_matches_sql_definition


@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_sql_definition(spark, data_dir, job):
    assert_matches_sql_definition(JOBS[job](spark, data_dir), job, data_dir)
