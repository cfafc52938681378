"""Check that every job with an exact result matches its reference SQL."""

import pytest

from tallywick.plans.catalog import all_jobs, reference_sql
from tests.comparison import assert_matches_sql

EXACT_JOBS = {name: job for name, job in all_jobs().items() if reference_sql(job)}

parametrize_exact_jobs = pytest.mark.parametrize(
    "job", EXACT_JOBS.values(), ids=EXACT_JOBS
)


@parametrize_exact_jobs
def test_sample_tables(spark, sample_tables, job):
    assert_matches_sql(job(spark, sample_tables), reference_sql(job), sample_tables)


@parametrize_exact_jobs
@pytest.mark.usefixtures("at_scale")
def test_edge_case_tables_with_skewed_keys(spark, awkward_tables, job):
    assert_matches_sql(job(spark, awkward_tables), reference_sql(job), awkward_tables)


@parametrize_exact_jobs
def test_empty_tables(spark, empty_tables, job):
    assert_matches_sql(job(spark, empty_tables), reference_sql(job), empty_tables)
