"""Each query equals its reference SQL, run on DuckDB over the same tables."""

import pytest

from plantline import jobs
from plantline.reference_sql import reference_queries, reference_sql
from tests.compare import assert_same

ALL = reference_queries()
# Jobs that run several stored stages; compared on the smallest tables only.
STAGED = {
    "silver_validation_run",
    "dq_issues_log",
    "dq_run_count",
    "latest_dq_issues",
    "gold_curation_run",
    "run_summary_log",
    "warehouse_star_build",
    "daily_refresh_run",
    "retention_archive",
    "bronze_batch_archive",
}


@pytest.mark.parametrize("name", ALL)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", [n for n in ALL if n not in STAGED])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, reference_sql(name))
