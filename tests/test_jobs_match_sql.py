"""Test that each job with an equivalent SQL query returns exactly the same result as DuckDB."""

import pytest

from tests.helpers import assert_same_table, run_duckdb
from tillhouse.jobs import all_jobs, equivalent_sql

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if equivalent_sql(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_same_table(
        JOBS[name](spark, sample_dir), run_duckdb(sample_dir, equivalent_sql(name))
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_adverse_config(
    hostile_spark, awkward_dir, name
):
    expected = run_duckdb(awkward_dir, equivalent_sql(name))
    assert expected.num_rows > 0
    assert_same_table(JOBS[name](hostile_spark, awkward_dir), expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    schemas = spark.sql("SHOW SCHEMAS").collect()
    result = JOBS[name](spark, empty_dir)
    assert (
        spark.sql("SHOW SCHEMAS").collect() == schemas
    ), "a job without a root leaves nothing in the catalog"
    if name in JOBS_WITH_SQL:
        assert_same_table(result, run_duckdb(empty_dir, equivalent_sql(name)))
    else:
        assert result.collect() == []
