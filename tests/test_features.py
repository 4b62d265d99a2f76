"""Feature mart and its parts against independent DuckDB statements."""

from __future__ import annotations

import pytest

from churnlens import jobs
from churnlens.plans import duckdb_sql
from tests.duckdb_compare import assert_same

FEATURE_QUERIES = [
    ("as_of_anchor", "as_of_anchor"),
    ("customer_transactions", "customer_transactions"),
    ("customer_disputes", "customer_disputes"),
    ("mart_input_coverage", "mart_input_coverage"),
]


@pytest.mark.parametrize("job,sql", FEATURE_QUERIES)
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_feature_queries_match_duckdb(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, job)(spark, data_dir), data_dir, duckdb_sql(sql))
