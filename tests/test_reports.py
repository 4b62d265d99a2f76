"""Load checks, score-table reports and run reports against DuckDB statements."""

from __future__ import annotations

import duckdb
import pytest

from churnlens import jobs
from churnlens.plans import duckdb_sql
from tests.duckdb_compare import assert_same, duckdb_rows

REPORTS = [
    "duplicate_keys", "null_violations", "orphan_rows", "validation_report", "row_counts",
    "sample_customer_ids", "current_scores", "recent_scores", "score_merge_history", "score_changes",
    "score_drift", "segment_risk", "outreach_list", "threshold_impact", "score_audit", "run_score_coverage",
    "latest_model_run", "experiment_run_history", "enum_value_profile",
]


@pytest.mark.parametrize("job", REPORTS)
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_reports_match_duckdb(spark, request, folder, job):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, job)(spark, data_dir), data_dir, duckdb_sql(job))


def test_score_percentiles_within_rank_error(spark, sf_mid):
    got = jobs.score_percentiles(spark, sf_mid).collect()
    cols, cur = duckdb_rows(sf_mid, duckdb_sql("segment_risk").split("SELECT c.segment")[0]
                            + "SELECT c.segment, s.churn_proba FROM cur s JOIN customers c USING (customer_id)")
    by_seg: dict = {}
    for seg, p in cur:
        by_seg.setdefault(seg, []).append(p)
    assert {r.segment for r in got} == set(by_seg)
    for r in got:
        values = by_seg[r.segment]
        assert r.customers == len(values)
        at_or_below = sum(v <= r.churn_proba_at_p for v in values) / len(values)
        below = sum(v < r.churn_proba_at_p for v in values) / len(values)
        # The value's exact rank range [below, at_or_below] must come within the rank
        # error (0.01) of p; tied values share one range, and small groups need one step.
        slack = 0.01 + 1.0 / len(values)
        assert below - slack <= r.p <= at_or_below + slack, (r, below, at_or_below)
