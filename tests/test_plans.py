"""Plan shape of every job: no cartesian product or nested-loop join, no
Python evaluation in the returned plans, and pushed-down window bounds."""

from __future__ import annotations

import pytest

from churnlens import jobs

JOBS = [
    "as_of_anchor", "build_feature_mart", "txn_window_features", "session_window_features",
    "dispute_window_features", "recency_features", "churn_label", "churn_label_counts", "customer_transactions",
    "customer_disputes", "mart_input_coverage", "duplicate_keys", "null_violations", "orphan_rows",
    "validation_report", "row_counts", "sample_customer_ids", "current_scores", "recent_scores",
    "score_merge_history", "score_changes", "score_drift", "segment_risk", "outreach_list", "threshold_impact",
    "score_audit", "run_score_coverage", "score_percentiles", "latest_model_run", "experiment_run_history",
    "roc_auc", "average_precision", "precision_recall_f1", "stratified_split", "exact_fraction_sample",
    "weighted_key_draw", "encode_features", "apply_churn_model",
    "request_feature_rows", "missing_ids", "invalid_score_requests", "enum_value_profile", "label_rate_by_segment",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS)
def test_plan_shape(spark, sf_small, job):
    plan = _plan(getattr(jobs, job)(spark, sf_small))
    for node in FORBIDDEN:
        assert node not in plan, (job, node)


@pytest.mark.parametrize("job,column", [("txn_window_features", "txn_time"),
                                        ("session_window_features", "login_time"),
                                        ("dispute_window_features", "created_time")])
def test_window_bound_is_pushed_to_the_scan(spark, sf_small, job, column):
    plan = _plan(getattr(jobs, job)(spark, sf_small))
    assert f"GreaterThanOrEqual({column}" in plan


def test_mart_aggregates_before_joining(spark, sf_small):
    plan = jobs.build_feature_mart(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    # Partial aggregation (map side) appears for the transaction, login and dispute sides.
    assert plan.count("HashAggregate") >= 6


def test_requested_ids_reach_the_customer_scans(spark, sf_small):
    from pyspark.sql import functions as F
    mart = jobs.build_feature_mart(spark, sf_small).where(F.col("customer_id").isin("c_a", "c_b"))
    plan = _plan(mart)
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "customer_id" in line]
    # customers, accounts and sessions are each read with the id filter.
    assert len([s for s in scans if "customer_id#" in s and " IN (c_a,c_b)" in s]) >= 3, scans


def test_events_of_other_accounts_are_dropped_before_the_aggregate(spark, sf_small):
    ids = [r.customer_id for r in jobs.sample_customer_ids(spark, sf_small).collect()]
    mart, _ = jobs._requested_mart(spark, sf_small, ids, "standard")
    lines = _plan(mart).split("\n")
    # Above the transaction scan comes a broadcast semi-join, and no shuffle in between.
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "/txns.parquet" in line)
    above = next(line for line in reversed(lines[:scan]) if "Join" in line or "Exchange" in line)
    assert "BroadcastHashJoin" in above and "LeftSemi" in above
    whole = {r.customer_id: r for r in jobs.build_feature_mart(spark, sf_small).collect()}
    assert sorted(mart.collect()) == sorted(whole[i] for i in ids)
