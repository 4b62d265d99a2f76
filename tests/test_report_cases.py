"""Reports and load checks on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from churnlens.plans import features as feat, monitoring, scores
from churnlens.sources.schemas import MODEL_RUNS, SCORES
from tests import bank_cases
from tests.bank_cases import ts

FIRST, SECOND, THIRD = ts("2024-04-01 00:00:00"), ts("2024-04-02 00:00:00"), ts("2024-04-03 00:00:00")
MARCH, APRIL = ts("2024-03-31 12:00:00"), ts("2024-04-02 12:00:00")
LOG = [
    ("c_01", MARCH, "r1", 0.875, 1, 0.5, FIRST),
    ("c_02", MARCH, "r1", 0.25, 0, 0.5, FIRST),
    ("c_01", MARCH, "r2", 0.25, 0, 0.5, SECOND),
    ("c_01", MARCH, "r2", 0.25, 0, 0.5, SECOND),  # stored twice
    ("c_03", MARCH, "r2", 1.0, 1, 0.5, SECOND),
    ("c_02", APRIL, "unknown", 0.75, 1, 0.5, THIRD),
]
RUNS = [
    ("r2", "weekly", FIRST, FIRST, "FAILED", [], [], None),
    ("r1", "weekly", FIRST, SECOND, "FINISHED", [("model", "logreg")], [("roc_auc", 0.5), ("pr_auc", 0.25)], "models/r1"),
    ("r0", "weekly", MARCH, MARCH, "FINISHED", [], [], "models/r0"),
    ("r9", "trial", MARCH, MARCH, "FINISHED", [], [], "models/r9"),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(LOG, SCORES)


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame(RUNS, MODEL_RUNS)


@pytest.fixture(scope="module")
def customers(spark):
    return bank_cases.frames(spark)["customers"]


def rows(df) -> set:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_current_and_recent_scores(log):
    current = scores.current_scores(log)
    assert rows(current.select("customer_id", "model_run_id", "churn_proba")) == {
        ("c_01", "r2", 0.25), ("c_02", "unknown", 0.75), ("c_03", "r2", 1.0)}
    assert [r.customer_id for r in scores.recent_scores(current, 2).collect()] == ["c_02", "c_01"]


def test_merge_history(log):
    assert rows(scores.score_merge_history(log)) == {
        (FIRST, "r1", MARCH, 0.5, 2, 2, 0), (SECOND, "r2", MARCH, 0.5, 2, 1, 1), (THIRD, "unknown", APRIL, 0.5, 1, 0, 1)}


def test_changes(log):
    assert rows(scores.score_changes(log)) == {
        ("c_01", SECOND, FIRST, "r2", "r1", -0.625, True), ("c_02", THIRD, FIRST, "unknown", "r1", 0.5, True)}


def test_drift(log):
    found = scores.score_drift(log).collect()
    assert len(found) == 20 and all(r.share_diff == r.share_after - r.share_before for r in found)
    assert {(r.before_created_at, r.bin): (r.share_before, r.share_after) for r in found if r.share_before or r.share_after} == {
        (FIRST, 2): (0.5, 0.5), (FIRST, 8): (0.5, 0.0), (FIRST, 9): (0.0, 0.5),
        (SECOND, 2): (0.5, 0.0), (SECOND, 9): (0.5, 0.0), (SECOND, 7): (0.0, 1.0)}


def test_risk_and_outreach(log, customers):
    current = scores.current_scores(log)
    # c_01 becomes a second affluent customer.
    moved = customers.withColumn("segment", F.when(F.col("customer_id") == "c_01", "affluent").otherwise(F.col("segment")))
    assert rows(monitoring.segment_risk(current, moved)) == {("affluent", 2, 0.5, 1, 0.5), ("sme", 1, 1.0, 1, 1.0)}
    assert rows(monitoring.outreach_list(current, customers)) == {
        (1, "c_03", 1.0, "sme", "Medan"), (2, "c_02", 0.75, "affluent", "Bandung")}


def test_threshold_impact(log):
    found = monitoring.threshold_impact(scores.current_scores(log)).orderBy("threshold").collect()
    assert [r.flagged for r in found] == [3, 3, 3, 2, 2, 2, 2, 2, 1, 1, 1] and found[0].flagged_share == 1.0
    assert {(r.flagged, r.flagged_share) for r in monitoring.threshold_impact(log.limit(0)).collect()} == {(0, None)}


def test_scores_and_their_runs(log, registry):
    current = scores.current_scores(log)
    audit = monitoring.score_audit(current, registry).select("customer_id", "experiment", "run_status", "run_found")
    assert rows(audit) == {("c_01", "weekly", "FAILED", True), ("c_03", "weekly", "FAILED", True), ("c_02", None, None, False)}
    assert rows(monitoring.run_score_coverage(current, registry)) == {
        ("r2", 2, 0.625, 1, MARCH, MARCH, True), ("unknown", 1, 0.75, 1, APRIL, APRIL, False)}


def test_mart_input_coverage(spark):
    assert rows(feat.mart_input_coverage(bank_cases.bank(spark))) == {
        ("txns", "counted", 5), ("txns", "outside_window", 1), ("txns", "status_ignored", 1),
        ("sessions", "counted", 5), ("sessions", "after_as_of", 1), ("sessions", "outside_window", 1),
        ("disputes", "counted", 2), ("disputes", "after_as_of", 1), ("disputes", "outside_window", 1)}
