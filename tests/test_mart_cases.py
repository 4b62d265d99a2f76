"""The feature mart on the hand-built bank, value by value."""

from __future__ import annotations

import pytest

from churnlens.plans import features as feat
from tests import bank_cases


def _mart(spark, txns=bank_cases.TXNS):
    return {r.customer_id: r for r in feat.build_feature_mart(bank_cases.bank(spark, txns)).collect()}


def test_hand_derived_mart(spark):
    rows = _mart(spark)
    assert set(rows) == set(bank_cases.EXPECTED_MART)
    for cid, want in bank_cases.EXPECTED_MART.items():
        r = rows[cid]
        got = (r.txn_success_30d, r.txn_failed_30d, r.txn_pending_30d, r.amt_success_30d, r.avg_amt_success_30d,
               r.login_success_30d, r.uniq_devices_30d, r.disputes_30d, r.recency_txn_days, r.recency_login_days,
               r.churn_30d)
        assert got[:4] == want[:4], cid
        assert got[4] == pytest.approx(want[4], abs=1e-9), cid
        assert got[5:8] == want[5:8], cid
        assert got[8:10] == pytest.approx(want[8:10], abs=1e-12), cid
        assert got[10] == want[10], cid


def test_mart_schema(spark):
    mart = feat.build_feature_mart(bank_cases.bank(spark))
    assert mart.columns == feat.MART_COLUMNS
    types = dict(mart.dtypes)
    assert types["amt_success_30d"] == "decimal(28,2)"
    assert types["avg_amt_success_30d"] == "double" and types["churn_30d"] == "int"
    assert types["txn_success_30d"] == "bigint" and types["recency_login_days"] == "double"


def test_no_transactions_gives_zeros_and_label_one(spark):
    rows = _mart(spark, txns=[])
    for r in rows.values():
        assert (r.txn_success_30d, r.login_success_30d, r.uniq_devices_30d, r.disputes_30d) == (0, 0, 0, 0)
        assert (r.recency_txn_days, r.recency_login_days, r.churn_30d) == (999.0, 999.0, 1)


def test_label_law(spark):
    for r in _mart(spark).values():
        assert r.churn_30d == int(r.recency_txn_days == 999.0 and r.recency_login_days == 999.0)


def test_window_bound_reaches_the_scan(spark, sf_small):
    from churnlens import jobs
    plan = jobs.txn_window_features(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(txn_time" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_view_is_published(spark):
    feat.build_feature_mart(bank_cases.bank(spark), view_name="mart_under_test")
    assert spark.table("mart_under_test").count() == 6
