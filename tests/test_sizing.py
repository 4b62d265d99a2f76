"""Sizing reports and the forward label on hand-made rows."""

import datetime as dt

from churnlens.plans import sizing
from churnlens.plans.features import BankTables, forward_churn_label


def at(day: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=day, seconds=second)


def test_request_delivery_lag(spark):
    rows = [(i, "score", at(0), at(0, i)) for i in range(1, 11)] + [(3, "score", at(0), at(0, 3))] * 2 + [(99, "batch", at(0, 5), at(0, 3))]
    requests = spark.createDataFrame(rows, "request_id long, endpoint string, sent_at timestamp_ntz, received_at timestamp_ntz")
    assert sorted(map(tuple, sizing.request_delivery_lag(requests).collect())) == [
        ("batch", 1, 0, -2.0, -2.0, -2.0, -2.0, -2.0), ("score", 10, 2, 1.0, 5.0, 9.0, 10.0, 10.0)]


def test_hot_account_report(spark):
    accounts = spark.createDataFrame([("a", "c"), ("b", "c"), ("n", None)], "account_id string, customer_id string")
    events = spark.createDataFrame([("a",)] * 5 + [("b",)] * 2 + [("n",), ("unknown",), (None,)], "account_id string")
    sessions = spark.createDataFrame([("c",)] * 4 + [(f"s{i}",) for i in range(16)], "customer_id string")
    found = sizing.hot_account_report(accounts, events, sessions, events.limit(0), min_share=0.2).collect()
    assert {tuple(r) for r in found} == {
        ("txns", "account_id", "a", 5, 0.5), ("txns", "account_id", "b", 2, 0.2), ("txns", "customer_id", "c", 7, 0.7),
        ("txns", "customer_id", None, 3, 0.3), ("sessions", "customer_id", "c", 4, 0.2)}


def test_forward_churn_label(spark):
    make = spark.createDataFrame
    customers = make([(c, "s", "x", at(0)) for c in "abcde"] + [("late", "s", "x", at(31))],
                     "customer_id string, segment string, city string, created_at timestamp_ntz")
    accounts = make([("1", "a"), ("2", "b"), ("3", "c")], "account_id string, customer_id string")
    txns = make([("1", at(30, 1), "SUCCESS"), ("1", at(40), "SUCCESS"), ("2", at(30), "SUCCESS"), ("3", at(60), "FAILED")],
                "account_id string, txn_time timestamp_ntz, status string")
    sessions = make([("d", at(60), True), ("e", at(60, 1), True), ("b", at(50), None)], "customer_id string, login_time timestamp_ntz, success boolean")
    tables = BankTables(customers, accounts, txns, sessions, None)
    rows = forward_churn_label(tables).collect()
    assert {r.customer_id: r.churn_next_30d for r in rows} == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 1}
    assert {r.anchor for r in rows} == {at(30)}
    assert forward_churn_label(BankTables(customers, accounts, txns.limit(0), sessions, None)).count() == 0
