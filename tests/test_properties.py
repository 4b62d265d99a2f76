"""Property tests on small generated tables, each checked against a direct
Python computation of the same rule."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from churnlens.operators.upsert import keyed_upsert
from churnlens.plans import features as feat
from churnlens.plans.scores import SCORE_COLUMNS, current_scores
from churnlens.sources import schemas

BASE = dt.datetime(2025, 3, 1)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up ids with odd spellings: padding, case and an id unknown to the parents.
customer_ids = st.sampled_from(["c_1", "c_2", "c_3", " c_1", "C_2", "c_9"])
account_ids = st.sampled_from(["a_1", "a_2", "a_3", "a_4", "A_1", None])
times = st.integers(min_value=0, max_value=60 * 86400).map(lambda s: BASE + dt.timedelta(seconds=s))
statuses = st.sampled_from(["SUCCESS", "SUCCESS", "FAILED", "PENDING", "success", " FAILED", "REVERSED"])
amounts = st.one_of(st.none(), st.integers(min_value=-500, max_value=10_000).map(lambda c: Decimal(c) / 100))

txn_rows = st.lists(st.tuples(st.just("t"), account_ids, times, amounts, st.just("web"), st.none(), statuses),
                    max_size=25)
session_rows = st.lists(st.tuples(st.just("s"), customer_ids, times, st.sampled_from(["d1", "d2", None]),
                                  st.just("NL"), st.sampled_from([True, False, None])), max_size=20)
dispute_rows = st.lists(st.tuples(st.just("d"), account_ids.filter(lambda a: a is not None), times,
                                  st.just("duplicate"), st.sampled_from([True, None])), max_size=8)

CUSTOMERS = [("c_1", BASE, "mass", "X"), ("c_2", BASE, None, "Y"), ("c_3", BASE, "sme", None)]
ACCOUNTS = [("a_1", "c_1", BASE, "savings"), ("a_2", "c_1", BASE, "debit"), ("a_3", "c_2", BASE, "savings"),
            ("a_4", None, BASE, "payroll")]


def brute_force_mart(txns, sessions, disputes):
    as_of = max((t[2] for t in txns), default=None)
    start = as_of - dt.timedelta(days=30) if as_of else None
    owner = {a[0]: a[1] for a in ACCOUNTS}
    out = {}
    for cid, _, seg, city in CUSTOMERS:
        w = [t for t in txns if as_of and t[2] >= start and owner.get(t[1]) == cid]
        ok = [t for t in w if t[6] == "SUCCESS"]
        amts = [t[3] for t in ok if t[3] is not None]
        logins = [s for s in sessions if as_of and s[2] >= start and s[1] == cid]
        ok_logins = [s for s in logins if s[5] is True]
        disp = [d for d in disputes if as_of and d[2] >= start and owner.get(d[1]) == cid]
        last_t = max((t[2] for t in ok), default=None)
        last_l = max((s[2] for s in ok_logins), default=None)
        rec = lambda last: 999.0 if last is None else (as_of - last).total_seconds() / 86400
        out[cid] = (cid, seg, city, len(ok), sum(t[6] == "FAILED" for t in w), sum(t[6] == "PENDING" for t in w),
                    sum(amts, Decimal("0.00")), float(sum(amts)) / len(amts) if amts else 0.0,
                    len(ok_logins), len({s[3] for s in logins if s[3] is not None}), len(disp),
                    rec(last_t), rec(last_l), int(not ok and not ok_logins))
    return out


@SLOW
@given(txn_rows, session_rows, dispute_rows)
def test_mart_matches_brute_force(spark, txns, sessions, disputes):
    tables = feat.BankTables(
        spark.createDataFrame(CUSTOMERS, schemas.CUSTOMERS), spark.createDataFrame(ACCOUNTS, schemas.ACCOUNTS),
        spark.createDataFrame(txns, schemas.TXNS), spark.createDataFrame(sessions, schemas.SESSIONS),
        spark.createDataFrame(disputes, schemas.DISPUTES))
    got = {r.customer_id: tuple(r) for r in feat.build_feature_mart(tables).collect()}
    want = brute_force_mart(txns, sessions, disputes)
    assert set(got) == set(want)
    for cid, row in want.items():
        g = got[cid]
        assert g[:7] == row[:7] and g[8:11] == row[8:11] and g[13] == row[13], (g, row)
        assert abs(g[7] - row[7]) < 1e-9 and abs(g[11] - row[11]) < 1e-9 and abs(g[12] - row[12]) < 1e-9
        assert g[13] == int(g[11] == 999.0 and g[12] == 999.0)


writes = st.lists(st.tuples(st.sampled_from(["c_1", "c_2", "c_3", "c_4"]), st.integers(0, 5),
                            st.floats(0, 1, allow_nan=False)), min_size=1, max_size=20)


@SLOW
@given(writes)
def test_replayed_upserts_equal_latest_write(spark, raw):
    # One write-back per distinct stamp; a customer appears at most once per write-back.
    seen = set()
    rows = []
    for cid, k, p in raw:
        if (cid, k) in seen:
            continue
        seen.add((cid, k))
        stamp = BASE + dt.timedelta(hours=k)
        rows.append((cid, BASE - dt.timedelta(days=k), f"run{k}", p, int(p >= 0.5), 0.5, stamp))
    log = spark.createDataFrame(rows + rows[:2], schemas.SCORES)  # with re-delivered copies
    table = spark.createDataFrame([], schemas.SCORES)
    for k in sorted({r[6] for r in rows}):
        table = keyed_upsert(table, spark.createDataFrame([r for r in rows if r[6] == k], schemas.SCORES),
                             "customer_id", "created_at")
    replayed = Counter(map(tuple, table.collect()))
    assert replayed == Counter(map(tuple, current_scores(log).select(*SCORE_COLUMNS).collect()))
    again = keyed_upsert(table, spark.createDataFrame(rows, schemas.SCORES), "customer_id", "created_at")
    assert Counter(map(tuple, keyed_upsert(again, spark.createDataFrame(rows, schemas.SCORES), "customer_id",
                                           "created_at").collect())) == Counter(map(tuple, again.collect()))


