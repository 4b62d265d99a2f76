"""Metrics against DuckDB and hand-derived values; sampling laws."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from churnlens import jobs
from churnlens.plans import duckdb_sql
from tests.duckdb_compare import assert_same, duckdb_rows

# (score, label) rows with a tie across classes: AUC 7.5/9, AP (1 + 2/3 + 3/4)/3.
SMALL_PAIRS = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 1), (0.3, 0), (0.1, 0)]


@pytest.fixture(scope="module")
def small_pairs(spark):
    return spark.createDataFrame(SMALL_PAIRS, "churn_proba double, churn_30d int")


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid"])
def test_stratified_split_sizes_and_repeatability(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = jobs.stratified_split(spark, data_dir).collect()
    n = len(rows)
    labels = Counter(r.churn_30d for r in rows)
    test = Counter(r.churn_30d for r in rows if r.split == "test")
    assert sum(test.values()) == math.ceil(0.2 * n)
    for c, k in labels.items():
        assert abs(test[c] - 0.2 * n * k / n) < 1.0 + 1e-9
    assert len({r.customer_id for r in rows}) == n
    again = {(r.customer_id, r.split) for r in jobs.stratified_split(spark, data_dir).collect()}
    assert again == {(r.customer_id, r.split) for r in rows}


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_exact_fraction_sample_is_sub_multiset(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = jobs.exact_fraction_sample(spark, data_dir).collect()
    cols, table = duckdb_rows(data_dir, "SELECT * FROM txns")
    assert len(got) == round(0.01 * len(table))
    have = Counter(tuple(r) for r in table)
    for row, k in Counter(tuple(r) for r in got).items():
        assert have[row] >= k
    again = Counter(tuple(r) for r in jobs.exact_fraction_sample(spark, data_dir).collect())
    assert again == Counter(tuple(r) for r in got)


def test_weighted_key_draw_follows_weights(spark, sf_mid):
    got = jobs.weighted_key_draw(spark, sf_mid).collect()
    _, w = duckdb_rows(sf_mid, "SELECT t.account_id, count(*) FROM txns t JOIN accounts a USING (account_id) GROUP BY 1")
    _, n_acc = duckdb_rows(sf_mid, "SELECT count(*) FROM accounts")
    n = n_acc[0][0]
    assert sorted(r.draw for r in got) == list(range(n))
    weights = dict(w)
    total = sum(weights.values())
    seen = Counter(r.account_id for r in got)
    assert set(seen) <= set(weights)
    for acc, wt in weights.items():
        e = n * wt / total
        if e >= 25:
            assert abs(seen[acc] - e) <= 6 * math.sqrt(e), (acc, seen[acc], e)
    again = sorted((r.draw, r.account_id) for r in jobs.weighted_key_draw(spark, sf_mid).collect())
    assert again == sorted((r.draw, r.account_id) for r in got)
