"""Encoding, the Newton fit against a NumPy solution, scoring rules and the upsert."""

from __future__ import annotations

import math

import numpy as np
import pytest

from churnlens import jobs
from churnlens.plans import duckdb_sql, features as feat, training
from tests.duckdb_compare import assert_same


def numpy_newton(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    xa = np.hstack([x, np.ones((len(x), 1))])
    pen = np.ones(xa.shape[1])
    pen[-1] = 0.0
    beta = np.zeros(xa.shape[1])

    def objective(b):
        z = xa @ b
        return np.sum(np.logaddexp(0, z) - y * z) + 0.5 * np.sum(pen * b * b)

    for _ in range(500):
        p = 0.5 * (1 + np.tanh(0.5 * (xa @ beta)))
        g = xa.T @ (p - y) + pen * beta
        h = (xa * (p * (1 - p))[:, None]).T @ xa + np.diag(pen)
        step = np.linalg.solve(h, g)
        t = 1.0
        while objective(beta - t * step) > objective(beta) and t > 1e-12:
            t /= 2
        beta = beta - t * step
        if np.abs(t * step).max() < 1e-13:
            break
    return beta


def test_fit_on_mart_matches_numpy(spark, sf_small):
    coefs = {r.position: r.coefficient for r in jobs.fit_logistic_regression(spark, sf_small).collect()}
    mart = feat.build_feature_mart(jobs.bank_tables(spark, sf_small)).orderBy("customer_id")
    encoded = training.encode_features(mart).orderBy("customer_id").collect()
    x = np.array([r.features for r in encoded])
    y = np.array([r.churn_30d for r in mart.select("churn_30d").collect()], dtype=float)
    want = numpy_newton(x, y)
    got = np.array([coefs[i] for i in range(x.shape[1])] + [coefs[-1]])
    assert np.abs(got - want).max() <= 1e-6 * np.abs(want).max()


def test_apply_uses_sigmoid_of_coefficients(spark, sf_small):
    coefs = {r.position: r.coefficient for r in jobs.fit_logistic_regression(spark, sf_small).collect()}
    scored = {r.customer_id: r for r in jobs.apply_churn_model(spark, sf_small).collect()}
    for r in jobs.encode_features(spark, sf_small).collect():
        z = coefs[-1] + sum(coefs[i] * v for i, v in enumerate(r.features))
        p = 1 / (1 + math.exp(-z)) if z > -700 else 0.0
        assert scored[r.customer_id].churn_proba == pytest.approx(p, rel=1e-9, abs=1e-300)
        assert scored[r.customer_id].churn_pred == int(scored[r.customer_id].churn_proba >= 0.5)


@pytest.mark.parametrize("job", ["invalid_score_requests"])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_request_queries_match_duckdb(spark, request, folder, job):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, job)(spark, data_dir), data_dir, duckdb_sql(job))
