"""Whitening against a direct eigendecomposition, and the exact arithmetic below it."""

import random

import numpy as np
import pytest

from churnlens.llm import queries, spectrum, whitening

SCHEMA = "vec_id long, vector array<long>"


def polynomial(matrix):
    primes = spectrum.primes_for(int(matrix.trace()), len(matrix))
    return spectrum.joined_residues(np.array([spectrum.polynomial_modulo(matrix, p) for p in primes]), primes)


def test_polynomial_and_roots():
    # (x - 5)^3 (x - 2) x
    matrix = np.diag([5, 0, 5, 2, 5]).astype(object)
    assert polynomial(matrix) == [0, 250, -275, 105, -17, 1]
    roots = spectrum.largest_roots(polynomial(matrix), 4)
    assert [m for *_, m in roots] == [3, 1]
    values = [spectrum.eigenvectors(matrix, *r) for r in roots]
    assert [float(v) for v, _ in values] == [5, 2]
    axes = np.array([a for _, found in values for a in found])
    assert np.allclose(axes @ axes.T, np.eye(4), atol=1e-14) and np.allclose(axes[:3, [1, 3]], 0)


def test_close_eigenvalues_are_told_apart():
    matrix = np.array([[10 ** 15, 1, 0], [1, 10 ** 15 + 1, 1], [0, 1, 10 ** 15]], object)  # eigenvalues 10^15 + 2, 10^15, 10^15 - 1
    found = [spectrum.eigenvectors(matrix, *r) for r in spectrum.largest_roots(polynomial(matrix), 3)]
    assert [round(v - 10 ** 15) for v, _ in found] == [2, 0, -1]
    for (_, [got]), want in zip(found, ([1, 2, 1], [1, 0, -1], [1, -1, 1])):
        assert abs(np.dot(got, want)) == pytest.approx(np.linalg.norm(want), abs=1e-14)


def test_products_are_exact():
    rnd = random.Random(3)
    for size in (5, 2 ** 19, 2 ** 20, 2 ** 21, 2 ** 45, 2 ** 63 - 1):
        rows = np.array([[rnd.randint(-size - 1, size) for _ in range(3)] for _ in range(20)] + [[-size - 1, size, 0]])
        assert (whitening.exact_products(rows) == rows.astype(object).T @ rows.astype(object)).all()


def test_whitened_values(spark):
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 100).astype(np.int64)
    x[0, 4:] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows[0] = (0, rows[0][1][:4])  # shorter: filled up with zeros
    odd = [(7, rows[7][1]), (900, rows[8][1]), (None, rows[9][1]), (901, None), (902, [1, None, 3, 4, 5, 6])]
    got = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA), 4).collect()
    assert len(got) == 4 * 303
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    own = {(r.vec_id, r.component): r for r in got if r.vec_id is not None and r.vec_id < 900}
    for c in range(4):
        found = np.array([own[i, c + 1].whitened for i in range(300)])
        assert min(np.abs(found - want[:, c]).max(), np.abs(found + want[:, c]).max()) < 1e-9
        assert own[5, c + 1].explained == pytest.approx(values[-1 - c] / values.sum(), rel=1e-9)
    total = x.sum(axis=0)
    assert all(int(own[i, 1].deviation) == ((300 * x[i] - total) ** 2).sum() for i in range(300))
    assert {r.n for r in got} == {300} and max(r.identity_error for r in got) < 1e-12


def test_large_values_stay_exact(spark):
    top = 2 ** 63 - 1
    rows = [(0, [top, 0]), (1, [-top, 1]), (2, [0, 2 ** 40])]
    got = {r.vec_id: r for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA), 1).collect()}
    total = [0, 1 + 2 ** 40]
    assert int(got[2].deviation) == total[0] ** 2 + (3 * 2 ** 40 - total[1]) ** 2
    assert got[0].deviation is None  # over 38 digits
    assert abs(got[0].whitened) == pytest.approx(1.5 ** 0.5) and got[0].identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_fewer_directions_than_asked(spark):
    got = whitening.whiten(spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(5)], SCHEMA)).collect()
    assert {r.component for r in got} == {1} and got[0].explained == pytest.approx(1)


def test_embeddings_are_taken_in_steps(spark, tmp_path):
    rows = [(1, [0.5, -0.001]), (2, [0.5001, -0.002]), (3, [-0.0, 1.0]), (4, [float("nan"), 1.0]), (5, [1.0, None]), (6, None), (7, [float("inf"), 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    # In steps of 1/256 the rows are (128, -1) twice and (0, 256).
    assert sorted((r.vec_id, r.component, r.n, r.deviation) for r in got) == [(i, 1, 2, 128 ** 2 + 257 ** 2) for i in (1, 2, 3)]
    assert {round(abs(r.whitened), 12) for r in got} == {1.0}
