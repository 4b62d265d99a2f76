"""Whiten vectors with components from the exact characteristic polynomial of their scatter.

Executors add up the integer products of all distinct vectors, without any
rounding.  The polynomial of that scatter matrix is found modulo many primes,
a Spark row for each, and put together by Chinese remainders.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm import spectrum
from churnlens.llm.batches import stored

#: Products of numbers of LIMB bits, added up over ROWS rows, are exact as doubles.
LIMB, ROWS = 20, 4096
#: Sums travel in parts of this many bits, which Spark adds up as decimals.
PART = 48


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of 64-bit integers, as Python integers."""
    limbs, rest = [], rows
    while np.abs(rest.astype(float)).max(initial=0) >= 2 ** LIMB:
        limbs.append((rest & (1 << LIMB) - 1).astype(float))
        rest = rest >> LIMB
    limbs.append(rest.astype(float))
    total = np.zeros((rows.shape[1],) * 2, object)
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            total += (a.T @ b).astype(np.int64).astype(object) << LIMB * (i + j)
    return total


def scatter(vectors: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and ``number**2`` times the covariance of ``vectors`` (vector), all exact."""
    cells = np.triu_indices(width + 1)

    def run(batches):
        total = 0
        for batch in batches:
            rows = _matrix(batch.column("vector"), width)
            for start in range(0, len(rows), ROWS):
                part = rows[start:start + ROWS]
                total = total + exact_products(np.hstack([np.ones((len(part), 1), np.int64), part]))
        if isinstance(total, int):
            return
        values, part = total[cells], 0
        while part == 0 or values.any():
            last = all(-2 ** 62 < v < 2 ** 62 for v in values)
            now = values if last else values & (1 << PART) - 1
            yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(len(now))), "part": pa.array(np.full(len(now), part, np.int32)),
                                              "value": pa.array(now.astype(np.int64))})
            values, part = values * 0 if last else values >> PART, part + 1

    sums = (vectors.select("vector").mapInArrow(run, "cell long, part int, value long")
            .groupBy("cell", "part").agg(F.sum(F.col("value").cast("decimal(28,0)")).alias("value")).collect())
    full = np.zeros((width + 1,) * 2, object)
    for r in sums:
        full[cells[0][r.cell], cells[1][r.cell]] += int(r.value) << PART * r.part
    full = np.where(np.tri(width + 1, k=-1, dtype=bool), full.T, full)
    n, total = full[0, 0], full[0, 1:]
    return n, total, n * full[1:, 1:] - np.outer(total, total)


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(xI - matrix), the constant first; Spark's tasks share the primes."""
    primes = spectrum.primes_for(int(matrix.trace()), len(matrix))

    def run(batches):
        for batch in batches:
            at = batch.column("id").to_pylist()
            found = [spectrum.polynomial_modulo(matrix, primes[i]).tolist() for i in at]
            yield pa.RecordBatch.from_pydict({"id": pa.array(at, pa.int64()), "residues": pa.array(found, pa.list_(pa.int64()))})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    found = spark.range(0, len(primes), 1, tasks).mapInArrow(run, "id long, residues array<long>").toArrow().sort_by("id")
    return spectrum.joined_residues(np.array(found.column("residues").to_pylist()), primes)


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each row of ``vectors`` (vec_id, vector array<long>).

    The components are the unit eigenvectors with the largest eigenvalues of
    the covariance of all distinct vectors, ``n`` in number; directions
    without variance are none, so there may be fewer than asked for, and no
    rows at all if all vectors are equal.  ``whitened`` is the centred
    vector's length along the component over its standard deviation,
    ``deviation`` the squared distance to the mean times n squared (exact,
    null beyond 38 digits), ``explained`` the component's share of the
    variance, and ``identity_error`` how far the covariance of the whitened
    values is from the identity at most.  Rows without a vector or with a
    null in it are left out; shorter vectors count as filled up with zeros.
    Equal rows all stay.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "vector").where(F.forall("vector", lambda x: x.isNotNull()))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    shape = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not width:
        return spark.createDataFrame([], shape)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    distinct = stored(rows.select("vector").distinct(), "distinct-vectors")
    n, total, matrix = scatter(distinct, width)
    roots = spectrum.largest_roots(characteristic_polynomial(spark, matrix), components) if matrix.any() else []
    found = [(value, axis) for value, axes in (spectrum.eigenvectors(matrix, *root) for root in roots) for axis in axes][:components]
    if not found:
        return spark.createDataFrame([], shape)
    axes = np.array([axis for _, axis in found]).T / np.array([float(value.sqrt()) for value, _ in found])
    explained = [float(value / int(matrix.trace())) for value, _ in found]
    farthest = max(abs(int(t)) for t in total)

    def project(batches):
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            most = n * int(np.abs(x.astype(float)).max(initial=0) + 1) + farthest
            # Python's integers where 64 bits could be too few.
            kind = np.int64 if most * most * width < 2 ** 63 else object
            moved = x.astype(kind) * n - total.astype(kind)
            deviation = [Decimal(int(d)) if d < 10 ** 38 else None for d in (moved * moved).sum(axis=1)]
            flat = pa.array((moved.astype(float) @ axes).ravel())
            ends = pa.array(np.arange(len(x) + 1) * axes.shape[1], pa.int32())
            kept = [batch.column(c) for c in batch.schema.names if c != "vector"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(deviation, pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, flat)],
                                             names=[*(c for c in batch.schema.names if c != "vector"), "deviation", "whitened"])

    fitted = distinct.mapInArrow(project, "deviation decimal(38,0), whitened array<double>")
    pairs = [(i, j) for i in range(len(found)) for j in range(i + 1)]
    off: list[Column] = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)) for i, j in pairs]
    error = max(fitted.agg(*off).first())
    return (rows.mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.array(*map(F.lit, explained))[F.col("place")].alias("explained"), F.lit(error).alias("identity_error")))
