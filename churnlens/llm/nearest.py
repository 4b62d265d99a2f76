"""Exact search for the vectors with the largest inner products.

One more component makes all candidates equally long, and then the largest
inner product is the smallest distance.  Every vector's distances to a table
of pivots are computed once; by the triangle inequality their differences
bound its distance to a query from below.  Candidates are scored in the order
of that bound until it proves that no later one can enter the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import cut_lineage

PIVOTS = 32
#: Candidates and queries that a task holds at a time.
CANDIDATES, QUERIES = 16_384, 2_048


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles, the shorter ones filled up with zeros."""
    rows = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    size = pc.list_value_length(rows).to_numpy()
    out = np.zeros((len(rows), width))
    out[np.repeat(np.arange(len(rows)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)] = rows.flatten().to_numpy()
    return out


def _scores(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer inner products; Python's integers where doubles could round."""
    if np.abs(rows).max(initial=0) * np.abs(query).sum() < 2 ** 53:
        return (rows @ query).astype(np.int64)
    return np.array([sum(int(a) * int(b) for a, b in zip(row, query)) for row in rows], object)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best candidates, ties to the smaller vec_id.

    Both tables hold (vec_id long, vector array<long>).  All rows of
    ``vectors`` are candidates but the query's own; a further row that equals
    it is one.  Shorter vectors count as filled up with zeros.  Blocks of
    queries meet blocks of candidates, so neither side has to fit in a task.
    """
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    vectors = cut_lineage(vectors.where("vec_id is not null").select("vec_id", "vector"))
    n, width, longest = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(norm)).first()
    asked = queries.where("vec_id is not null").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    # Equal queries stay apart by a number.
    asked = cut_lineage(asked.withColumn("copy", F.row_number().over(Window.partitionBy("query_id").orderBy("query"))))
    if not n or not width:
        width, longest = 1, 0.0
    spark = vectors.sparkSession
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vector").limit(PIVOTS).select("vector").toArrow()
    pivots = _matrix(chosen.column(0), width)
    extra = lambda rows: np.sqrt(np.maximum(longest - (rows * rows).sum(axis=1), 0))
    pivot_extra, pivot_size = extra(pivots), longest
    shared = spark.sparkContext.broadcast((pivots, pivot_extra))

    def to_pivots(rows: np.ndarray, added: np.ndarray, size: np.ndarray | float) -> np.ndarray:
        table, table_extra = shared.value
        return np.sqrt(np.maximum(np.reshape(size, (-1, 1)) + pivot_size - 2 * (rows @ table.T + np.outer(added, table_extra)), 0))

    def index(batches):
        for batch in batches:
            rows = _matrix(batch.column("vector"), width)
            distances = to_pivots(rows, extra(rows), longest).astype(np.float32)
            flat = pa.array(distances.ravel())
            ends = pa.array(np.arange(len(rows) + 1) * distances.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, flat)], names=["vec_id", "vector", "distances"])

    parts, blocks = -(-n // CANDIDATES) or 1, -(-asked.count() // QUERIES) or 1
    indexed = vectors.mapInArrow(index, "vec_id long, vector array<long>, distances array<float>")
    left = (indexed.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    right = (asked.withColumn("block", F.pmod(F.xxhash64("query_id", "copy"), F.lit(blocks)).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))))

    def search(candidates: pa.Table, block: pa.Table) -> pa.Table:
        ids, rows, out = candidates.column("vec_id").to_numpy(), _matrix(candidates.column("vector"), width), []
        wanted = _matrix(block.column("query"), width)
        table = _matrix(candidates.column("distances"), len(shared.value[0]))
        sizes = (wanted * wanted).sum(axis=1)
        own = to_pivots(wanted, np.zeros(len(wanted)), sizes)
        for q, query_id, copy in zip(range(len(wanted)), block.column("query_id").to_pylist(), block.column("copy").to_pylist()):
            query, best = wanted[q], []
            itself = np.flatnonzero(ids == query_id)
            itself = next((i for i in itself if (rows[i] == query).all()), -1)
            bound = np.abs(table - own[q]).max(axis=1, initial=0)
            # The most that the inner product can be, with room for rounding.
            most = (sizes[q] + longest - bound * bound) / 2 + 1e-5 * (sizes[q] + longest) + 1
            order, at, step = np.argsort(-most), 0, 4 * k
            while at < len(order) and (len(best) < k or most[order[at]] >= best[-1][0]):
                chunk = order[at:at + step]
                chunk = chunk[chunk != itself]
                scores = _scores(rows[chunk], query)
                best = sorted([*best, *((int(scores[i]), int(ids[chunk[i]])) for i in (np.lexsort((ids[chunk], -scores))[:k]))], key=lambda b: (-b[0], b[1]))[:k]
                at, step = at + step, 4 * step
            out += [(query_id, copy, vec_id, score) for score, vec_id in best]
        columns = list(zip(*out)) or [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))], names=["query_id", "copy", "vec_id", "score"])

    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(
        _with_rows(search), "query_id long, copy int, vec_id long, score long")
    order = Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _with_rows(search):
    """A block without candidates or without queries finds nothing."""
    def run(candidates: pa.Table, block: pa.Table) -> pa.Table:
        if candidates.num_rows and block.num_rows:
            return search(candidates, block)
        return pa.table({"query_id": pa.array([], pa.int64()), "copy": pa.array([], pa.int32()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
    return run
