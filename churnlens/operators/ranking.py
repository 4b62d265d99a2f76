"""Exact ranks and running sums without a single-task window.

A window ordered over a whole table (or partitioned by a two-valued label)
runs in one or two tasks.  These helpers split the order range into buckets
first, total each bucket (a handful of rows that may be broadcast because
their number is a parameter), and then rank or accumulate only within a
bucket, offset by the totals of the buckets before it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
ROWS_PER_BUCKET = 2_000_000


def bucket_count(n_rows: int, minimum: int = DEFAULT_BUCKETS) -> int:
    """Buckets needed so that one bucket stays near ``ROWS_PER_BUCKET`` rows."""
    return max(minimum, math.ceil(n_rows / ROWS_PER_BUCKET))


def bucket_by_bounds(df: DataFrame, col: str, bounds: Sequence[float], out: str) -> DataFrame:
    """Add ``out``: index of the half-open range of ``bounds`` holding ``col``
    (a JVM-side binary search by MLlib's ``Bucketizer``)."""
    if not bounds:
        return df.withColumn(out, F.lit(0))
    splits = [-math.inf, *bounds, math.inf]
    bucketed = Bucketizer(splits=splits, inputCol=col, outputCol=out, handleInvalid="keep").transform(df)
    return bucketed.withColumn(out, F.col(out).cast("int"))


def running_totals(df: DataFrame, order_col: str, sum_cols: Sequence[str], *, descending: bool = False,
                   tiebreak: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS,
                   prefix: str = "cum_", by: Sequence[str] = ()) -> DataFrame:
    """Add inclusive running sums of ``sum_cols`` in the order of ``order_col``,
    separately for each value of the ``by`` columns (which hold no nulls).

    ``order_col`` must be numeric.  Bucket bounds come from approximate
    quantiles, so buckets stay balanced even when values crowd together; the
    result itself is exact.  Rows with equal order values (and tiebreaks) are
    accumulated in an arbitrary but fixed order, so callers that need ties
    merged should aggregate them first.
    """
    key = F.col(order_col) if not descending else -F.col(order_col)
    keyed = df.withColumn("_rt_key", key.cast("double"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(b for b in keyed.approxQuantile("_rt_key", probs, 1.0 / (4 * buckets)) if b is not None))
    keyed = bucket_by_bounds(keyed, "_rt_key", bounds, "_rt_bucket")
    totals = keyed.groupBy(*by, "_rt_bucket").agg(*[F.sum(c).alias(f"_rt_tot_{c}") for c in sum_cols])
    # At most ``buckets`` rows for each group: a frame over them is bounded by that parameter, and so is a broadcast of one group.
    before = Window.partitionBy(*by).orderBy("_rt_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_rt_bucket", *[
        F.coalesce(F.sum(f"_rt_tot_{c}").over(before), F.lit(0)).alias(f"_rt_off_{c}") for c in sum_cols])
    within = Window.partitionBy(*by, "_rt_bucket").orderBy("_rt_key", *tiebreak).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = keyed.join(offsets if by else F.broadcast(offsets), [*by, "_rt_bucket"])
    for c in sum_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_rt_off_{c}") + F.sum(c).over(within))
    return out.drop("_rt_key", "_rt_bucket", *[f"_rt_off_{c}" for c in sum_cols])


def uniform_bucket(u_col: str, buckets: int) -> Column:
    """Bucket of a uniform in (0, 1): equal-width ranges are balanced."""
    return F.least(F.floor(F.col(u_col) * buckets), F.lit(buckets - 1)).cast("int")


def cut_points(counts: dict[tuple, int], quotas: dict, buckets: int) -> dict:
    """Per group: (cut bucket, rows to take from it) so that buckets below the
    cut plus that many rows of the cut bucket make the group's quota."""
    cuts = {}
    for group, quota in quotas.items():
        taken = 0
        cut = (buckets, 0)
        if quota <= 0:
            cut = (-1, 0)
        else:
            for b in range(buckets):
                n = counts.get((group, b), 0)
                if taken + n >= quota:
                    cut = (b, quota - taken)
                    break
                taken += n
        cuts[group] = cut
    return cuts


def lowest_k_flags(df: DataFrame, group_col: str | None, u_col: str, quotas: dict, *,
                   tiebreak: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_selected``: true for the ``quotas[g]`` rows of each group with the
    smallest ``u_col`` (ties by ``tiebreak``).

    Per-(group, bucket) counts go to the driver (groups x buckets numbers);
    only rows of each group's cut bucket are ranked, by a window partitioned by
    (group, bucket), which is balanced because ``u_col`` is uniform.
    """
    gcol = F.col(group_col) if group_col else F.lit(0)
    with_b = df.withColumn("_lk_g", gcol).withColumn("_lk_b", uniform_bucket(u_col, buckets))
    counts = {(r["_lk_g"], r["_lk_b"]): r["n"] for r in
              with_b.groupBy("_lk_g", "_lk_b").agg(F.count(F.lit(1)).alias("n")).collect()}
    cuts = cut_points(counts, quotas, buckets)
    cut_b: Column = F.lit(-1)
    take: Column = F.lit(0)
    for g, (b, r) in cuts.items():
        cut_b = F.when(F.col("_lk_g") == F.lit(g), F.lit(b)).otherwise(cut_b)
        take = F.when(F.col("_lk_g") == F.lit(g), F.lit(r)).otherwise(take)
    rank = F.row_number().over(Window.partitionBy("_lk_g", "_lk_b").orderBy(u_col, *tiebreak))
    flagged = with_b.withColumn("_lk_cut", cut_b).withColumn("_lk_take", take)
    edge = flagged.where(F.col("_lk_b") == F.col("_lk_cut")).withColumn("_selected", rank <= F.col("_lk_take"))
    clear = flagged.where(F.col("_lk_b") != F.col("_lk_cut")).withColumn("_selected", F.col("_lk_b") < F.col("_lk_cut"))
    return clear.unionByName(edge).drop("_lk_g", "_lk_b", "_lk_cut", "_lk_take")


def lowest_k(df: DataFrame, u_col: str, k: int, *, tiebreak: Sequence[str] = (),
             n_rows: int | None = None) -> DataFrame:
    """The ``k`` rows with the smallest ``u_col``; no window over the whole input.

    Rows of buckets below the cut are taken whole; from the cut bucket a
    top-k (``orderBy().limit()``, which keeps at most that many rows per task)
    takes the rest.
    """
    n_rows = df.count() if n_rows is None else n_rows
    buckets = bucket_count(n_rows)
    with_b = df.withColumn("_lk_b", uniform_bucket(u_col, buckets))
    counts = {(0, r["_lk_b"]): r["n"] for r in
              with_b.groupBy("_lk_b").agg(F.count(F.lit(1)).alias("n")).collect()}
    cut, rest = cut_points(counts, {0: k}, buckets)[0]
    below = with_b.where(F.col("_lk_b") < F.lit(cut))
    if rest > 0:
        edge = with_b.where(F.col("_lk_b") == F.lit(cut)).orderBy(u_col, *tiebreak).limit(rest)
        below = below.unionByName(edge)
    return below.drop("_lk_b")
