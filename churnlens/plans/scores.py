"""The keyed score table and its write log.

Scores are kept as an append-only log of write-backs (``score_log``): every
write-back appends its rows, stamped with one ``created_at``.  The keyed
table ``current_scores`` is derived from the log: per customer, the row with
the greatest ``created_at`` wins, even when its ``as_of`` is older.  That is
exactly the result of replaying the write-backs as upserts, but it costs one
aggregation instead of one table rewrite per write-back, and it keeps the
history needed for drift and change reports.

All per-customer steps are aggregations or windows partitioned by
``customer_id``, whose groups are bounded by the number of write-backs; the
per-write-back reports aggregate with map-side partial aggregation, so a
write-back covering every customer is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORE_COLUMNS = ["customer_id", "as_of", "model_run_id", "churn_proba", "churn_pred", "threshold", "created_at"]


def current_scores(score_log: DataFrame) -> DataFrame:
    """One row per customer: all columns of its latest write.

    ``max`` over a struct led by ``created_at`` is an ordinary aggregate with
    partial aggregation; no sort of the log is needed.  Rows equal in
    (customer_id, created_at) are copies, so ties carry identical values.
    """
    latest = F.max(F.struct(*[F.col(c) for c in ["created_at"] + SCORE_COLUMNS[1:-1]])).alias("s")
    return (score_log.groupBy("customer_id").agg(latest)
            .select("customer_id", *[F.col(f"s.{c}").alias(c) for c in SCORE_COLUMNS[1:]]))


def recent_scores(scores: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most recently written scores, ties by smaller customer_id."""
    return scores.orderBy(F.desc("created_at"), F.asc("customer_id")).limit(k)


def _writes(score_log: DataFrame) -> DataFrame:
    """Exact repeats counted once: one row per (customer_id, created_at)."""
    return score_log.dropDuplicates(["customer_id", "created_at"])


def score_merge_history(score_log: DataFrame) -> DataFrame:
    """What each write-back did to the keyed table when replayed in order.

    A write inserts a key exactly when it is that customer's first write.
    """
    first = F.min("created_at").over(Window.partitionBy("customer_id"))
    writes = _writes(score_log).withColumn("_first", first)
    return (
        writes.groupBy("created_at")
        .agg(
            F.first("model_run_id").alias("model_run_id"),
            F.first("as_of").alias("as_of"),
            F.first("threshold").alias("threshold"),
            F.count(F.lit(1)).alias("rows_written"),
            F.count_if(F.col("created_at") == F.col("_first")).alias("inserted"),
        )
        .select("created_at", "model_run_id", "as_of", "threshold", "rows_written", "inserted",
                (F.col("rows_written") - F.col("inserted")).alias("updated"))
    )


def score_changes(score_log: DataFrame) -> DataFrame:
    """Per customer and write after its first: change in probability and decision flips."""
    w = Window.partitionBy("customer_id").orderBy("created_at")
    prev = _writes(score_log).select(
        "customer_id", "created_at", "model_run_id", "churn_proba", "churn_pred",
        F.lag("created_at").over(w).alias("previous_created_at"),
        F.lag("model_run_id").over(w).alias("previous_model_run_id"),
        F.lag("churn_proba").over(w).alias("_prev_proba"),
        F.lag("churn_pred").over(w).alias("_prev_pred"),
    )
    return prev.where(F.col("previous_created_at").isNotNull()).select(
        "customer_id", "created_at", "previous_created_at", "model_run_id", "previous_model_run_id",
        (F.col("churn_proba") - F.col("_prev_proba")).alias("delta_proba"),
        (F.col("churn_pred") != F.col("_prev_pred")).alias("flipped"),
    )


def score_bin(proba_col: str = "churn_proba", bins: int = 10):
    """Bin b holds [b/bins, (b+1)/bins); 1.0 falls into the last bin."""
    return F.least(F.floor(F.col(proba_col) * bins), F.lit(bins - 1)).cast("int")


def score_drift(score_log: DataFrame, bins: int = 10) -> DataFrame:
    """Bin shares of consecutive write-backs and their difference.

    Each write-back is reduced to one row holding its ``bins`` counts (one
    aggregate pass), so every bin is present without joining to a bin list.
    Consecutive write-backs are paired with ``lead`` over that small table of
    write-backs, one row each.
    """
    b = score_bin("churn_proba", bins)
    per_write = _writes(score_log).groupBy("created_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.count_if(b == i) for i in range(bins)]).alias("counts"),
    )
    order = Window.orderBy("created_at")
    pairs = per_write.select(
        F.col("created_at").alias("before_created_at"), F.col("n").alias("n_before"),
        F.col("counts").alias("c_before"),
        F.lead("created_at").over(order).alias("after_created_at"),
        F.lead("n").over(order).alias("n_after"),
        F.lead("counts").over(order).alias("c_after"),
    ).where(F.col("after_created_at").isNotNull())
    exploded = pairs.select(
        "before_created_at", "after_created_at", "n_before", "n_after",
        F.posexplode(F.arrays_zip("c_before", "c_after")).alias("bin", "c"))
    return exploded.select(
        "before_created_at", "after_created_at", F.col("bin").cast("int").alias("bin"),
        (F.col("c.c_before") / F.col("n_before")).alias("share_before"),
        (F.col("c.c_after") / F.col("n_after")).alias("share_after"),
    ).withColumn("share_diff", F.col("share_after") - F.col("share_before"))
