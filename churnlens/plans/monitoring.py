"""Reports over the current score table: segment risk, outreach list,
threshold impact, audit trail, per-run coverage and score percentiles.

Each report is one aggregation (map-side partial aggregation first, so a
dominant segment or model run is no hot spot) or a top-k that keeps only k
rows per task.  Joins to ``customers`` and ``model_runs`` are left to the
optimizer, which broadcasts a side only after measuring it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

THRESHOLDS = [round(i / 10, 1) for i in range(11)]  # 0.0, 0.1, ..., 1.0
PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def segment_risk(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Per segment (as stored; null is its own group): scored customers,
    mean probability, flagged count and share."""
    joined = scores.join(customers.select("customer_id", "segment"), "customer_id")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("churn_proba").alias("mean_churn_proba"),
        F.count_if(F.col("churn_pred") == 1).alias("flagged"),
    ).withColumn("flagged_share", F.col("flagged") / F.col("customers"))


def outreach_list(scores: DataFrame, customers: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` flagged customers with the highest churn probability.

    ``orderBy().limit(k)`` plans a per-task top-k; only those ``k`` rows meet
    the customers table and the final ranking window.
    """
    top = (scores.where(F.col("churn_pred") == 1)
           .orderBy(F.desc("churn_proba"), F.asc("customer_id")).limit(k)
           .select("customer_id", "churn_proba"))
    with_profile = top.join(customers.select("customer_id", "segment", "city"), "customer_id", "left")
    rank = F.row_number().over(Window.orderBy(F.desc("churn_proba"), F.asc("customer_id")))
    return with_profile.select(rank.alias("rank"), "customer_id", "churn_proba", "segment", "city")


def threshold_impact(scores: DataFrame, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """Flagged count and share for each candidate threshold (inclusive; no
    scores: a null share).

    All thresholds are counted in a single pass over the scores.
    """
    counts = scores.agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.count_if(F.col("churn_proba") >= F.lit(t)) for t in thresholds]).alias("flagged"),
    )
    rows = counts.select("n", F.posexplode("flagged").alias("i", "flagged"))
    th = F.array(*[F.lit(float(t)) for t in thresholds])
    return rows.select(
        F.element_at(th, F.col("i") + 1).alias("threshold"),
        F.col("flagged").cast("bigint").alias("flagged"),
        F.try_divide("flagged", "n").alias("flagged_share"),
    )


def score_audit(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Each current score traced to the registered run that produced it."""
    reg = runs.select(
        F.col("run_id").alias("model_run_id"), "experiment", F.col("status").alias("run_status"),
        F.col("start_time").alias("run_start_time"), "model_path", F.lit(True).alias("_found"))
    return scores.join(reg, "model_run_id", "left").select(
        "customer_id", "model_run_id", "churn_proba", "as_of", "created_at", "experiment", "run_status",
        "run_start_time", "model_path", F.coalesce(F.col("_found"), F.lit(False)).alias("run_found"))


def run_score_coverage(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Per model run of the current scores: coverage, risk, as_of range, registration."""
    per_run = scores.groupBy("model_run_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("churn_proba").alias("mean_churn_proba"),
        F.count_if(F.col("churn_pred") == 1).alias("flagged"),
        F.min("as_of").alias("oldest_as_of"),
        F.max("as_of").alias("newest_as_of"),
    )
    registered = runs.select(F.col("run_id").alias("model_run_id")).distinct().withColumn("_reg", F.lit(True))
    return per_run.join(registered, "model_run_id", "left").select(
        "model_run_id", "customers", "mean_churn_proba", "flagged", "oldest_as_of", "newest_as_of",
        F.coalesce(F.col("_reg"), F.lit(False)).alias("in_registry"))


def score_percentiles(scores: DataFrame, customers: DataFrame,
                      percentiles: Sequence[float] = PERCENTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate churn-probability percentiles per segment.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    work is one aggregation; rank error is at most 1/``accuracy``.
    """
    joined = scores.join(customers.select("customer_id", "segment"), "customer_id")
    per_segment = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("churn_proba", list(percentiles), accuracy).alias("q"),
    )
    ps = F.array(*[F.lit(float(p)) for p in percentiles])
    return per_segment.select(
        "segment", "customers", F.posexplode("q").alias("i", "churn_proba_at_p")
    ).select("segment", F.element_at(ps, F.col("i") + 1).alias("p"), "customers", "churn_proba_at_p")
