"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every churnlens job relies on: NTZ timestamps compared in UTC,
# adaptive execution (runtime broadcast of small sides, skew-join splitting,
# partition coalescing) and Arrow for the few pandas hand-offs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "churnlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster the master and resources come from spark-submit; ``master``
    is only for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, models or streaming checkpoints put
    them under this folder, which on a cluster must be shared storage
    (HDFS, S3, ABFS ...).  It is never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; churnlens needs a shared folder for job output")
    return root.rstrip("/")


def new_job_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/churnlens/{job}/{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, *parts: str) -> str:
    """A named folder under the checkpoint root that outlives one job run."""
    safe = [p.strip("/").replace(os.sep, "_") for p in parts]
    return "/".join([checkpoint_root(spark), "churnlens", *safe])


def cut_lineage(df):
    """Materialise ``df`` under the checkpoint root and cut its lineage.

    Used before an operator makes several passes over an expensive input; a
    lost executor then re-reads the files instead of recomputing the plan.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession) + "/churnlens/rdd-checkpoints")
    return df.checkpoint(eager=True)
