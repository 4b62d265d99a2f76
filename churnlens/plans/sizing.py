"""Reports that size loads and streams before they run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def request_delivery_lag(requests: DataFrame) -> DataFrame:
    """Per endpoint: distinct requests, re-delivered copies, and how many
    seconds after being sent the requests arrived.

    Percentiles are lags that occur (no interpolation), each request counted once.
    """
    once = requests.groupBy("endpoint", "request_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.expr("timestampdiff(MICROSECOND, sent_at, received_at) / 1e6D")).alias("lag"))
    percentiles = [F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY lag)").cast("double").alias(f"p{p}_lag_s")
                   for p in (50, 90, 99)]
    return once.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.col("n") - 1).alias("redelivered"),
        F.min("lag").alias("min_lag_s"), *percentiles, F.max("lag").alias("max_lag_s"))


def hot_account_report(accounts: DataFrame, txns: DataFrame, sessions: DataFrame, disputes: DataFrame,
                       min_share: float = 0.01) -> DataFrame:
    """Accounts and customers that hold at least ``min_share`` of a table's rows.

    Rows are counted per key before owners are joined, so a hot account is one
    row by then.  Rows without a key, or whose account has no known owner,
    count under a null key.
    """
    owners = accounts.select("account_id", F.col("customer_id").alias("key_value")).distinct()
    counts = []
    for name, table in (("txns", txns), ("disputes", disputes)):
        per_account = table.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
        counts += [(name, "account_id", per_account.withColumnRenamed("account_id", "key_value")),
                   (name, "customer_id", per_account.join(owners, "account_id", "left"))]
    counts.append(("sessions", "customer_id",
                   sessions.groupBy(F.col("customer_id").alias("key_value")).agg(F.count(F.lit(1)).alias("n"))))
    reports = []
    for name, column, found in counts:
        keys = found.groupBy("key_value").agg(F.sum("n").alias("source_rows"))
        total = keys.agg(F.sum("source_rows").alias("total"))  # one row
        reports.append(keys.join(F.broadcast(total)).where(F.col("source_rows") >= min_share * F.col("total")).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("key_column"), "key_value", "source_rows",
            (F.col("source_rows") / F.col("total")).alias("share")))
    return reduce(DataFrame.unionByName, reports)
