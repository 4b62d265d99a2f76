"""Keyed upsert of two DataFrames: new keys are inserted, existing keys have
every other column replaced, all other rows are kept exactly.

Incoming rows are first reduced to one per key (the row with the greatest
``order_col`` when given).  The result is an anti-join of the old rows
against the incoming keys plus the incoming rows: two shuffles on the key,
no per-key window over the old table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_col: str | None = None) -> DataFrame:
    """One row per key: the greatest ``order_col`` (ties arbitrary), or any."""
    if order_col is None:
        return df.dropDuplicates([key])
    others = [c for c in df.columns if c not in (key, order_col)]
    best = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_b")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_b.{c}").alias(c) for c in [order_col] + others]) \
        .select(*df.columns)


def keyed_upsert(old: DataFrame, new: DataFrame, key: str, order_col: str | None = None) -> DataFrame:
    incoming = latest_per_key(new, key, order_col)
    kept = old.join(incoming.select(key), key, "left_anti")
    return kept.unionByName(incoming.select(*old.columns))
