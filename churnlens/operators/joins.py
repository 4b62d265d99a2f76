"""Row-level joins of a large fact table to a dimension, robust to hot keys.

When one key carries a large share of the fact rows (one settlement account
may hold a third of all transactions), a shuffle join sends all of them to
one task.  ``split_hot_join`` first counts rows per key with map-side partial
aggregation, takes the keys above ``hot_share`` of the rows (at most
1 / hot_share of them, so the list is bounded), and joins:

* fact rows with a hot key to a broadcast of the dimension rows for those
  keys only (the dimension is unique per key, so at most 1 / hot_share rows),
  without any shuffle of the hot rows;
* all other fact rows by an ordinary join that adaptive execution plans from
  measured sizes.

The two parts are disjoint, so their union is exactly the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.001


def hot_keys(facts: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE, total: int | None = None) -> list:
    """Keys holding at least ``hot_share`` of all ``total`` rows (counted when
    not given).  The list only steers the plan: any list gives the same join
    result, so callers may pass a cheap total such as a table's row count."""
    total = facts.count() if total is None else total
    if not total:
        return []
    limit = max(2, int(hot_share * total))
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return [r[key] for r in counts.where(F.col("n") >= limit).select(key).collect()]


def split_hot_join(facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner",
                   hot_share: float = DEFAULT_HOT_SHARE, hot: list | None = None) -> DataFrame:
    """``facts.join(dimension, key, how)`` with hot keys joined by broadcast.

    ``dimension`` must hold at most one row per key.  ``how`` is one of
    inner, left, left_semi, left_anti.
    """
    hot = hot_keys(facts, key, hot_share) if hot is None else hot
    if not hot:
        return facts.join(dimension, key, how)
    is_hot = F.col(key).isin(*hot)
    hot_part = facts.where(is_hot).join(F.broadcast(dimension.where(is_hot)), key, how)
    cold_part = facts.where(~is_hot | F.col(key).isNull()).join(dimension, key, how)
    return cold_part.unionByName(hot_part)
