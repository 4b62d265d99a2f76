"""A profile of how the enumerated columns of the base tables are spelled."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Canonical values of the enumerated text columns, as the tables document them.
CANONICAL_VALUES = {
    ("customers", "segment"): ("mass", "affluent", "sme"),
    ("accounts", "account_type"): ("savings", "payroll", "debit"),
    ("txns", "channel"): ("mobile", "web", "atm"),
    ("txns", "status"): ("SUCCESS", "PENDING", "FAILED"),
    ("disputes", "reason"): ("unrecognized", "failed_but_debited", "duplicate"),
}


def enum_value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, column_name, value (as stored), rows, canonical.

    Shows the spellings that the feature mart counts nowhere (case or space
    variants, unknown codes, nulls), with how many rows carry each.  One
    aggregation per column; the number of distinct values is small.
    """
    parts = []
    for (table, column), allowed in CANONICAL_VALUES.items():
        counts = tables[table].groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(column).alias("value"), "rows",
            F.coalesce(F.col(column).isin(*allowed), F.lit(False)).alias("canonical")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
