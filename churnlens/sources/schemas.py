"""Declared schemas of the base tables, the score table and the run registry.

Column order is the delivery order, which matters for positional CSV loads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("segment", T.StringType()),
    T.StructField("city", T.StringType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("account_type", T.StringType()),
])

TXNS = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("txn_time", T.TimestampNTZType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("channel", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("status", T.StringType()),
])

SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("login_time", T.TimestampNTZType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("ip_country", T.StringType()),
    T.StructField("success", T.BooleanType()),
])

DISPUTES = T.StructType([
    T.StructField("dispute_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("created_time", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
    T.StructField("resolved", T.BooleanType()),
])

SCORES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("as_of", T.TimestampNTZType()),
    T.StructField("model_run_id", T.StringType()),
    T.StructField("churn_proba", T.DoubleType()),
    T.StructField("churn_pred", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

MODEL_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("params", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]))),
    T.StructField("metrics", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", T.DoubleType())]))),
    T.StructField("model_path", T.StringType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("customer_ids", T.ArrayType(T.StringType())),
    T.StructField("threshold", T.DoubleType()),
])


@dataclass(frozen=True)
class BaseTable:
    """A base table: its schema, key, optional columns and parent reference."""

    name: str
    schema: T.StructType
    key: str
    optional: tuple[str, ...] = ()
    reference: tuple[str, str, str] | None = None  # (column, parent table, parent key)
    time_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.optional]


# Parents first: this is also the load order.
BASE_TABLES: dict[str, BaseTable] = {
    "customers": BaseTable("customers", CUSTOMERS, "customer_id"),
    "accounts": BaseTable("accounts", ACCOUNTS, "account_id",
                          reference=("customer_id", "customers", "customer_id")),
    "txns": BaseTable("txns", TXNS, "txn_id", optional=("merchant",),
                      reference=("account_id", "accounts", "account_id"), time_column="txn_time"),
    "sessions": BaseTable("sessions", SESSIONS, "session_id",
                          reference=("customer_id", "customers", "customer_id"), time_column="login_time"),
    "disputes": BaseTable("disputes", DISPUTES, "dispute_id",
                          reference=("account_id", "accounts", "account_id"), time_column="created_time"),
}

BASE_TABLE_NAMES = tuple(BASE_TABLES)
