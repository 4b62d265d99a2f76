"""The per-customer 30-day feature mart and its parts.

The mart has one row per customer with 14 columns: transaction counts by
status, successful amount sum and mean, successful logins, distinct devices,
disputes, the two recencies and the inactivity label ``churn_30d``.

Plan shape, chosen for scale:

* ``as_of`` (the latest transaction time) is computed once and enters every
  window filter as a literal, so the bound appears in the Parquet scan's
  ``PushedFilters`` and row groups outside the window can be skipped.
* Transactions and disputes are aggregated per ``account_id`` *before* the
  join to accounts.  Partial (map-side) aggregation collapses a hot account
  (a settlement account may carry a large share of all rows) into one row per
  map task, so neither the join nor the customer aggregate sees the skew.
* Logins are aggregated per (customer, device) first, which de-duplicates
  devices map-side, then per customer.
* The three per-customer aggregates come out hash-partitioned by
  ``customer_id``, so the left joins onto ``customers`` reuse that
  partitioning; only ``customers`` itself is shuffled.  No side is broadcast
  by hand: adaptive execution broadcasts a side only after measuring it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.timecols import TrailingWindow, days_between
from churnlens.operators.joins import split_hot_join
from churnlens.session import new_job_folder

WINDOW_DAYS = 30
NO_EVENT_DAYS = 999.0  # recency given when the window holds no successful event

# Status values counted by the mart; any other spelling counts nowhere.
SUCCESS, FAILED, PENDING = "SUCCESS", "FAILED", "PENDING"

MART_COLUMNS = [
    "customer_id", "segment", "city",
    "txn_success_30d", "txn_failed_30d", "txn_pending_30d",
    "amt_success_30d", "avg_amt_success_30d",
    "login_success_30d", "uniq_devices_30d", "disputes_30d",
    "recency_txn_days", "recency_login_days", "churn_30d",
]
NUMERIC_FEATURES = MART_COLUMNS[3:13]
AMOUNT_SUM_TYPE = "decimal(28,2)"
MART_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in MART_COLUMNS[:3]]
    + [T.StructField(c, T.LongType()) for c in MART_COLUMNS[3:6]]
    + [T.StructField("amt_success_30d", T.DecimalType(28, 2)), T.StructField("avg_amt_success_30d", T.DoubleType())]
    + [T.StructField(c, T.LongType()) for c in MART_COLUMNS[8:11]]
    + [T.StructField(c, T.DoubleType()) for c in MART_COLUMNS[11:13]]
    + [T.StructField("churn_30d", T.IntegerType())])


@dataclass(frozen=True)
class BankTables:
    """The five base tables a feature computation reads."""

    customers: DataFrame
    accounts: DataFrame
    txns: DataFrame
    sessions: DataFrame
    disputes: DataFrame


def as_of_anchor(txns: DataFrame) -> DataFrame:
    """One row: ``as_of``, the latest ``txn_time`` of any row (null if none)."""
    return txns.agg(F.max("txn_time").alias("as_of"))


def as_of_value(txns: DataFrame) -> dt.datetime | None:
    """The anchor as a Python value; one small aggregate job over one column."""
    return as_of_anchor(txns).first()["as_of"]


def trailing_window(txns: DataFrame, days: int = WINDOW_DAYS) -> TrailingWindow:
    return TrailingWindow(as_of_value(txns), days)


def tables_of_customers(tables: BankTables, ids: DataFrame) -> BankTables:
    """The rows that the features of the customers in ``ids`` (customer_id) are made of.

    The customers' accounts are looked up and stored first, so the planner knows
    their size: it broadcasts a few, and no other account's transactions or
    disputes are shuffled or aggregated.
    """
    spark, folder = ids.sparkSession, new_job_folder(ids.sparkSession, "requested-accounts")
    tables.accounts.join(ids, "customer_id", "left_semi").write.parquet(folder)
    accounts = spark.read.parquet(folder)
    own = accounts.select("account_id")
    return BankTables(tables.customers.join(ids, "customer_id", "left_semi"), accounts,
                      tables.txns.join(own, "account_id", "left_semi"),
                      tables.sessions.join(ids, "customer_id", "left_semi"),
                      tables.disputes.join(own, "account_id", "left_semi"))


def _owners(accounts: DataFrame) -> DataFrame:
    """account_id → customer_id for accounts that name an owner."""
    return accounts.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id")


def txn_totals(txns: DataFrame, *by: str) -> DataFrame:
    """What the features need of each account's transactions, also ``by`` further columns.

    Totals of parts of the transactions add up to those of the whole
    (``merged_totals``); so do ``login_totals`` and ``dispute_totals``.
    """
    ok = F.col("status") == SUCCESS
    return txns.where(F.col("account_id").isNotNull()).groupBy("account_id", *by).agg(
        F.count_if(ok).alias("n_success"),
        F.count_if(F.col("status") == FAILED).alias("n_failed"),
        F.count_if(F.col("status") == PENDING).alias("n_pending"),
        F.sum(F.when(ok, F.col("amount"))).cast(AMOUNT_SUM_TYPE).alias("amt"),
        F.count(F.when(ok, F.col("amount"))).alias("n_amt"),
        F.max(F.when(ok, F.col("txn_time"))).alias("last_ok"))


def login_totals(sessions: DataFrame, *by: str) -> DataFrame:
    """Successful logins of each customer and device, failed ones leaving a row too."""
    ok = F.col("success")  # a null success is not a success
    return sessions.groupBy("customer_id", "device_id", *by).agg(
        F.count_if(ok).alias("n_ok"), F.max(F.when(ok, F.col("login_time"))).alias("last_ok"))


def dispute_totals(disputes: DataFrame, *by: str) -> DataFrame:
    """Disputes of each account, resolved or not."""
    return disputes.where(F.col("account_id").isNotNull()).groupBy("account_id", *by).agg(F.count(F.lit(1)).alias("n"))


def merged_totals(totals: DataFrame) -> DataFrame:
    """One row for each account, or customer and device, from the totals of parts."""
    keys = [c for c in ("account_id", "customer_id", "device_id") if c in totals.columns]
    return totals.groupBy(*keys).agg(*[
        (F.max if c == "last_ok" else F.sum)(c).alias(c) for c in totals.columns if c not in keys])


def txn_features(per_account: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per-customer transaction features from each account's totals."""
    per_customer = (
        per_account.join(_owners(accounts), "account_id")
        .groupBy("customer_id")
        .agg(
            F.sum("n_success").alias("txn_success_30d"),
            F.sum("n_failed").alias("txn_failed_30d"),
            F.sum("n_pending").alias("txn_pending_30d"),
            F.sum("amt").alias("amt"),
            F.sum("n_amt").alias("n_amt"),
            F.max("last_ok").alias("last_success_txn_time"),
        )
    )
    return per_customer.select(
        "customer_id", "txn_success_30d", "txn_failed_30d", "txn_pending_30d",
        F.coalesce(F.col("amt"), F.lit(0)).cast(AMOUNT_SUM_TYPE).alias("amt_success_30d"),
        F.when(F.col("n_amt") > 0, F.col("amt").cast("double") / F.col("n_amt"))
        .otherwise(F.lit(0.0)).alias("avg_amt_success_30d"),
        "last_success_txn_time",
    )


def login_features(per_device: DataFrame) -> DataFrame:
    """Per-customer login features from the totals of each customer and device."""
    return per_device.groupBy("customer_id").agg(
        F.sum("n_ok").alias("login_success_30d"),
        F.count("device_id").alias("uniq_devices_30d"),
        F.max("last_ok").alias("last_success_login_time"),
    )


def dispute_features(per_account: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per-customer disputes from each account's totals."""
    return (per_account.join(_owners(accounts), "account_id").groupBy("customer_id").agg(F.sum("n").alias("disputes_30d")))


def txn_window_features(txns: DataFrame, accounts: DataFrame, window: TrailingWindow) -> DataFrame:
    """Per-customer transaction features over the window.

    Columns: customer_id, txn_success_30d, txn_failed_30d, txn_pending_30d,
    amt_success_30d, avg_amt_success_30d, last_success_txn_time.  One row per
    customer owning at least one windowed transaction; the customers table is
    not consulted.
    """
    return txn_features(txn_totals(window.filter(txns, "txn_time")), accounts)


def session_window_features(sessions: DataFrame, window: TrailingWindow) -> DataFrame:
    """Per-customer login features over the window.

    Columns: customer_id, login_success_30d, uniq_devices_30d (distinct
    non-null devices, failed logins included), last_success_login_time.
    Logins after ``as_of`` count: the window has no upper bound.
    """
    return login_features(login_totals(window.filter(sessions, "login_time")))


def dispute_window_features(disputes: DataFrame, accounts: DataFrame, window: TrailingWindow) -> DataFrame:
    """Per-customer count of windowed disputes, resolved or not."""
    return dispute_features(dispute_totals(window.filter(disputes, "created_time")), accounts)


def _recency(last: str, window: TrailingWindow) -> Column:
    return F.coalesce(days_between(F.col(last), window.as_of_col), F.lit(NO_EVENT_DAYS))


def _joined_activity(tables: BankTables, window: TrailingWindow, with_disputes: bool = True) -> DataFrame:
    base = tables.customers.select("customer_id", "segment", "city")
    out = (
        base.join(txn_window_features(tables.txns, tables.accounts, window), "customer_id", "left")
        .join(session_window_features(tables.sessions, window), "customer_id", "left")
    )
    if with_disputes:
        out = out.join(dispute_window_features(tables.disputes, tables.accounts, window), "customer_id", "left")
    return out


def _label(success_txns: Column, success_logins: Column) -> Column:
    return ((F.coalesce(success_txns, F.lit(0)) == 0) & (F.coalesce(success_logins, F.lit(0)) == 0)).cast("int")


def recency_features(tables: BankTables, window: TrailingWindow) -> DataFrame:
    """Days since the last windowed successful transaction and login, or 999."""
    joined = _joined_activity(tables, window, with_disputes=False)
    return joined.select(
        "customer_id",
        _recency("last_success_txn_time", window).alias("recency_txn_days"),
        _recency("last_success_login_time", window).alias("recency_login_days"),
    )


def churn_label(tables: BankTables, window: TrailingWindow) -> DataFrame:
    """1 when the window holds no successful transaction and no successful login."""
    joined = _joined_activity(tables, window, with_disputes=False)
    return joined.select(
        "customer_id", _label(F.col("txn_success_30d"), F.col("login_success_30d")).alias("churn_30d"))


def build_feature_mart(tables: BankTables, window: TrailingWindow | None = None,
                       view_name: str | None = None) -> DataFrame:
    """The feature mart: one row per customers row, the 14 ``MART_COLUMNS``.

    ``window`` defaults to the trailing 30 days before the latest transaction;
    pass one to reuse an ``as_of`` resolved earlier in the same job.  When
    ``view_name`` is given the mart is also published as a temporary view.
    """
    window = window or trailing_window(tables.txns)
    mart = mart_rows(_joined_activity(tables, window), window)
    if view_name:
        mart.createOrReplaceTempView(view_name)
    return mart


def mart_rows(joined: DataFrame, window: TrailingWindow) -> DataFrame:
    """The mart from customers joined to their transaction, login and dispute features."""
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "customer_id", "segment", "city",
        F.coalesce("txn_success_30d", zero).alias("txn_success_30d"),
        F.coalesce("txn_failed_30d", zero).alias("txn_failed_30d"),
        F.coalesce("txn_pending_30d", zero).alias("txn_pending_30d"),
        F.coalesce("amt_success_30d", F.lit(0).cast(AMOUNT_SUM_TYPE)).alias("amt_success_30d"),
        F.coalesce("avg_amt_success_30d", F.lit(0.0)).alias("avg_amt_success_30d"),
        F.coalesce("login_success_30d", zero).alias("login_success_30d"),
        F.coalesce("uniq_devices_30d", zero).alias("uniq_devices_30d"),
        F.coalesce("disputes_30d", zero).alias("disputes_30d"),
        _recency("last_success_txn_time", window).alias("recency_txn_days"),
        _recency("last_success_login_time", window).alias("recency_login_days"),
        _label(F.col("txn_success_30d"), F.col("login_success_30d")).alias("churn_30d"),
    )


def churn_label_counts(mart: DataFrame) -> DataFrame:
    """Customers per label value and their share: the class balance for training."""
    counts = mart.groupBy("churn_30d").agg(F.count(F.lit(1)).alias("customers"))
    # At most two rows reach this window, so a global frame is harmless.
    total = F.sum("customers").over(_whole())
    return counts.select("churn_30d", "customers", (F.col("customers") / total).alias("share"))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy()


def customer_transactions(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every transaction whose account exists, with the account's owner.

    A row-level join: hot accounts are joined by broadcast, the rest by an
    ordinary join (``split_hot_join``), so no task receives a hot account's
    rows in one piece.
    """
    owners = accounts.select("account_id", "customer_id")
    return split_hot_join(txns, owners, "account_id").select(
        "txn_id", "account_id", "txn_time", "amount", "channel", "merchant", "status", "customer_id")


def customer_disputes(disputes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every dispute whose account exists, with the account's owner."""
    owners = accounts.select("account_id", "customer_id")
    return split_hot_join(disputes, owners, "account_id").select(
        "dispute_id", "account_id", "created_time", "reason", "resolved", "customer_id")


def _time_fate(time_col: str, window: TrailingWindow) -> Column:
    t = F.col(time_col)
    return (
        F.when(window.as_of_col.isNull() | (t < window.start_col), F.lit("outside_window"))
        .when(t > window.as_of_col, F.lit("after_as_of"))
        .otherwise(F.lit(None).cast("string"))
    )


def mart_input_coverage(tables: BankTables, window: TrailingWindow | None = None) -> DataFrame:
    """Account for every source row of the mart with exactly one fate.

    Fates, first match wins: unlinked, outside_window, after_as_of,
    status_ignored (transactions only), counted.  Rows are first reduced to
    counts per (reference, time fate, status fate) so the joins that decide
    linkage see one row per reference value, not one per event.
    """
    window = window or trailing_window(tables.txns)
    customer_keys = tables.customers.select("customer_id").distinct().withColumn("_linked", F.lit(True))
    linked_accounts = (
        tables.accounts.select("account_id", "customer_id")
        .join(customer_keys, "customer_id", "left_semi")
        .select("account_id").distinct().withColumn("_linked", F.lit(True))
    )
    known_status = F.col("status").isin(SUCCESS, FAILED, PENDING)

    def fates(events: DataFrame, ref: str, parents: DataFrame, time_col: str, status: Column | None) -> DataFrame:
        status_fate = F.lit(None).cast("string") if status is None else \
            F.when(~status, F.lit("status_ignored"))
        reduced = (
            events.select(ref, _time_fate(time_col, window).alias("tf"), status_fate.alias("sf"))
            .groupBy(ref, "tf", "sf").agg(F.count(F.lit(1)).alias("n"))
        )
        tagged = reduced.join(parents, ref, "left")
        fate = F.coalesce(
            F.when(F.col("_linked").isNull(), F.lit("unlinked")),
            F.col("tf"), F.col("sf"), F.lit("counted"))
        return tagged.groupBy(fate.alias("fate")).agg(F.sum("n").alias("source_rows"))

    parts = [
        fates(tables.txns, "account_id", linked_accounts, "txn_time", known_status)
        .select(F.lit("txns").alias("table_name"), "fate", "source_rows"),
        fates(tables.sessions, "customer_id", customer_keys, "login_time", None)
        .select(F.lit("sessions").alias("table_name"), "fate", "source_rows"),
        fates(tables.disputes, "account_id", linked_accounts, "created_time", None)
        .select(F.lit("disputes").alias("table_name"), "fate", "source_rows"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_rate_by_segment(mart: DataFrame) -> DataFrame:
    """Per segment (as stored; null is its own group): customers, inactive
    customers and their share.  Shows where the inactivity label concentrates
    before any model is trained."""
    return mart.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("churn_30d") == 1).alias("churned"),
    ).withColumn("churn_rate", F.col("churned") / F.col("customers"))


def forward_churn_label(tables: BankTables, days: int = WINDOW_DAYS) -> DataFrame:
    """Inactivity in the ``days`` after an anchor that lies ``days`` before the latest transaction.

    One row per customer that existed at the anchor.  Features of the mart at
    the anchor don't contain what this label is made of.
    """
    last = as_of_value(tables.txns)
    if last is None:
        return tables.customers.sparkSession.createDataFrame([], "customer_id string, anchor timestamp_ntz, churn_next_30d int")
    anchor, end = (F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (last - dt.timedelta(days=days), last))
    txns = tables.txns.where((F.col("txn_time") > anchor) & (F.col("txn_time") <= end) & (F.col("status") == SUCCESS))
    logins = tables.sessions.where((F.col("login_time") > anchor) & (F.col("login_time") <= end) & F.col("success"))
    active = (txns.select("account_id").distinct().join(_owners(tables.accounts), "account_id").select("customer_id")
              .union(logins.select("customer_id")).distinct().withColumn("_active", F.lit(1)))
    return (tables.customers.where(F.col("created_at") <= anchor).select("customer_id").join(active, "customer_id", "left")
            .select("customer_id", anchor.alias("anchor"), F.col("_active").isNull().cast("int").alias("churn_next_30d")))
