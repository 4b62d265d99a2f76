"""A small hand-built bank: six customers whose features are derived by hand.

as_of is 2024-03-31 12:00:00 (set by a FAILED transaction); the window opens
2024-03-01 12:00:00.  The rows cover the edge cases of the mart: two accounts
for one customer, the inclusive lower bound, an event one second outside,
logins and disputes after as_of, a lower-case status, a customer without
accounts and a new customer without events.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from churnlens.plans.features import BankTables
from churnlens.sources import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


CUSTOMERS = [
    ("c_01", ts("2024-01-01 00:00:00"), "mass", "Jakarta"),
    ("c_02", ts("2024-01-01 00:00:00"), "affluent", "Bandung"),
    ("c_03", ts("2024-01-01 00:00:00"), "sme", "Medan"),
    ("c_04", ts("2024-01-01 00:00:00"), "mass", "Jakarta"),
    ("c_05", ts("2024-03-31 00:00:00"), "mass", "Surabaya"),
    ("c_06", ts("2024-01-01 00:00:00"), "sme", "Semarang"),
]
ACCOUNTS = [
    ("a_1a", "c_01", ts("2024-01-01 00:00:00"), "savings"),
    ("a_1b", "c_01", ts("2024-01-01 00:00:00"), "payroll"),
    ("a_2", "c_02", ts("2024-01-01 00:00:00"), "savings"),
    ("a_4", "c_04", ts("2024-01-01 00:00:00"), "debit"),
    ("a_6", "c_06", ts("2024-01-01 00:00:00"), "savings"),
]
TXNS = [
    ("t_1", "a_1a", ts("2024-03-01 12:00:00"), Decimal("10.00"), "mobile", "Food", "SUCCESS"),
    ("t_2", "a_1b", ts("2024-03-30 00:00:00"), Decimal("20.00"), "web", None, "SUCCESS"),
    ("t_3", "a_1a", ts("2024-03-15 08:00:00"), Decimal("70.01"), "atm", "", "SUCCESS"),
    ("t_4", "a_1a", ts("2024-03-31 00:00:00"), Decimal("99.00"), "mobile", "Bills", "PENDING"),
    ("t_5", "a_2", ts("2024-03-31 12:00:00"), Decimal("5.00"), "mobile", "Food", "FAILED"),
    ("t_6", "a_4", ts("2024-03-01 11:59:59"), Decimal("40.00"), "web", "Travel", "SUCCESS"),
    ("t_7", "a_6", ts("2024-03-20 00:00:00"), Decimal("8.00"), "web", "Food", "success"),
]
SESSIONS = [
    ("s_1", "c_01", ts("2024-03-31 06:00:00"), "dev_1", "ID", True),
    ("s_2", "c_01", ts("2024-03-10 00:00:00"), "dev_1", "ID", True),
    ("s_3", "c_01", ts("2024-03-31 11:00:00"), "dev_2", "SG", False),
    ("s_4", "c_02", ts("2024-03-20 00:00:00"), "dev_3", "ID", False),
    ("s_5", "c_03", ts("2024-04-01 00:00:00"), "dev_1", "ID", True),
    ("s_6", "c_04", ts("2024-02-01 00:00:00"), "dev_4", "MY", True),
    ("s_7", "c_06", ts("2024-03-01 12:00:00"), "dev_5", "AU", True),
]
DISPUTES = [
    ("d_1", "a_1a", ts("2024-03-15 08:00:00"), "duplicate", True),
    ("d_2", "a_1b", ts("2024-04-02 00:00:00"), "unrecognized", False),
    ("d_3", "a_4", ts("2024-03-05 00:00:00"), "failed_but_debited", False),
    ("d_4", "a_2", ts("2024-02-15 00:00:00"), "duplicate", True),
]

# customer -> (success, failed, pending, amount, mean, logins, devices, disputes,
#              txn recency, login recency, churn)
EXPECTED_MART = {
    "c_01": (3, 0, 1, Decimal("100.01"), 100.01 / 3, 2, 2, 2, 1.5, 0.25, 0),
    "c_02": (0, 1, 0, Decimal("0.00"), 0.0, 0, 1, 0, 999.0, 999.0, 1),
    "c_03": (0, 0, 0, Decimal("0.00"), 0.0, 1, 1, 0, 999.0, -0.5, 0),
    "c_04": (0, 0, 0, Decimal("0.00"), 0.0, 0, 0, 1, 999.0, 999.0, 1),
    "c_05": (0, 0, 0, Decimal("0.00"), 0.0, 0, 0, 0, 999.0, 999.0, 1),
    "c_06": (0, 0, 0, Decimal("0.00"), 0.0, 1, 1, 0, 999.0, 30.0, 0),
}


def frames(spark, txns=TXNS) -> dict:
    return {
        "customers": spark.createDataFrame(CUSTOMERS, schemas.CUSTOMERS),
        "accounts": spark.createDataFrame(ACCOUNTS, schemas.ACCOUNTS),
        "txns": spark.createDataFrame(txns, schemas.TXNS),
        "sessions": spark.createDataFrame(SESSIONS, schemas.SESSIONS),
        "disputes": spark.createDataFrame(DISPUTES, schemas.DISPUTES),
    }


def bank(spark, txns=TXNS) -> BankTables:
    f = frames(spark, txns)
    return BankTables(f["customers"], f["accounts"], f["txns"], f["sessions"], f["disputes"])
