"""CSV round trip and the all-or-nothing warehouse load."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from churnlens import jobs

# Made-up awkward text: null vs empty, padding, quotes, separators, line breaks, accents.
AWKWARD = [None, "", " a ", 'x"y', "line\nbreak", "cr\r\nlf", "é", "é", "a,b", "tab\there", '"', "\\", "\\\""]


def test_validation_reads_each_event_table_once(spark, sf_small):
    plan = jobs.validation_report(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("txn_id#") and len([line for line in plan.splitlines() if "Relation" in line and "txn_id#" in line]) == 1
