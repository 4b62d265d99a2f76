"""Composed jobs of the churn workflow: features, validation, training,
serving, score bookkeeping and monitoring.

Some plans ship a DuckDB statement (``*.sql`` beside the module) that states
the same result independently; the test-suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql(name: str) -> str:
    """The DuckDB statement ``<name>.sql`` kept beside the plans."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
