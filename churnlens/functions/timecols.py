"""Timestamp helpers for NTZ (zone-less) columns."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
EVENT_DATE = "event_date"  # date partition column of stored event tables


def ntz_literal(value: dt.datetime | None) -> Column:
    """A TIMESTAMP_NTZ literal; built from text so no session zone applies."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def days_between(earlier: Column, later: Column) -> Column:
    """Fractional days from ``earlier`` to ``later`` (negative if reversed)."""
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / float(MICROS_PER_DAY)


@dataclass(frozen=True)
class TrailingWindow:
    """Events at or after ``as_of - days``; no upper bound.

    ``as_of`` is the data's "now".  A null ``as_of`` (no transactions) admits
    no event at all, because the comparison is null.
    """

    as_of: dt.datetime | None
    days: int = 30

    @property
    def as_of_col(self) -> Column:
        return ntz_literal(self.as_of)

    @property
    def start(self) -> dt.datetime | None:
        return None if self.as_of is None else self.as_of - dt.timedelta(days=self.days)

    @property
    def start_col(self) -> Column:
        return ntz_literal(self.start)

    def contains(self, time_col: str | Column) -> Column:
        col = F.col(time_col) if isinstance(time_col, str) else time_col
        return col >= self.start_col

    def filter(self, events: DataFrame, time_col: str, date_col: str = EVENT_DATE) -> DataFrame:
        """Rows of ``events`` inside the window.

        When the table carries a date partition column, the same bound is
        also stated on it, so only the partitions the window reaches are
        listed and read.
        """
        cond = self.contains(time_col)
        if date_col in events.columns and self.start is not None:
            cond = cond & (F.col(date_col) >= F.lit(self.start.date()))
        return events.where(cond)
