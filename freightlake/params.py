"""Run parameters: the load date ``L`` and the run time ``A``.

Every builder takes them explicitly instead of reading the wall clock, so a
rerun with the same values gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LOAD_DATE = dt.date(2026, 7, 8)
DEFAULT_SNAPSHOT_DAY = dt.date(2026, 6, 30)
DEFAULT_WATERMARK = dt.datetime(2026, 6, 1, 0, 0, 0)
DAILY_RUN_HOUR = 6


@dataclass(frozen=True)
class RunParams:
    """Load date ``load_date`` (L) and run time ``as_of`` (A, default L 06:00:00)."""

    load_date: dt.date = DEFAULT_LOAD_DATE
    as_of: dt.datetime | None = None

    @property
    def run_time(self) -> dt.datetime:
        if self.as_of is not None:
            return self.as_of
        return dt.datetime.combine(self.load_date, dt.time(DAILY_RUN_HOUR))

    @property
    def load_date_col(self) -> Column:
        return date_lit(self.load_date)

    @property
    def run_time_col(self) -> Column:
        return ts_lit(self.run_time)


def ts_lit(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal (wall-clock, no zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    """A ``date`` literal."""
    return F.lit(value.isoformat()).cast("date")
