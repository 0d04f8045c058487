"""Column functions for parsing raw text times and deriving calendar keys.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A strict ISO-8601 local date-time: date, a space or 'T', time, optional fraction.
ISO_LOCAL_DATETIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"

_EPOCH_TEXT = "1970-01-01 00:00:00"


def parse_iso_timestamp(col: Column | str) -> Column:
    """Parse ISO local date-time text to ``timestamp_ntz``; anything else is NULL.

    Both ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-ddTHH:mm:ss.SSS`` parse. Blanks,
    other layouts (``dd/MM/yyyy HH:mm``) and impossible dates give NULL instead
    of failing the job, which the ANSI cast would do.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_LOCAL_DATETIME), F.translate(c, "T", " ").try_cast("timestamp_ntz"))


def epoch_seconds(col: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a ``timestamp_ntz``, fraction dropped.

    Built from the day number and the time of day of the wall-clock value, so
    the session time zone (and its daylight-saving shifts) plays no part.
    """
    c = F.col(col) if isinstance(col, str) else col
    days = F.datediff(F.to_date(c), F.lit(_EPOCH_TEXT[:10]).cast("date")).cast("long")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def date_key(col: Column | str) -> Column:
    """Integer ``yyyyMMdd`` of a date or timestamp; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def key_year(col: Column | str) -> Column:
    """Year part of a ``yyyyMMdd`` key."""
    c = F.col(col) if isinstance(col, str) else col
    return (c / 10000).cast("int")


def key_month(col: Column | str) -> Column:
    """Month part of a ``yyyyMMdd`` key."""
    c = F.col(col) if isinstance(col, str) else col
    return ((c / 100).cast("int") % 100).cast("int")
