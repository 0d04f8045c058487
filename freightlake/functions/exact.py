"""Exact rates, means and rounding on integer arithmetic.

Rates and money drive ranks and colour bands, so they must not depend on float
summation order or on the double rounding that decimal division introduces.
Each helper works on whole counts or on hundredths held in ``long`` values and
rounds half away from zero once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of two non-negative integral columns, as ``long``.

    ``a - a mod b`` is a multiple of ``b``, so the decimal quotient is exact.
    """
    a, b = a.cast("decimal(38,0)"), b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("long")


def div_half_away(num: Column | str, den: Column | str) -> Column:
    """``round(num / den)`` half away from zero for integral columns; NULL when ``den`` is 0."""
    n, d = _c(num).cast("long"), _c(den).cast("long")
    mag = floor_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    return F.when(d != 0, mag * F.signum(n).cast("long") * F.signum(d).cast("long"))


def pct_2dp(part: Column | str, whole: Column | str, precision: int = 5) -> Column:
    """``part / whole * 100`` as ``decimal(precision,2)``, half away from zero; NULL when whole is 0."""
    return from_hundredths(div_half_away(_c(part).cast("long") * 10000, whole), precision)


def hundredths(col: Column | str) -> Column:
    """A two-place decimal as a whole number of hundredths (``long``)."""
    return (_c(col) * 100).cast("long")


def from_hundredths(col: Column | str, precision: int = 16) -> Column:
    """Whole hundredths back to ``decimal(precision, 2)``."""
    return (_c(col).cast("decimal(38,0)") / 100).cast(f"decimal({precision},2)")


def seconds_to_days_2dp(seconds: Column | str) -> Column:
    """Seconds as days, ``decimal(8,2)``, rounded half away from zero (432,432 s -> 5.01)."""
    return from_hundredths(div_half_away(seconds, F.lit(864)), 8)


def mean_hundredths_2dp(sum_hundredths: Column | str, n: Column | str, precision: int) -> Column:
    """Mean of two-place values, given their summed hundredths and count, rounded once."""
    return from_hundredths(div_half_away(sum_hundredths, n), precision)


def exact_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as ``decimal(31,11)``: equal fractions compare equal, distinct ones
    with denominators below about 10^5 compare correctly. Used to rank unrounded means."""
    return _c(num).cast("decimal(20,0)") / _c(den).cast("decimal(10,0)")
