"""Exact sums and the two rounding conventions used by the reports.

Measures such as gwh carry a fixed number of decimals, so summing them as
DECIMAL is exact and independent of how rows are spread over partitions.
Shares are then computed from those exact sums in double precision and
rounded either half to even (the convention of the pandas-built tables) or
half away from zero (the convention of the SQL reports).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_even(c: Column | str, decimals: int) -> Column:
    """Scale by 10^d, round to the nearest integer with ties to even, unscale.

    ``+ 0.0`` turns a negative zero into a positive one.
    """
    scale = float(10**decimals)
    return F.rint(_col(c) * scale) / scale + 0.0


def half_up(c: Column | str, decimals: int) -> Column:
    """Scale by 10^d, round half away from zero, unscale (SQL ``ROUND``)."""
    scale = float(10**decimals)
    return F.round(_col(c) * scale, 0) / scale + 0.0


def exact(c: Column | str, scale: int = 2) -> Column:
    """The measure as a DECIMAL with ``scale`` decimals and 16 digits before them, ready for exact sums.

    A value of 10^16 or more, which no plant or area can have, is NULL and adds nothing.
    """
    return _col(c).try_cast(DecimalType(16 + scale, scale))


def dsum(c: Column | str, scale: int = 2) -> Column:
    """Exact sum of a measure with at most ``scale`` decimals (a DECIMAL)."""
    return F.sum(exact(c, scale))


def dbl(c: Column | str) -> Column:
    return _col(c).cast("double")


def ratio_pct(part: Column | str, total: Column | str) -> Column:
    """``part / total * 100`` in double precision; NULL when total is 0."""
    return F.try_divide(dbl(part), dbl(total)) * 100.0


def pct_of(part: Column | str, total: Column | str) -> Column:
    """``part * 100 / total`` in double precision (SQL order); NULL when total is 0."""
    return F.try_divide(dbl(part) * 100.0, dbl(total))


def growth_pct(current: Column | str, base: Column | str) -> Column:
    """``(current / base - 1) * 100``; NULL when base is 0 or missing."""
    return (F.try_divide(dbl(current), dbl(base)) - 1.0) * 100.0


def guarded_growth_pct(current: Column | str, base: Column | str) -> Column:
    """Growth that is 0.0 unless the base is positive (the dashboard's rule)."""
    b = dbl(base)
    return F.when(b > 0, (dbl(current) / b - 1.0) * 100.0).otherwise(F.lit(0.0))


def mean_of(total: Column | str, count: Column | str) -> Column:
    """Mean from an exact sum and a row count, in double precision."""
    return F.try_divide(dbl(total), dbl(count))


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """Mean as a DECIMAL quotient of an exact sum and a count (16 or more decimals)."""
    return _col(total) / _col(count).cast("decimal(20,0)")


def half_even_exact(c: Column | str, decimals: int) -> Column:
    """Round a DECIMAL half to even without passing through binary floating point.

    Means with repeating decimals carry rounding noise far below 10^-10; it
    is removed first so that an exact tie such as 644.445 stays a tie.
    """
    return F.bround(F.bround(_col(c), 10), decimals).cast("double") + 0.0
