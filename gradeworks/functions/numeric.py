"""Rounding, means, rates and threshold ladders.

Two rounding rules are in use and they disagree at ties:

* the warehouse rounds half away from zero on a value's shortest decimal
  form (2.675 -> 2.68), which is what Spark's ``round`` does;
* the services round the exact binary value half to even
  (2.675 -> 2.67, because 2.675 is stored as 2.67499999...), which is what
  ``format_number`` does.

Means are taken over decimals so that they are exact and independent of
the order in which partial sums are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def round_half_up(col: Column, places: int) -> Column:
    """Half away from zero on the shortest decimal form of a double."""
    return F.round(col, places)


def round_half_even(col: Column, places: int) -> Column:
    """Half to even on the exact binary value of a double."""
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", col, F.lit(pattern)).try_cast("double")


def exact_mean(col: Column, scale: int = 16) -> Column:
    """Aggregate: the exact mean of ``col`` as a decimal.

    Each value is read at ``scale`` decimal places (its shortest decimal
    form, which is exact for values with at most that many places), the
    sum is exact, and the quotient keeps sixteen places, so a later rounding
    to a few places is the only one that matters.
    """
    total = F.sum(col.cast(DecimalType(12 + scale, scale)))
    count = F.count(col).cast(DecimalType(19, 0))
    return F.when(count > 0, total / count)


def mean_half_up(col: Column, places: int, scale: int = 16) -> Column:
    """Aggregate: exact mean rounded half away from zero, as a double."""
    return F.round(exact_mean(col, scale), places).cast("double")


def pct_half_up(part: Column, whole: Column, places: int = 1) -> Column:
    """``part / whole * 100`` rounded half away from zero, exactly.

    Both arguments are non-negative counts; the result is NULL when
    ``whole`` is 0.  Integer arithmetic keeps ties exact.
    """
    unit = 10 ** places
    scaled = part.cast("long") * (200 * unit) + whole.cast("long")
    divisor = whole.cast("long") * 2
    quotient = (scaled - scaled % divisor) / divisor
    return F.when(whole > 0, quotient / unit)


def safe_corr(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation, NULL for one row or a constant column."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def ladder(value: Column, cuts: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """The label of the first cut that ``value`` reaches (``>=``), else ``otherwise``.

    A NULL value falls through to ``otherwise``.
    """
    expr = None
    for threshold, label in cuts:
        cond = value >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))
