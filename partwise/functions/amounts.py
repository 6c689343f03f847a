"""Money amounts: parsing, finiteness, half-up rounding and exact means.

Rounding follows the decimal form people read: a double is taken at its
shortest decimal representation and rounded half away from zero, so
49999.995 becomes 50000.0 and -0.005 becomes -0.01.  Spark's ``round`` on
doubles does exactly this (it goes through ``BigDecimal.valueOf``), and it
stays inside whole-stage code generation.

Means are computed exactly.  Rounded amounts are whole cents, so a group's
sum is an exact decimal ``S`` over ``n`` rows and the mean in cents, rounded
half away from zero, is ``(2|S| + n) div 2n`` with the sign of ``S``.  This
avoids the floating-point sum whose result depends on summation order and so
on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums are carried as decimal(38, 0) cents: exact up to 10^36 cents.
_CENTS = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_amount(c: str | Column) -> Column:
    """Read a value as a double; text that is not a number becomes null."""
    return _col(c).try_cast("double")


def is_finite(c: str | Column) -> Column:
    """True for non-null, non-NaN, non-infinite doubles."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round half away from zero on the value's shortest decimal form."""
    return F.round(_col(c), scale)


def to_cents(c: str | Column) -> Column:
    """Whole cents of an amount already rounded to two places, as a decimal."""
    return (_col(c).try_cast("decimal(38,2)") * F.lit(100)).cast(_CENTS)


def sum_cents(c: str | Column) -> Column:
    """Aggregate: exact sum, in cents, of amounts rounded to two places."""
    return F.sum(to_cents(c))


def mean_half_up(total_cents: Column, n: Column) -> Column:
    """Exact mean of ``n`` amounts whose cent total is ``total_cents``.

    The result is rounded half away from zero to whole cents and returned as
    the double nearest to that two-place value (a correctly rounded division
    of two exactly representable numbers).  Null when ``n`` is zero.
    """
    s = total_cents.cast(_CENTS)
    cnt = n.cast(_CENTS)
    numerator = F.abs(s) * 2 + cnt
    denominator = cnt * 2
    # Integer division without a rounded decimal quotient: subtracting the
    # remainder first makes the division exact.
    magnitude = ((numerator - F.pmod(numerator, denominator)) / denominator).cast(_CENTS)
    cents = F.when(s < 0, -magnitude).otherwise(magnitude)
    return F.when(cnt > 0, cents.cast("double") / F.lit(100.0))
