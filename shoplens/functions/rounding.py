"""Money arithmetic and the two rounding rules of the reports.

* Row revenue times 100, as a double, is rounded to a whole number of cents,
  halves to even.
* Report aggregates round half away from zero on exact decimals, as SQL
  ``ROUND`` on ``numeric`` does.  Sums run on ``decimal(38,2)`` so they do
  not depend on partition order, and means are computed as integer ratios,
  which avoids the intermediate rounding of decimal division.
* Amounts of ``LARGEST_MONEY`` or more are typing errors, not sales: doubles no
  longer hold their cents.  Reports leave them out of sums and means alike, and
  ``unreported_revenue`` lists them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Amounts from here on are in no sum; below it, sums of 10^10 rows are exact.
LARGEST_MONEY = 1e15


def round_revenue(x: Column) -> Column:
    """Round a double to cents, halves of ``x * 100`` to even."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def is_money(col: Column | str) -> Column:
    """Whether reports add up an amount; null for null."""
    return F.abs(_col(col)) < F.lit(LARGEST_MONEY)


def money(col: Column | str) -> Column:
    """A 2-place money double as an exact decimal; null if it is too large for a sum."""
    return F.when(is_money(col), _col(col).cast(MONEY))


def money_cents(col: Column | str) -> Column:
    """A 2-place money double as an exact whole number of cents."""
    return (money(col) * F.lit(100)).cast("decimal(38,0)")


def money_sum(col: Column | str) -> Column:
    """The exact sum of ``money(col)``; null if there is nothing to add.

    Amounts below ten million in whole cents, nearly all there are, are added as
    whole numbers, which is much faster than decimals; up to 9 * 10^9 rows fit.
    """
    c = _col(col)
    cents = F.rint(c * F.lit(100.0))
    usual = (F.abs(c) < F.lit(1e7)) & (cents / F.lit(100.0) == c)
    small = F.sum(F.when(usual, cents.cast("long"))).cast("decimal(20,0)") * F.lit(Decimal("0.01"))
    large = F.sum(F.when(~usual, money(c)))
    return F.coalesce(small + large, small, large).cast(MONEY)


def half_up_ratio(numerator: Column, denominator: Column, places: int = 0) -> Column:
    """``numerator / denominator`` rounded half away from zero, as a double.

    ``numerator`` is in units of the last kept place (cents for 2 places) and
    may be any exact number; ``denominator`` is a positive count.  The result
    is ``sign(a) * floor((2|a| + b) / 2b)`` units, divided by 10^places.
    """
    a = numerator.cast("decimal(38,10)")
    b = denominator.cast("decimal(38,0)")
    n = F.abs(a) * 2 + b
    d = b * 2
    # n - (n mod d) is an exact multiple of d, so this division is exact; a
    # plain n / d would round at 6 places first and could cross an integer.
    units = (n - F.pmod(n, d)) / d
    signed = F.when(a < 0, -units).otherwise(units)
    scaled = signed.cast("double") / F.lit(float(10**places))
    return F.when(denominator > 0, scaled)
