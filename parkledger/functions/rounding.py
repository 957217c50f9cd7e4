"""Exact rounding of ratios of whole numbers.

Averages of money and percentages are computed from integer numerators
(cents, scaled counts) with integral division, so a result never lands on
the wrong side of a rounding tie the way a binary double can.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for a >= 0 and b > 0, as a long."""
    a = a.cast("bigint")
    b = b.cast("bigint")
    rest = a % b
    return ((a - rest).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("bigint")


def _half_up(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero, as a long; den > 0."""
    num = num.cast("bigint")
    den = den.cast("bigint")
    magnitude = _int_div(F.lit(2) * F.abs(num) + den, F.lit(2) * den)
    return F.signum(num).cast("bigint") * magnitude


def money_mean(total: Column, count: Column, places: int = 2, as_decimal: bool = False) -> Column:
    """total / count rounded half up to `places` (>= 2) decimals; NULL when count is 0.

    `total` is a decimal with two places, such as a sum of fines. The result
    is a double, or an exact decimal with `places` places when `as_decimal`.
    """
    if places < 2:
        raise ValueError("places must be at least 2")
    cents = (total * F.lit(100)).cast("bigint")
    scaled = _half_up(cents * F.lit(10 ** (places - 2)), count)
    if as_decimal:
        value = scaled.cast("decimal(38,0)") / F.lit(10**places).cast("decimal(38,0)")
        return F.when(count > 0, value.cast(f"decimal(38,{places})"))
    return F.when(count > 0, scaled / F.lit(10**places))


def ratio_half_up(num: Column, den: Column, factor: int, places: int) -> Column:
    """factor * num / den rounded half up to `places` decimals; NULL when den is 0."""
    scaled = _half_up(num.cast("bigint") * F.lit(factor * 10**places), den)
    return F.when(den > 0, scaled / F.lit(10**places))


def ratio_half_even(num: Column, den: Column) -> Column:
    """num / den rounded to a whole number, ties to even; num >= 0, NULL when den is 0."""
    n = num.cast("bigint")
    d = den.cast("bigint")
    q = _int_div(n, d)
    r = n - q * d
    up = F.when(F.lit(2) * r > d, 1).when((F.lit(2) * r == d) & (q % 2 == 1), 1).otherwise(0)
    return F.when(d > 0, (q + up).cast("double"))
