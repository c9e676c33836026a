"""Exact rates and ratios.

Percentages are computed in integer arithmetic and rounded half up, so a rate is the
same on every engine and at every scale; a floating-point division can land a hair
below a .5 boundary and round the wrong way.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from benefitscope.functions.parsing import col_


def int_div(x: Column, y: Column) -> Column:
    """Exact integer division of longs, truncated toward zero (NULL when y is 0)."""
    x, y = x.cast("decimal(38,0)"), y.cast("decimal(38,0)")
    whole = (x - (x % y)).cast("decimal(38,0)") / y
    return F.when(y != 0, whole.cast("long"))


def pct(a: str | Column, b: str | Column, scale: int, precision: int = 5) -> Column:
    """100 * a / b rounded half up to `scale` places, as decimal(precision, scale).

    The sign of a negative rate is kept and its magnitude rounded. NULL when b is 0 or NULL.
    """
    # Wide decimals: sums of rupees times the factor pass the range of a long.
    a, b = col_(a).cast("decimal(20,0)"), col_(b).cast("decimal(20,0)")
    factor = 10 ** (scale + 2)
    mag = int_div(F.abs(a) * F.lit(2 * factor) + F.abs(b), F.lit(2) * F.abs(b))
    signed = F.when((a < 0) != (b < 0), -mag).otherwise(mag)
    value = signed.cast("decimal(38,0)") / F.lit(10**scale).cast("decimal(38,0)")
    return F.when(b != 0, value.cast(f"decimal({precision},{scale})"))


def ratio(a: str | Column, b: str | Column) -> Column:
    """a / b as a wide decimal for ranking; equal fractions compare equal. NULL when b is 0."""
    a, b = col_(a), col_(b)
    return F.when(b != 0, a.cast("decimal(20,0)") / b.cast("decimal(20,0)"))


def share(a: str | Column, b: str | Column) -> Column:
    """Unrounded 100 * a / b as a double; NULL when b is 0."""
    a, b = col_(a), col_(b)
    return F.when(b != 0, F.lit(100.0) * a.cast("double") / b.cast("double"))


def round_half_up(x: Column, scale: int, precision: int) -> Column:
    """Round a decimal half away from zero and fix its type."""
    return F.round(x, scale).cast(f"decimal({precision},{scale})")


def int_mean(total: str | Column, n: str | Column) -> Column:
    """Integer mean truncated toward zero; NULL when n is 0."""
    total, n = col_(total).cast("long"), col_(n).cast("long")
    return int_div(total, n)


def scaled(x: str | Column, power: int, scale: int, precision: int) -> Column:
    """x / 10^power, exact, rounded half up to `scale` places.

    Multiplying by an exact decimal keeps every digit, so the rounding sees the true value.
    """
    factor = F.lit(Decimal(1).scaleb(-power))
    return round_half_up(col_(x).cast("decimal(25,0)") * factor, scale, precision)


def to_crore(rupees: str | Column, scale: int = 2, precision: int = 12) -> Column:
    """Rupees shown in crore (10^7), rounded half up."""
    return scaled(rupees, 7, scale, precision)


def to_lakh(n: str | Column, scale: int = 2, precision: int = 10) -> Column:
    """A count shown in lakh (10^5), rounded half up."""
    return scaled(n, 5, scale, precision)
