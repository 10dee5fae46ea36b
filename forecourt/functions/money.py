"""Exact money arithmetic.

Prices are ``decimal(12,2)``. Means, deviations and percentages are computed
as exact integer quotients of cents and rounded once, half away from zero.
Spark's ``avg`` on decimals keeps only a few extra digits, so rounding its
result would round twice; these helpers never do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"
_LONG_LIMIT = 9_000_000_000_000_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(price: Column | str) -> Column:
    """A ``decimal(p,2)`` amount as whole cents (``decimal(38,0)``), exactly."""
    return (_col(price) * F.lit(100)).cast(WIDE)


def rdiv(a: Column, b: Column) -> Column:
    """``a / b`` for whole numbers, rounded half away from zero, as a long.

    NULL when ``b`` is 0 or when the quotient does not fit a long. Uses
    integral division (``div``), which is exact on decimals.
    """
    a = _col(a).cast(WIDE)
    b = _col(b).cast(WIDE)
    aa, bb = F.abs(a), F.abs(b)
    q = F.call_function("div", (aa * F.lit(2) + bb).cast(WIDE), (bb * F.lit(2)).cast(WIDE))
    # A range guard only, so a double is precise enough and cannot overflow.
    fits = aa.cast("double") < bb.cast("double") * F.lit(float(_LONG_LIMIT))
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    return F.when((b != 0) & fits, signed)


def from_units(units: Column, scale: int, precision: int) -> Column:
    """Whole units of ``10**-scale`` as ``decimal(precision, scale)``, exactly."""
    if scale == 0:
        return units.cast(f"decimal({precision},0)")
    step = F.lit(f"{10 ** -scale:.{scale}f}").cast(f"decimal({scale + 1},{scale})")
    return (units.cast(WIDE) * step).cast(f"decimal({precision},{scale})")


def exact_mean(total: Column | str, count: Column | str, precision: int = 12) -> Column:
    """The mean ``total / count`` of a ``decimal(*,2)`` sum, rounded once to cents."""
    return from_units(rdiv(cents(total), _col(count)), 2, precision)


def ratio(numerator: Column, denominator: Column, scale: int, precision: int) -> Column:
    """``numerator / denominator`` (whole numbers) rounded once to ``scale`` decimals."""
    num = _col(numerator).cast(WIDE) * F.lit(10 ** scale).cast(WIDE)
    return from_units(rdiv(num, denominator), scale, precision)


def percent(numerator: Column, denominator: Column, scale: int = 2, precision: int = 18) -> Column:
    """``100 * numerator / denominator`` (same units) rounded once to ``scale`` decimals."""
    return ratio(_col(numerator).cast(WIDE) * F.lit(100), _col(denominator), scale, precision)
