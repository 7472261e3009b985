"""Rounding half toward zero on the exact binary value of a double.

Published amounts are rounded to whole dollars and percentages to hundredths,
with exact halfway cases going toward zero. The decision has to be taken on the
exact value of the double: ``0.015`` is stored slightly below the half and
rounds to ``0.01``, ``0.025`` slightly above and rounds to ``0.03``. Spark's
``round`` is half-up and ``bround`` half-even, and both work on a decimal
conversion that loses the binary tail, so neither fits.

The whole part and the fraction of a double are exact. The fraction in hundredths,
``100 * f``, is not, but its distance from the half ``h`` above the last whole number is,
when taken as ``((64 * f - h) + 32 * f) + 4 * f``: multiples of powers of two are exact,
and near ``h`` each sum needs no more bits than a double has. Everything is plain
double arithmetic, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = 9007199254740992.0  # 2**53: from here on every double is whole and needs no rounding


def _size(x: Column) -> Column:
    """The absolute value up to _WHOLE. A null gives 0, as code without nulls is shorter."""
    return F.coalesce(F.least(F.abs(x), F.lit(_WHOLE)), F.lit(0.0))


def _carry(f: Column, hundredths: Column | None) -> Column:
    """1 if the fraction f goes up to the next whole number, or hundredth, else 0."""
    if hundredths is None:
        above = f > F.lit(0.5)
    else:
        half = hundredths + F.lit(0.5)
        above = ((f * F.lit(64.0) - half) + f * F.lit(32.0)) + f * F.lit(4.0) > F.lit(0.0)
    return F.when(above, F.lit(1)).otherwise(F.lit(0))


def _decimal(x: Column, units: Column, places: int) -> Column:
    """The rounded value from its size in units of the last place."""
    signed = F.when(x < F.lit(0.0), -units).otherwise(units).cast("decimal(20,0)")
    value = signed * F.lit(Decimal(1).scaleb(-places)) if places else signed
    target = f"decimal(38,{places})"
    # Spark fuses projections into one method up to the next array function. The JVM does
    # not compile methods above 8,000 bytes, so the decimals are made outside of it.
    huge = F.transform(F.array(x), lambda v: v.cast(target))[0]
    return F.when(F.abs(x) >= F.lit(_WHOLE), huge).when(x.isNotNull(), value.cast(target))


def round_half_down(x: Column, places: int) -> Column:
    """Round to ``places`` decimals (0 or 2), ties toward zero, as a decimal.

    The result type is ``decimal(38, places)``; it is never negative zero.
    """
    whole = F.floor(_size(x))
    f = _size(x) - whole
    if places == 0:
        return _decimal(x, whole + _carry(f, None), 0)
    hundredths = F.floor(f * F.lit(100.0))
    return _decimal(x, whole * F.lit(100) + hundredths + _carry(f, hundredths), 2)


def round_half_down_columns(df, cols, places: int):
    """``round_half_down`` of several columns, in one projection.

    Spark compiles a projection with an array function on its own and in small methods,
    whatever its size; spread over several projections, the arithmetic ends up in one
    method that soon is too long for the JVM to compile.
    """
    return df.withColumns({c: round_half_down(F.col(c), places) for c in cols})
