"""Column expressions for rounding, clipping and safe ratios.

Two rounding conventions meet in this project: report SQL rounds exact decimals
half away from zero (``round`` on a decimal column), model outputs round half
to even (``bround``). Clipping keeps NULL as NULL, unlike ``least``/``greatest``
which skip NULL arguments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(c: Column | str, precision: int = 38, scale: int = 18) -> Column:
    """Cast to a wide decimal so arithmetic stays exact before rounding."""
    return col_(c).cast(f"decimal({precision},{scale})")


def round_half_up(c: Column | str, scale: int, precision: int = 20) -> Column:
    """Round an exact decimal half away from zero and fix the output type."""
    return F.round(col_(c), scale).cast(f"decimal({precision},{scale})")


def round_half_even(c: Column | str, scale: int) -> Column:
    """Round a double half to even, as the model and offer code does."""
    return F.bround(col_(c).cast("double"), scale)


def clip(c: Column | str, lo: float | Column | None = None, hi: float | Column | None = None) -> Column:
    """Clip into [lo, hi]; NULL stays NULL."""
    c = col_(c)
    out = c
    if lo is not None:
        lo_c = lo if isinstance(lo, Column) else F.lit(lo)
        out = F.when(out < lo_c, lo_c).otherwise(out)
    if hi is not None:
        hi_c = hi if isinstance(hi, Column) else F.lit(hi)
        out = F.when(out > hi_c, hi_c).otherwise(out)
    return F.when(c.isNull(), F.lit(None)).otherwise(out)


def floor_at(c: Column | str, lo: float) -> Column:
    """max(c, lo) with NULL propagated."""
    return clip(c, lo=lo)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises under ANSI mode)."""
    return F.try_divide(col_(num), col_(den))


def pct_decimal(num: Column | str, den: Column | str, scale: int) -> Column:
    """100 * num / den on exact decimals, rounded half away from zero."""
    # Operands keep 6 fractional digits, more than any stored amount or
    # probability has, and leave the quotient enough for every rounding tie.
    value = F.try_divide(dec(col_(num), 24, 6) * F.lit(100), dec(col_(den), 24, 6))
    return round_half_up(value, scale, 10)
