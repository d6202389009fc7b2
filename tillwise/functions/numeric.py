"""Exact decimal arithmetic for report figures.

Reports round ratios (means, shares, margins) half away from zero on the
*exact* quotient. Spark's decimal division rounds to a limited scale first,
and ``avg`` on decimals keeps only six places, so rounding its result again
can move a value across a tie. These helpers do the division on unscaled
integers instead: the quotient is formed with an exact integer division and
a remainder test, all in ``decimal(38,0)``, inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT38 = T.DecimalType(38, 0)


def _unscaled(c: Column, scale: int) -> Column:
    """Unscaled integer of a value with ``scale`` decimal places, as decimal(38,0)."""
    if scale == 0:
        return c.cast(_INT38)
    return (c * F.lit(10**scale)).cast(_INT38)


def round_ratio(
    num: Column,
    den: Column,
    digits: int = 2,
    num_scale: int = 2,
    den_scale: int = 0,
    precision: int = 22,
) -> Column:
    """``round(num / den, digits)`` half away from zero on the exact quotient.

    ``num`` and ``den`` are decimals (or integers) with ``num_scale`` and
    ``den_scale`` decimal places. NULL when either side is NULL or ``den`` is 0.
    The result is ``decimal(precision, digits)``.
    """
    a = _unscaled(num, num_scale)
    b = _unscaled(den, den_scale)
    shift = den_scale - num_scale + digits
    if shift > 0:
        a = (a * F.lit(10**shift)).cast(_INT38)
    elif shift < 0:
        b = (b * F.lit(10 ** (-shift))).cast(_INT38)
    top = F.abs(a) * 2 + F.abs(b)
    bottom = F.abs(b) * 2
    # top - top % bottom is a multiple of bottom, so this division is exact.
    quotient = ((top - top % bottom) / bottom).cast(_INT38)
    signed = F.when((a < 0) != (b < 0), -quotient).otherwise(quotient)
    scaled = signed if digits == 0 else signed / F.lit(10**digits)
    return F.when(b == 0, F.lit(None)).otherwise(scaled.cast(T.DecimalType(precision, digits)))


def round_row_ratio(
    num: Column,
    den: Column,
    digits: int = 2,
    num_scale: int = 2,
    den_scale: int = 0,
    precision: int = 22,
) -> Column:
    """:func:`round_ratio` for per-row values, in 64-bit integer arithmetic.

    For operands whose unscaled values stay below about 10^14 after scaling,
    such as ``decimal(12,2)`` sale amounts, percents of them and quantities:
    the work is long arithmetic with an exact integral ``div`` instead of
    38-digit decimals, which Spark evaluates on arbitrary-precision objects.
    Integer overflow (only possible far outside that range) fails the job.
    """
    a = (num * F.lit(10**num_scale)).cast("long")
    b = (den * F.lit(10**den_scale)).cast("long")
    shift = den_scale - num_scale + digits
    if shift > 0:
        a = a * F.lit(10**shift)
    elif shift < 0:
        b = b * F.lit(10 ** (-shift))
    top = F.abs(a) * 2 + F.abs(b)
    quotient = F.call_function("div", top, F.abs(b) * 2)
    signed = F.when((a < 0) != (b < 0), -quotient).otherwise(quotient)
    scaled = signed.cast(T.DecimalType(18, 0))
    if digits:
        scaled = scaled / F.lit(10**digits)
    return F.when(b == 0, F.lit(None)).otherwise(scaled.cast(T.DecimalType(precision, digits)))


def exact_mean(total: Column, count: Column, digits: int = 2, scale: int = 2) -> Column:
    """Mean as ``total / count`` rounded half away from zero; NULL when count is 0."""
    return round_ratio(total, count, digits=digits, num_scale=scale, den_scale=0)


def share_pct(part: Column, whole: Column, digits: int = 2, scale: int = 2, precision: int = 22) -> Column:
    """``100 * part / whole`` rounded half away from zero; both share ``scale``."""
    return round_ratio(part * F.lit(100), whole, digits=digits, num_scale=scale, den_scale=scale, precision=precision)


def as_double_ratio(num: Column, den: Column) -> Column:
    """Plain double quotient, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def sql_round_ratio(num: str, den: str, digits: int = 2, num_scale: int = 2, den_scale: int = 0, precision: int = 22) -> str:
    """DuckDB text of :func:`round_ratio`, for reference queries used in tests."""
    a = f"CAST(({num}) * {10**num_scale} AS HUGEINT)"
    b = f"CAST(({den}) * {10**den_scale} AS HUGEINT)"
    shift = den_scale - num_scale + digits
    if shift > 0:
        a = f"({a} * {10**shift})"
    elif shift < 0:
        b = f"({b} * {10 ** (-shift)})"
    q = f"((2 * abs({a}) + abs({b})) // (2 * abs({b})))"
    signed = f"(CASE WHEN ({a} < 0) <> ({b} < 0) THEN -{q} ELSE {q} END)"
    if digits == 0:
        value = f"CAST({signed} AS DECIMAL(38,0))"
    else:
        value = f"(CAST({signed} AS DECIMAL(36,0)) * CAST({10.0 ** -digits:.{digits}f} AS DECIMAL({digits + 1},{digits})))"
    return f"(CASE WHEN {b} = 0 THEN NULL ELSE CAST({value} AS DECIMAL({precision},{digits})) END)"
