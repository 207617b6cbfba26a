"""Exact rounding of ratios, half away from zero.

Averages and shares are rounded from exact integer numerators and
denominators, never from doubles, so results do not depend on floating-point
error (a double 1.005 rounds down, the exact value rounds up).  Money is
carried as whole cents, means of rounded values as whole units of their last
place.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WHOLE = DecimalType(38, 0)


def _dec(value: int) -> Column:
    return F.lit(Decimal(value)).cast(WHOLE)


def units(col: Column | str, scale: int) -> Column:
    """An exact decimal with ``scale`` places as a whole number of its last place."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * _dec(10 ** scale)).cast(WHOLE)


def half_up_ratio(numerator: Column, denominator: Column, places: int,
                  numerator_scale: int = 0) -> Column:
    """Round ``numerator / (denominator * 10**numerator_scale)`` to ``places``.

    ``numerator`` is a whole number (count, cents, tenths...), ``denominator`` a
    count.  Rounds half away from zero on the exact quotient; a null or zero
    denominator gives null.  Result type is ``decimal(38, places)``.
    """
    shift = places - numerator_scale
    num = numerator.cast(WHOLE)
    den = denominator.cast(WHOLE)
    if shift >= 0:
        num = num * _dec(10 ** shift)
    else:
        den = den * _dec(10 ** (-shift))
    top = F.abs(num) * _dec(2) + den
    bottom = den * _dec(2)
    whole = ((top - top % bottom) / bottom).cast(WHOLE)
    signed = F.when(num < 0, -whole).otherwise(whole)
    scaled = signed * F.lit(Decimal(1).scaleb(-places)) if places > 0 else signed
    return F.when(den > 0, scaled.cast(DecimalType(38, places)))


def half_up_mean(total: Column, count: Column, places: int, total_scale: int = 0) -> Column:
    """Mean of values whose exact sum is ``total`` (with ``total_scale`` places)."""
    return half_up_ratio(units(total, total_scale), count, places, total_scale)


def half_up_percent(part: Column, whole: Column, places: int = 2, scale: int = 0) -> Column:
    """``100 * part / whole`` rounded half away from zero; null when ``whole`` is 0.

    ``part`` and ``whole`` are exact values with ``scale`` decimal places.
    """
    return half_up_ratio(units(part, scale) * _dec(100), units(whole, scale), places, 0)


def money(col: Column, scale: int = 2) -> Column:
    """An exact decimal sum as ``decimal(38, scale)``."""
    return F.round(col, scale).cast(DecimalType(38, scale))


def sql_half_up_ratio(numerator: str, denominator: str, places: int,
                      numerator_scale: int = 0) -> str:
    """The same rounding as :func:`half_up_ratio`, as DuckDB SQL text.

    ``numerator`` must be a whole-number expression; the result is
    ``DECIMAL(38, places)`` and null when the denominator is 0 or null.
    """
    shift = places - numerator_scale
    num = f"CAST(({numerator}) AS HUGEINT)"
    den = f"CAST(({denominator}) AS HUGEINT)"
    if shift >= 0:
        num = f"({num} * {10 ** shift})"
    else:
        den = f"({den} * {10 ** (-shift)})"
    whole = f"((2 * abs({num}) + {den}) // (2 * {den}))"
    signed = f"(CASE WHEN {num} < 0 THEN -{whole} ELSE {whole} END)"
    value = f"CAST({signed} AS DECIMAL(38,0))"
    if places > 0:
        value = f"CAST({value} * CAST({Decimal(1).scaleb(-places)} AS DECIMAL({places + 1},{places})) AS DECIMAL(38,{places}))"
    return f"(CASE WHEN {den} > 0 THEN {value} END)"


def sql_units(expr: str, scale: int) -> str:
    """DuckDB text for an exact decimal as a whole number of its last place."""
    return f"CAST(({expr}) * {10 ** scale} AS HUGEINT)"
