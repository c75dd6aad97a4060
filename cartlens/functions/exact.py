"""Exact decimal ratios rounded once, half away from zero.

Spark's decimal division keeps at most 38 digits, so a quotient of two large
sums is cut to as few as six decimal places before ``round`` sees it; rounding
that again to cents can be one cent off (1.0049999 -> 1.005 -> 1.01).  The
helpers here turn both operands into exact integers and round with integer
arithmetic, so the result is the true ratio rounded once.

All expressions are built-in Catalyst expressions (no UDFs), so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Operands are brought to this many decimal places before being scaled to
# integers.  Money has two places and user factors such as an uplift of 0.05
# have at most four, so six places keep every operand exact.
_OPERAND_SCALE = 6
_INT = DecimalType(38, 0)
MONEY = DecimalType(20, 2)


def _as_int(c: Column) -> Column:
    """Exact integer ``c * 10**_OPERAND_SCALE`` as DECIMAL(38,0)."""
    scaled = c.cast(DecimalType(38, _OPERAND_SCALE)) * F.lit(10**_OPERAND_SCALE).cast(
        DecimalType(19, 0)
    )
    return scaled.cast(_INT)


def round_ratio(num: Column, den: Column, factor: int = 1, scale: int = 2) -> Column:
    """``factor * num / den`` computed exactly and rounded once to ``scale`` places.

    Rounding is half away from zero.  The result is NULL when either operand is
    NULL or ``den`` is zero (instead of raising, as division by zero would).
    Returned type is DECIMAL(20, scale).
    """
    n = _as_int(num) * F.lit(factor * 10**scale).cast(DecimalType(19, 0))
    return _rounded(n, _as_int(den), scale)


def integer_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` in units of ``10**-scale``, for whole numbers of up to 37 digits.

    For products too large for ``round_ratio``, which needs room for six decimal places:
    with money in cents, ``num / den`` is a number of cents.
    """
    return _rounded(num.cast(_INT), den.cast(_INT), scale)


def _rounded(n: Column, d: Column, scale: int) -> Column:
    """``n / d`` rounded half away from zero to a whole number of units of ``10**-scale``."""
    a = F.abs(n) * F.lit(2) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    safe_b = F.when(b == 0, F.lit(1).cast(_INT)).otherwise(b)
    # floor(a / b) without inexact division: subtract the remainder first, the
    # quotient of the two integers is then exact.
    magnitude = ((a - a % safe_b) / safe_b).cast(_INT)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (magnitude != 0), -magnitude).otherwise(magnitude)
    step = F.lit(Decimal(1).scaleb(-scale)).cast(DecimalType(scale + 1, scale))
    result = (signed * step).cast(DecimalType(20, scale))
    return F.when(n.isNull() | d.isNull() | (d == 0), F.lit(None).cast(DecimalType(20, scale))).otherwise(result)


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` exactly, rounded once to two places."""
    return round_ratio(part, whole, factor=100)


def mean(total: Column, count: Column) -> Column:
    """``total / count`` exactly, rounded once to two places; NULL for count 0."""
    return round_ratio(total, count)


def exact_decimal(value, digits: int, scale: int) -> Column:
    """``value`` as a DECIMAL(digits, scale) literal; an error if that would drop a digit."""
    number = Decimal(str(value))
    if number != round(number, scale) or abs(number) >= Decimal(10) ** (digits - scale):
        raise ValueError(f"{value} does not fit {digits} digits with {scale} decimal places")
    return F.lit(number).cast(DecimalType(digits, scale))


def money(c: Column) -> Column:
    """Cast a decimal sum to the money type DECIMAL(20,2)."""
    return c.cast(MONEY)


def attach(df, one_row, name: str = "_g"):
    """``df`` with the single row of ``one_row`` attached as struct column ``name``.

    The row comes from one struct-valued scalar subquery placed in a single
    projection; expressions then refer to ``name.field``.  Spark does not
    inline a subquery that later expressions reference several times, so the
    aggregate behind it is planned and run once, and no join is needed.
    """
    value = one_row.select(F.struct(*[F.col(c) for c in one_row.columns]).alias("v")).scalar()
    return df.withColumn(name, value)
