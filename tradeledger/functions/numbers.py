"""Column expressions for quantities, money, ratios and times.

All are native Spark expressions. Arithmetic that could overflow or divide by
zero uses the ``try_`` forms, which give NULL instead of failing, so results
are the same with ANSI mode on or off.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trade money is reported in units of 10^7 Rial, kept to 7 decimal places
# (one Rial), so the scaling is exact.
MONEY_TYPE = "decimal(36,7)"
MONEY_SUM_TYPE = "decimal(38,7)"
RIAL_PER_UNIT = 10**7

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def parse_integer_text(c: Column) -> Column:
    """Read text as a 64-bit integer.

    Accepted: surrounding white space, an optional sign and ASCII digits,
    leading zeros allowed. Anything else (empty text, decimals, values beyond
    64 bits) gives NULL.
    """
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def is_bad_integer_text(c: Column) -> Column:
    """True for non-NULL text that ``parse_integer_text`` cannot read."""
    return c.isNotNull() & parse_integer_text(c).isNull()


def add_or_null(*cols: Column) -> Column:
    """Sum of the columns; NULL when any is NULL or the sum exceeds 64 bits.

    Added as decimals, so that only the full sum has to fit.
    """
    total = cols[0].cast("decimal(20,0)")
    for c in cols[1:]:
        total = total + c.cast("decimal(20,0)")
    return total.try_cast("bigint")


def imputed_value(value: Column, shares: Column, price: Column) -> Column:
    """The sent value, or shares * price when the sent value is NULL or 0."""
    return F.when(value.isNull() | (value == 0), F.try_multiply(shares, price)).otherwise(value)


def rial_to_units(value: Column) -> Column:
    """Exact Rial -> 10^7 Rial conversion as ``decimal(36,7)``.

    Multiplying by 1e-7 keeps every digit; dividing a wide decimal would drop
    the scale to 6.
    """
    return (value.cast("decimal(20,0)") * F.lit(Decimal("1E-7"))).cast(MONEY_TYPE)


def money_zero() -> Column:
    return F.lit(0).cast(MONEY_TYPE)


def ratio_half_up(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    Computed on exact integers, so values that sit on a rounding boundary in
    decimal are not moved by binary floating point. NULL when the denominator
    is NULL or 0.
    """
    scale = 10**places
    a = F.abs(numerator.cast("decimal(30,0)"))
    b = F.abs(denominator.cast("decimal(30,0)"))
    n = a * F.lit(2 * scale) + b
    d = b * F.lit(2)
    # n >= 0 and d > 0, so n - (n mod d) is an exact multiple of d and the
    # quotient is the exact floor of n / d.
    magnitude = (n - F.pmod(n, d)) / d
    sign = F.signum(numerator) * F.signum(denominator)
    return F.when(b != 0, magnitude.cast("double") * sign / F.lit(float(scale)))


def seconds_within_day(hhmmss: Column) -> Column:
    """``HHmmss`` as an integer -> seconds since midnight."""
    t = hhmmss.cast("int")
    return (F.floor(t / 10000) * 3600
            + F.floor((t % 10000) / 100) * 60
            + t % 100).cast("int")


def month_of(date_key: Column) -> Column:
    """``yyyyMMdd`` integer key -> ``yyyyMM`` integer key."""
    return F.floor(date_key / 100).cast("int")
