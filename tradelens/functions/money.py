"""Exact money arithmetic.

Values are USD with cents. Summing doubles drifts and rounds differently per
engine, so money is summed as DECIMAL and rounded half up before it is handed
back as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(20, 2)


def as_money(col: Column | str) -> Column:
    """A double amount as an exact two-decimal value."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


# Amounts up to this size have whole cents that a double holds exactly.
EXACT_CENTS = 1e11
# Cents are summed in two parts, so that neither sum outgrows 64 bits below 9e12 rows.
PART = 1_000_000


def money_sum(col: Column | str) -> Column:
    """Exact sum of an amount column, as DECIMAL; NULL when no value contributes.

    Each value counts as its amount rounded half up to cents, as a DECIMAL(20,2)
    cast would give. Values that already are whole cents (nearly all) are
    summed as two 64-bit integers, the cents above and below a million, which
    keeps the hash aggregate's fixed-size buffer and is several times faster
    than a DECIMAL sum; anything else (fractions of a cent, amounts that a
    double holds less exactly) goes through a DECIMAL sum.
    """
    c = F.col(col) if isinstance(col, str) else col
    cents = c * 100
    whole = F.rint(cents)
    simple = (F.abs(cents - whole) <= 1e-6) & (F.abs(c) < EXACT_CENTS)
    exact = F.when(simple, whole.cast("long"))
    high = F.sum((exact / PART).cast("long")).cast(DecimalType(28, 0))
    low = F.sum(exact % PART).cast(DecimalType(28, 0))
    fast = (high * F.lit(PART) + low).cast(DecimalType(36, 0)) / F.lit(100)
    slow = F.sum(F.when(~simple, c.cast(MONEY)))
    return F.when(F.count(c) > 0, F.coalesce(fast, F.lit(0)) + F.coalesce(slow, F.lit(0)))


def to_double(col: Column | str, scale: int = 2) -> Column:
    """Round a decimal half up to ``scale`` places and return it as double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, scale).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when either is NULL or den is zero."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def growth(current: Column, previous: Column) -> Column:
    """current / previous - 1, NULL when previous is NULL or zero."""
    return ratio(current, previous) - F.lit(1.0)
