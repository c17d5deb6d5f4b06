"""Derived keys: calendar parts of a period, regime, chapter, six-digit code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_period(col: Column | str) -> Column:
    """True when the text is six digits (month not checked)."""
    return _c(col).rlike(r"^[0-9]{6}\z")


def month_date(col: Column | str) -> Column:
    """First day of a ``YYYYMM`` month; NULL unless six digits with month 01-12."""
    c = _c(col)
    return F.when(is_period(c), F.try_to_date(F.concat(c, F.lit("01")), "yyyyMMdd"))


def month_index(col: Column | str) -> Column:
    """Months since year 0 for a ``YYYYMM`` text; makes month offsets integer maths."""
    c = _c(col)
    return F.substring(c, 1, 4).try_cast("int") * 12 + F.substring(c, 5, 2).try_cast("int") - 1



def year_of(col: Column | str) -> Column:
    """First four characters of a period as int (NULL when not a number)."""
    return F.substring(_c(col), 1, 4).try_cast("int")


def regime(col: Column | str = "declaration_id") -> Column:
    """Customs regime: characters 6-9 of the declaration id."""
    return F.substring(_c(col), 6, 4)


def chapter(col: Column | str = "tariff_code") -> Column:
    """First two characters of the tariff code."""
    return F.substring(_c(col), 1, 2)



def tariff6(col: Column | str = "tariff_code") -> Column:
    """Tariff code without dots, cut to six characters."""
    return F.substring(F.replace(_c(col), F.lit("."), F.lit("")), 1, 6)


def with_derived_keys(df: DataFrame) -> DataFrame:
    """Add month date, year, quarter, month label, regime, chapter and tariff6."""
    md = month_date("period")
    return df.withColumns({
        "month_date": md,
        "year": F.year(md),
        "quarter": F.quarter(md),
        "month_label": F.date_format(md, "yyyy-MM"),
        "regime": regime("declaration_id"),
        "chapter": chapter("tariff_code"),
        "tariff6": tariff6("tariff_code"),
    })
