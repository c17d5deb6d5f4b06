"""Row selection over the history: periods, importers, tariff prefixes, companies.

Every filter is a plain Column predicate, so Catalyst pushes it into the
Parquet scan where it can: period predicates prune ``period=`` partitions of a
stored history, and a tariff prefix becomes a ``StringStartsWith`` filter on
row-group statistics.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.keys import month_index, regime

_PERIOD_ARG = re.compile(r"^[0-9]{4}(0[1-9]|1[0-2])$")


def check_period(value: str) -> str:
    """Validate a ``YYYYMM`` argument (six digits, month 01-12)."""
    if not isinstance(value, str) or not _PERIOD_ARG.match(value):
        raise ValueError(f"period must be YYYYMM with month 01-12, got {value!r}")
    return value


def period_predicate(start: str | None = None, end: str | None = None,
                     months: Sequence[str] | None = None, col: str = "period") -> Column:
    """Inclusive text range and/or list of months; arguments are validated."""
    p = F.col(col)
    parts = []
    if start is not None or end is not None:
        rng = F.lit(True)
        if start is not None:
            rng = rng & (p >= check_period(start))
        if end is not None:
            rng = rng & (p <= check_period(end))
        parts.append(rng)
    if months:
        parts.append(p.isin([check_period(m) for m in months]))
    if not parts:
        return F.lit(True)
    out = parts[0]
    for part in parts[1:]:
        out = out | part
    return out


def filter_periods(df: DataFrame, start: str | None = None, end: str | None = None,
                   months: Sequence[str] | None = None) -> DataFrame:
    """Rows within ``[start, end]`` (text comparison) or in ``months``."""
    return df.where(period_predicate(start, end, months))


def latest_period_value(df: DataFrame, col: str = "period") -> Column:
    """The newest period as a scalar subquery (evaluated once, used as a literal)."""
    return df.select(F.max(col)).scalar()


def latest_period(df: DataFrame, col: str = "period") -> DataFrame:
    """Rows of the newest period."""
    return df.where(F.col(col) == latest_period_value(df, col))


def like_contains(text: str) -> str:
    """LIKE pattern for 'contains ``text``' upper-cased; % and _ stay wildcards."""
    return "%" + text.upper().replace("\\", "\\\\") + "%"


def importer_matches(text: str, col: str = "importer") -> Column:
    """Upper-cased importer contains the upper-cased text; NULL never matches."""
    return F.upper(F.col(col)).like(like_contains(text))


def tariff_prefix(prefix: str, col: str = "tariff_code") -> Column:
    """Prefix match on the dotted code: '4015.12' matches, '401512' does not."""
    return F.col(col).startswith(prefix)



def search_importer(lines: DataFrame, text: str, prefix: str | None = None) -> DataFrame:
    """Tax lines of importers whose name contains ``text``, optionally within a prefix."""
    cond = importer_matches(text)
    if prefix:
        cond = cond & tariff_prefix(prefix)
    return lines.where(cond)



def selection_predicate(importer: str | None = None, tariff: str | None = None,
                        origin_code: str | None = None, customs: Sequence[str] | None = None,
                        regimes: Sequence[str] | None = None, start: str | None = None,
                        end: str | None = None) -> Column:
    """AND of the given selections; a NULL in a tested column fails the test."""
    cond = F.lit(True)
    if importer:
        cond = cond & importer_matches(importer)
    if tariff:
        cond = cond & tariff_prefix(tariff)
    if origin_code:
        cond = cond & (F.trim("origin_code") == origin_code.strip())
    if customs:
        cond = cond & F.col("customs_code").isin(list(customs))
    if regimes:
        cond = cond & regime("declaration_id").isin(list(regimes))
    if start or end:
        cond = cond & period_predicate(start, end)
    return cond


def apply_filters(df: DataFrame, **selection) -> DataFrame:
    """Rows matching every given selection (see :func:`selection_predicate`)."""
    return df.where(selection_predicate(**selection))


def filter_members(df: DataFrame, col: str, members: Sequence[str], exclude: bool = False) -> DataFrame:
    """Keep, or with ``exclude`` drop, the given members of ``col``.

    Excluding is NULL-safe: a NULL member is kept unless NULL is listed.
    """
    listed = [m for m in members if m is not None]
    hit = F.col(col).isin(listed) if listed else F.lit(False)
    if any(m is None for m in members):
        hit = hit | F.col(col).isNull()
    if exclude:
        return df.where(~F.coalesce(hit, F.lit(False)))
    return df.where(F.coalesce(hit, F.lit(False)))


def trailing_window(df: DataFrame, months: int = 12, offset: int = 0, col: str = "period") -> DataFrame:
    """Rows of the ``months`` months ending ``offset`` months before the data's latest month.

    Anchored on the latest month present, not on the clock: ``months=12`` is
    the last 12 months, ``offset=12`` the 12 before them. The latest month is a
    scalar subquery.
    """
    idx = month_index(col)
    latest = df.select(F.max(idx)).scalar()
    return df.where(idx.between(latest - offset - (months - 1), latest - offset))


def from_january_years_back(df: DataFrame, years_back: int, col: str = "period") -> DataFrame:
    """Rows from January ``years_back`` years before the latest year present."""
    latest_year = df.select(F.max(F.substring(col, 1, 4).try_cast("int"))).scalar()
    return df.where(F.col(col) >= F.format_string("%d01", latest_year - years_back))
