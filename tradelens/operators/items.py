"""Collapse tax lines to items.

A stored row is one tax line; the item's value and attributes repeat on every
tax line of the item. Summing ``item_fob`` over rows counts an item once per
tax line, so every value measure first collapses to one row per item.

The collapse is the one large shuffle of most reports. It groups on the item
key only, after projecting the columns the report needs, and takes the
smallest non-NULL value of each attribute (``min`` ignores NULLs and, unlike
``any_value``, is deterministic). Hot importers or tariff codes do not skew
this shuffle: the key includes the declaration.

``min`` over strings cannot use a hash aggregate, so a direct group-by sorts every
raw line before its map-side step. So lines with equal attributes are first counted, and their tax
summed, with a hash aggregate: the tax lines of an item repeat the same attributes, so a task holds and
sorts about one row per item. The count takes part in the next
step, as Spark would drop a plain ``distinct`` there. Over 6.7 million lines this takes two thirds of the time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.keys import is_period, month_index
from tradelens.functions.money import as_money
from tradelens.schema import ITEM_ATTRIBUTES, ITEM_KEY, OFFICE_ITEM_KEY


def collapse_items(lines: DataFrame, key: Sequence[str] = ITEM_KEY,
                   cols: Iterable[str] | None = None, with_tax: bool = False,
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per item, keyed on ``key`` (NULL parts group together).

    ``cols``: attributes to carry, each the smallest non-NULL value among the
    item's rows (default: every item attribute not in the key). ``with_tax``
    adds ``tax_total`` (sum of ``tax_amount`` over all rows, repeats included)
    and ``tax_lines`` (row count). ``extra`` adds named aggregate expressions over all rows.
    """
    key = list(key)
    attrs = [c for c in (cols if cols is not None else ITEM_ATTRIBUTES) if c not in key]
    least = [F.min(c).alias(c) for c in attrs]
    if extra:
        taxes = [F.sum("tax_amount").alias("tax_total"), F.count(F.lit(1)).alias("tax_lines")] if with_tax else []
        return lines.groupBy(*key).agg(*least, *taxes, *[expr.alias(name) for name, expr in extra.items()])
    if with_tax:
        return unlike_lines(lines, key, attrs, F.sum("tax_amount").alias("tax_total")).groupBy(*key).agg(
            *least, F.sum("tax_total").alias("tax_total"), F.sum("lines").alias("tax_lines"))
    if not attrs:
        return lines.select(*key).distinct()
    return unlike_lines(lines, key, attrs).groupBy(*key).agg(*least, F.sum("lines").alias("__lines")).where("__lines > 0").drop("__lines")


def unlike_lines(lines: DataFrame, key: Sequence[str], attrs: Sequence[str], *sums: Column) -> DataFrame:
    """The distinct combinations of key and attributes, with the number of their ``lines`` and other sums."""
    return lines.groupBy(*key, *attrs).agg(F.count(F.lit(1)).alias("lines"), *sums)


# Dashboard items: the grain of the trade cube.
DASHBOARD_START = "201901"
EXCLUDED_PREFIX = "2716"


def dashboard_items(lines: DataFrame, since: str = DASHBOARD_START,
                    excluded_prefix: str = EXCLUDED_PREFIX) -> DataFrame:
    """Items of the dashboard: office, declaration and item number as key.

    Keeps periods from ``since``; each item takes its smallest non-NULL period,
    tariff code, trimmed origin and transport codes, and value. Items without a
    value or with a malformed period are dropped. ``excluded`` flags the
    tariff prefix whose declared values are implausible (electricity); a NULL
    tariff counts as included. ``month_idx`` numbers the month for windows.
    """
    projected = lines.where(F.col("period") >= F.lit(since)).select(
        *OFFICE_ITEM_KEY, "period", "tariff_code", F.trim("origin_code").alias("origin_code"),
        F.trim("transport_code").alias("transport_code"), "item_fob")
    items = collapse_items(projected, OFFICE_ITEM_KEY, ["period", "tariff_code", "origin_code", "transport_code", "item_fob"])
    return (items
            .where(F.col("item_fob").isNotNull() & is_period("period"))
            .withColumns({
                "excluded": F.coalesce(F.col("tariff_code").startswith(excluded_prefix), F.lit(False)),
                "month_idx": month_index("period"),
                "fob": as_money("item_fob"),
            }))
