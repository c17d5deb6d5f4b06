"""Physical plans: filters reach the scan, reference joins stay small, no Python in hot paths."""

from __future__ import annotations

import os
import re
from tradelens.operators.filters import tariff_prefix
from tradelens.sources.tables import tax_lines


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prefix_filter_is_pushed(spark, sf0001):
    plan = plan_of(tax_lines(spark, sf0001).where(tariff_prefix("8504")))
    assert "StringStartsWith(tariff_code,8504)" in plan


def test_cube_reads_raw_lines_once(spark, sf0001):
    from tradelens.plans.cube import trade_cube_build

    plan = plan_of(trade_cube_build(spark, sf0001))
    scans = [line for line in plan.split("\n") if "FileScan" in line or "Location" in line]
    assert scans and not [s for s in scans if "tax_lines" in s], scans


def test_share_shift_has_no_repeated_subqueries(spark, sf0001):
    from tradelens.plans.dashboard import share_shift_winners_losers

    plan = plan_of(share_shift_winners_losers(spark, sf0001))
    assert "Subquery" not in plan and plan.count("FileScan") <= 8


def before_shuffle(df) -> list[str]:
    """For each scan, what is done to its rows in the task that reads them."""
    steps, found = [], []
    for line in plan_of(df).split("\n"):
        steps = [] if "Exchange" in line else [*steps, line]
        found += ["\n".join(steps)] if "FileScan" in line else []
    assert found
    return found
