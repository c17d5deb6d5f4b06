"""Properties every item-grain result must keep."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F
from tradelens.functions.money import money_sum
from tradelens.operators.items import collapse_items
from tradelens.plans.cube import LABELS, code_summary, trade_cube, with_labels
from tradelens.schema import ITEM_KEY
from tradelens.sources.tables import tax_lines


def item_fob(lines):
    return collapse_items(lines, ITEM_KEY, ["item_fob"]).agg(money_sum("item_fob")).first()[0]


def test_repeating_tax_lines_keeps_item_value(spark, sf0001):
    lines = tax_lines(spark, sf0001)
    assert item_fob(lines.unionByName(lines).unionByName(lines.limit(500))) == item_fob(lines)


def test_cube_reconciles_with_items(spark, sf001):
    lines = tax_lines(spark, sf001)
    cube = trade_cube(with_labels(code_summary(lines), sf001, *LABELS))
    totals = cube.agg(F.sum("fob"), F.sum("fob_excluded"), F.sum("items")).first()
    items = (lines.where(F.col("period") >= "201901")
             .groupBy("customs_code", "declaration_id", "item_no")
             .agg(F.min("item_fob").alias("v"), F.min("period").alias("p"))
             .where(F.col("v").isNotNull() & F.col("p").rlike("^[0-9]{6}$")))
    expected = items.agg(money_sum("v")).first()[0]
    assert float(totals[0]) + float(totals[1]) == pytest.approx(float(expected), abs=0.05)
    assert totals[2] <= items.count()


def test_exact_quantiles_match_percentile(spark):
    import random

    from tradelens.operators.quantiles import exact_quantiles
    rnd = random.Random(7)
    data = [(float(rnd.choice([rnd.randint(1, 50), rnd.random() * 1e6])),) for _ in range(5000)] + [(None,)]
    df = spark.createDataFrame(data, "v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    expected = df.select(F.percentile("v", probs)).first()[0]
    for accuracy in (100, 1_000_000):
        got = exact_quantiles(df, "v", probs, accuracy=accuracy)
        assert got == pytest.approx(expected, rel=1e-12)
    assert exact_quantiles(df.where("v < 0"), "v", [0.5]) == [None]


def test_money_sum_is_exact_and_rounds_fractions_of_a_cent(spark):
    from decimal import Decimal

    # Made-up amounts: whole cents, a half cent, a third of a cent, a huge value and NULL.
    df = spark.createDataFrame([(0.1,), (0.2,), (0.29,), (0.005,), (1 / 3,), (2e11,), (None,)], "v double")
    total = df.agg(money_sum("v").alias("s")).first()["s"]
    assert total == Decimal("200000000000.93")
    assert df.where("v IS NULL").agg(money_sum("v")).first()[0] is None


def test_cube_series_generalizes_origin_selection(spark, sf0001):
    from tradelens.plans.cube import dashboard_summary
    from tradelens.plans.dashboard import cube_series, origin_series_selection

    summary = dashboard_summary(spark, sf0001, "origin")
    generic = sorted(tuple(r) for r in cube_series(summary, "origin_group", ["China"]).collect())
    named = sorted(tuple(r)[:3] for r in origin_series_selection(spark, sf0001).collect())
    assert generic == named
    two = cube_series(summary, "origin_group", ["China", "Brazil"], "items").collect()
    assert all(r["selection"] in ("China", "Brazil", "all") for r in two) and two
