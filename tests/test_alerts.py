"""Watchlist alerts: one for each item, whatever lands when, and none lost or repeated by a restart."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from tests.test_stream import land, report
from tradelens.streaming.alerts import raise_alerts, read_alerts
from tradelens.streaming.ingest import report_line_stream


def files(landing):
    """Made-up reports; each has items of the watched code 8504.40.10."""
    day = lambda n: dt.datetime(2024, 1, n)
    return [report("a/impo_202305.lst", "202305", ["D50", "D51"], day(2)), report("b/impo_202305.lst", "202305", ["D51", "D52"], day(1)),
            report("a/impo_202301.lst", "202301", ["D50"], day(3)), report("c/impo_202305.lst", "202305", ["D50"], day(4))]


def test_restart_loses_and_repeats_no_alert(spark, scratch):
    landing, alerts, ckpt = (os.path.join(scratch, n) for n in ("land", "alerts", "ckpt"))
    codes = spark.createDataFrame([("8504",), ("850440",), ("99",)], "watch_code string")
    run = lambda: raise_alerts(report_line_stream(spark, landing, max_files_per_trigger=1), codes, alerts, ckpt)
    landed = files(landing)
    # A line without declaration, item number or value is an item of its own.
    landed[0].insert(3, ("a/impo_202305.lst", 99, "001'' x '202305'ALFA SA'8'07'1'n/a''DOL'310'310'8504.40.10'010'", landed[0][0][3]))
    for i, file in enumerate(landed[:2]):
        land(spark, landing, i, file)
        run()
    run()
    for i, file in enumerate(landed[2:], 2):
        land(spark, landing, i, file)
    run()
    found = {(r["watch_code"], r["period"], r["declaration_id"], r["item_no"]): r for r in read_alerts(spark, alerts).collect()}
    items = [("202305", "D50", 1), ("202305", "D51", 1), ("202305", "D52", 1), ("202301", "D50", 1), ("202305", None, None)]
    assert set(found) == {(code, *item) for code in ("8504", "850440") for item in items}
    assert found["8504", "202305", "D51", 1]["first_landed"] == dt.datetime(2024, 1, 1)
    assert found["8504", "202305", "D50", 1]["fob"] == 10.0 and found["8504", "202305", None, None]["fob"] is None
    raised = spark.read.parquet(alerts).where("is_new").collect()
    assert set(Counter((r["watch_code"], r["period"], r["declaration_id"]) for r in raised).values()) == {1} and len(raised) == len(found)


def test_old_items_are_forgotten(spark, scratch):
    landing, alerts, ckpt = (os.path.join(scratch, n) for n in ("land", "alerts", "ckpt"))
    codes = spark.createDataFrame([("8504",)], "watch_code string")
    landed = files(landing)
    for i, file in enumerate([landed[0], landed[2], landed[3]]):
        land(spark, landing, i, file)
        raise_alerts(report_line_stream(spark, landing), codes, alerts, ckpt, keep_days=1e-7)
    raised = Counter(r["declaration_id"] for r in spark.read.parquet(alerts).where("is_new and period = '202305'").collect())
    assert raised == {"D50": 2, "D51": 1}
    assert read_alerts(spark, alerts).count() == 3 and read_alerts(spark, os.path.join(scratch, "none")).count() == 0
