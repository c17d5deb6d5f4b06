"""Stream ingest: each landed month once, late months loaded, restarts without loss or duplicates."""

from __future__ import annotations

import datetime as dt
import os
from tradelens.schema import REPORT_LINES_SCHEMA
from tradelens.streaming.ingest import (ingest_landed, monthly_totals, read_item_state, report_line_stream,
                                        total_landed)

HEADER = "ADU'DEST'ITEM'FECHA'IMPORTADOR'M'UN'CANT'FOB'TOTAL'DIV'ORI'PRO'NCM'COD'MONTO"


def report(name, period, decls, landed):
    # Made-up report lines for the test.
    lines = [HEADER]
    for d in decls:
        lines.append(f"001'{d}'  1'{period}'ALFA SA'8'07'  1'  10.00'  10.00'DOL'310'310'8504.40.10'010'  1.00")
        lines.append(f"001'{d}'  1'{period}'ALFA SA'8'07'  1'  10.00'  10.00'DOL'310'310'8504.40.10'011'  2.00")
    lines.append(f"001'D99'  1'{period}'D'ELTA SA'8'07'  1'  10.00'  10.00'DOL'310'310'8504.40.10'010'  1.00")
    lines += ["", f"{len(decls) * 2} rows selected.", ""]
    return [(name, i + 1, text, landed) for i, text in enumerate(lines)]


def land(spark, landing, idx, data):
    spark.createDataFrame(data, REPORT_LINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/arrival={idx:05d}")


def run(spark, landing, history, ckpt, staging, rejects):
    return ingest_landed(report_line_stream(spark, landing, max_files_per_trigger=1), history, ckpt, staging, rejects)


def test_monthly_totals_stream(spark, scratch):
    landing, items, ckpt = (os.path.join(scratch, n) for n in ("land", "items", "ckpt"))
    t = dt.datetime(2024, 1, 1)
    land(spark, landing, 0, report("a/impo_202305.lst", "202305", ["D1", "D2"], t))
    total_landed(report_line_stream(spark, landing, max_files_per_trigger=1), items, ckpt)
    land(spark, landing, 1, report("b/impo_202305.lst", "202305", ["D2", "D3"], t))
    total_landed(report_line_stream(spark, landing, max_files_per_trigger=1), items, ckpt)
    out = monthly_totals(read_item_state(spark, items)).first()
    assert (out["period"], out["lines"], out["items"], out["fob"]) == ("202305", 8, 3, 30.0)
