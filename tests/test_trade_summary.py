"""The stored trade summary, its audit and the dashboard's figures, on made-up declarations with known totals."""

from __future__ import annotations

import json
import os

import pytest

from tradelens.plans.cube import cube_audit
from tradelens.plans.figures import dashboard_figures
from tradelens.schema import HISTORY_COLUMNS, HISTORY_SCHEMA

REFERENCE = {
    "chapters": ("chapter long, name string", [(84, "Machines"), (27, "Fuels")]),
    "sectors": ("lo long, hi long, name string", [(80, 89, "Industry"), (20, 29, "Energy")]),
    "countries": ("code string, name string, iso3 string, region string, map_name string", [("310", "China", "CHN", "Asia", "China"), ("999", "Re-import", None, "Other", None)]),
    "code_labels": ("kind string, code string, label string", [("country", "310", "CHINA"), ("country", "200", "CHILE")]),
    "blocs": ("iso3 string, bloc string", [("DEU", "EU")]),
    "transport_modes": ("code string, name string, mode_group string", [("8", "Ship", "Sea")]),
}


def lines(spark, rows):
    """Tax lines of (period, declaration, item, value, tariff code, origin)."""
    made = []
    for period, declaration, item, value, tariff, origin in rows:
        line = dict.fromkeys(HISTORY_COLUMNS) | {"period": period, "customs_code": "001", "declaration_id": declaration, "item_no": item,
                                                 "item_fob": value, "tariff_code": tariff, "origin_code": origin, "transport_code": "8"}
        made.append(tuple(line.values()))
    return spark.createDataFrame(made, HISTORY_SCHEMA)


HISTORY = [("202401", "24001IC04A", 1, 1_000_000.0, "8504.40.10", "310"), ("202401", "24001IC04A", 1, 1_000_000.0, "8504.40.10", "310"),
           ("202401", "24001IC04A", 2, None, "8504.40.10", "310"), ("202401", None, None, 250_000.0, "8471.30.12", " "),
           ("202402", "24001IC04B", 1, 7_000_000.0, "2716.00.00", "310"), ("202502", "25001IC04C", 1, 450_000.0, "2710.12.59", "999"),
           # Reported again: the first item a month later with a smaller value, the second now with a value.
           ("202402", "24001IC04A", 1, 900_000.0, "8504.40.10", "310"), ("202503", "24001IC04A", 2, 5.5, "8504.40.10", "310"), ("202503", None, None, 1.0, "8471.30.12", " ")]


def summary_rows(df):
    return sorted((r["period"], r["chapter"] or "", r["excluded"], r["origin_code"] or "", r["transport_code"], float(r["fob"]), r["items"]) for r in df.collect())


def test_known_figures(spark, scratch):
    for name, (schema, rows) in REFERENCE.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    lines(spark, HISTORY).write.parquet(os.path.join(scratch, "tax_lines.parquet"))
    path = os.path.join(scratch, "figures.json")
    found = {(r["figure"], r["year"]): r["value"] for r in dashboard_figures(spark, scratch, path).collect()}
    assert found == {
        ("source_rows", None): 9, ("items", None): 5, ("excluded_items", None): 1, ("first_month", None): 202401, ("last_month", None): 202502,
        ("fob_musd", None): 1.4, ("excluded_fob_musd", None): 7.0, ("map_countries", None): 1, ("chapters", None): 3,
        ("fob_year_musd", 2024): 0.9, ("fob_year_musd", 2025): 0.5, ("excluded_fob_year_musd", 2024): 7.0, ("excluded_fob_year_musd", 2025): 0.0}
    with open(path) as f:
        written = json.load(f)
    assert written["last_12_months"] == ["202403", "202502"] and written["prior_12_months"] == ["202303", "202402"]
    assert written["fob_year_musd"] == {"2024": 0.9, "2025": 0.5} and written["cube_rows"] == 4

    audit = {r["metric"]: r["value"] if r["text"] is None else r["text"] for r in cube_audit(spark, scratch).collect()}
    assert (audit["source_rows"], audit["items"], audit["excluded_items"], audit["excluded_fob_millions"]) == (9, 5, 1, 7.0)
    assert audit["last12_to"] == "202502" and audit["fob_millions_2024"] == 0.9 and audit["mappable_countries"] == 1


def test_audit_without_included_value(spark, scratch):
    for name, (schema, rows) in REFERENCE.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    lines(spark, [("202402", "24001IC04B", 1, 0.0, "8504.40.10", "310")]).write.parquet(os.path.join(scratch, "tax_lines.parquet"))
    assert {r["metric"]: r["value"] for r in cube_audit(spark, scratch).collect()}["unmapped_share"] is None
