"""The figures that the dashboard's method page quotes, as a table and as one JSON file."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.items import DASHBOARD_START
from tradelens.plans.cube import LABELS, dashboard_summary, trade_cube
from tradelens.session import work_path
from tradelens.sinks.exports import write_text
from tradelens.sources.tables import tax_lines


def _millions(value: Decimal) -> float:
    return float((value / 1_000_000).quantize(Decimal("0.1"), ROUND_HALF_UP))


def _months_before(period: str, months: int) -> str:
    number = int(period[:4]) * 12 + int(period[4:]) - 1 - months
    return f"{number // 12:04d}{number % 12 + 1:02d}"


def dashboard_figures(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Every figure of the dashboard's method page: (figure, year, value); ``year`` is NULL but in yearly figures.

    Counts and months cover all dashboard items; money is in millions, with the electricity that the dashboard leaves out
    apart. The same figures go to the file ``path``, with the number of rows of the trade cube and the first and last month
    of the latest twelve and of the twelve before.
    """
    summary = dashboard_summary(spark, tables_dir, *LABELS)
    fob = lambda excluded: F.coalesce(F.sum(F.when(F.col("excluded") == excluded, F.col("fob"))), F.lit(0))
    years = summary.groupBy(F.substring("period", 1, 4).cast("int").alias("year")).agg(
        F.sum("items").alias("items"), F.coalesce(F.sum(F.when(F.col("excluded"), F.col("items"))), F.lit(0)).alias("excluded_items"),
        fob(False).alias("fob"), fob(True).alias("excluded_fob"), F.min("period").alias("first"), F.max("period").alias("last")).orderBy("year").collect()
    names = summary.agg(F.count_distinct(F.nullif("map_name", F.lit(""))), F.count_distinct("chapter_name")).first()
    last = years[-1]["last"] if years else None

    total = {
        "source_rows": tax_lines(spark, tables_dir).where(F.col("period") >= DASHBOARD_START).count(),
        "items": sum(y["items"] for y in years), "excluded_items": sum(y["excluded_items"] for y in years),
        "first_month": int(years[0]["first"]) if years else None, "last_month": int(last) if years else None,
        "fob_musd": _millions(sum(y["fob"] for y in years)), "excluded_fob_musd": _millions(sum(y["excluded_fob"] for y in years)),
        "map_countries": names[0], "chapters": names[1],
    }
    yearly = {name: {y["year"]: _millions(y[column]) for y in years} for name, column in (("fob_year_musd", "fob"), ("excluded_fob_year_musd", "excluded_fob"))}
    windows = {name: [_months_before(last, first), _months_before(last, end)] if years else None
               for name, first, end in (("last_12_months", 11, 0), ("prior_12_months", 23, 12))}
    write_text(spark, path or f"{work_path(spark, 'dashboard-figures')}.json",
               json.dumps(total | yearly | {"cube_rows": trade_cube(summary).count()} | windows, indent=2))
    rows = [(name, None, value) for name, value in total.items()]
    rows += [(name, year, value) for name, values in yearly.items() for year, value in values.items()]
    return spark.createDataFrame([(n, y, None if v is None else float(v)) for n, y, v in rows], "figure string, year int, value double")


DASHBOARD_FIGURES_SQL = """
WITH k AS (SELECT * FROM tax_lines WHERE period >= '201901'),
i AS (SELECT min(period) AS period, min(tariff_code) AS t, min(trim(origin_code, ' ')) AS o, CAST(min(item_fob) AS DECIMAL(20,2)) AS v
      FROM k GROUP BY customs_code, declaration_id, item_no),
d AS (SELECT *, coalesce(starts_with(t, '2716'), false) AS ex, CAST(left(period, 4) AS INTEGER) AS year, left(t, 2) AS ch
      FROM i WHERE v IS NOT NULL AND regexp_full_match(period, '[0-9]{6}')),
y AS (SELECT year, sum(v) FILTER (NOT ex) AS inc, sum(v) FILTER (ex) AS exc FROM d GROUP BY year),
c AS (SELECT count(DISTINCT CASE WHEN ch IS NULL OR NOT regexp_full_match(ch, '[0-9]{2}') THEN 'Sin dato' ELSE coalesce(c.name, 'Otros') END) AS n
      FROM d LEFT JOIN chapters c ON c.chapter = TRY_CAST(ch AS BIGINT))
SELECT 'source_rows' AS figure, CAST(NULL AS INTEGER) AS year, CAST(count(*) AS DOUBLE) AS value FROM k
UNION ALL SELECT 'items', NULL, count(*) FROM d
UNION ALL SELECT 'excluded_items', NULL, count(*) FROM d WHERE ex
UNION ALL SELECT 'first_month', NULL, CAST(min(period) AS DOUBLE) FROM d
UNION ALL SELECT 'last_month', NULL, CAST(max(period) AS DOUBLE) FROM d
UNION ALL SELECT 'fob_musd', NULL, round(CAST(coalesce(sum(v) FILTER (NOT ex), 0) AS DECIMAL(30,2)) * CAST(0.000001 AS DECIMAL(7,6)), 1) FROM d
UNION ALL SELECT 'excluded_fob_musd', NULL, round(CAST(coalesce(sum(v) FILTER (ex), 0) AS DECIMAL(30,2)) * CAST(0.000001 AS DECIMAL(7,6)), 1) FROM d
UNION ALL SELECT 'fob_year_musd', year, round(CAST(coalesce(inc, 0) AS DECIMAL(30,2)) * CAST(0.000001 AS DECIMAL(7,6)), 1) FROM y
UNION ALL SELECT 'excluded_fob_year_musd', year, round(CAST(coalesce(exc, 0) AS DECIMAL(30,2)) * CAST(0.000001 AS DECIMAL(7,6)), 1) FROM y
UNION ALL SELECT 'map_countries', NULL, count(DISTINCT map_name) FROM countries WHERE map_name <> '' AND code IN (SELECT o FROM d)
UNION ALL SELECT 'chapters', NULL, n FROM c
"""
