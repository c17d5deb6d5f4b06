"""Classification tables for the codes seen in the history.

Each job reduces the history to its distinct codes first (a map-side
aggregate, so the shuffle carries at most one row per code and task) and
classifies only those, joining the small reference tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.dimensions import origin_dimension, product_dimension, transport_dimension
from tradelens.sources.tables import read_table, tax_lines


def classify_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chapter name and sector for each tariff chapter seen in the history."""
    seen = tax_lines(spark, tables_dir).select(F.substring("tariff_code", 1, 2).alias("chapter"))
    return product_dimension(seen, read_table(spark, tables_dir, "chapters"),
                             read_table(spark, tables_dir, "sectors"))


def classify_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated country, ISO3, region, map name and origin group for each (trimmed) origin code."""
    seen = tax_lines(spark, tables_dir).select(F.trim("origin_code").alias("origin_code"))
    return origin_dimension(seen, read_table(spark, tables_dir, "countries"),
                            read_table(spark, tables_dir, "code_labels"), read_table(spark, tables_dir, "blocs"))


def classify_transport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode name and mode group for each (trimmed) transport code."""
    seen = tax_lines(spark, tables_dir).select(F.trim("transport_code").alias("transport_code"))
    return transport_dimension(seen, read_table(spark, tables_dir, "transport_modes"))


CLASSIFY_PRODUCT_SQL = """
WITH s AS (SELECT DISTINCT substr(tariff_code, 1, 2) AS chapter FROM tax_lines),
n AS (SELECT chapter, CASE WHEN regexp_full_match(chapter, '[0-9]{2}') THEN CAST(chapter AS INTEGER) END AS chn FROM s)
SELECT n.chapter, CASE WHEN chn IS NULL THEN 'Sin dato' ELSE coalesce(c.name, 'Otros') END AS chapter_name,
       coalesce(x.name, 'Otros') AS sector
FROM n LEFT JOIN chapters c ON c.chapter = n.chn LEFT JOIN sectors x ON n.chn BETWEEN x.lo AND x.hi
"""

CLASSIFY_ORIGIN_SQL = r"""
WITH s AS (SELECT DISTINCT trim(origin_code, ' ') AS origin_code FROM tax_lines),
cl AS (SELECT code, min(trim(label, ' ')) AS label FROM code_labels WHERE kind = 'country' GROUP BY code),
j AS (SELECT s.origin_code, c.name, c.iso3 AS c_iso3, c.region AS c_region, c.map_name AS c_map,
             c.code IS NOT NULL AS known, coalesce(cl.label, 'Sin dato') AS lab
      FROM s LEFT JOIN countries c ON c.code = s.origin_code LEFT JOIN cl ON cl.code = s.origin_code),
k AS (SELECT *, (starts_with(lab, 'ZF') OR starts_with(lab, 'Z.F') OR starts_with(lab, 'TIERRA DEL FUEGO')) AS sp
      FROM j),
r AS (SELECT origin_code,
        CASE WHEN known THEN name WHEN sp THEN 'Tierra del Fuego y zonas francas'
             ELSE list_aggr(list_transform(range(1, length(lab) + 1),
                    lambda i: CASE WHEN i = 1 OR NOT regexp_full_match(substr(lab, i - 1, 1), '\pL')
                              THEN upper(substr(lab, i, 1)) ELSE lower(substr(lab, i, 1)) END), 'string_agg', '')
        END AS origin,
        CASE WHEN known THEN c_iso3 END AS iso3,
        CASE WHEN known THEN c_region WHEN sp THEN 'Áreas especiales' ELSE 'Otros' END AS region,
        CASE WHEN known THEN c_map END AS map_name,
        CASE WHEN known THEN name END AS country_name
      FROM k)
SELECT origin_code, origin, iso3, region, map_name,
       CASE WHEN region = 'Áreas especiales' THEN 'Áreas especiales'
            WHEN country_name IN ('Brazil', 'China', 'United States') THEN country_name
            WHEN iso3 IN (SELECT iso3 FROM blocs) THEN 'Unión Europea'
            ELSE 'Resto del mundo' END AS origin_group
FROM r
"""

CLASSIFY_TRANSPORT_SQL = """
WITH s AS (SELECT DISTINCT trim(transport_code, ' ') AS transport_code FROM tax_lines)
SELECT transport_code, coalesce(m.name, 'Sin informar') AS transport,
       coalesce(m.mode_group, 'Otras y sin informar') AS transport_group
FROM s LEFT JOIN transport_modes m ON m.code = s.transport_code
"""
