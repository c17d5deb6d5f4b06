"""Dashboard measures over the code-grain trade summary.

Every measure here reads :func:`tradelens.plans.cube.code_summary`, whose rows
are already aggregated (months x chapters x origins x transport codes), so the
shares' unpartitioned windows and the top-k sorts run on a bounded number of
rows, never on lines or items. Shares are computed before members are hidden
or cut to a top-k, so hidden members stay in the denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.money import growth, ratio, to_double
from tradelens.operators.dimensions import OTHER, REST_OF_WORLD, SPECIAL_AREAS
from tradelens.operators.rankings import top_n
from tradelens.plans.cube import BASE_YEAR, dashboard_summary



def included() -> Column:
    """Rows of items that count on the dashboard (not excluded)."""
    return ~F.col("excluded")


def last12() -> Column:
    """Included rows in the trailing 12-month window."""
    return included() & F.col("in_last")

PIPELINE_GROUP = "Tuberías y red"


def _sum_where(cond: Column, col: str = "fob") -> Column:
    return F.sum(F.when(cond, F.col(col)))


def share_of_total(df: DataFrame, value: str = "fob", partition: Sequence[str] = (),
                   name: str = "share") -> DataFrame:
    """Member value over the total of its partition, or over the grand total.

    The grand total is one number computed up front (a small job over the
    aggregated members), so no window gathers every member into one task.
    """
    if partition:
        total = F.sum(F.col(value)).over(Window.partitionBy(*partition))
        return df.withColumn(name, ratio(F.col(value), total))
    grand = df.agg(F.sum(value)).first()[0]
    return df.withColumn(name, ratio(F.col(value), F.lit(grand).cast("double")))


def trailing_growth(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Last-12 and prior-12 FOB of included items, growth and its direction."""
    agg = summary.where(included()).groupBy(*by).agg(
        _sum_where(F.col("in_last")).alias("last"), _sum_where(F.col("in_prior")).alias("prior"))
    g = growth(F.col("last"), F.col("prior"))
    return agg.select(*by, to_double("last").alias("fob_last12"), to_double("prior").alias("fob_prior12"),
                      g.alias("growth"),
                      F.when(g >= 0, F.lit("up")).when(g < 0, F.lit("down")).alias("direction"))


def trailing_growth_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-12-month imports against the prior 12, excluding electricity."""
    return trailing_growth(dashboard_summary(spark, tables_dir))


def trailing_growth_by_chapter(spark: SparkSession, tables_dir: str, min_value: float = 1e7) -> DataFrame:
    """Chapters whose last-12 imports reach ``min_value``, ordered by growth."""
    out = trailing_growth(dashboard_summary(spark, tables_dir, "product"), ["chapter_name"])
    return out.where(F.col("fob_last12") >= min_value).orderBy(F.col("growth").desc_nulls_last(), "chapter_name")


def value_per_item_by_transport_group(spark: SparkSession, tables_dir: str,
                                      hidden: Sequence[str] = (PIPELINE_GROUP,)) -> DataFrame:
    """Average last-12 value per item by transport group, pipelines left out."""
    s = dashboard_summary(spark, tables_dir, "transport").where(last12() & ~F.col("transport_group").isin(list(hidden)))
    agg = s.groupBy("transport_group").agg(F.sum("fob").alias("fob"), F.sum("items").alias("items"))
    return agg.select("transport_group", to_double("fob").alias("fob_last12"), F.col("items").cast("long"),
                      ratio(F.col("fob"), F.col("items")).alias("value_per_item"))


def seasonality(summary: DataFrame) -> DataFrame:
    """Year x month-of-year matrix of included FOB (m01..m12)."""
    s = summary.where(included()).withColumn("m", F.month("month"))
    cols = [to_double(_sum_where(F.col("m") == m)).alias(f"m{m:02d}") for m in range(1, 13)]
    return s.groupBy("year").agg(*cols)


def seasonality_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year by month-of-year matrix of dashboard FOB."""
    return seasonality(dashboard_summary(spark, tables_dir))


def electricity_vs_fuels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: fuels FOB (chapter 27, included), excluded electricity FOB, and the latter where larger."""
    s = dashboard_summary(spark, tables_dir)
    agg = s.groupBy("year").agg(
        _sum_where(included() & (F.col("chapter") == "27")).alias("fuels"),
        _sum_where(F.col("excluded")).alias("electricity"))
    over = F.when(F.col("electricity").isNotNull()
                  & (F.col("fuels").isNull() | (F.col("electricity") > F.col("fuels"))), F.col("electricity"))
    return agg.select("year", to_double("fuels").alias("fuels_fob"), to_double("electricity").alias("electricity_fob"),
                      to_double(over).alias("electricity_over_fuels"))


def cube_series(summary: DataFrame, by: str, members: Sequence[str], measure: str = "fob") -> DataFrame:
    """Monthly included FOB (or items) for the selected members of one dimension.

    ``selection`` names the member when exactly one contributes to the month,
    'all' otherwise.
    """
    s = summary.where(included() & F.col(by).isin(list(members)))
    agg = s.groupBy("period").agg(F.sum(measure).alias("value"), F.count_distinct(by).alias("n"),
                                  F.min(by).alias("m"))
    value = F.col("value").cast("long") if measure == "items" else to_double("value")
    return agg.select("period", F.when(F.col("n") == 1, F.col("m")).otherwise(F.lit("all")).alias("selection"),
                      value.alias(measure))


def origin_series_selection(spark: SparkSession, tables_dir: str, groups: Sequence[str] = ("China",)) -> DataFrame:
    """Monthly FOB and items of the selected origin groups, labelled by the member when only one contributes."""
    s = dashboard_summary(spark, tables_dir, "origin").where(included() & F.col("origin_group").isin(list(groups)))
    agg = s.groupBy("period").agg(F.sum("fob").alias("fob"), F.sum("items").alias("items"),
                                  F.count_distinct("origin_group").alias("n"), F.min("origin_group").alias("g"))
    return agg.select("period", F.when(F.col("n") == 1, F.col("g")).otherwise(F.lit("all")).alias("selection"),
                      to_double("fob").alias("fob"), F.col("items").cast("long"))


def coverage_items_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly count of dashboard items (and excluded ones) for months carrying included items."""
    s = dashboard_summary(spark, tables_dir)
    agg = s.groupBy("period").agg(_sum_where(included(), "items").alias("items"),
                                  F.coalesce(_sum_where(F.col("excluded"), "items"), F.lit(0)).alias("excluded_items"))
    return agg.where(F.col("items").isNotNull()).select(
        "period", F.col("items").cast("long"), F.col("excluded_items").cast("long"))


def moving_average_12(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    """Monthly included FOB and its mean over this and the up to ``n - 1`` preceding months present."""
    s = dashboard_summary(spark, tables_dir).where(included())
    monthly = s.groupBy("period").agg(F.sum("fob").alias("fob"))
    w = Window.orderBy("period").rowsBetween(-(n - 1), 0)
    return monthly.select("period", to_double("fob").alias("fob"), to_double(F.avg("fob").over(w)).alias("ma12"))


def _last12_share(spark: SparkSession, tables_dir: str, label: str, by: Sequence[str]) -> DataFrame:
    s = dashboard_summary(spark, tables_dir, label).where(last12())
    agg = s.groupBy(*by).agg(F.sum("fob").alias("fob"))
    return share_of_total(agg)


def top_sectors_share(spark: SparkSession, tables_dir: str, n: int = 7) -> DataFrame:
    """Top sectors by last-12 imports with their share of the total."""
    shares = _last12_share(spark, tables_dir, "product", ["sector"])
    return top_n(shares, "fob", n, ["sector"]).select(
        "rank", "sector", to_double("fob").alias("fob_last12"), "share")


def top_origins_share(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    """Top origin countries by last-12 imports with their share of the total."""
    shares = _last12_share(spark, tables_dir, "origin", ["origin"])
    return top_n(shares, "fob", n, ["origin"]).select(
        "rank", "origin", to_double("fob").alias("fob_last12"), "share")


def transport_share_last12(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transport group's last-12 imports and share of the total, largest first."""
    shares = _last12_share(spark, tables_dir, "transport", ["transport_group"])
    # One row per transport group: a handful of rows, ranked in one window.
    rank = F.row_number().over(Window.orderBy(F.col("fob").desc(), "transport_group")).cast("int")
    return shares.select(rank.alias("rank"), "transport_group", to_double("fob").alias("fob_last12"), "share")


def sector_series_selection(spark: SparkSession, tables_dir: str,
                            sectors: Sequence[str] = ("Química",)) -> DataFrame:
    """Monthly FOB of the selected sectors, labelled by the sector when only one contributes."""
    return cube_series(dashboard_summary(spark, tables_dir, "product"), "sector", sectors)


def map_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-12 share per mappable country; unmapped FOB stays in the denominator."""
    shares = _last12_share(spark, tables_dir, "origin", ["map_name"])
    return shares.where(F.col("map_name").isNotNull()).select(
        "map_name", to_double("fob").alias("fob_last12"), "share")


def product_map_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-12 share per sector and chapter name for the product treemap."""
    shares = _last12_share(spark, tables_dir, "product", ["sector", "chapter_name"])
    return shares.select("sector", "chapter_name", to_double("fob").alias("fob_last12"), "share")


def share_matrix(summary: DataFrame, row: str, col: str) -> DataFrame:
    """Each column member's share within its row member, last 12 months."""
    agg = summary.where(last12()).groupBy(row, col).agg(F.sum("fob").alias("fob"))
    return share_of_total(agg, partition=[row])


def sector_origin_group_matrix(spark: SparkSession, tables_dir: str, top_rows: int = 10) -> DataFrame:
    """For the top sectors by last-12 imports, each origin group's share of the sector."""
    s = dashboard_summary(spark, tables_dir, "product", "origin")
    sectors = s.where(last12()).groupBy("sector").agg(F.sum("fob").alias("fob"))
    top = top_n(sectors, "fob", top_rows, ["sector"]).select("sector")
    matrix = share_matrix(s, "sector", "origin_group")
    return matrix.join(top, "sector", "left_semi").select(
        "sector", "origin_group", to_double("fob").alias("fob_last12"), "share")


def region_transport_matrix(spark: SparkSession, tables_dir: str, hidden_region: str = OTHER) -> DataFrame:
    """Each transport group's share of every origin region's last-12 imports."""
    matrix = share_matrix(dashboard_summary(spark, tables_dir, "origin", "transport"), "region", "transport_group")
    return matrix.where(F.col("region") != hidden_region).select(
        "region", "transport_group", to_double("fob").alias("fob_last12"), "share")


def annual_share(summary: DataFrame, by: str, hidden: Sequence[str] = ()) -> DataFrame:
    """Each member's share of every year's included FOB, repeated for the latest year."""
    agg = summary.where(included()).groupBy("year", by).agg(F.sum("fob").alias("fob"))
    shares = share_of_total(agg, partition=["year"])
    latest = agg.agg(F.max("year")).first()[0]
    out = shares.withColumn("latest_share", F.when(F.col("year") == F.lit(latest), F.col("share")))
    if hidden:
        out = out.where(~F.col(by).isin(list(hidden)))
    return out.select("year", by, to_double("fob").alias("fob"), "share", "latest_share")


def transport_group_annual_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transport group's share of every year's imports."""
    return annual_share(dashboard_summary(spark, tables_dir, "transport"), "transport_group")


def origin_group_annual_share(spark: SparkSession, tables_dir: str,
                              hidden: Sequence[str] = (SPECIAL_AREAS, REST_OF_WORLD)) -> DataFrame:
    """Yearly share of the main origin groups; hidden groups still count in the total."""
    return annual_share(dashboard_summary(spark, tables_dir, "origin"), "origin_group", hidden)


def share_shift(summary: DataFrame, by: str = "origin", n: int = 14, base_year: int = BASE_YEAR) -> DataFrame:
    """Members whose share moved most between the base year and the last 12 months.

    change = 100 * (last-12 share - base-year share); NULL when either share is
    NULL. Keeps the ``n`` largest absolute changes, ordered by signed change.
    """
    s = summary.where(included())
    agg = s.groupBy(by).agg(_sum_where(F.col("in_last")).alias("last"),
                            _sum_where(F.col("year") == base_year).alias("base"))
    last_total, base_total = agg.agg(F.sum("last"), F.sum("base")).first()
    out = agg.select(by,
                     ratio(F.col("last"), F.lit(last_total).cast("double")).alias("share_last12"),
                     ratio(F.col("base"), F.lit(base_total).cast("double")).alias("share_base"))
    change = (F.col("share_last12") - F.col("share_base")) * 100
    out = out.withColumn("change", change).where(F.col("change").isNotNull())
    out = out.withColumn("label", F.when(F.col("change") >= 0, F.lit("gained")).otherwise(F.lit("lost")))
    best = out.withColumn("abs_change", F.abs("change"))
    best = top_n(best, "abs_change", n, [by])
    return best.orderBy(F.col("change").desc(), by).select(by, "share_last12", "share_base", "change", "label")


def share_shift_winners_losers(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    """Origins whose share of imports moved most between 2019 and the last 12 months."""
    return share_shift(dashboard_summary(spark, tables_dir, "origin"), "origin", n)


def sector_share_within_origin(spark: SparkSession, tables_dir: str, origin: str = "China") -> DataFrame:
    """For one curated origin country, each sector's share of its last-12 imports, ranked."""
    s = dashboard_summary(spark, tables_dir, "product", "origin").where(last12() & (F.col("country_name") == origin))
    shares = share_of_total(s.groupBy("sector").agg(F.sum("fob").alias("fob")))
    w = Window.orderBy(F.col("fob").desc(), "sector")
    return shares.select(F.row_number().over(w).cast("int").alias("rank"), "sector",
                         to_double("fob").alias("fob_last12"), "share")


# --- SQL statements of the same measures, for checking against another engine --------------
# Shared CTEs: dashboard items with their classification (one row per item).
DASHBOARD_ITEMS_SQL = r"""
WITH it AS (
  SELECT customs_code, declaration_id, item_no, min(period) AS period, min(tariff_code) AS tariff_code,
         min(trim(origin_code, ' ')) AS origin_code, min(trim(transport_code, ' ')) AS transport_code,
         min(item_fob) AS value
  FROM tax_lines WHERE period >= '201901' GROUP BY customs_code, declaration_id, item_no),
i0 AS (
  SELECT *, coalesce(starts_with(tariff_code, '2716'), false) AS excluded,
         CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 5, 2) AS INTEGER) - 1 AS idx,
         CAST(substr(period, 1, 4) AS INTEGER) AS year, CAST(substr(period, 5, 2) AS INTEGER) AS mon,
         CAST(value AS DECIMAL(20,2)) AS fob, substr(tariff_code, 1, 2) AS chapter,
         CASE WHEN regexp_full_match(substr(tariff_code, 1, 2), '[0-9]{2}')
              THEN CAST(substr(tariff_code, 1, 2) AS INTEGER) END AS chn
  FROM it WHERE value IS NOT NULL AND regexp_full_match(period, '[0-9]{6}')),
lim AS (SELECT max(idx) AS l FROM i0),
cl AS (SELECT code, min(trim(label, ' ')) AS label FROM code_labels WHERE kind = 'country' GROUP BY code),
i1 AS (
  SELECT i0.*, idx BETWEEN l - 11 AND l AS in_last, idx BETWEEN l - 23 AND l - 12 AS in_prior,
         c.name AS country_name, c.region AS c_region, c.map_name, c.iso3,
         coalesce(cl.label, 'Sin dato') AS lab, c.code IS NOT NULL AS known,
         coalesce(tm.mode_group, 'Otras y sin informar') AS transport_group,
         CASE WHEN chn IS NULL THEN 'Sin dato' ELSE coalesce(ch.name, 'Otros') END AS chapter_name,
         coalesce(s.name, 'Otros') AS sector
  FROM i0 CROSS JOIN lim
  LEFT JOIN countries c ON c.code = i0.origin_code
  LEFT JOIN cl ON cl.code = i0.origin_code
  LEFT JOIN transport_modes tm ON tm.code = i0.transport_code
  LEFT JOIN chapters ch ON ch.chapter = i0.chn
  LEFT JOIN sectors s ON i0.chn BETWEEN s.lo AND s.hi),
i2 AS (
  SELECT *, (starts_with(lab, 'ZF') OR starts_with(lab, 'Z.F') OR starts_with(lab, 'TIERRA DEL FUEGO')) AS sp
  FROM i1),
i3 AS (
  SELECT *,
    CASE WHEN known THEN c_region WHEN sp THEN 'Áreas especiales' ELSE 'Otros' END AS region,
    CASE WHEN known THEN country_name WHEN sp THEN 'Tierra del Fuego y zonas francas'
         ELSE list_aggr(list_transform(range(1, length(lab) + 1),
                lambda k: CASE WHEN k = 1 OR NOT regexp_full_match(substr(lab, k - 1, 1), '\pL')
                          THEN upper(substr(lab, k, 1)) ELSE lower(substr(lab, k, 1)) END), 'string_agg', '')
    END AS origin
  FROM i2),
x AS (
  SELECT *,
    CASE WHEN region = 'Áreas especiales' THEN 'Áreas especiales'
         WHEN country_name IN ('Brazil', 'China', 'United States') THEN country_name
         WHEN iso3 IN (SELECT iso3 FROM blocs) THEN 'Unión Europea'
         ELSE 'Resto del mundo' END AS origin_group
  FROM i3)
"""

TRAILING_GROWTH_TOTAL_SQL = DASHBOARD_ITEMS_SQL + """
, a AS (SELECT CAST(sum(fob) FILTER (WHERE in_last) AS DOUBLE) AS l,
               CAST(sum(fob) FILTER (WHERE in_prior) AS DOUBLE) AS p FROM x WHERE NOT excluded)
SELECT round(l, 2) AS fob_last12, round(p, 2) AS fob_prior12, l / nullif(p, 0) - 1 AS growth,
       CASE WHEN l / nullif(p, 0) - 1 >= 0 THEN 'up' WHEN l / nullif(p, 0) - 1 < 0 THEN 'down' END AS direction
FROM a
"""

TRAILING_GROWTH_BY_CHAPTER_SQL = DASHBOARD_ITEMS_SQL + """
, a AS (SELECT chapter_name, CAST(sum(fob) FILTER (WHERE in_last) AS DOUBLE) AS l,
               CAST(sum(fob) FILTER (WHERE in_prior) AS DOUBLE) AS p FROM x WHERE NOT excluded GROUP BY 1)
SELECT chapter_name, round(l, 2) AS fob_last12, round(p, 2) AS fob_prior12, l / nullif(p, 0) - 1 AS growth,
       CASE WHEN l / nullif(p, 0) - 1 >= 0 THEN 'up' WHEN l / nullif(p, 0) - 1 < 0 THEN 'down' END AS direction
FROM a WHERE round(l, 2) >= 1e7
"""

VALUE_PER_ITEM_BY_TRANSPORT_GROUP_SQL = DASHBOARD_ITEMS_SQL + """
SELECT transport_group, CAST(round(sum(fob), 2) AS DOUBLE) AS fob_last12, count(*) AS items,
       CAST(sum(fob) AS DOUBLE) / count(*) AS value_per_item
FROM x WHERE NOT excluded AND in_last AND transport_group <> 'Tuberías y red' GROUP BY 1
"""

SEASONALITY_MATRIX_SQL = DASHBOARD_ITEMS_SQL + """
SELECT year, """ + ", ".join(
    f"CAST(round(sum(fob) FILTER (WHERE mon = {m}), 2) AS DOUBLE) AS m{m:02d}" for m in range(1, 13)) + """
FROM x WHERE NOT excluded GROUP BY year
"""

ELECTRICITY_VS_FUELS_SQL = DASHBOARD_ITEMS_SQL + """
, a AS (SELECT year, sum(fob) FILTER (WHERE NOT excluded AND starts_with(tariff_code, '27')) AS f,
               sum(fob) FILTER (WHERE excluded) AS e FROM x GROUP BY year)
SELECT year, CAST(round(f, 2) AS DOUBLE) AS fuels_fob, CAST(round(e, 2) AS DOUBLE) AS electricity_fob,
       CAST(round(CASE WHEN e IS NOT NULL AND (f IS NULL OR e > f) THEN e END, 2) AS DOUBLE) AS electricity_over_fuels
FROM a
"""

ORIGIN_SERIES_SELECTION_SQL = DASHBOARD_ITEMS_SQL + """
SELECT period, CASE WHEN count(DISTINCT origin_group) = 1 THEN min(origin_group) ELSE 'all' END AS selection,
       CAST(round(sum(fob), 2) AS DOUBLE) AS fob, count(*) AS items
FROM x WHERE NOT excluded AND origin_group IN ('China') GROUP BY period
"""

COVERAGE_ITEMS_SERIES_SQL = DASHBOARD_ITEMS_SQL + """
SELECT period, count(*) FILTER (WHERE NOT excluded) AS items, count(*) FILTER (WHERE excluded) AS excluded_items
FROM x GROUP BY period HAVING count(*) FILTER (WHERE NOT excluded) > 0
"""

MOVING_AVERAGE_12_SQL = DASHBOARD_ITEMS_SQL + """
, m AS (SELECT period, sum(fob) AS fob FROM x WHERE NOT excluded GROUP BY period),
w AS (SELECT period, fob,
             CAST(sum(fob) OVER (ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) AS c,
             count(*) OVER (ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS n FROM m)
SELECT period, CAST(round(fob, 2) AS DOUBLE) AS fob, CAST((c * 2 + n) // (2 * n) AS DOUBLE) / 100 AS ma12 FROM w
"""

TOP_SECTORS_SHARE_SQL = DASHBOARD_ITEMS_SQL + """
, a AS (SELECT sector, sum(fob) AS fob FROM x WHERE NOT excluded AND in_last GROUP BY 1),
s AS (SELECT sector, fob, CAST(fob AS DOUBLE) / CAST(sum(fob) OVER () AS DOUBLE) AS share FROM a)
SELECT CAST(row_number() OVER (ORDER BY fob DESC, sector) AS INTEGER) AS rank, sector,
       CAST(round(fob, 2) AS DOUBLE) AS fob_last12, share
FROM s ORDER BY rank LIMIT 7
"""

TOP_ORIGINS_SHARE_SQL = DASHBOARD_ITEMS_SQL + """
, a AS (SELECT origin, sum(fob) AS fob FROM x WHERE NOT excluded AND in_last GROUP BY 1),
s AS (SELECT origin, fob, CAST(fob AS DOUBLE) / CAST(sum(fob) OVER () AS DOUBLE) AS share FROM a)
SELECT CAST(row_number() OVER (ORDER BY fob DESC, origin) AS INTEGER) AS rank, origin,
       CAST(round(fob, 2) AS DOUBLE) AS fob_last12, share
FROM s ORDER BY rank LIMIT 12
"""

MAP_SHARE_SQL = DASHBOARD_ITEMS_SQL + """
, a AS (SELECT map_name, sum(fob) AS fob FROM x WHERE NOT excluded AND in_last GROUP BY 1),
s AS (SELECT map_name, fob, CAST(fob AS DOUBLE) / CAST(sum(fob) OVER () AS DOUBLE) AS share FROM a)
SELECT map_name, CAST(round(fob, 2) AS DOUBLE) AS fob_last12, share FROM s WHERE map_name IS NOT NULL
"""

PRODUCT_MAP_SHARE_SQL = DASHBOARD_ITEMS_SQL + """
, a AS (SELECT sector, chapter_name, sum(fob) AS fob FROM x WHERE NOT excluded AND in_last GROUP BY 1, 2)
SELECT sector, chapter_name, CAST(round(fob, 2) AS DOUBLE) AS fob_last12,
       CAST(fob AS DOUBLE) / CAST(sum(fob) OVER () AS DOUBLE) AS share FROM a
"""

SECTOR_ORIGIN_GROUP_MATRIX_SQL = DASHBOARD_ITEMS_SQL + """
, a AS (SELECT sector, origin_group, sum(fob) AS fob FROM x WHERE NOT excluded AND in_last GROUP BY 1, 2),
t AS (SELECT sector FROM (SELECT sector, sum(fob) AS f FROM a GROUP BY 1) ORDER BY f DESC, sector LIMIT 10)
SELECT sector, origin_group, CAST(round(fob, 2) AS DOUBLE) AS fob_last12,
       CAST(fob AS DOUBLE) / CAST(sum(fob) OVER (PARTITION BY sector) AS DOUBLE) AS share
FROM a WHERE sector IN (SELECT sector FROM t)
"""

REGION_TRANSPORT_MATRIX_SQL = DASHBOARD_ITEMS_SQL + """
, a AS (SELECT region, transport_group, sum(fob) AS fob FROM x WHERE NOT excluded AND in_last GROUP BY 1, 2),
s AS (SELECT *, CAST(fob AS DOUBLE) / CAST(sum(fob) OVER (PARTITION BY region) AS DOUBLE) AS share FROM a)
SELECT region, transport_group, CAST(round(fob, 2) AS DOUBLE) AS fob_last12, share FROM s WHERE region <> 'Otros'
"""

TRANSPORT_GROUP_ANNUAL_SHARE_SQL = DASHBOARD_ITEMS_SQL + """
, a AS (SELECT year, transport_group, sum(fob) AS fob FROM x WHERE NOT excluded GROUP BY 1, 2),
s AS (SELECT *, CAST(fob AS DOUBLE) / CAST(sum(fob) OVER (PARTITION BY year) AS DOUBLE) AS share,
             max(year) OVER () AS ly FROM a)
SELECT year, transport_group, CAST(round(fob, 2) AS DOUBLE) AS fob, share,
       CASE WHEN year = ly THEN share END AS latest_share FROM s
"""

ORIGIN_GROUP_ANNUAL_SHARE_SQL = DASHBOARD_ITEMS_SQL + """
, a AS (SELECT year, origin_group, sum(fob) AS fob FROM x WHERE NOT excluded GROUP BY 1, 2),
s AS (SELECT *, CAST(fob AS DOUBLE) / CAST(sum(fob) OVER (PARTITION BY year) AS DOUBLE) AS share,
             max(year) OVER () AS ly FROM a)
SELECT year, origin_group, CAST(round(fob, 2) AS DOUBLE) AS fob, share,
       CASE WHEN year = ly THEN share END AS latest_share
FROM s WHERE origin_group NOT IN ('Áreas especiales', 'Resto del mundo')
"""

SHARE_SHIFT_WINNERS_LOSERS_SQL = DASHBOARD_ITEMS_SQL + """
, a AS (SELECT origin, sum(fob) FILTER (WHERE in_last) AS l, sum(fob) FILTER (WHERE year = 2019) AS b
        FROM x WHERE NOT excluded GROUP BY 1),
s AS (SELECT origin, CAST(l AS DOUBLE) / CAST(sum(l) OVER () AS DOUBLE) AS share_last12,
             CAST(b AS DOUBLE) / CAST(sum(b) OVER () AS DOUBLE) AS share_base FROM a),
c AS (SELECT *, (share_last12 - share_base) * 100 AS change FROM s WHERE share_last12 IS NOT NULL
      AND share_base IS NOT NULL)
SELECT origin, share_last12, share_base, change, CASE WHEN change >= 0 THEN 'gained' ELSE 'lost' END AS label
FROM c ORDER BY abs(change) DESC, origin LIMIT 14
"""

SECTOR_SHARE_WITHIN_ORIGIN_SQL = DASHBOARD_ITEMS_SQL + """
, a AS (SELECT sector, sum(fob) AS fob FROM x WHERE NOT excluded AND in_last AND country_name = 'China' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY fob DESC, sector) AS INTEGER) AS rank, sector,
       CAST(round(fob, 2) AS DOUBLE) AS fob_last12, CAST(fob AS DOUBLE) / CAST(sum(fob) OVER () AS DOUBLE) AS share
FROM a
"""

TRANSPORT_SHARE_LAST12_SQL = DASHBOARD_ITEMS_SQL + """
, a AS (SELECT transport_group, sum(fob) AS fob FROM x WHERE NOT excluded AND in_last GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY fob DESC, transport_group) AS INTEGER) AS rank, transport_group,
       CAST(round(fob, 2) AS DOUBLE) AS fob_last12, CAST(fob AS DOUBLE) / CAST(sum(fob) OVER () AS DOUBLE) AS share
FROM a
"""

SECTOR_SERIES_SELECTION_SQL = DASHBOARD_ITEMS_SQL + """
SELECT period, CASE WHEN count(DISTINCT sector) = 1 THEN min(sector) ELSE 'all' END AS selection,
       CAST(round(sum(fob), 2) AS DOUBLE) AS fob
FROM x WHERE NOT excluded AND sector IN ('Química') GROUP BY period
"""
