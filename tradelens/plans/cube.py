"""The trade cube: month x chapter x origin x transport summary of dashboard items.

Build, in Spark terms:

1. Collapse lines from ``since`` to items on (office, declaration, item) --
   the only shuffle over raw lines; map-side partial aggregation runs first.
2. Aggregate items to a code-grain summary keyed by (period, chapter,
   excluded flag, origin code, transport code). At full scale this is a few
   hundred thousand rows, so everything after it is cheap. It is written
   once as a table in the shared checkpoint folder and read back.
3. Label the summary by joining the small chapter, sector, country, label,
   bloc and transport tables directly (small-to-small joins), as far as the
   caller asks for those labels.
4. Mask measures: included FOB and items, the trailing windows anchored on
   the latest month, the base year, and the excluded electricity FOB.

Dashboard measures (see ``plans.dashboard``) read the code-grain summary, so
curated-name tests (e.g. "the country named China") stay exact; the label
cube groups it once more by its ten labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.keys import chapter, month_date, year_of
from tradelens.functions.money import money_sum, ratio, to_double
from tradelens.operators.dimensions import with_origin_labels, with_product_labels, with_transport_labels
from tradelens.operators.items import DASHBOARD_START, EXCLUDED_PREFIX, dashboard_items
from tradelens.session import work_path
from tradelens.sinks.trade_summary import read_summary, take_in
from tradelens.sources.tables import read_table, tax_lines

BASE_YEAR = 2019
CUBE_DIMENSIONS = ["month", "sector", "chapter_name", "chapter", "origin", "map_name", "region",
                   "origin_group", "transport", "transport_group"]
CUBE_MEASURES = ["fob", "items", "fob_last12", "fob_prior12", "fob_base_year", "fob_excluded"]


# What a summary can be labelled with, and the reference tables that each needs.
LABELS = {
    "product": (with_product_labels, ["chapters", "sectors"], "chapter"),
    "origin": (with_origin_labels, ["countries", "code_labels", "blocs"], "origin_code"),
    "transport": (with_transport_labels, ["transport_modes"], "transport_code"),
}


def code_summary(lines: DataFrame, since: str = DASHBOARD_START, excluded_prefix: str = EXCLUDED_PREFIX,
                 months: int = 12) -> DataFrame:
    """Dashboard items summed at code grain, with window flags.

    Columns: period, month, year, month_idx, chapter, excluded, origin_code,
    transport_code, fob (exact decimal sum), items, ``in_last`` and ``in_prior``.
    """
    items = dashboard_items(lines, since, excluded_prefix)
    summary = (items.groupBy("period", "month_idx", chapter("tariff_code").alias("chapter"), "excluded",
                             "origin_code", "transport_code")
               .agg(money_sum("item_fob").alias("fob"), F.count(F.lit(1)).alias("items")))
    # The summary feeds the labels, the latest month and the measures. Writing it once as a table in the shared checkpoint folder
    # computes it a single time (an eager RDD checkpoint would compute it
    # twice) and cuts the lineage back to the raw lines.
    spark = lines.sparkSession
    path = work_path(spark, "cube-summary")
    summary.write.parquet(path)
    summary = spark.read.parquet(path)
    # The summary is already written, so its latest month is one cheap number.
    latest = summary.agg(F.max("month_idx")).first()[0]
    idx = F.col("month_idx")
    if latest is None:
        return summary.withColumns({"month": month_date("period"), "year": year_of("period"),
                                "in_last": F.lit(False), "in_prior": F.lit(False)})
    return summary.withColumns({
        "month": month_date("period"),
        "year": year_of("period"),
        "in_last": idx.between(latest - (months - 1), latest),
        "in_prior": idx.between(latest - (2 * months - 1), latest - months),
    })


def with_labels(summary: DataFrame, tables_dir: str, *labels: str) -> DataFrame:
    """Add the dimensions of the named ``LABELS`` to a code-grain summary.

    The reference tables hold each code once, so they are joined as they are.
    """
    for label in labels:
        add, tables, code = LABELS[label]
        summary = add(summary, *(read_table(summary.sparkSession, tables_dir, t) for t in tables), code, dedupe=False)
    return summary


def dashboard_summary(spark: SparkSession, tables_dir: str, *labels: str) -> DataFrame:
    """Code-grain summary built from the tables in ``tables_dir``, with the named labels."""
    return with_labels(code_summary(tax_lines(spark, tables_dir)), tables_dir, *labels)


def trade_cube(summary: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Label cube: ten dimensions and six measures, rounded to 2 decimals.

    Included measures leave out excluded items; ``fob_excluded`` holds only
    them. A measure with no contributing value is NULL, not 0. NULL labels are
    kept as members; a NULL chapter shows as ''.
    """
    inc = ~F.col("excluded")
    measures = {
        "fob": F.when(inc, F.col("fob")),
        "items": F.when(inc, F.col("items")),
        "fob_last12": F.when(inc & F.col("in_last"), F.col("fob")),
        "fob_prior12": F.when(inc & F.col("in_prior"), F.col("fob")),
        "fob_base_year": F.when(inc & (F.col("year") == base_year), F.col("fob")),
        "fob_excluded": F.when(F.col("excluded"), F.col("fob")),
    }
    keyed = summary.withColumn("chapter", F.coalesce("chapter", F.lit("")))
    cube = keyed.groupBy(*CUBE_DIMENSIONS).agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])
    return cube.select(*CUBE_DIMENSIONS, *[
        (F.col(m).cast("long") if m == "items" else to_double(m)).alias(m) for m in CUBE_MEASURES])


def trade_cube_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's summary table, ordered by its dimensions."""
    return trade_cube(dashboard_summary(spark, tables_dir, *LABELS)).orderBy(*[F.col(c).asc_nulls_first()
                                                                       for c in CUBE_DIMENSIONS])


def cube_audit_figures(lines: DataFrame, summary: DataFrame, cube: DataFrame,
                       since: str = DASHBOARD_START) -> DataFrame:
    """Audit figures of a cube build as (metric, value, text) rows.

    Source rows, dashboard items (excluded included), cube rows, the window
    bounds, total and per-year FOB in millions (1 decimal), excluded items and
    FOB, mappable countries, distinct chapter names, and the share of FOB with
    no map country outside the special areas.
    """
    inc = ~F.col("excluded")
    source = lines.where(F.col("period") >= since).agg(F.count(F.lit(1)).alias("v")) \
        .select(F.lit("source_rows").alias("metric"), F.col("v").cast("double").alias("value"),
                F.lit(None).cast("string").alias("text"))
    overall = summary.agg(
        F.sum("items").cast("double").alias("items"),
        F.sum(F.when(F.col("excluded"), F.col("items"))).cast("double").alias("excluded_items"),
        F.round(F.sum(F.when(inc, F.col("fob"))) / 1_000_000, 1).cast("double").alias("fob_millions"),
        F.round(F.sum(F.when(F.col("excluded"), F.col("fob"))) / 1_000_000, 1).cast("double")
         .alias("excluded_fob_millions"),
        F.count_distinct(F.when(inc & F.col("map_name").isNotNull(), F.col("map_name"))).cast("double")
         .alias("mappable_countries"),
        F.count_distinct("chapter_name").cast("double").alias("chapter_names"),
        ratio(F.sum(F.when(inc & F.col("map_name").isNull() & (F.col("region") != "Áreas especiales"), F.col("fob"))),
              F.sum(F.when(inc, F.col("fob")))).alias("unmapped_share"),
        F.min(F.when(F.col("in_last"), F.col("period"))).alias("last12_from"),
        F.max(F.when(F.col("in_last"), F.col("period"))).alias("last12_to"),
        F.min(F.when(F.col("in_prior"), F.col("period"))).alias("prior12_from"),
        F.max(F.when(F.col("in_prior"), F.col("period"))).alias("prior12_to"),
    )
    numeric = ["items", "excluded_items", "fob_millions", "excluded_fob_millions", "mappable_countries",
               "chapter_names", "unmapped_share"]
    texts = ["last12_from", "last12_to", "prior12_from", "prior12_to"]
    stacked = overall.select(F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.lit(None).cast("string").alias("text"))
          for m in numeric],
        *[F.struct(F.lit(t).alias("metric"), F.lit(None).cast("double").alias("value"), F.col(t).alias("text"))
          for t in texts])).alias("r")).select("r.*")
    cube_rows = cube.agg(F.count(F.lit(1)).cast("double").alias("v")) \
        .select(F.lit("cube_rows").alias("metric"), F.col("v").alias("value"), F.lit(None).cast("string").alias("text"))
    yearly = (summary.where(inc).groupBy("year")
              .agg(F.round(F.sum("fob") / 1_000_000, 1).cast("double").alias("value"))
              .select(F.concat(F.lit("fob_millions_"), F.col("year").cast("string")).alias("metric"), "value",
                      F.lit(None).cast("string").alias("text")))
    return source.unionByName(stacked).unionByName(cube_rows).unionByName(yearly)


def cube_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit figures of the dashboard cube, one metric per row."""
    summary = dashboard_summary(spark, tables_dir, *LABELS)
    return cube_audit_figures(tax_lines(spark, tables_dir), summary, trade_cube(summary))


def trade_summary_monthly_update(spark: SparkSession, tables_dir: str, first_update: str = "202501") -> DataFrame:
    """The code-grain trade summary, built from the months before ``first_update`` and updated with each later one."""
    lines, path = tax_lines(spark, tables_dir), work_path(spark, "trade-summary")
    later = lines.where(F.col("period") >= first_update).select("period").distinct().orderBy("period").collect()
    take_in(lines.where(F.col("period") < first_update), path)
    for row in later:
        take_in(lines.where(F.col("period") == row["period"]), path)
    return read_summary(spark, path)


TRADE_SUMMARY_MONTHLY_UPDATE_SQL = """
WITH i AS (SELECT min(period) AS period, min(tariff_code) AS t, min(trim(origin_code, ' ')) AS origin_code,
           min(trim(transport_code, ' ')) AS transport_code, min(item_fob) AS v
           FROM tax_lines WHERE period >= '201901' GROUP BY customs_code, declaration_id, item_no)
SELECT period, left(t, 2) AS chapter, coalesce(starts_with(t, '2716'), false) AS excluded, origin_code, transport_code,
       CAST(round(sum(CAST(v AS DECIMAL(20,2))), 2) AS DOUBLE) AS fob, count(*) AS items
FROM i WHERE v IS NOT NULL AND regexp_full_match(period, '[0-9]{6}') GROUP BY ALL
"""
