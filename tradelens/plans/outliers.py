"""Value and unit-price outliers by the interquartile-range rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.filters import tariff_prefix
from tradelens.operators.items import collapse_items
from tradelens.operators.quantiles import exact_group_quantiles, exact_quantiles
from tradelens.operators.rankings import top_n
from tradelens.schema import DECLARATION_ITEM_KEY, ITEM_KEY
from tradelens.session import work_path
from tradelens.sources.tables import tax_lines


def iqr_outliers(lines: DataFrame, prefix: str, k: float = 1.5, n: int = 20,
                 measure: str = "item_fob", materialize: bool = True) -> DataFrame:
    """Items of a prefix whose value lies strictly outside [Q1 - k*IQR, Q3 + k*IQR].

    Quartiles are exact and linearly interpolated (position p*(N-1)), pooled
    over the whole prefix, found by rank selection
    (:func:`tradelens.operators.quantiles.exact_quantiles`) so no task holds
    all of the prefix's values. The prefix's items are written once to the
    shared checkpoint folder, since the quartile passes and the final filter
    all read them. Returns the ``n`` largest outliers.
    """
    spark = lines.sparkSession
    kept = lines.where(tariff_prefix(prefix) & F.col(measure).isNotNull())
    items = collapse_items(kept, DECLARATION_ITEM_KEY, ["tariff_code", measure])
    if materialize:
        path = work_path(spark, "prefix-items")
        items.write.parquet(path)
        items = spark.read.parquet(path)
    q1, q3 = exact_quantiles(items, measure, [0.25, 0.75])
    if q1 is None:
        return items.limit(0).select("declaration_id", "item_no", "tariff_code", measure)
    iqr = q3 - q1
    outside = (F.col(measure) > F.lit(q3 + k * iqr)) | (F.col(measure) < F.lit(q1 - k * iqr))
    best = top_n(items.where(outside), measure, n, ["declaration_id", "item_no"])
    return best.orderBy("rank").select("declaration_id", "item_no", "tariff_code", measure)


def iqr_outliers_in_prefix(spark: SparkSession, tables_dir: str, prefix: str = "8504", k: float = 1.5,
                           n: int = 20) -> DataFrame:
    """The highest item values of a tariff prefix that the IQR rule flags."""
    return iqr_outliers(tax_lines(spark, tables_dir), prefix, k, n)


IQR_OUTLIERS_IN_PREFIX_SQL = """
WITH items AS (SELECT declaration_id, item_no, min(tariff_code) AS tariff_code, min(item_fob) AS item_fob
               FROM tax_lines WHERE starts_with(tariff_code, '8504') AND item_fob IS NOT NULL
               GROUP BY declaration_id, item_no),
q AS (SELECT quantile_cont(item_fob, 0.25) AS q1, quantile_cont(item_fob, 0.75) AS q3 FROM items)
SELECT declaration_id, item_no, tariff_code, item_fob FROM items, q
WHERE item_fob > q3 + 1.5 * (q3 - q1) OR item_fob < q1 - 1.5 * (q3 - q1)
ORDER BY item_fob DESC, declaration_id, item_no LIMIT 20
"""


def unit_price_outliers(spark: SparkSession, tables_dir: str, k: float = 1.5) -> DataFrame:
    """Items whose price per unit lies far outside that of the same tariff code and unit.

    Typing errors in quantity or value show as prices beyond ``k`` interquartile
    ranges from the peers' quartiles. Items without value, quantity, code or unit
    have no price and are left out.
    """
    items = collapse_items(tax_lines(spark, tables_dir), ITEM_KEY, ["tariff_code", "unit_code", "item_fob", "quantity"])
    path = work_path(spark, "unit-prices")
    (items.where("quantity > 0 AND item_fob IS NOT NULL AND tariff_code IS NOT NULL AND unit_code IS NOT NULL")
     .withColumn("unit_price", F.col("item_fob") / F.col("quantity")).write.parquet(path))
    priced, peers = spark.read.parquet(path), ["tariff_code", "unit_code"]
    quartiles = exact_group_quantiles(priced, peers, "unit_price", {"q1": 0.25, "q3": 0.75})
    low = F.col("q1") - k * (F.col("q3") - F.col("q1"))
    high = F.col("q3") + k * (F.col("q3") - F.col("q1"))
    # The last digits of a bound depend on the order of the arithmetic; a price that close to it is inside.
    side = (F.when(F.col("unit_price") - high > 1e-9 * F.abs(high), F.lit("high"))
            .when(low - F.col("unit_price") > 1e-9 * F.abs(low), F.lit("low")))
    return (priced.join(quartiles, peers).withColumn("side", side).where(F.col("side").isNotNull())
            .select(*ITEM_KEY, "tariff_code", "unit_code", "item_fob", "quantity", "unit_price", "q1", "q3",
                    F.col("n").alias("peers"), "side"))


UNIT_PRICE_OUTLIERS_SQL = """
WITH items AS (SELECT period, declaration_id, item_no, min(tariff_code) AS tariff_code, min(unit_code) AS unit_code,
                      min(item_fob) AS item_fob, min(quantity) AS quantity
               FROM tax_lines GROUP BY period, declaration_id, item_no),
p AS (SELECT *, item_fob / quantity AS unit_price FROM items
      WHERE quantity > 0 AND item_fob IS NOT NULL AND tariff_code IS NOT NULL AND unit_code IS NOT NULL),
q AS (SELECT tariff_code, unit_code, quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3,
             count(*) AS peers FROM p GROUP BY tariff_code, unit_code),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM p JOIN q USING (tariff_code, unit_code))
SELECT period, declaration_id, item_no, tariff_code, unit_code, item_fob, quantity, unit_price, q1, q3, peers,
       CASE WHEN unit_price > high THEN 'high' ELSE 'low' END AS side
FROM b WHERE unit_price - high > 1e-9 * abs(high) OR low - unit_price > 1e-9 * abs(low)
"""
