"""Connected components of a link table, as Spark joins that hold no component in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node that it reaches: (node, component).

    Each round hangs all larger neighbours of a node, then all smaller ones, on the
    smallest of them, which roughly halves the distances. Self-links and nulls are ignored; an
    empty table gives an empty table.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .where("a <> b").distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        hung = written(smaller.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                      F.col("least").alias("b")).where("a <> b").distinct(), "links")
        if _is_same(edges, hung):
            break
        edges = hung
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _is_same(first: DataFrame, second: DataFrame) -> bool:
    digest = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    return first.agg(*digest).first() == second.agg(*digest).first()
