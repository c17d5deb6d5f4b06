"""Whole-table summaries shared by reports and store writers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def coverage(lines: DataFrame) -> DataFrame:
    """Rows, distinct months, first and last period, distinct importers and tariff codes.

    The first and last period come from the lines counted by month: the smallest text among all lines would
    have Spark sort every line, where counts need a table of the distinct values only.
    """
    months = lines.groupBy("period").agg(F.count(F.lit(1)).alias("rows")).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.count("period").alias("months"),
        F.min("period").alias("first_period"), F.max("period").alias("last_period"))
    return months.crossJoin(lines.agg(
        F.count_distinct("importer").alias("importers"), F.count_distinct("tariff_code").alias("tariff_codes")))
