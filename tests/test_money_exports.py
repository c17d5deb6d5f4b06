"""Money sums beyond 64-bit cents, and CSV exports that other readers understand."""

from __future__ import annotations

import csv
import glob
import os

from pyspark.sql import functions as F

from tradelens.functions.money import money_sum
from tradelens.sinks.exports import export_csv


def test_money_sum_exceeds_64_bit_cents(spark):
    amounts = spark.range(1_200_000).select(F.lit(99_999_999_999.99).alias("v"))
    assert str(amounts.select(money_sum("v").cast("decimal(38,2)")).first()[0]) == "119999999999988000.00"


def test_money_sum_of_mixed_signs_and_fractions(spark):
    amounts = spark.createDataFrame([(-1234567.89,), (0.01,), (1.005,), (None,)], "v double")
    assert float(amounts.select(money_sum("v")).first()[0]) == -1234566.87


def test_quotes_survive_a_csv_round_trip(spark, scratch):
    # Made-up importer names.
    names = ['LA "BETA" SRL', "ALFA, S.A.  ", 'back\\slash "', "plain"]
    path = export_csv(spark.createDataFrame([(n,) for n in names], "importer string").coalesce(1), os.path.join(scratch, "out"))
    with open(glob.glob(f"{path}/*.csv")[0], encoding="utf-8", newline="") as f:
        assert [r[0] for r in csv.reader(f)] == ["importer", *names]
