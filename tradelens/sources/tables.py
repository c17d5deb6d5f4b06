"""Scans of the stored history and the small reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, REPORT_LINES_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` datasets."""
    return spark.read.parquet(table_path(tables_dir, name))


def scan_history(spark: SparkSession, *paths: str) -> DataFrame:
    """Lazy scan of one or several history datasets as one table.

    The schema is declared, so a ``period=YYYYMM`` partition folder stays text
    and every file is read with the same column types. Column pruning and
    filters on ``period`` or ``tariff_code`` reach the Parquet reader.
    """
    if not paths:
        raise ValueError("no history path given")
    return spark.read.schema(HISTORY_SCHEMA).parquet(*paths).select(*HISTORY_COLUMNS)


def tax_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_history(spark, table_path(tables_dir, "tax_lines"))


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(REPORT_LINES_SCHEMA).parquet(table_path(tables_dir, "report_lines"))


def scan_months(spark: SparkSession, folder: str) -> DataFrame:
    """Read only monthly tables named ``impo_YYYYMM.parquet`` under ``folder``.

    A monthly table may be one file or a folder of part files with that name.
    Columns are aligned by name (the declared schema) and the period comes
    from the name, as monthly tables do not carry it. The name test is on a
    file-constant metadata column, so other files are pruned at listing.
    """
    monthly = T.StructType(HISTORY_SCHEMA.fields[1:])
    df = spark.read.schema(monthly).option("recursiveFileLookup", "true").parquet(folder)
    period = F.regexp_extract(F.col("_metadata.file_path"), r"/impo_([0-9]{6})\.parquet(/[^/]+)?$", 1)
    return df.withColumn("period", period).where(F.col("period") != "").select(*HISTORY_COLUMNS)


def schema_rows(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position, column name, simple type name) for every column."""
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
