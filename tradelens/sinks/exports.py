"""Exports of reports and subsets: compressed Parquet and UTF-8 CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

# Rows of one file, so that a spreadsheet can open it as one sheet.
SPREADSHEET_ROW_LIMIT = 200_000


def export_parquet(df: DataFrame, path: str, order: Sequence[str | Column] = (),
                   mode: str = "errorifexists", row_group_bytes: int | None = None) -> str:
    """Write ``df`` as zstd Parquet, optionally globally ordered by ``order``."""
    out = df.orderBy(*order) if order else df
    writer = out.write.mode(mode).option("compression", "zstd")
    if row_group_bytes:
        writer = writer.option("parquet.block.size", str(row_group_bytes))
    writer.parquet(path)
    return path


def export_csv(df: DataFrame, path: str, order: Sequence[str | Column] = (),
               max_rows_per_file: int | None = None, mode: str = "errorifexists") -> str:
    """Write ``df`` as UTF-8 CSV with a header, values exactly as stored.

    Leading and trailing spaces are kept (importer names carry them), and
    ``max_rows_per_file`` splits a large export into files of bounded size.
    A quote inside a value is doubled, as spreadsheets expect.
    """
    out = df.orderBy(*order) if order else df
    writer = (out.write.mode(mode)
              .option("header", "true")
              .option("encoding", "UTF-8")
              .option("escape", '"')
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_rows_per_file))
    writer.csv(path)
    return path


def export_report(df: DataFrame, path: str, order: Sequence[str | Column] = ()) -> str:
    """Write a download as CSV files that a spreadsheet can open whole."""
    return export_csv(df, path + ".csv", order, max_rows_per_file=SPREADSHEET_ROW_LIMIT)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file to any storage that Spark writes to, replacing an earlier one."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True)
    try:
        out.write(text.encode())
    finally:
        out.close()
