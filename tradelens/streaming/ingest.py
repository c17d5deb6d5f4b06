"""File-stream ingest of landed monthly reports into the history store.

Landed report files are read with Structured Streaming; the file source's
checkpoint records which files were processed, so each file is read once
across restarts. A run takes every file that has landed and works in two steps:

1. each micro-batch is parsed (padded mode) and staged by (period, batch), so a
   replayed batch replaces its own output; over-long lines go to a rejects table
   keyed by batch;
2. after the last batch, every month with newly staged rows is published to the
   history from all of its staged batches, in one step for all months.

So a reader never meets a month with only some of its landed files, a file that
lands in a later run is merged into its month, and a month that came into the
history by another way is never touched. A run that stops between the two
steps is completed by the next one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, REPORT_LINES_SCHEMA
from tradelens.sinks.history import path_exists, published_months, write_months
from tradelens.sources.reports import parse_padded


def report_line_stream(spark: SparkSession, landing: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of ``(source_file, line_no, line, landed_at)`` rows from a landing folder.

    ``parquet``: files holding landed lines in that schema. ``text``: raw
    report files; ``source_file`` is the file path, ``landed_at`` its
    modification time, and ``line_no`` is not known (NULL). Files are taken
    oldest first.
    """
    reader = spark.readStream.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "parquet":
        return reader.schema(REPORT_LINES_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
    if fmt == "text":
        raw = reader.option("recursiveFileLookup", "true").text(landing)
        return raw.select(F.col("_metadata.file_path").alias("source_file"),
                          F.lit(None).cast("long").alias("line_no"),
                          F.col("value").alias("line"),
                          F.col("_metadata.file_modification_time").alias("landed_at"))
    raise ValueError("fmt must be 'parquet' or 'text'")


STAGING_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("batch_id", T.LongType(), True)])
ITEM_SCHEMA = "period string, declaration_id string, item_no int, item_fob double, lines long, batch_id long"
ITEM = ["period", "declaration_id", "item_no"]


def _stage(rows: DataFrame, batch_id: int, path: str, *folders: str) -> None:
    """Write a micro-batch under its own number, so that a replay replaces it."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*folders, "batch_id").parquet(path))


def _run(lines: DataFrame, handle, checkpoint: str, mode: str = "append") -> None:
    """Process every landed file that the checkpoint does not know yet, then stop."""
    (lines.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def publish_staged(spark: SparkSession, history: str, staging: str) -> list[str]:
    """Publish the staged months that the history lacks or holds without their newest batch.

    The version a month was published under names the last batch staged then, so a month
    loaded by another job, or already complete, is left as it is. Returns the months.
    """
    if not path_exists(spark, staging):
        return []
    staged = spark.read.schema(STAGING_SCHEMA).parquet(staging).where(F.col("period").isNotNull())
    newest = {r["period"]: r["last"] for r in staged.groupBy("period").agg(F.max("batch_id").alias("last")).collect()}
    stored = published_months(spark, history)

    def due(month: str) -> bool:
        version = stored.get(f"period={month}")
        by_stream = re.match(r"version=stream-(\d+)-", version or "")
        return version is None or (by_stream is not None and int(by_stream[1]) < newest[month])

    months = sorted(m for m in newest if due(m))
    if months:
        write_months(staged.where(F.col("period").isin(months)), history, origin=f"stream-{max(newest.values())}")
    return months


def ingest_landed(lines: DataFrame, history: str, checkpoint: str, staging: str, rejects: str) -> list[str]:
    """Take all newly landed files of the stream ``lines`` into the history.

    Run it on a schedule or when a release lands; ``checkpoint`` and ``staging``
    belong together and are kept between runs. Returns the months published.
    """
    def stage(batch: DataFrame, batch_id: int) -> None:
        rows, long_lines = parse_padded(batch)
        _stage(rows.select(*HISTORY_COLUMNS), batch_id, staging, "period")
        _stage(long_lines, batch_id, rejects)

    _run(lines, stage, checkpoint)
    return publish_staged(lines.sparkSession, history, staging)


def total_landed(lines: DataFrame, items: str, checkpoint: str) -> None:
    """Add all newly landed files of the stream ``lines`` to the item table at ``items``.

    Each micro-batch adds its own items, smallest value and line count; ``read_item_state``
    merges them. No state is kept in the stream, however many months have passed.
    """
    def stage(batch: DataFrame, batch_id: int) -> None:
        rows, _ = parse_padded(batch)
        per_item = rows.groupBy(*ITEM).agg(F.min("item_fob").alias("item_fob"), F.count(F.lit(1)).alias("lines"))
        _stage(per_item, batch_id, items)

    _run(lines, stage, checkpoint)


def read_item_state(spark: SparkSession, items: str) -> DataFrame:
    """One row per item landed so far: smallest value and line count over all batches."""
    return spark.read.schema(ITEM_SCHEMA).parquet(items).groupBy(*ITEM).agg(
        F.min("item_fob").alias("item_fob"), F.sum("lines").alias("lines"))


def monthly_totals(items: DataFrame) -> DataFrame:
    """Per month: data lines, items and FOB (2 decimals) from the item table."""
    return items.groupBy("period").agg(
        F.sum("lines").cast("long").alias("lines"), F.count(F.lit(1)).alias("items"),
        F.round(F.sum(F.col("item_fob").cast("decimal(20,2)")), 2).cast("double").alias("fob"))
