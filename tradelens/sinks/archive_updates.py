"""Take monthly download archives into the history, and tell what became of each.

Archives are opened where they lie. Only those whose month the history lacks are read
in full, once: their parsed lines are staged, counted per archive, and then published together
as new months. An archive that turns out damaged half way loads nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.schema import HISTORY_COLUMNS
from tradelens.session import work_path
from tradelens.sinks.history import published_months, read_history, stored_periods, write_months
from tradelens.sources.archives import archive_status, read_members
from tradelens.sources.reports import FIELD_COUNT, split_lines, typed_fields

OUTCOME_SCHEMA = ("archive_name string, period string, status string, member string, lines_loaded long, "
                  "lines_rejected long, history_lines long")


def load_archives(paths: DataFrame, history: str, rejects: str) -> DataFrame:
    """Append the months that the store ``history`` lacks from the archives of ``paths(path)``; one row per archive.

    ``status``: ``loaded``; ``stored`` (the history already has the month, which stays as it is); ``empty`` (no line of the
    report can be loaded); ``aggregate_only`` or ``no_report`` (nothing to load); ``invalid`` (the archive or its report is
    damaged); ``repeated`` (another archive of the same month, later by path, was taken). ``history_lines`` are the month's rows in the
    history afterwards. Lines with too many fields go to the folder ``rejects``, by month. A rerun loads nothing
    twice. The months of a run are published together.
    """
    spark = paths.sparkSession
    stored = {r["period"] for r in stored_periods(spark, history).collect()}
    archives = archive_status(paths).orderBy("path").collect()
    latest = {r["period"]: r["path"] for r in archives if r["status"] == "report"}
    due = [r for r in archives if r["status"] == "report" and r["period"] not in stored and latest[r["period"]] == r["path"]]
    counts = _load(spark, due, history, rejects) if due else {}

    held = {}
    if published_months(spark, history):
        held = {r["period"]: r["count"] for r in read_history(spark, history).groupBy("period").count().collect()}
    outcomes = []
    for r in archives:
        status, member, loaded, rejected = r["status"], r["member"], 0, 0
        if status == "report" and r["period"] in stored:
            status = "stored"
        elif status == "report" and latest[r["period"]] != r["path"]:
            status = "repeated"
        elif status == "report":
            loaded, rejected, is_damaged = counts.get(r["period"], (0, 0, False))
            status = "loaded" if loaded else "empty"
            if is_damaged:
                status, member, loaded, rejected = "invalid", None, 0, 0
        outcomes.append((r["archive_name"], r["period"], status, member, loaded, rejected, held.get(r["period"], 0)))
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)


def _load(spark: SparkSession, due: list, history: str, rejects: str) -> dict[str, tuple[int, int, bool]]:
    """Stage the reports, publish the months that are whole, and count (loaded, rejected, damaged) by month."""
    path = work_path(spark, "archive-lines")
    is_damaged = F.col("line").isNull()
    (split_lines(read_members(spark, due)).where(F.col("is_data") | is_damaged)
     .select("source_file", "line_no", "period", *typed_fields(True), "line", is_damaged.alias("is_damaged"),
             F.coalesce(F.col("n_fields") > FIELD_COUNT, F.lit(False)).alias("is_long"))
     .withColumn("line", F.when(F.col("is_long"), F.col("line"))).write.parquet(path))
    staged = spark.read.parquet(path)
    counted = staged.groupBy("period").agg(
        F.count_if(~F.col("is_long") & ~F.col("is_damaged")).alias("loaded"), F.count_if("is_long").alias("rejected"), F.max("is_damaged").alias("damaged"))
    counts = {r["period"]: (r["loaded"], r["rejected"], r["damaged"]) for r in counted.collect()}
    whole = staged.where(F.col("period").isin([month for month, (_, _, damaged) in counts.items() if not damaged]))
    (whole.where("is_long").select("source_file", "line_no", "line", "period")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(rejects))
    if any(loaded and not damaged for loaded, _, damaged in counts.values()):
        write_months(whole.where("not is_long").select(*HISTORY_COLUMNS), history)
    return counts
