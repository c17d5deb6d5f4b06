"""Find and read the import report inside each monthly download archive.

Archives are listed as (archive_name, member_name, member_bytes, archive_ok)
rows, one per member, so the choice is a grouped aggregate per archive and
never opens an archive on the driver. Spark's own file reader fetches the archives, so they
can lie on any storage that Spark reads. They reach the Python workers in small parts, which are put together
in a temporary file, so a worker's memory doesn't depend on the size of an archive.
"""

from __future__ import annotations

import io
import itertools
import tempfile
import zipfile
import zlib
from collections.abc import Callable, Iterator
from typing import IO

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tradelens.sources.reports import base_name


def member_selection(entries: DataFrame) -> DataFrame:
    """One row per archive: period, status and the chosen member.

    A member qualifies when its lower-cased base name starts with 'impo', does
    not contain 'agregado', ends in .lst or .txt, and its digits equal the
    archive's period. Status: 'invalid' (unreadable archive), 'report' (the
    first qualifying member by name), 'aggregate_only' or 'no_report'.
    """
    period = F.regexp_replace(base_name("archive_name"), r"[^0-9]", "")
    base = F.lower(base_name("member_name"))
    digits = F.regexp_replace(base, r"[^0-9]", "")
    qualifies = (base.startswith("impo") & ~base.contains("agregado")
                 & (base.endswith(".lst") | base.endswith(".txt")) & (digits == period))
    per = entries.groupBy("archive_name").agg(
        F.first(period).alias("period"),
        F.min(F.col("archive_ok").cast("int")).alias("ok"),
        F.min(F.when(qualifies, F.col("member_name"))).alias("report"),
        F.max(F.coalesce(base.contains("agregado"), F.lit(False)).cast("int")).alias("aggregate"))
    status = (F.when(F.col("ok") == 0, F.lit("invalid"))
              .when(F.col("report").isNotNull(), F.lit("report"))
              .when(F.col("aggregate") == 1, F.lit("aggregate_only"))
              .otherwise(F.lit("no_report")))
    return per.select("archive_name", "period", status.alias("status"),
                      F.when(status == "report", F.col("report")).alias("member"))


LINES_SCHEMA = "source_file string, period string, line_no long, line string, landed_at timestamp"
ENTRIES_SCHEMA = "archive_name string, member_name string, member_bytes long, archive_ok boolean"
BATCH_LINES = 50_000
# Spark hands 10,000 rows at a time to Python, so 40 MB of an archive.
PART_BYTES = 4096
#: What a damaged archive or member raises while it is read.
DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError)


def _contents(paths: DataFrame) -> DataFrame:
    """The bytes of the archives of ``paths(path)``, in parts that follow each other; a missing archive fails the job."""
    found = [r["path"] for r in paths.select("path").distinct().collect()]
    files = paths.sparkSession.read.format("binaryFile").load(found)
    starts = F.explode(F.sequence(F.lit(1), F.length("content"), F.lit(PART_BYTES)))
    return (files.select("path", "modificationTime", "content", starts.alias("start"))
            .select("path", "modificationTime", F.substring("content", F.col("start"), F.lit(PART_BYTES)).alias("part")))


def _archives(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, pd.Timestamp, IO[bytes]]]:
    """Path, modification time and contents of each archive, put together from its parts."""
    parts = (row for frame in frames for row in zip(frame["path"], frame["modificationTime"], frame["part"]))
    for (path, landed), own in itertools.groupby(parts, lambda row: row[:2]):
        with tempfile.TemporaryFile() as content:
            content.writelines(part for _, _, part in own)
            yield path, landed, content


def _list_members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for path, _, content in _archives(frames):
        try:
            with zipfile.ZipFile(content) as archive:
                rows = [(path, m.filename, m.file_size, True) for m in archive.infolist()] or [(path, None, None, True)]
        except DAMAGE:
            rows = [(path, None, None, False)]
        yield pd.DataFrame(rows, columns=["archive_name", "member_name", "member_bytes", "archive_ok"])


def archive_status(paths: DataFrame) -> DataFrame:
    """One row per archive of ``paths(path)``: path, archive_name, period, status and the chosen member.

    A damaged archive is ``invalid``. A missing or unreadable file fails the job, as it
    says nothing about what the archive holds.
    """
    if paths.isEmpty():
        entries = paths.sparkSession.createDataFrame([], ENTRIES_SCHEMA)
    else:
        entries = _contents(paths).mapInPandas(_list_members, ENTRIES_SCHEMA)
    return member_selection(entries).select(
        F.col("archive_name").alias("path"), base_name("archive_name").alias("archive_name"), "period", "status", "member")


def _member_reader(chosen: dict[str, tuple[str, str]], encoding: str) -> Callable:
    """A step that turns archives into the lines of their chosen members."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, landed, content in _archives(frames):
            period, member = chosen[path]
            of_lines = lambda numbers, lines: pd.DataFrame({
                "source_file": f"{path}!{member}", "period": period, "line_no": pd.array(numbers, "Int64"), "line": lines, "landed_at": landed})
            try:
                with zipfile.ZipFile(content) as archive, archive.open(member) as raw:
                    numbered = enumerate(io.TextIOWrapper(raw, encoding=encoding, errors="replace", newline="\n"), 1)
                    while part := list(itertools.islice(numbered, BATCH_LINES)):
                        yield of_lines([n for n, _ in part], [line.removesuffix("\n") for _, line in part])
            except DAMAGE:
                yield of_lines([None], [None])

    return read


def read_members(spark: SparkSession, reports: list[Row], encoding: str = "latin-1") -> DataFrame:
    """Lines of the chosen members of ``reports``, rows of ``archive_status``, with the archive's period.

    A member that turns out damaged ends with a line that is NULL and has no number.
    """
    if not reports:
        return spark.createDataFrame([], LINES_SCHEMA)
    paths = spark.createDataFrame([(r["path"],) for r in reports], "path string")
    chosen = {r["path"]: (r["period"], r["member"]) for r in reports}
    return _contents(paths).mapInPandas(_member_reader(chosen, encoding), LINES_SCHEMA)


def read_archive_reports(paths: DataFrame, encoding: str = "latin-1") -> DataFrame:
    """Landed report lines straight from monthly ZIP archives.

    ``paths`` has one ``path`` column of archives named ``YYYYMM.zip``, of 2 GB at most. An archive is unpacked by
    one task, whose Python worker holds batches of 50,000 lines, never a whole archive or report. Every line carries the archive's period, whatever its member is
    called. Archives without a report yield no lines; ``archive_status`` says why.
    """
    return read_members(paths.sparkSession, archive_status(paths).where("status = 'report'").collect(), encoding)
