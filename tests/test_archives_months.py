"""Reading reports out of ZIP archives, and scanning monthly tables by file name."""

from __future__ import annotations

import os
import zipfile

import pytest
from tradelens.operators.filters import filter_members
from tradelens.sources.archives import PART_BYTES, _contents, archive_status, read_archive_reports


def write_zip(path, members):
    with zipfile.ZipFile(path, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)


def test_large_archive_is_read_in_parts(spark, scratch):
    # A made-up report.
    text = "".join(f"{n} {n * n}\n" for n in range(30_000))
    write_zip(os.path.join(scratch, "202301.zip"), {"impo_202301.lst": text})
    paths = spark.createDataFrame([(os.path.join(scratch, "202301.zip"),)], "path string")
    parts = [r["part"] for r in _contents(paths).collect()]
    with open(os.path.join(scratch, "202301.zip"), "rb") as f:
        assert b"".join(parts) == f.read()
    assert len(parts) > 10 and max(map(len, parts)) == PART_BYTES
    assert [r["status"] for r in archive_status(paths).collect()] == ["report"]
    assert "".join(r["line"] + "\n" for r in read_archive_reports(paths).orderBy("line_no").collect()) == text


def test_missing_archive_fails(spark, scratch):
    paths = spark.createDataFrame([(os.path.join(scratch, "202302.zip"),)], "path string")
    with pytest.raises(Exception, match="does not exist"):
        read_archive_reports(paths).collect()


def test_filter_members(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "g string")
    assert sorted(r["g"] for r in filter_members(df, "g", ["a"]).collect()) == ["a"]
    assert sorted(r["g"] or "" for r in filter_members(df, "g", ["a"], exclude=True).collect()) == ["", "b"]
    assert [r["g"] for r in filter_members(df, "g", [None, "b"], exclude=True).collect()] == ["a"]
