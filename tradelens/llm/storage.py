"""Written steps: cut the lineage of long jobs with tables in the shared folder."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tradelens.session import work_path

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession):
    """Have Spark delete a query's shuffle files as soon as the query ends."""
    before = spark.conf.get(_FREE_SHUFFLES, None)
    try:
        spark.conf.set(_FREE_SHUFFLES, "true")
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def written(df: DataFrame, name: str, *folders: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    A filter on the columns ``folders`` then reads their own files only.

    Later steps read files that every executor reaches, so a lost executor costs the
    step in hand only, and the shuffle files behind the table are freed.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    with shuffles_freed(spark):
        df.write.option("compression", "zstd").partitionBy(*folders).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def input_partitions(df: DataFrame) -> int:
    """Partitions in which ``df`` is read; they grow with the data."""
    return max(1, df.rdd.getNumPartitions())
