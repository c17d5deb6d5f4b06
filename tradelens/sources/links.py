"""Find monthly download links on fetched listing pages.

Pages are rows ``(page_id, url, html)``. Every quoted ``href`` is extracted
with its position, links to ``download.aspx?filename=YYYYMM.zip`` are kept,
and the last link per period wins: on the page with the greatest id, then the
last in text order (``max_by`` over a struct, no sort of all links).
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

HREF = r"""(?i)href\s*=\s*("[^"]*"|'[^']*')"""
DOWNLOAD = r"(?i)download\.aspx\?filename=([0-9]{6})\.zip"


@pandas_udf(StringType())
def resolve_url(base: pd.Series, href: pd.Series) -> pd.Series:
    """Standard relative-URL resolution (RFC 3986) of ``href`` against ``base``."""
    return pd.Series([None if h is None else urljoin(b, h) for b, h in zip(base, href)], dtype=object)


def release_links(pages: DataFrame, base_url: str) -> DataFrame:
    """One row per period: the absolute URL of its download link."""
    hrefs = pages.select("page_id", F.posexplode(F.regexp_extract_all("html", F.lit(HREF), 1)).alias("pos", "q"))
    links = (hrefs.select("page_id", "pos", F.expr("substring(q, 2, length(q) - 2)").alias("href"))
             .withColumn("period", F.regexp_extract("href", DOWNLOAD, 1))
             .where(F.col("period") != ""))
    latest = links.groupBy("period").agg(F.max_by("href", F.struct("page_id", "pos")).alias("href"))
    return latest.select("period", resolve_url(F.lit(base_url), F.col("href")).alias("url"))
