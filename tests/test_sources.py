"""Watchlist parsing, download-link discovery and archive member selection, against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from urllib.parse import urljoin

import pytest
from tradelens.sources.archives import member_selection
from tradelens.sources.links import release_links
from tradelens.sources.tables import read_table


def brute_force_links(pages, base):
    best = {}
    for page in pages:
        for pos, m in enumerate(re.finditer(r"""(?i)href\s*=\s*("[^"]*"|'[^']*')""", page["html"])):
            href = m.group(1)[1:-1]
            hit = re.search(r"(?i)download\.aspx\?filename=([0-9]{6})\.zip", href)
            if hit:
                key = (page["page_id"], pos)
                if hit.group(1) not in best or key > best[hit.group(1)][0]:
                    best[hit.group(1)] = (key, urljoin(base, href))
    return {p: url for p, (_, url) in best.items()}


def test_links_match_brute_force(spark, sf001):
    pages = read_table(spark, sf001, "release_pages")
    base = "https://datos-aduana.example.org"
    got = {r["period"]: r["url"] for r in release_links(pages, base).collect()}
    assert got == brute_force_links(pages.collect(), base)
    assert got


def test_later_link_wins(spark):
    # Made-up listing pages.
    t = dt.datetime(2024, 1, 1)
    html1 = '<a href="/x/download.aspx?filename=202301.zip">a</a> <A HREF=\'../y/DOWNLOAD.ASPX?FILENAME=202301.zip\'>b</A>'
    html2 = '<a href="https://other.example.org/download.aspx?filename=202302.zip">c</a>' \
            '<a href="download.aspx?filename=2023011.zip">bad</a><a href="expo_202301.zip">noise</a>'
    pages = spark.createDataFrame([(1, "u", t, html1), (2, "u", t, html2)], "page_id long, url string, fetched_at timestamp, html string")
    got = {r["period"]: r["url"] for r in release_links(pages, "https://datos-aduana.example.org").collect()}
    assert got == {"202301": "https://datos-aduana.example.org/y/DOWNLOAD.ASPX?FILENAME=202301.zip",
                   "202302": "https://other.example.org/download.aspx?filename=202302.zip"}


def test_archive_members(spark):
    # Made-up archive listing.
    rows = [("202301.zip", "datos/IMPO_2023_01.txt", 1, True), ("202301.zip", "impo_202301.lst", 1, True),
            ("202302.zip", "total_impo_202302.lst", 1, True), ("202302.zip", "expo_202302.lst", 1, True),
            ("201802.zip", "impo_agregado_20182.lst", 1, True), ("201908.zip", None, None, False),
            ("202303.zip", "impo_202302.lst", 1, True)]
    df = spark.createDataFrame(rows, "archive_name string, member_name string, member_bytes long, archive_ok boolean")
    got = {r["archive_name"]: (r["period"], r["status"], r["member"]) for r in member_selection(df).collect()}
    assert got == {"202301.zip": ("202301", "report", "datos/IMPO_2023_01.txt"),
                   "202302.zip": ("202302", "no_report", None),
                   "201802.zip": ("201802", "aggregate_only", None),
                   "201908.zip": ("201908", "invalid", None),
                   "202303.zip": ("202303", "no_report", None)}
