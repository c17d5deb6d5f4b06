"""Spark-native analytics over customs import declarations.

The stored history holds one row per tax line of one item of one declaration.
Item attributes repeat on every tax line, so every value measure first
collapses lines to one row per item (see ``tradelens.operators.items``).

Layout:

- ``sources``: read the history, the landed report text, archive listings and
  download pages.
- ``functions``: column expressions (derived keys, money, name rules).
- ``operators``: DataFrame-in, DataFrame-out building blocks (filters, item
  collapse, dimension joins, rankings, windows, audits).
- ``plans``: the jobs analysts run; each takes ``(spark, tables_dir)`` and
  returns a DataFrame.
- ``sinks``: the partitioned Parquet history store and exports.
- ``streaming``: file-stream ingest of landed monthly reports.
"""

__version__ = "0.1.0"
