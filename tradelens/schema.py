"""Fixed schemas of the history and of the landed report text."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 history columns, in stored order. Monthly reports print the last 16,
# in this order, and carry the period only in the file name.
HISTORY_COLUMNS = [
    "period", "customs_code", "declaration_id", "item_no", "source_month",
    "importer", "transport_code", "unit_code", "quantity", "item_fob",
    "declaration_fob", "currency", "origin_code", "shipped_from_code",
    "tariff_code", "tax_code", "tax_amount",
]
REPORT_FIELDS = HISTORY_COLUMNS[1:]

NUMERIC_TYPES = {
    "item_no": T.IntegerType(),
    "quantity": T.DoubleType(),
    "item_fob": T.DoubleType(),
    "declaration_fob": T.DoubleType(),
    "tax_amount": T.DoubleType(),
}

HISTORY_SCHEMA = T.StructType([
    T.StructField(name, NUMERIC_TYPES.get(name, T.StringType()), True)
    for name in HISTORY_COLUMNS
])

REPORT_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
])

# Item- or declaration-level attributes that repeat on every tax line.
ITEM_ATTRIBUTES = [
    "customs_code", "source_month", "importer", "transport_code", "unit_code",
    "quantity", "item_fob", "declaration_fob", "currency", "origin_code",
    "shipped_from_code", "tariff_code",
]

# Item keys used by the different reports; NULL parts group together.
ITEM_KEY = ("period", "declaration_id", "item_no")
OFFICE_ITEM_KEY = ("customs_code", "declaration_id", "item_no")
IMPORTER_ITEM_KEY = ("importer", "declaration_id", "item_no")
DECLARATION_ITEM_KEY = ("declaration_id", "item_no")
