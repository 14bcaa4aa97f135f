"""Declared schemas of the stored tables and of the inbox listing.

Nothing is inferred: every read names its schema, so a malformed file fails loudly
instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

INBOX = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modification_time", T.TimestampNTZType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), False),
])

DELIVERIES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("doc_number", T.IntegerType(), False),
    T.StructField("doc_type", T.StringType(), False),
    T.StructField("doc_date", T.DateType(), False),
    T.StructField("company", T.StringType(), False),
    T.StructField("site", T.StringType(), False),
    T.StructField("quantity", T.IntegerType(), False),
    T.StructField("delivery_date", T.DateType(), False),
    T.StructField("plate", T.StringType(), False),
    T.StructField("driver", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("page", T.IntegerType(), True),
    T.StructField("recorded_at", T.TimestampNTZType(), False),
])

ISSUES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("text", T.StringType(), False),
    T.StructField("created_at", T.TimestampNTZType(), False),
    T.StructField("is_open", T.BooleanType(), False),
])

QUARANTINE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("issue_id", T.LongType(), True),
    T.StructField("doc_number", T.IntegerType(), True),
    T.StructField("doc_type", T.StringType(), True),
    T.StructField("doc_date", T.DateType(), True),
    T.StructField("company", T.StringType(), True),
    T.StructField("site", T.StringType(), True),
    T.StructField("quantity", T.IntegerType(), True),
    T.StructField("delivery_date", T.DateType(), True),
    T.StructField("plate", T.StringType(), True),
    T.StructField("driver", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("is_open", T.BooleanType(), True),
])

FLEET = T.StructType([
    T.StructField("plate", T.StringType(), False),
    T.StructField("priority", T.IntegerType(), False),
])

DELIVERY_UNITS = T.StructType([
    T.StructField("delivery_id", T.LongType(), False),
    T.StructField("unit", T.StringType(), True),
])

TABLES = {
    "inbox_files": INBOX,
    "deliveries": DELIVERIES,
    "issues": ISSUES,
    "quarantine": QUARANTINE,
    "fleet": FLEET,
    "delivery_units": DELIVERY_UNITS,
}

# The eight business fields a quarantine row must hold before it can be promoted.
BUSINESS_FIELDS = ["doc_number", "doc_type", "doc_date", "company", "site",
                   "quantity", "delivery_date", "plate"]
