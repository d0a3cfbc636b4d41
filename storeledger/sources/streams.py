"""Streaming reads of the back-office tables with declared schemas.

A table stored as a folder of Parquet parts is streamed as that folder; a
table stored as one Parquet file is streamed from its parent folder with a
file-name filter, so new parts or files landing next to it are picked up by
later micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DateType, DecimalType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

MONEY4 = DecimalType(18, 4)


def _f(name, kind, nullable=True):
    return StructField(name, kind, nullable)


# Declared layout of the ERP order export (the columns streaming jobs use).
ORDER_SCHEMA = StructType([
    _f("id", LongType(), False), _f("number", StringType(), False), _f("channel_id", LongType(), False),
    _f("channel_name", StringType(), False), _f("channel_is_internal", BooleanType(), False),
    _f("order_date", DateType(), False), _f("ordered_at", TimestampNTZType(), False),
    _f("imported_at", TimestampNTZType(), False), _f("state", StringType(), False),
    _f("billing_state", StringType(), False), _f("payment_state", StringType(), False),
    _f("shipping_state", StringType(), False), _f("delivery_country", StringType()),
    _f("total", MONEY4, False), _f("total_refunded", MONEY4, False), _f("is_deleted", BooleanType(), False),
])

# Declared layout of a web-analytics hit.
WEB_HIT_SCHEMA = StructType([
    _f("id", LongType(), False), _f("hit_at", TimestampNTZType(), False), _f("received_at", TimestampNTZType(), False),
    _f("user_id", StringType(), False), _f("session_id", StringType(), False), _f("country", StringType(), False),
    _f("host", StringType(), False), _f("page_path", StringType(), False), _f("page_title", StringType()),
    _f("event_name", StringType(), False), _f("transaction_id", StringType()), _f("cart_id", LongType()),
    _f("purchase_revenue", MONEY4),
])

# Declared layout of an ad-platform item export row.
AD_ITEM_SCHEMA = StructType([
    _f("report_date", DateType(), False), _f("market", StringType(), False), _f("account_name", StringType(), False),
    _f("currency", StringType(), False), _f("campaign_id", LongType(), False), _f("campaign_name", StringType(), False),
    _f("campaign_status", StringType(), False), _f("item_key", StringType(), False), _f("title", StringType()),
    _f("impressions", LongType(), False), _f("clicks", LongType(), False), _f("cost_micros", LongType(), False),
    _f("conversions", MONEY4, False), _f("conversion_value", MONEY4, False),
])


def read_stream(spark: SparkSession, root: str, name: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table of the data folder with a declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" in path or os.path.isdir(path):
        return reader.parquet(path)
    if not os.path.exists(path):
        raise FileNotFoundError(f"table {name!r} not found at {path}")
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
