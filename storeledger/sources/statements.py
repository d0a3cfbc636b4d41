"""Payment-provider statement lines: typed rows and a quarantine of unreadable lines."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions import expressions as E

# Declared layout of a statement extract; every field arrives as text.
STATEMENT_SCHEMA = StructType([
    StructField("file_name", StringType(), False),
    StructField("row_no", LongType(), False),
    StructField("source", StringType(), False),
    StructField("txn_code", StringType(), True),
    StructField("row_type", StringType(), True),
    StructField("order_ref", StringType(), True),
    StructField("amount_text", StringType(), False),
    StructField("fee_text", StringType(), True),
    StructField("booked_text", StringType(), False),
    StructField("payer_name", StringType(), True),
    StructField("payer_email", StringType(), True),
    StructField("description", StringType(), True),
])

# Booking date layout per provider.
BOOKED_FORMATS = {
    "card": "yyyy-MM-dd HH:mm:ss",
    "paylater": "yyyy-MM-dd",
    "wallet": "dd/MM/yyyy",
    "bank": "dd/MM/yyyy",
}
EU_NUMBER_SOURCES = ["wallet", "bank"]


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """Read statement lines with the declared schema (Parquet extracts)."""
    return spark.read.schema(STATEMENT_SCHEMA).parquet(path)


def _booked_date(source, text) -> F.Column:
    t = F.trim(text)
    expr = None
    for src, fmt in BOOKED_FORMATS.items():
        parsed = F.to_date(F.try_to_timestamp(t, F.lit(fmt)))
        cond = source == src
        expr = F.when(cond, parsed) if expr is None else expr.when(cond, parsed)
    return expr


def _whole_number(text) -> F.Column:
    d = F.trim(text).try_cast("decimal(38,6)")
    return F.when(d == F.floor(d), d.cast("bigint"))


def parse_statements(lines: DataFrame) -> DataFrame:
    """All lines, once each, with typed columns (null where unreadable)."""
    # Lines equal in (file_name, row_no) are exact copies: keep one.
    distinct = lines.dropDuplicates(["file_name", "row_no"])
    src = F.col("source")
    eu = src.isin(EU_NUMBER_SOURCES)
    return distinct.select(
        "file_name", "row_no", "source", "txn_code", "row_type",
        _booked_date(src, F.col("booked_text")).alias("booked_date"),
        E.parse_number("amount_text", eu).alias("amount"),
        E.parse_number("fee_text", eu).alias("fee"),
        F.when(src == "card", _whole_number(F.col("order_ref"))).alias("order_id"),
        F.when(src == "paylater", F.trim("order_ref"))
         .when(src == "bank", E.extract_order_number(F.col("description"))).alias("order_number"),
        "payer_name", F.lower(F.trim("payer_email")).alias("email"),
        "amount_text", "booked_text")


TYPED_COLUMNS = ["file_name", "row_no", "source", "txn_code", "row_type", "booked_date", "amount", "fee",
                 "order_id", "order_number", "payer_name", "email"]


def typed_statements(lines: DataFrame) -> DataFrame:
    parsed = parse_statements(lines)
    return parsed.filter(F.col("amount").isNotNull() & F.col("booked_date").isNotNull()).select(*TYPED_COLUMNS)


def quarantined_statements(lines: DataFrame) -> DataFrame:
    """Lines whose amount or booking date cannot be read, with file, line and reason."""
    parsed = parse_statements(lines)
    reason = (F.when(F.col("amount").isNull() & F.col("booked_date").isNull(), "unreadable amount and date")
              .when(F.col("amount").isNull(), "unreadable amount")
              .when(F.col("booked_date").isNull(), "unreadable booking date"))
    return (parsed.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("file_name", "row_no", "source", "amount_text", "booked_text", "reason"))


def write_statements(lines: DataFrame, typed_path: str, quarantine_path: str) -> None:
    """Typed rows by source, booking month and file, and the quarantine by file.

    Landing a file again replaces its rows: each landing has a number, and of a file only the rows of its latest landing count, so rows
    whose month has changed or which are gone from a corrected file don't stay behind.
    """
    landing = F.lit(time.time_ns())
    typed = typed_statements(lines).withColumn("booked_month", F.date_format("booked_date", "yyyy-MM"))
    for rows, keys, path in ((typed, ["source", "booked_month", "file_name"], typed_path),
                             (quarantined_statements(lines), ["file_name"], quarantine_path)):
        # One file's rows of a month go to one task, so they land as one file.
        (rows.withColumn(LANDING, landing).repartition(*keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*keys).parquet(path))
        lines.select("file_name", landing.alias(LANDING)).distinct().coalesce(1).write.mode("append").parquet(f"{path}/{LANDINGS}")


LANDING, LANDINGS = "landing", "_landings"


def _latest(rows: DataFrame, path: str) -> DataFrame:
    """The rows that belong to the latest landing of their file."""
    landings = rows.sparkSession.read.schema(f"file_name string, {LANDING} long").parquet(f"{path}/{LANDINGS}")
    return rows.join(landings.groupBy("file_name").agg(F.max(LANDING).alias(LANDING)), ["file_name", LANDING], "left_semi")


def read_typed_statements(spark: SparkSession, typed_path: str) -> DataFrame:
    kinds = "file_name string, source string, booked_month string"
    layout = ("row_no long, txn_code string, row_type string, booked_date date, amount decimal(18,2), fee decimal(18,2), "
              f"order_id long, order_number string, payer_name string, email string, {LANDING} long, {kinds}")
    return _latest(spark.read.schema(layout).parquet(typed_path), typed_path).select(*TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Lines that could not be read when their file last landed."""
    layout = f"row_no long, source string, amount_text string, booked_text string, reason string, {LANDING} long, file_name string"
    return _latest(spark.read.schema(layout).parquet(quarantine_path), quarantine_path).drop(LANDING)
