"""Bulk maintenance: delivery days per manufacturer, forcing parcels delivered, resetting parcels.

Each operation is a pure DataFrame transform from the current rows to the
next ones, with a ``changed`` flag per row, followed by an ``apply_*`` step
that puts them in place, logs history rows only for changed rows and
reports the requested keys that match nothing. Delivery days are a small
table kept in versions (``operators.versioned``); parcels are kept in id
ranges, and only ranges with a change are written (``operators.ranges``).
A second run finds nothing left to change: it logs and writes nothing.
Requested parcel numbers arrive as a DataFrame, so a list of any size is a
join, never a literal IN list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranges import IDS_PER_RANGE, RANGE, in_ranges, read_ranges, replace_ranges
from ..operators.versioned import VersionedTable, changed
from ..session import new_run_dir, written
from ..sources.tables import Tables

DELIVERED = "99"
SHIPPED = "19"
TO_TRANSMIT = "10"
FORCE_BEFORE = dt.date(2026, 3, 1)
FORCE_AT = dt.datetime(2026, 4, 30, 12, 0, 0)


def _numbers_frame(spark: SparkSession, numbers) -> DataFrame:
    if isinstance(numbers, DataFrame):
        return numbers.select(F.col(numbers.columns[0]).cast("string").alias("number")).distinct()
    return spark.createDataFrame([(str(n),) for n in numbers], "number string").distinct()


def unknown_numbers(requested: DataFrame, shipments: DataFrame) -> DataFrame:
    """Requested parcel numbers that match no shipment row."""
    return requested.join(shipments.select("number").distinct(), "number", "left_anti")


# ---------------------------------------------------------- upsert_delivery_days

def delivery_days_update(times: DataFrame, products: DataFrame, manufacturer_id: int, days: int) -> DataFrame:
    """(shop_product_id, shop_variant_id, days, changed) after setting the manufacturer's variants to ``days``."""
    targets = (products.filter(F.col("manufacturer_id") == manufacturer_id)
               .select("shop_product_id", "shop_variant_id").distinct().withColumn("target", F.lit(True)))
    t = times.join(targets, ["shop_product_id", "shop_variant_id"], "left")
    new_days = F.when(F.col("target").isNotNull(), F.lit(days).cast("bigint")).otherwise(F.col("days"))
    return t.select("shop_product_id", "shop_variant_id", new_days.alias("days"),
                    changed(new_days, F.col("days")).alias("changed"))


def delivery_times_from(products: DataFrame) -> DataFrame:
    return products.select("shop_product_id", "shop_variant_id", F.col("prep_days").cast("bigint").alias("days"))


def apply_delivery_days(spark: SparkSession, table: VersionedTable, products: DataFrame, manufacturer_id: int,
                        days: int) -> DataFrame:
    """Commit the next delivery-time version; products that the table lacks enter it with their prep days."""
    current, listed = table.current(), delivery_times_from(products)
    if current is not None:
        new = listed.join(current, ["shop_product_id", "shop_variant_id"], "left_anti")
        listed = current.select(new.columns).unionByName(new)
    current = listed
    update = delivery_days_update(current.select("shop_product_id", "shop_variant_id", "days"), products,
                                  manufacturer_id, days)
    table.commit(update.drop("changed"))
    return update


def upsert_delivery_days(spark: SparkSession, data_dir: str, manufacturer_id: int = 7, days: int = 10) -> DataFrame:
    """Preparation days set for every storefront variant of one manufacturer, as the next table version."""
    products = Tables(spark, data_dir).products
    table = VersionedTable(spark, new_run_dir(spark, "delivery_times"))
    return apply_delivery_days(spark, table, products, manufacturer_id, days)


UPSERT_DELIVERY_DAYS_SQL = """
SELECT shop_product_id, shop_variant_id, CASE WHEN manufacturer_id = 7 THEN 10 ELSE prep_days END::BIGINT AS days,
  (CASE WHEN manufacturer_id = 7 THEN 10 ELSE prep_days END) IS DISTINCT FROM prep_days AS changed
FROM products
"""


# ---------------------------------------------------------------- force_delivered

def default_force_numbers(shipments: DataFrame, before: dt.date = FORCE_BEFORE) -> DataFrame:
    return (shipments.filter((F.col("state") == SHIPPED) & (F.col("ship_date") < F.lit(before)))
            .select("number").distinct())


def force_delivered_update(shipments: DataFrame, numbers: DataFrame) -> DataFrame:
    """The next rows of the parcels, with ``changed``."""
    s = shipments.join(numbers.withColumn("listed", F.lit(True)), "number", "left")
    new_state = F.when(F.col("listed").isNotNull(), F.lit(DELIVERED)).otherwise(F.col("state"))
    return s.withColumn("changed", changed(new_state, F.col("state"))).withColumn("state", new_state).drop("listed")


class Parcels:
    """The parcel table: ``root`` holds the shipments in id ranges, the history of forced states and the unknown numbers of each fix."""

    def __init__(self, spark: SparkSession, root: str, ids_per_range: int = IDS_PER_RANGE):
        self.spark, self.root, self.ids_per_range = spark, root.rstrip("/"), ids_per_range

    def read(self, shipments: DataFrame) -> DataFrame:
        """The parcels as last fixed, and as delivered where the table lacks them."""
        held = read_ranges(self.spark, f"{self.root}/shipments", shipments.select("id", *(c for c in shipments.columns if c != "id")))
        new = in_ranges(shipments, self.ids_per_range).join(held.select("id"), "id", "left_anti")
        return held.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))

    def history(self) -> DataFrame:
        """One row for each shipment row whose state was forced."""
        schema = f"shipment_id long, field string, value string, changed_at timestamp_ntz, {RANGE} long"
        return self.spark.read.schema(schema).parquet(f"{self.root}/history").drop(RANGE)

    def apply(self, shipments: DataFrame, numbers: DataFrame, update, forced_at: dt.datetime | None = None) -> DataFrame:
        """Fix the listed parcels and return all rows with ``changed``.

        New parcels enter the table, and only ranges with new or changed rows are written. The history goes first: if the job stops
        before a range is in place, the next run finds the same changes there and logs them once more only if they are not logged yet.
        """
        rows = update(self.read(shipments), numbers)
        touched = rows.filter("changed OR new").select(RANGE).distinct()
        staged = written(rows.join(touched, RANGE, "left_semi"), "parcel-fixes")
        fixed = staged.filter("changed").select("id", RANGE)
        if forced_at is not None:
            log = fixed.select(F.col("id").alias("shipment_id"), F.lit("state").alias("field"), F.lit(DELIVERED).alias("value"),
                               F.lit(forced_at).cast("timestamp_ntz").alias("changed_at"), RANGE)
            self._log(log)
        unknown = unknown_numbers(numbers, rows)
        unknown.write.mode("append").parquet(f"{self.root}/unknown_numbers")
        replace_ranges(staged.drop("changed", "new"), f"{self.root}/shipments")
        now = read_ranges(self.spark, f"{self.root}/shipments", shipments.select("id", *(c for c in shipments.columns if c != "id")))
        return now.join(fixed.select("id", F.lit(True).alias("fixed")), "id", "left").withColumn("changed", F.coalesce("fixed", F.lit(False))).drop("fixed", RANGE)

    def _log(self, log: DataFrame) -> None:
        try:
            log = log.join(self.history(), ["shipment_id", "changed_at"], "left_anti").select(log.columns)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        log.write.mode("append").partitionBy(RANGE).parquet(f"{self.root}/history")


def force_delivered(spark: SparkSession, data_dir: str, numbers=None, at: dt.datetime = FORCE_AT) -> DataFrame:
    """Parcels forced to delivered: the next shipments snapshot with the rows that changed."""
    shipments = Tables(spark, data_dir).shipments
    requested = default_force_numbers(shipments) if numbers is None else _numbers_frame(spark, numbers)
    parcels = Parcels(spark, new_run_dir(spark, "force_delivered"))
    return parcels.apply(shipments, requested, force_delivered_update, at).select("id", "number", "state", "changed")


FORCE_DELIVERED_SQL = """
WITH n AS (SELECT DISTINCT number FROM shipments WHERE state = '19' AND ship_date < DATE '2026-03-01')
SELECT id, number, CASE WHEN number IN (SELECT number FROM n) THEN '99' ELSE state END AS state,
  number IN (SELECT number FROM n) AND state <> '99' AS changed
FROM shipments
"""


# ---------------------------------------------------------------- reset_shipments

def default_reset_numbers(shipments: DataFrame) -> DataFrame:
    return (shipments.filter((F.col("state") == SHIPPED) & F.col("tracking_id").isNull()
                             & F.col("waybill_number").isNull()).select("number").distinct())


def reset_update(shipments: DataFrame, numbers: DataFrame) -> DataFrame:
    listed = F.col("listed").isNotNull()
    s = shipments.join(numbers.withColumn("listed", F.lit(True)), "number", "left")
    new_state = F.when(listed, F.lit(TO_TRANSMIT)).otherwise(F.col("state"))
    new_sent = F.when(listed, F.lit(False)).otherwise(F.col("is_sent"))
    new_at = F.when(listed, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("transmitted_at"))
    diff = changed(new_state, F.col("state")) | changed(new_sent, F.col("is_sent")) | changed(new_at, F.col("transmitted_at"))
    return (s.withColumn("changed", diff).withColumn("state", new_state).withColumn("is_sent", new_sent)
            .withColumn("transmitted_at", new_at).drop("listed"))


def reset_shipments(spark: SparkSession, data_dir: str, numbers=None) -> DataFrame:
    """Parcels reset for retransmission: the next shipments snapshot with the rows that changed."""
    shipments = Tables(spark, data_dir).shipments
    requested = default_reset_numbers(shipments) if numbers is None else _numbers_frame(spark, numbers)
    parcels = Parcels(spark, new_run_dir(spark, "reset_shipments"))
    return parcels.apply(shipments, requested, reset_update).select("id", "number", "state", "is_sent", "transmitted_at", "changed")


RESET_SHIPMENTS_SQL = """
WITH n AS (SELECT DISTINCT number FROM shipments WHERE state = '19' AND tracking_id IS NULL AND waybill_number IS NULL),
s AS (SELECT *, number IN (SELECT number FROM n) AS listed FROM shipments)
SELECT id, number, CASE WHEN listed THEN '10' ELSE state END AS state, CASE WHEN listed THEN false ELSE is_sent END AS is_sent,
  CASE WHEN listed THEN NULL ELSE transmitted_at END AS transmitted_at,
  listed AND (state IS DISTINCT FROM '10' OR is_sent IS DISTINCT FROM false OR transmitted_at IS NOT NULL) AS changed
FROM s
"""
