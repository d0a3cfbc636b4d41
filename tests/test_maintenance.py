"""Bulk maintenance runs twice: the second run must change nothing and log nothing."""

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from storeledger.operators.versioned import VersionedTable
from storeledger.plans.maintenance import (Parcels, apply_delivery_days, default_force_numbers, default_reset_numbers, force_delivered_update,
                                           reset_update)

AT = dt.datetime(2026, 4, 30, 12)


def _shipments(spark, folder):
    return spark.read.parquet(f"{folder}/shipments.parquet")


def test_parcels_are_fixed_once_and_new_ones_enter(spark, odd_dir):
    shipments = _shipments(spark, odd_dir).dropDuplicates(["id"]).cache()
    # A made-up parcel number that exists nowhere, next to the real ones.
    numbers = default_force_numbers(shipments).unionByName(spark.createDataFrame([("NO-SUCH-PARCEL",)], "number string"))
    parcels = Parcels(spark, tempfile.mkdtemp(prefix="force-"), ids_per_range=100)
    early = shipments.filter("id % 3 != 0")
    first = parcels.apply(early, numbers, force_delivered_update, AT)
    assert first.count() == early.count() and 0 < first.filter("changed").count() == parcels.history().count()
    second = parcels.apply(shipments, numbers, force_delivered_update, AT)
    assert second.count() == shipments.count()
    assert {r["id"] for r in second.filter("changed").collect()} == {r["id"] for r in shipments.filter("id % 3 = 0 AND state != '99'").join(numbers, "number").collect()}
    logged = parcels.history().count()
    assert logged == shipments.filter("state != '99'").join(numbers, "number").count()
    third = parcels.apply(shipments, numbers, force_delivered_update, AT)
    assert third.filter("changed").count() == 0 and parcels.history().count() == logged
    assert third.join(numbers, "number").filter(F.col("state") != "99").count() == 0
    unknown = spark.read.parquet(f"{parcels.root}/unknown_numbers")
    assert unknown.filter("number = 'NO-SUCH-PARCEL'").count() == 3 and unknown.join(early, "number").count() == 0


def test_only_ranges_with_a_change_are_written(spark, odd_dir):
    shipments = _shipments(spark, odd_dir).dropDuplicates(["id"])
    parcels = Parcels(spark, tempfile.mkdtemp(prefix="ranges-"), ids_per_range=50)
    none = spark.createDataFrame([], "number string")
    parcels.apply(shipments, none, reset_update)
    before = set(glob.glob(f"{parcels.root}/shipments/*/*.parquet"))
    one = shipments.filter("is_sent").orderBy("id").select("id", "number").first()
    changed = parcels.apply(shipments, spark.createDataFrame([(one["number"],)], "number string"), reset_update).filter("changed").select("id").collect()
    gone = {os.path.dirname(f) for f in before - set(glob.glob(f"{parcels.root}/shipments/*/*.parquet"))}
    assert {os.path.basename(f) for f in gone} == {f"id_range={r['id'] // 50}" for r in changed} and len(gone) < len({os.path.dirname(f) for f in before})


def test_reset_and_delivery_days_are_idempotent(spark, odd_dir):
    shipments = _shipments(spark, odd_dir)
    parcels = Parcels(spark, tempfile.mkdtemp(prefix="reset-"))
    numbers = default_reset_numbers(shipments)
    assert parcels.apply(shipments, numbers, reset_update).filter("changed").count() > 0
    assert parcels.apply(shipments, numbers, reset_update).filter("changed").count() == 0

    products = spark.read.parquet(f"{odd_dir}/products.parquet")
    times = VersionedTable(spark, tempfile.mkdtemp(prefix="times-"))
    apply_delivery_days(spark, times, products, 7, 10)
    assert apply_delivery_days(spark, times, products, 7, 10).filter("changed").count() == 0


def test_new_products_enter_the_delivery_table(spark, odd_dir):
    products = spark.read.parquet(f"{odd_dir}/products.parquet").dropDuplicates(["shop_product_id", "shop_variant_id"])
    times = VersionedTable(spark, tempfile.mkdtemp(prefix="times-"))
    apply_delivery_days(spark, times, products.filter("id % 2 = 0"), 7, 10)
    apply_delivery_days(spark, times, products, 7, 10)
    want = {(r["shop_product_id"], r["shop_variant_id"], 10 if r["manufacturer_id"] == 7 else r["prep_days"]) for r in products.collect()}
    assert {tuple(r) for r in times.current().collect()} == want
