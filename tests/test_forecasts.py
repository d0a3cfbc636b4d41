"""Demand forecasts are held against the demand that came, and must not know it."""

import os

import pytest
from pyspark.sql import functions as F

from storeledger.plans.forecasts import AS_OF, demand_forecast


@pytest.mark.parametrize("size,most", [("sf0.01", 1.05), ("sf0.1", 0.9)])
def test_better_than_last_months_sales(spark, size, most):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    orders = spark.read.parquet(f"{folder}/sales_orders.parquet").filter("NOT is_deleted AND state != '00'")
    orders = orders.filter((F.col("order_date") > F.lit(AS_OF)) & (F.col("order_date") <= F.date_add(F.lit(AS_OF), 30)))
    lines = spark.read.parquet(f"{folder}/order_lines.parquet").filter("NOT is_deleted AND line_type = 'V'").join(orders.select(F.col("id").alias("order_id")), "order_id")
    came = {r["product_id"]: r["units"] for r in lines.groupBy("product_id").agg(F.sum("qty").alias("units")).collect()}
    rows = demand_forecast(spark, folder).collect()
    by_forecast, by_last_month = (sum(abs(r[c] - came.get(r["id"], 0)) for r in rows) for c in ("forecast", "recent_units"))
    assert by_forecast <= most * by_last_month
    assert all(r["forecast"] >= 0 for r in rows)


def test_later_orders_change_nothing(spark, sf_small, tmp_path):
    for name in ("products", "order_lines"):
        os.symlink(os.path.join(sf_small, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{sf_small}/sales_orders.parquet").filter(F.col("order_date") <= F.lit(AS_OF)).write.parquet(f"{tmp_path}/sales_orders.parquet")
    assert sorted(demand_forecast(spark, str(tmp_path)).collect()) == sorted(demand_forecast(spark, sf_small).collect())


def test_no_orders_at_all(spark, sf_small, tmp_path):
    for name in ("products", "order_lines"):
        os.symlink(os.path.join(sf_small, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{sf_small}/sales_orders.parquet").filter("false").write.parquet(f"{tmp_path}/sales_orders.parquet")
    assert {(r["recent_units"], r["forecast"]) for r in demand_forecast(spark, str(tmp_path)).collect()} == {(0, 0.0)}
