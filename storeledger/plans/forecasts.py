"""Demand forecasts from the whole order history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import with_scalars
from ..sources.tables import Tables

AS_OF = dt.date(2026, 3, 31)
#: An order counts half as much as one that is this many days younger.
HALF_LIFE = 120
#: Weights are whole numbers, so sums don't depend on the order in which tasks add them up.
_ONE = 1 << 30


def demand_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, horizon: int = 30, half_life: int = HALF_LIFE) -> DataFrame:
    """Expected demand of every live product in the days after ``as_of``, beside that of as many days before.

    Few products sell often enough for one month to tell much. Each gets its share of the demand of all products over the whole
    history, in which older orders fade, of what was sold in total lately: shares are steady, and the total follows season and growth.
    """
    t = Tables(spark, data_dir)
    orders = (t.sales_orders.filter(~F.col("is_deleted") & (F.col("state") != "00") & (F.col("order_date") <= F.lit(as_of)))
              .select(F.col("id").alias("order_id"), F.date_diff(F.lit(as_of), "order_date").alias("age")))
    lines = t.order_lines.filter(~F.col("is_deleted") & (F.col("line_type") == "V") & F.col("product_id").isNotNull())
    weight = F.round(F.lit(_ONE) * F.pow(F.lit(0.5), F.col("age") / half_life)).cast("decimal(20,0)")
    sold = (lines.join(orders, "order_id").groupBy("product_id")
            .agg(F.sum(F.when(F.col("age") < horizon, F.col("qty"))).alias("recent"), F.sum(weight * F.col("qty")).cast("decimal(38,0)").alias("faded")))
    totals = sold.agg(F.coalesce(F.sum("recent"), F.lit(0)).alias("all_recent"), F.sum("faded").alias("all_faded"))
    products = t.products.filter(~F.col("is_deleted")).select("id", "sku").join(sold.withColumnRenamed("product_id", "id"), "id", "left")
    share = F.try_divide(F.col("faded").cast("double"), F.col("all_faded").cast("double"))
    return with_scalars(products, totals).select(
        "id", "sku", F.coalesce("recent", F.lit(0)).cast("long").alias("recent_units"),
        F.greatest(F.coalesce(share * F.col("all_recent"), F.lit(0.0)), F.lit(0.0)).alias("forecast"))
