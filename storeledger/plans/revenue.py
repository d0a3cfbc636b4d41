"""Intraday revenue digest: the day's order revenue, gross and net of VAT.

Sections: totals by macro channel and marketplace, by country, a projection
of the day's close, silent marketplace feeds, drop-ship share, top products,
advertising ratio and pie-chart data. Net revenue is summed exactly in
decimal per VAT factor first and divided once per factor, which is both the
partial aggregate Spark pushes below the shuffle and the most exact order of
arithmetic.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import codes
from ..functions import expressions as E
from ..functions import sql as S
from ..operators.relational import top_k, with_scalars
from ..session import new_run_dir
from ..sources.tables import Tables

DAY = codes.DEFAULT_DAY
DAY_TS = dt.datetime(2026, 4, 30, 14, 0, 0)


def live(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_deleted"))


def with_vat(orders: DataFrame, country_col: str = "delivery_country") -> DataFrame:
    return orders.withColumn("vat_factor", E.vat_factor(E.normalize_country(country_col)))


def _net(sum_col: str = "gross_exact") -> F.Column:
    """Net of a per-factor decimal sum."""
    return F.col(sum_col).cast("double") / F.col("vat_factor")


def _share(value: str, total: F.Column) -> F.Column:
    return F.when(total > 0, F.lit(100.0) * F.col(value) / total).otherwise(F.lit(0.0))


# ---------------------------------------------------------------- daily_revenue

def daily_revenue_of(orders: DataFrame, as_of: dt.date = DAY) -> DataFrame:
    day = with_vat(live(orders).filter(F.col("order_date") == F.lit(as_of)))
    day = day.withColumn("macro", E.macro_channel())
    # Stage 1: one row per (macro, channel, factor); exact decimal sums.
    per_factor = day.groupBy("macro", "channel_name", "vat_factor").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("gross_exact"))
    per_factor = per_factor.withColumn("net_part", _net())
    total = per_factor.agg(F.lit("total").alias("level"), F.lit("all").alias("label"),
                           F.sum("orders").alias("orders"), F.sum("gross_exact").alias("gross"),
                           F.sum("net_part").alias("net"))
    macro = per_factor.groupBy(F.col("macro").alias("label")).agg(
        F.sum("orders").alias("orders"), F.sum("gross_exact").alias("gross"),
        F.sum("net_part").alias("net")).withColumn("level", F.lit("macro"))
    market = (per_factor.filter(F.col("macro") == "marketplace")
              .groupBy(F.col("channel_name").alias("label"))
              .agg(F.sum("orders").alias("orders"), F.sum("gross_exact").alias("gross"),
                   F.sum("net_part").alias("net"))
              .withColumn("level", F.lit("marketplace")))
    rows = total.filter(F.col("orders") > 0).unionByName(macro).unionByName(market)
    day_net = F.max(F.when(F.col("level") == "total", F.col("net"))).over(Window.partitionBy())
    return rows.select(
        "level", "label", F.col("orders").cast("bigint").alias("orders"),
        E.money("gross").alias("gross"), F.col("net").cast("double").alias("net"),
        _share("net", day_net).alias("share_pct"))


def daily_revenue(spark: SparkSession, data_dir: str, as_of: dt.date = DAY) -> DataFrame:
    """The day's revenue in total, by macro channel and by marketplace."""
    return daily_revenue_of(Tables(spark, data_dir).sales_orders, as_of)


DAILY_REVENUE_SQL = f"""
WITH o AS (
  SELECT {S.macro()} AS macro, channel_name, total, {S.vat_of_raw('delivery_country')} AS f
  FROM sales_orders WHERE NOT is_deleted AND order_date = DATE '2026-04-30'
), p AS (
  SELECT macro, channel_name, f, count(*) AS n, sum(total) AS g, sum(total)::DOUBLE / f AS net
  FROM o GROUP BY macro, channel_name, f
), r AS (
  SELECT 'total' AS level, 'all' AS label, sum(n) AS orders, sum(g) AS gross, sum(net) AS net FROM p HAVING sum(n) > 0
  UNION ALL SELECT 'macro', macro, sum(n), sum(g), sum(net) FROM p GROUP BY macro
  UNION ALL SELECT 'marketplace', channel_name, sum(n), sum(g), sum(net) FROM p WHERE macro = 'marketplace' GROUP BY channel_name
)
SELECT level, label, orders::BIGINT AS orders, gross::DECIMAL(18,2) AS gross, net::DOUBLE AS net,
  CASE WHEN (SELECT net FROM r WHERE level = 'total') > 0
       THEN 100.0 * net / (SELECT net FROM r WHERE level = 'total') ELSE 0.0 END AS share_pct
FROM r
"""


# ------------------------------------------------------------ revenue_by_country

def revenue_by_country_of(orders: DataFrame, as_of: dt.date = DAY) -> DataFrame:
    day = live(orders).filter(F.col("order_date") == F.lit(as_of))
    day = day.withColumn("country", E.normalize_country("delivery_country"))
    per = day.groupBy("country").agg(F.count(F.lit(1)).alias("orders"),
                                     F.sum("total").alias("gross_exact"))
    per = per.withColumn("vat_factor", E.vat_factor(F.col("country"))).withColumn("net", _net())
    day_net = F.sum("net").over(Window.partitionBy())
    return per.select("country", F.col("orders").cast("bigint").alias("orders"),
                      E.money("gross_exact").alias("gross"), "net",
                      _share("net", day_net).alias("share_pct"))


def revenue_by_country(spark: SparkSession, data_dir: str, as_of: dt.date = DAY) -> DataFrame:
    """The day's orders, gross, net and share of net per normalized delivery country."""
    return revenue_by_country_of(Tables(spark, data_dir).sales_orders, as_of)


REVENUE_BY_COUNTRY_SQL = f"""
WITH o AS (
  SELECT {S.country('delivery_country')} AS country, total FROM sales_orders
  WHERE NOT is_deleted AND order_date = DATE '2026-04-30'
), c AS (
  SELECT country, count(*)::BIGINT AS orders, sum(total) AS g, sum(total)::DOUBLE / {S.vat('country')} AS net
  FROM o GROUP BY country
)
SELECT country, orders, g::DECIMAL(18,2) AS gross, net,
  CASE WHEN sum(net) OVER () > 0 THEN 100.0 * net / sum(net) OVER () ELSE 0.0 END AS share_pct
FROM c
"""


# ------------------------------------------------------------ revenue_projection

def revenue_projection_of(orders: DataFrame, as_of_ts: dt.datetime = DAY_TS) -> DataFrame:
    d = as_of_ts.date()
    t = as_of_ts.strftime("%H:%M:%S.%f")
    days = [d, d - dt.timedelta(days=1), d - dt.timedelta(days=7)]
    o = with_vat(live(orders).filter(F.col("order_date").isin(days)))
    o = o.withColumn("early", F.date_format("ordered_at", "HH:mm:ss.SSSSSS") <= F.lit(t))
    per = o.groupBy("order_date", "vat_factor").agg(
        F.sum("total").alias("full_exact"),
        F.sum(F.when(F.col("early"), F.col("total"))).alias("part_exact"))
    per = per.select("order_date", (F.col("full_exact").cast("double") / F.col("vat_factor")).alias("full"),
                     F.coalesce(F.col("part_exact").cast("double") / F.col("vat_factor"), F.lit(0.0)).alias("part"))

    def on(day, c):
        return F.sum(F.when(F.col("order_date") == F.lit(day), F.col(c)))

    one = per.agg(F.coalesce(on(d, "part"), F.lit(0.0)).alias("so_far"),
                  on(days[1], "full").alias("f1"), on(days[1], "part").alias("p1"),
                  on(days[2], "full").alias("f7"), on(days[2], "part").alias("p7"))

    def mult(f, p):
        return F.when(F.col(p) > 0, F.col(f) / F.col(p)).otherwise(F.lit(1.0))

    one = one.select("so_far", mult("f1", "p1").alias("mult_yesterday"),
                     mult("f7", "p7").alias("mult_last_week"))
    return one.withColumn("projected",
                          F.col("so_far") * (F.col("mult_yesterday") + F.col("mult_last_week")) / 2)


def revenue_projection(spark: SparkSession, data_dir: str, as_of_ts: dt.datetime = DAY_TS) -> DataFrame:
    """Projected close of the day's net revenue from the same-hour pace of two base days."""
    return revenue_projection_of(Tables(spark, data_dir).sales_orders, as_of_ts)


REVENUE_PROJECTION_SQL = f"""
WITH o AS (
  SELECT order_date, ordered_at::TIME <= TIME '14:00:00' AS early, total, {S.vat_of_raw('delivery_country')} AS f
  FROM sales_orders WHERE NOT is_deleted AND order_date IN (DATE '2026-04-30', DATE '2026-04-29', DATE '2026-04-23')
), p AS (
  SELECT order_date, sum(total)::DOUBLE / f AS full_net,
         coalesce(sum(CASE WHEN early THEN total END)::DOUBLE / f, 0.0) AS part_net
  FROM o GROUP BY order_date, f
), a AS (
  SELECT coalesce(sum(CASE WHEN order_date = DATE '2026-04-30' THEN part_net END), 0.0) AS so_far,
    sum(CASE WHEN order_date = DATE '2026-04-29' THEN full_net END) AS f1,
    sum(CASE WHEN order_date = DATE '2026-04-29' THEN part_net END) AS p1,
    sum(CASE WHEN order_date = DATE '2026-04-23' THEN full_net END) AS f7,
    sum(CASE WHEN order_date = DATE '2026-04-23' THEN part_net END) AS p7
  FROM p
), m AS (
  SELECT so_far, CASE WHEN p1 > 0 THEN f1 / p1 ELSE 1.0 END AS mult_yesterday,
         CASE WHEN p7 > 0 THEN f7 / p7 ELSE 1.0 END AS mult_last_week FROM a
)
SELECT so_far, mult_yesterday, mult_last_week, so_far * (mult_yesterday + mult_last_week) / 2 AS projected FROM m
"""


# ----------------------------------------------------------- silent_marketplaces

def silent_marketplaces_of(orders: DataFrame, as_of: dt.date = DAY, days: int = 3) -> DataFrame:
    start = as_of - dt.timedelta(days=days)
    o = live(orders).filter(~F.col("channel_is_internal")
                            & F.col("order_date").between(F.lit(start), F.lit(as_of)))
    prev = F.col("order_date") < F.lit(as_of)
    per = o.groupBy("channel_id").agg(
        F.max("channel_name").alias("channel_name"),
        F.count(F.when(prev, F.lit(1))).alias("orders_prev_days"),
        F.coalesce(F.sum(F.when(~prev, F.col("total"))), F.lit(0)).alias("today_total"))
    return (per.filter((F.col("orders_prev_days") > 0) & (F.col("today_total") <= 0))
            .select("channel_id", "channel_name", F.col("orders_prev_days").cast("bigint")))


def silent_marketplaces(spark: SparkSession, data_dir: str, as_of: dt.date = DAY, days: int = 3) -> DataFrame:
    """Marketplaces that sold in the previous days but have no positive revenue today."""
    return silent_marketplaces_of(Tables(spark, data_dir).sales_orders, as_of, days)


SILENT_MARKETPLACES_SQL = """
SELECT channel_id, max(channel_name) AS channel_name,
  count(*) FILTER (WHERE order_date < DATE '2026-04-30')::BIGINT AS orders_prev_days
FROM sales_orders
WHERE NOT is_deleted AND NOT channel_is_internal AND order_date BETWEEN DATE '2026-04-27' AND DATE '2026-04-30'
GROUP BY channel_id
HAVING count(*) FILTER (WHERE order_date < DATE '2026-04-30') > 0
   AND coalesce(sum(total) FILTER (WHERE order_date = DATE '2026-04-30'), 0) <= 0
"""


# --------------------------------------------------------------- dropship_share

def drop_product_ids(products: DataFrame) -> DataFrame:
    """Products carrying a label that contains 'drop' in any case."""
    return (products.filter(F.exists("labels", lambda lab: F.lower(lab).contains("drop")))
            .select(F.col("id").alias("product_id"), "supplier_id", "supplier_name"))


def day_lines(orders: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Live lines of the day's live orders, with the order's VAT factor."""
    day = with_vat(live(orders).filter(F.col("order_date") == F.lit(as_of))).select(
        F.col("id").alias("order_id"), "vat_factor")
    return live(lines).join(day, "order_id")


def dropship_share_of(orders, lines, products, as_of: dt.date = DAY, k: int = 3) -> DataFrame:
    drops = day_lines(orders, lines, as_of).join(drop_product_ids(products), "product_id")
    per = drops.groupBy("supplier_id", "vat_factor").agg(
        F.sum("total_price").alias("gross_exact"),
        F.max("supplier_name").alias("supplier_name")).withColumn("net", _net())
    per_supplier = per.groupBy("supplier_id").agg(F.sum("net").alias("net"),
                                                  F.max("supplier_name").alias("supplier_name"))
    day_net = (with_vat(live(orders).filter(F.col("order_date") == F.lit(as_of)))
               .groupBy("vat_factor").agg(F.sum("total").alias("gross_exact"))
               .agg(F.sum(_net()).alias("day_net")))
    drop_net = per_supplier.agg(F.sum("net").alias("drop_net"))
    totals = with_scalars(drop_net, day_net)
    total_row = totals.filter(F.col("drop_net").isNotNull()).select(
        F.lit("total").alias("level"), F.lit(0).alias("rank"),
        F.lit(None).cast("bigint").alias("supplier_id"), F.lit(None).cast("string").alias("supplier_name"),
        F.col("drop_net").alias("net"), _share("drop_net", F.col("day_net")).alias("share_pct"))
    top = top_k(per_supplier, [F.col("net").desc(), F.col("supplier_id").asc()], k)
    supplier_rows = with_scalars(top, drop_net).select(
        F.lit("supplier").alias("level"), "rank", "supplier_id", "supplier_name", "net",
        _share("net", F.col("drop_net")).alias("share_pct"))
    return total_row.unionByName(supplier_rows)


def dropship_share(spark: SparkSession, data_dir: str, as_of: dt.date = DAY, k: int = 3) -> DataFrame:
    """The day's drop-ship net revenue, its share, and the top drop-ship suppliers."""
    t = Tables(spark, data_dir)
    return dropship_share_of(t.sales_orders, t.order_lines, t.products, as_of, k)


DROPSHIP_SHARE_SQL = f"""
WITH o AS (
  SELECT id, total, {S.vat_of_raw('delivery_country')} AS f FROM sales_orders
  WHERE NOT is_deleted AND order_date = DATE '2026-04-30'
), dp AS (
  SELECT id, supplier_id, supplier_name FROM products
  WHERE len(list_filter(labels, lambda x: contains(lower(x), 'drop'))) > 0
), l AS (
  SELECT dp.supplier_id, dp.supplier_name, o.f, ol.total_price FROM order_lines ol
  JOIN o ON ol.order_id = o.id JOIN dp ON ol.product_id = dp.id WHERE NOT ol.is_deleted
), pf AS (
  SELECT supplier_id, f, max(supplier_name) AS supplier_name, sum(total_price)::DOUBLE / f AS net FROM l GROUP BY supplier_id, f
), ps AS (SELECT supplier_id, max(supplier_name) AS supplier_name, sum(net) AS net FROM pf GROUP BY supplier_id),
dn AS (SELECT sum(n) AS day_net FROM (SELECT sum(total)::DOUBLE / f AS n FROM o GROUP BY f)),
tn AS (SELECT sum(net) AS drop_net FROM ps)
SELECT 'total' AS level, 0 AS rank, NULL::BIGINT AS supplier_id, NULL::VARCHAR AS supplier_name, drop_net AS net,
  CASE WHEN day_net > 0 THEN 100.0 * drop_net / day_net ELSE 0.0 END AS share_pct
FROM tn, dn WHERE drop_net IS NOT NULL
UNION ALL
SELECT 'supplier', rank::INT, supplier_id, supplier_name, net,
  CASE WHEN drop_net > 0 THEN 100.0 * net / drop_net ELSE 0.0 END
FROM (SELECT *, row_number() OVER (ORDER BY net DESC, supplier_id) AS rank FROM ps), tn WHERE rank <= 3
"""


# ------------------------------------------------------------- top_products_day

def top_products_day_of(orders, lines, as_of: dt.date = DAY, k: int = 10) -> DataFrame:
    rows = day_lines(orders, lines, as_of).withColumn("sku", E.normalize_sku("sku")).filter(
        F.col("sku").isNotNull())
    per = rows.groupBy("sku", "vat_factor").agg(
        F.sum("total_price").alias("gross_exact"), F.sum("qty").alias("qty"),
        F.min_by("description", "id").alias("description"), F.min("id").alias("first_id"))
    per = per.withColumn("net", _net())
    per_sku = per.groupBy("sku").agg(
        F.sum("net").alias("net"), F.sum("qty").cast("bigint").alias("qty"),
        F.min_by("description", "first_id").alias("description"))
    top = top_k(per_sku, [F.col("net").desc(), F.col("sku").asc()], k)
    return top.select("rank", "sku", F.substring("description", 1, 45).alias("description"), "qty", "net")


def top_products_day(spark: SparkSession, data_dir: str, as_of: dt.date = DAY, k: int = 10) -> DataFrame:
    """The day's best-selling SKUs by net line revenue."""
    t = Tables(spark, data_dir)
    return top_products_day_of(t.sales_orders, t.order_lines, as_of, k)


TOP_PRODUCTS_DAY_SQL = f"""
WITH o AS (
  SELECT id, {S.vat_of_raw('delivery_country')} AS f FROM sales_orders
  WHERE NOT is_deleted AND order_date = DATE '2026-04-30'
), l AS (
  SELECT {S.sku('ol.sku')} AS sku, ol.id, ol.description, ol.qty, ol.total_price, o.f
  FROM order_lines ol JOIN o ON ol.order_id = o.id WHERE NOT ol.is_deleted
), pf AS (
  SELECT sku, f, sum(total_price)::DOUBLE / f AS net, sum(qty) AS qty FROM l WHERE sku IS NOT NULL GROUP BY sku, f
), ps AS (
  SELECT sku, sum(net) AS net, sum(qty)::BIGINT AS qty FROM pf GROUP BY sku
), d AS (SELECT sku, arg_min(description, id) AS description FROM l WHERE sku IS NOT NULL GROUP BY sku)
SELECT rank::INT AS rank, sku, substr(description, 1, 45) AS description, qty, net FROM (
  SELECT ps.*, d.description, row_number() OVER (ORDER BY net DESC, ps.sku) AS rank FROM ps JOIN d USING (sku)
) WHERE rank <= 10
"""


# -------------------------------------------------------------- marketing_ratio

def distinct_ad_rows(ad_items: DataFrame) -> DataFrame:
    """Exactly repeated export rows counted once (the key determines the row)."""
    return ad_items.dropDuplicates(["report_date", "market", "campaign_id", "item_key"])


def marketing_ratio_of(orders, ad_items, as_of: dt.date = DAY) -> DataFrame:
    cost = (distinct_ad_rows(ad_items.filter(F.col("report_date") == F.lit(as_of)))
            .agg((F.coalesce(F.sum("cost_micros"), F.lit(0)).cast("double") / 1e6).alias("ad_cost")))
    day = with_vat(live(orders).filter(F.col("order_date") == F.lit(as_of)))
    per = day.groupBy("vat_factor").agg(
        F.sum("total").alias("gross_exact"),
        F.sum(F.when(F.col("channel_id") == codes.SITE_CHANNEL_ID, F.col("total"))).alias("site_exact"))
    nets = per.agg(
        F.coalesce(F.sum(F.col("site_exact").cast("double") / F.col("vat_factor")), F.lit(0.0)).alias("site_net"),
        F.coalesce(F.sum(_net()), F.lit(0.0)).alias("total_net"))
    both = with_scalars(cost, nets)
    return both.select(
        "ad_cost", "site_net", "total_net",
        F.when(F.col("site_net") > 0, 100.0 * F.col("ad_cost") / F.col("site_net")).otherwise(0.0).alias("pct_of_site"),
        F.when(F.col("total_net") > 0, 100.0 * F.col("ad_cost") / F.col("total_net")).otherwise(0.0).alias("pct_of_total"))


def marketing_ratio(spark: SparkSession, data_dir: str, as_of: dt.date = DAY) -> DataFrame:
    """The day's ad cost as a percentage of site and total net revenue."""
    t = Tables(spark, data_dir)
    return marketing_ratio_of(t.sales_orders, t.ad_items, as_of)


MARKETING_RATIO_SQL = f"""
WITH a AS (
  SELECT coalesce(sum(cost_micros), 0)::DOUBLE / 1e6 AS ad_cost FROM (
    SELECT DISTINCT * FROM ad_items WHERE report_date = DATE '2026-04-30')
), p AS (
  SELECT {S.vat_of_raw('delivery_country')} AS f, sum(total) AS g, sum(total) FILTER (WHERE channel_id = 2) AS s
  FROM sales_orders WHERE NOT is_deleted AND order_date = DATE '2026-04-30' GROUP BY f
), n AS (SELECT coalesce(sum(s::DOUBLE / f), 0.0) AS site_net, coalesce(sum(g::DOUBLE / f), 0.0) AS total_net FROM p)
SELECT ad_cost, site_net, total_net,
  CASE WHEN site_net > 0 THEN 100.0 * ad_cost / site_net ELSE 0.0 END AS pct_of_site,
  CASE WHEN total_net > 0 THEN 100.0 * ad_cost / total_net ELSE 0.0 END AS pct_of_total
FROM a, n
"""


# ----------------------------------------------------------- revenue_chart_data

def revenue_chart_data_of(orders: DataFrame, as_of: dt.date = DAY, slices: int = 5) -> DataFrame:
    per = (live(orders).filter(F.col("order_date") == F.lit(as_of))
           .groupBy("channel_name").agg(F.sum("total").alias("gross")))
    # One row per sales channel: a bounded, small set.
    w = Window.orderBy(F.col("gross").desc(), F.col("channel_name").asc())
    ranked = per.withColumn("rank", F.row_number().over(w))
    day_gross = F.sum("gross").over(Window.partitionBy())
    ranked = ranked.withColumn("day_gross", day_gross)
    top = ranked.filter(F.col("rank") <= slices).select("rank", F.col("channel_name").alias("label"),
                                                        "gross", "day_gross")
    rest = (ranked.filter(F.col("rank") > slices)
            .agg(F.sum("gross").alias("gross"), F.max("day_gross").alias("day_gross"), F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 0)
            .select(F.lit(slices + 1).alias("rank"), F.lit("other").alias("label"), "gross", "day_gross"))
    rows = top.unionByName(rest)
    return rows.select(F.col("rank").cast("int"), "label", E.money("gross").alias("gross"),
                       F.when(F.col("day_gross") > 0, 100.0 * F.col("gross").cast("double")
                              / F.col("day_gross").cast("double")).otherwise(0.0).alias("share_pct"))


def revenue_chart_data(spark: SparkSession, data_dir: str, as_of: dt.date = DAY) -> DataFrame:
    """Pie-chart slices: five largest channels by gross and a remainder slice."""
    return revenue_chart_data_of(Tables(spark, data_dir).sales_orders, as_of)


REVENUE_CHART_DATA_SQL = """
WITH c AS (
  SELECT channel_name, sum(total) AS gross FROM sales_orders
  WHERE NOT is_deleted AND order_date = DATE '2026-04-30' GROUP BY channel_name
), r AS (SELECT *, row_number() OVER (ORDER BY gross DESC, channel_name) AS rank, sum(gross) OVER () AS dg FROM c),
s AS (
  SELECT rank, channel_name AS label, gross, dg FROM r WHERE rank <= 5
  UNION ALL SELECT 6, 'other', sum(gross), max(dg) FROM r WHERE rank > 5 HAVING count(*) > 0
)
SELECT rank::INT AS rank, label, gross::DECIMAL(18,2) AS gross,
  CASE WHEN dg > 0 THEN 100.0 * gross::DOUBLE / dg::DOUBLE ELSE 0.0 END AS share_pct FROM s
"""


# --------------------------------------------------------------- revenue_digest

DIGEST_KEYS = {
    "daily_revenue": ["level", "label"],
    "revenue_by_country": ["country"],
    "silent_marketplaces": ["channel_id"],
    "dropship_share": ["level", "rank"],
    "top_products_day": ["rank"],
    "marketing_ratio": [],
    "revenue_projection": [],
}


def digest_sections(t: Tables, as_of_ts: dt.datetime = DAY_TS, cached: list | None = None) -> dict[str, DataFrame]:
    """Every section of the intraday digest over one read of the week's orders.

    The frames kept in memory for all sections are added to ``cached`` when
    given, so a caller that has finished with the sections can release them.
    """
    as_of = as_of_ts.date()
    # One scan of the orders table, pruned to the dates any section needs and
    # kept for all sections (recomputed from its lineage if an executor is lost).
    orders = (t.sales_orders.filter(F.col("order_date").between(F.lit(as_of - dt.timedelta(days=7)), F.lit(as_of)))
              .persist())
    # The day's order lines, read once for the two line-based sections.
    day_ids = live(orders).filter(F.col("order_date") == F.lit(as_of)).select(F.col("id").alias("order_id"))
    lines = live(t.order_lines).join(day_ids, "order_id").persist()
    if cached is not None:
        cached.extend([orders, lines])
    return {
        "daily_revenue": daily_revenue_of(orders, as_of),
        "revenue_by_country": revenue_by_country_of(orders, as_of),
        "silent_marketplaces": silent_marketplaces_of(orders, as_of),
        "dropship_share": dropship_share_of(orders, lines, t.products, as_of, 3),
        "top_products_day": top_products_day_of(orders, lines, as_of, 10),
        "marketing_ratio": marketing_ratio_of(orders, t.ad_items, as_of),
        "revenue_projection": revenue_projection_of(orders, as_of_ts),
    }


def long_form(section: str, df: DataFrame, keys: list[str]) -> DataFrame:
    numeric = [f.name for f in df.schema.fields
               if f.name not in keys and f.dataType.typeName() in
               ("integer", "long", "double", "decimal", "float", "short")]
    label = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
    wide = df.select(label.alias("label"), *[F.col(c).cast("double").alias(c) for c in numeric])
    return (wide.unpivot(["label"], numeric, "metric", "value")
            .select(F.lit(section).alias("section"), "label", "metric", "value"))


def write_revenue_digest(spark: SparkSession, data_dir: str, out_dir: str,
                         as_of_ts: dt.datetime = DAY_TS) -> list[str]:
    """Write each section of the day as its own Parquet dataset under out_dir/<section>/day=<date>."""
    written, cached = [], []
    try:
        for name, df in digest_sections(Tables(spark, data_dir), as_of_ts, cached).items():
            path = f"{out_dir.rstrip('/')}/{name}/day={as_of_ts.date().isoformat()}"
            df.write.mode("overwrite").parquet(path)
            written.append(path)
    finally:
        for df in cached:
            df.unpersist()
    return written


def revenue_digest(spark: SparkSession, data_dir: str, as_of_ts: dt.datetime = DAY_TS) -> DataFrame:
    """All digest sections, written as datasets of their own and returned in long form: (section, label, metric, value)."""
    folder = new_run_dir(spark, "deliveries/revenue_digest")
    parts = [long_form(name, spark.read.parquet(path), DIGEST_KEYS[name])
             for name, path in zip(DIGEST_KEYS, write_revenue_digest(spark, data_dir, folder, as_of_ts))]
    return reduce(DataFrame.unionByName, parts)
