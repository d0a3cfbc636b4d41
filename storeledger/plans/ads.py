"""Advertising: spend attribution to products, return on ad spend and spend monitors.

An ad row names its item differently per market (the SKU in IT and ES, the
storefront product and variant id elsewhere). Both sides get one text match
key, ``S:<lower sku>`` or ``K:<product>[-<variant>]``, so attribution is a
single equi-join between ad rows and a product key table of two rows per
product. Ad rows are summed per (key, ...) before the join where the query
allows, so the best seller, advertised everywhere, costs one partial
aggregate rather than a hot join key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codes
from ..functions import expressions as E
from ..functions import sql as S
from ..operators.relational import latest_per_key, top_k, top_n_per_group, with_scalars
from ..sources.tables import Tables
from .revenue import distinct_ad_rows

DAY = codes.DEFAULT_DAY
LOOKBACK = 30


def _live(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_deleted"))


def _days(as_of: dt.date, n: int) -> dt.date:
    return as_of - dt.timedelta(days=n)


def ad_key(market="market", item_key="item_key") -> Column:
    """Match key of an ad row."""
    m, k = E.col_(market), E.col_(item_key)
    return F.when(m.isin(codes.SKU_KEYED_MARKETS), F.concat(F.lit("S:"), F.lower(F.trim(k)))).otherwise(
        F.concat(F.lit("K:"), k))


def shop_key(product="shop_product_id", variant="shop_variant_id") -> Column:
    p, v = E.col_(product), E.col_(variant)
    return F.concat(F.lit("K:"), p.cast("string"),
                    F.when(v != 0, F.concat(F.lit("-"), v.cast("string"))).otherwise(F.lit("")))


def product_keys(products: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """(match_key, id, *extra): each product under its SKU key and its storefront key."""
    cols = ["id"] + (extra or [])
    by_sku = products.select(F.concat(F.lit("S:"), F.lower("sku")).alias("match_key"), *cols)
    by_shop = products.select(shop_key().alias("match_key"), *cols)
    return by_sku.unionByName(by_shop)


def ad_rows(ad_items: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct ad rows dated in [start, end] with their match key and cost in currency units."""
    rows = distinct_ad_rows(ad_items.filter(F.col("report_date").between(F.lit(start), F.lit(end))))
    return rows.withColumn("match_key", ad_key()).withColumn("cost", F.col("cost_micros"))


def cost_units(micros_sum) -> Column:
    """Summed micros to currency units (one division after an exact integer sum)."""
    return F.coalesce(E.col_(micros_sum), F.lit(0)).cast("double") / F.lit(1e6)


_AD_KEY_SQL = ("(CASE WHEN market IN ('IT', 'ES') THEN 'S:' || lower(trim(item_key)) ELSE 'K:' || item_key END)")
_PRODUCT_KEYS_SQL = """(SELECT 'S:' || lower(sku) AS mk, * FROM products UNION ALL
  SELECT 'K:' || shop_product_id::VARCHAR || CASE WHEN shop_variant_id <> 0 THEN '-' || shop_variant_id::VARCHAR ELSE '' END,
    * FROM products)"""


def _ads_sql(start: str, end: str) -> str:
    return (f"(SELECT *, {_AD_KEY_SQL} AS mk FROM (SELECT DISTINCT * FROM ad_items) "
            f"WHERE report_date BETWEEN DATE '{start}' AND DATE '{end}')")


def _window_lines(t: Tables, as_of: dt.date, days: int = LOOKBACK) -> DataFrame:
    """Live lines of live orders in [as_of - days, as_of], state not cancelled or draft."""
    orders = _live(t.sales_orders).filter(
        F.col("order_date").between(F.lit(_days(as_of, days)), F.lit(as_of)) & ~F.col("state").isin("00", "01")
    ).select(F.col("id").alias("order_id"))
    return _live(t.order_lines).join(orders, "order_id")


_WINDOW_LINES_SQL = """(SELECT l.* FROM order_lines l JOIN sales_orders o ON l.order_id = o.id
  WHERE NOT l.is_deleted AND NOT o.is_deleted AND o.order_date BETWEEN DATE '2026-03-31' AND DATE '2026-04-30'
    AND o.state NOT IN ('00', '01'))"""


# --------------------------------------------------------------------- sku_roas

def sku_roas_of(t: Tables, as_of: dt.date = DAY, n: int = 100) -> DataFrame:
    lines = _window_lines(t, as_of).withColumn("sku", F.upper(F.trim("sku"))).filter(
        F.col("sku").isNotNull() & (F.col("sku") != ""))
    revenue = lines.groupBy("sku").agg(F.sum("total_price").alias("revenue"))
    top = top_k(revenue, [F.col("revenue").desc(), F.col("sku")], n).drop("rank")
    # Keys of the top skus: the SKU key always, the storefront key when a product has that SKU.
    sku_keys = top.select("sku", F.concat(F.lit("S:"), F.lower("sku")).alias("match_key")).unionByName(
        t.products.join(top.select("sku"), "sku").select("sku", shop_key().alias("match_key"))).distinct()
    spend = (ad_rows(t.ad_items, _days(as_of, LOOKBACK), _days(as_of, 1))
             .groupBy("match_key").agg(F.sum("cost").alias("micros"))
             .join(sku_keys, "match_key").groupBy("sku").agg(F.sum("micros").alias("micros")))
    out = top.join(spend, "sku", "left").withColumn("spend", cost_units("micros"))
    return out.select(
        "sku", E.money("revenue").alias("revenue"), "spend",
        F.when(F.col("spend") != 0, F.col("revenue").cast("double") / F.col("spend")).alias("roas"),
        (F.col("spend") == 0).alias("unbounded"))


def sku_roas(spark: SparkSession, data_dir: str, as_of: dt.date = DAY, n: int = 100) -> DataFrame:
    """Revenue, attributed ad spend and ROAS of the top SKUs by recent revenue."""
    return sku_roas_of(Tables(spark, data_dir), as_of, n)


_SKU_ROAS_CTE = f"""
r AS (SELECT upper(trim(sku)) AS sku, sum(total_price) AS revenue FROM {_WINDOW_LINES_SQL}
      WHERE sku IS NOT NULL AND upper(trim(sku)) <> '' GROUP BY 1 ORDER BY revenue DESC, sku LIMIT 100),
k AS (SELECT sku, 'S:' || lower(sku) AS mk FROM r UNION
      SELECT r.sku, 'K:' || p.shop_product_id::VARCHAR || CASE WHEN p.shop_variant_id <> 0 THEN '-' || p.shop_variant_id::VARCHAR ELSE '' END
      FROM r JOIN products p ON p.sku = r.sku),
sp AS (SELECT k.sku, sum(a.cost_micros) AS m FROM k JOIN {_ads_sql('2026-03-31', '2026-04-29')} a ON a.mk = k.mk GROUP BY k.sku),
roas AS (SELECT r.sku, r.revenue::DECIMAL(18,2) AS revenue, coalesce(sp.m, 0)::DOUBLE / 1e6 AS spend FROM r
         LEFT JOIN sp ON sp.sku = r.sku)"""

SKU_ROAS_SQL = f"""WITH {_SKU_ROAS_CTE}
SELECT sku, revenue, spend, CASE WHEN spend <> 0 THEN revenue::DOUBLE / spend END AS roas, spend = 0 AS unbounded FROM roas
"""


# ------------------------------------------------------------- sku_ad_incidence

def sku_ad_incidence(spark: SparkSession, data_dir: str, as_of: dt.date = DAY) -> DataFrame:
    """Ad spend as a percentage of revenue for SKUs with both."""
    r = sku_roas_of(Tables(spark, data_dir), as_of)
    return r.filter((F.col("revenue") > 0) & (F.col("spend") > 0)).select(
        "sku", "revenue", "spend", (F.lit(100.0) * F.col("spend") / F.col("revenue").cast("double")).alias("incidence_pct"))


SKU_AD_INCIDENCE_SQL = f"""WITH {_SKU_ROAS_CTE}
SELECT sku, revenue, spend, 100.0 * spend / revenue::DOUBLE AS incidence_pct FROM roas WHERE revenue > 0 AND spend > 0
"""


# ------------------------------------------------------ parent-level incidence

def _spend_by(t: Tables, group_cols: list[str], start: dt.date, end: dt.date, products: DataFrame | None = None
              ) -> DataFrame:
    """Spend in micros of ad rows mapped to products, per product grouping.

    An ad row mapped to several products of one group counts once for it.
    """
    products = t.products if products is None else products
    keys = product_keys(products, group_cols)
    per_key = (ad_rows(t.ad_items, start, end)
               .groupBy("match_key").agg(F.sum("cost").alias("micros")))
    return (per_key.join(keys.select("match_key", *group_cols).distinct(), "match_key")
            .groupBy(*group_cols).agg(F.sum("micros").alias("micros")))


def best_parent_incidence(spark: SparkSession, data_dir: str, as_of: dt.date = DAY, k: int = 20,
                          min_revenue: float = 200) -> DataFrame:
    """Storefront products with the lowest ad spend per euro of revenue, variants included."""
    t = Tables(spark, data_dir)
    groups = t.products.select("id", "shop_product_id", "parent_sku")
    revenue = (_window_lines(t, as_of).join(groups.select(F.col("id").alias("product_id"), "shop_product_id"),
                                            "product_id")
               .groupBy("shop_product_id").agg(F.sum("total_price").alias("revenue")))
    spend = _spend_by(t, ["shop_product_id"], _days(as_of, LOOKBACK), _days(as_of, 1))
    labels = groups.groupBy("shop_product_id").agg(F.max("parent_sku").alias("parent"))
    g = (revenue.join(spend, "shop_product_id").join(labels, "shop_product_id")
         .withColumn("spend", cost_units("micros"))
         .filter((F.col("revenue") > min_revenue) & (F.col("spend") > 0))
         .withColumn("incidence", F.col("spend") / F.col("revenue").cast("double")))
    top = top_k(g, [F.col("incidence"), F.col("shop_product_id")], k)
    return top.select("rank", "shop_product_id",
                      F.coalesce("parent", F.concat(F.lit("ID-"), F.col("shop_product_id").cast("string"))).alias("label"),
                      E.money("revenue").alias("revenue"), "spend", "incidence")


BEST_PARENT_INCIDENCE_SQL = f"""
WITH r AS (SELECT p.shop_product_id, sum(l.total_price) AS revenue FROM {_WINDOW_LINES_SQL} l
           JOIN products p ON p.id = l.product_id GROUP BY 1),
k AS (SELECT DISTINCT mk, shop_product_id FROM {_PRODUCT_KEYS_SQL}),
s AS (SELECT k.shop_product_id, sum(a.cost_micros)::DOUBLE / 1e6 AS spend
      FROM {_ads_sql('2026-03-31', '2026-04-29')} a JOIN k ON a.mk = k.mk GROUP BY 1),
lb AS (SELECT shop_product_id, max(parent_sku) AS parent FROM products GROUP BY 1),
g AS (SELECT r.shop_product_id, coalesce(lb.parent, 'ID-' || r.shop_product_id::VARCHAR) AS label,
        r.revenue, s.spend, s.spend / r.revenue::DOUBLE AS incidence
      FROM r JOIN s ON r.shop_product_id = s.shop_product_id JOIN lb ON lb.shop_product_id = r.shop_product_id
      WHERE r.revenue > 200 AND s.spend > 0)
SELECT (row_number() OVER (ORDER BY incidence, shop_product_id))::INT AS rank, shop_product_id, label,
  revenue::DECIMAL(18,2) AS revenue, spend, incidence FROM g ORDER BY incidence, shop_product_id LIMIT 20
"""


def _parent_label() -> Column:
    return F.coalesce(F.col("parent_sku"), F.concat(F.lit("ID-"), F.col("shop_product_id").cast("string")))


def worst_parent_incidence(spark: SparkSession, data_dir: str, as_of: dt.date = DAY, k: int = 20,
                           min_spend: float = 15) -> DataFrame:
    """Parent products spending at least ``min_spend`` with the worst spend per revenue."""
    t = Tables(spark, data_dir)
    labelled = t.products.select("id", "sku", "shop_product_id", "shop_variant_id", _parent_label().alias("label"))
    spend = _spend_by(t, ["label"], _days(as_of, LOOKBACK), _days(as_of, 1), labelled)
    revenue = (_window_lines(t, as_of)
               .join(labelled.select(F.col("id").alias("product_id"), "label"), "product_id")
               .groupBy("label").agg(F.sum("total_price").alias("revenue")))
    g = spend.withColumn("spend", cost_units("micros")).filter(F.col("spend") >= min_spend).join(
        revenue, "label", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0)))
    g = g.withColumn("incidence", F.when(F.col("revenue") != 0, F.col("spend") / F.col("revenue").cast("double")))
    order = [(F.col("revenue") != 0).asc(), F.col("incidence").desc(), F.col("spend").desc(), F.col("label")]
    top = top_k(g, order, k)
    return top.select("rank", "label", "spend", E.money("revenue").alias("revenue"), "incidence")


WORST_PARENT_INCIDENCE_SQL = f"""
WITH pk AS (SELECT DISTINCT mk, coalesce(parent_sku, 'ID-' || shop_product_id::VARCHAR) AS label FROM {_PRODUCT_KEYS_SQL}),
s AS (SELECT pk.label, sum(a.cost_micros)::DOUBLE / 1e6 AS spend FROM {_ads_sql('2026-03-31', '2026-04-29')} a
      JOIN pk ON a.mk = pk.mk GROUP BY 1),
r AS (SELECT coalesce(p.parent_sku, 'ID-' || p.shop_product_id::VARCHAR) AS label, sum(l.total_price) AS revenue
      FROM {_WINDOW_LINES_SQL} l JOIN products p ON p.id = l.product_id GROUP BY 1),
g AS (SELECT s.label, s.spend, coalesce(r.revenue, 0) AS revenue,
        CASE WHEN coalesce(r.revenue, 0) <> 0 THEN s.spend / r.revenue::DOUBLE END AS incidence
      FROM s LEFT JOIN r ON r.label = s.label WHERE s.spend >= 15)
SELECT (row_number() OVER (ORDER BY revenue <> 0, incidence DESC, spend DESC, label))::INT AS rank, label, spend,
  revenue::DECIMAL(18,2) AS revenue, incidence FROM g ORDER BY revenue <> 0, incidence DESC, spend DESC, label LIMIT 20
"""


# ------------------------------------------------------------------- drop-ship

def _drop_products(products: DataFrame) -> DataFrame:
    return products.filter(F.exists("labels", lambda lab: F.lower(lab).contains("drop")))


def _drop_window_lines(t: Tables, as_of: dt.date) -> DataFrame:
    """Lines (any deleted flag) of orders not in CA/AN dated in the 30-day window."""
    orders = t.sales_orders.filter(
        F.col("order_date").between(F.lit(_days(as_of, LOOKBACK)), F.lit(as_of)) & ~F.col("state").isin("CA", "AN")
    ).select(F.col("id").alias("order_id"))
    return t.order_lines.join(orders, "order_id")


_DROP_LINES_SQL = """(SELECT l.* FROM order_lines l JOIN sales_orders o ON l.order_id = o.id
  WHERE o.order_date BETWEEN DATE '2026-03-31' AND DATE '2026-04-30' AND o.state NOT IN ('CA', 'AN'))"""
_DROP_PRODUCTS_SQL = "(SELECT * FROM products WHERE len(list_filter(labels, lambda x: contains(lower(x), 'drop'))) > 0)"


def dropship_leaderboards(spark: SparkSession, data_dir: str, as_of: dt.date = DAY, top_skus: int = 10,
                          top_suppliers: int = 3) -> DataFrame:
    """Top drop-ship SKUs and suppliers by revenue, units and ad clicks."""
    t = Tables(spark, data_dir)
    drops = _drop_products(t.products).select(F.col("id").alias("product_id"), "sku",
                                              F.coalesce("supplier_name", F.lit("unknown")).alias("supplier"))
    sold = (_drop_window_lines(t, as_of).drop("sku").join(drops, "product_id")
            .groupBy("product_id", "sku", "supplier").agg(F.sum("total_price").alias("revenue"),
                                                          F.sum("qty").alias("units"))
            .filter(F.col("units") > 0))
    clicks = (ad_rows(t.ad_items, _days(as_of, LOOKBACK), _days(as_of, 1))
              .groupBy(F.lower(F.trim("item_key")).alias("lsku")).agg(F.sum("clicks").alias("clicks")))
    sold = sold.join(clicks, F.lower(sold["sku"]) == clicks["lsku"], "left").select(
        "product_id", "sku", "supplier", F.col("revenue").cast("double").alias("revenue"),
        F.col("units").cast("double").alias("units"), F.coalesce("clicks", F.lit(0)).cast("double").alias("clicks"))
    # Long form: one row per (board, label, value); ranking is a window per board.
    measures = ["revenue", "units", "clicks"]
    per_sku = sold.select(F.col("sku").alias("label"), F.explode(F.array(*[
        F.struct(F.lit(f"sku_{m}").alias("board"), F.col(m).alias("value")) for m in measures])).alias("b"))
    per_sup = sold.groupBy("supplier").agg(*[F.sum(m).alias(m) for m in measures]).select(
        F.col("supplier").alias("label"), F.explode(F.array(*[
            F.struct(F.lit(f"supplier_{m}").alias("board"), F.col(m).alias("value")) for m in measures])).alias("b"))
    long = per_sku.unionByName(per_sup).select(F.col("b.board").alias("board"), "label", F.col("b.value").alias("value"))
    ranked = top_n_per_group(long.withColumn("limit_n", F.when(F.col("board").startswith("sku_"), top_skus)
                                             .otherwise(top_suppliers)),
                             ["board"], [F.col("value").desc(), F.col("label")], max(top_skus, top_suppliers))
    return ranked.filter(F.col("rank") <= F.col("limit_n")).select("board", "rank", "label", "value")


DROPSHIP_LEADERBOARDS_SQL = f"""
WITH s AS (SELECT p.id, p.sku, coalesce(p.supplier_name, 'unknown') AS supplier, sum(l.total_price)::DOUBLE AS revenue,
             sum(l.qty)::DOUBLE AS units FROM {_DROP_LINES_SQL} l JOIN {_DROP_PRODUCTS_SQL} p ON p.id = l.product_id
           GROUP BY 1, 2, 3 HAVING sum(l.qty) > 0),
c AS (SELECT lower(trim(item_key)) AS lk, sum(clicks) AS clicks FROM {_ads_sql('2026-03-31', '2026-04-29')} GROUP BY 1),
x AS (SELECT s.*, coalesce(c.clicks, 0)::DOUBLE AS clicks FROM s LEFT JOIN c ON c.lk = lower(s.sku)),
sup AS (SELECT supplier, sum(revenue) AS revenue, sum(units) AS units, sum(clicks) AS clicks FROM x GROUP BY 1),
l AS (SELECT 'sku_revenue' AS board, sku AS label, revenue AS value, 10 AS n FROM x
      UNION ALL SELECT 'sku_units', sku, units, 10 FROM x UNION ALL SELECT 'sku_clicks', sku, clicks, 10 FROM x
      UNION ALL SELECT 'supplier_revenue', supplier, revenue, 3 FROM sup UNION ALL SELECT 'supplier_units', supplier, units, 3 FROM sup
      UNION ALL SELECT 'supplier_clicks', supplier, clicks, 3 FROM sup),
r AS (SELECT *, row_number() OVER (PARTITION BY board ORDER BY value DESC, label) AS rank FROM l)
SELECT board, rank::INT AS rank, label, value FROM r WHERE rank <= n
"""


def dropship_top_performers(spark: SparkSession, data_dir: str, as_of: dt.date = DAY, max_share: float = 0.1
                            ) -> DataFrame:
    """Drop-ship parent products whose ad cost stays within a share of their revenue."""
    t = Tables(spark, data_dir)
    keyed = t.products.withColumn("group_key", F.coalesce("parent_sku", "sku"))
    drops = _drop_products(keyed).select(F.col("id").alias("product_id"), "group_key")
    revenue = (_drop_window_lines(t, as_of).filter(F.col("line_type") == "V").join(drops, "product_id")
               .groupBy("group_key").agg(F.sum("total_price").alias("revenue")))
    per_key = (ad_rows(t.ad_items, _days(as_of, LOOKBACK), _days(as_of, 1))
               .groupBy("match_key", "item_key").agg(F.sum("cost").alias("micros")))
    keys = product_keys(keyed, ["group_key"]).select("match_key", "group_key").distinct()
    mapped = per_key.join(keys, "match_key", "left").select(
        F.coalesce("group_key", "item_key").alias("group_key"), "micros")
    cost = mapped.groupBy("group_key").agg(F.sum("micros").alias("micros"))
    g = revenue.join(cost, "group_key", "left").withColumn("ad_cost", cost_units("micros"))
    g = g.filter((F.col("revenue") > 0) & (F.col("ad_cost") <= F.lit(max_share) * F.col("revenue").cast("double")))
    return g.select("group_key", E.money("revenue").alias("revenue"), "ad_cost",
                    (F.col("ad_cost") / F.col("revenue").cast("double")).alias("cost_share"))


DROPSHIP_TOP_PERFORMERS_SQL = f"""
WITH r AS (SELECT coalesce(p.parent_sku, p.sku) AS gk, sum(l.total_price) AS revenue FROM {_DROP_LINES_SQL} l
           JOIN {_DROP_PRODUCTS_SQL} p ON p.id = l.product_id WHERE l.line_type = 'V' GROUP BY 1),
pk AS (SELECT DISTINCT mk, coalesce(parent_sku, sku) AS gk FROM {_PRODUCT_KEYS_SQL}),
a AS (SELECT coalesce(pk.gk, a.item_key) AS gk, a.cost_micros FROM {_ads_sql('2026-03-31', '2026-04-29')} a
      LEFT JOIN pk ON pk.mk = a.mk),
c AS (SELECT gk, sum(cost_micros)::DOUBLE / 1e6 AS ad_cost FROM a GROUP BY 1),
g AS (SELECT r.gk, r.revenue, coalesce(c.ad_cost, 0.0) AS ad_cost FROM r LEFT JOIN c ON c.gk = r.gk)
SELECT gk AS group_key, revenue::DECIMAL(18,2) AS revenue, ad_cost, ad_cost / revenue::DOUBLE AS cost_share FROM g
WHERE revenue > 0 AND ad_cost <= 0.1 * revenue::DOUBLE
"""


def dropship_underperformers(spark: SparkSession, data_dir: str, as_of: dt.date = DAY, min_clicks: int = 10,
                             max_velocity: float = 0.1) -> DataFrame:
    """Active in-stock drop-ship products that draw clicks but do not sell, or neither."""
    t = Tables(spark, data_dir)
    products = _drop_products(t.products).filter(F.col("is_active") & (F.col("shop_stock") >= 1))
    units = (_drop_window_lines(t, as_of).groupBy(F.col("product_id").alias("id")).agg(F.sum("qty").alias("units")))
    clicks = _clicks_by_product(t, products, _days(as_of, 7), _days(as_of, 1))
    p = products.join(units, "id", "left").join(clicks, "id", "left")
    p = p.withColumn("units", F.coalesce("units", F.lit(0)).cast("bigint")).withColumn(
        "clicks", F.coalesce("clicks", F.lit(0)).cast("bigint"))
    p = p.withColumn("velocity", F.round(F.col("units").cast("decimal(20,0)") / F.lit(LOOKBACK), 2).cast(E.MONEY))
    kind = (F.when((F.col("clicks") >= min_clicks) & (F.col("velocity") < F.lit(max_velocity)), "wasteful")
            .when((F.col("clicks") == 0) & (F.col("velocity") == 0), "dormant"))
    return (p.withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select("id", "sku", "shop_stock", "units", "velocity", "clicks", "kind"))


def _clicks_by_product(t: Tables, products: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    keys = product_keys(products)
    per_key = ad_rows(t.ad_items, start, end).groupBy("match_key").agg(F.sum("clicks").alias("clicks"))
    return per_key.join(keys, "match_key").groupBy("id").agg(F.sum("clicks").alias("clicks"))


DROPSHIP_UNDERPERFORMERS_SQL = f"""
WITH p AS (SELECT * FROM {_DROP_PRODUCTS_SQL} WHERE is_active AND shop_stock >= 1),
u AS (SELECT product_id, sum(qty) AS units FROM {_DROP_LINES_SQL} GROUP BY 1),
pk AS (SELECT DISTINCT mk, id FROM {_PRODUCT_KEYS_SQL}),
c AS (SELECT pk.id, sum(a.clicks) AS clicks FROM {_ads_sql('2026-04-23', '2026-04-29')} a JOIN pk ON pk.mk = a.mk GROUP BY 1),
x AS (SELECT p.id, p.sku, p.shop_stock, coalesce(u.units, 0)::BIGINT AS units,
        round(coalesce(u.units, 0)::DECIMAL(20,0) / 30, 2)::DECIMAL(18,2) AS velocity, coalesce(c.clicks, 0)::BIGINT AS clicks
      FROM p LEFT JOIN u ON u.product_id = p.id LEFT JOIN c ON c.id = p.id),
y AS (SELECT *, CASE WHEN clicks >= 10 AND velocity < 0.1 THEN 'wasteful' WHEN clicks = 0 AND velocity = 0 THEN 'dormant' END AS kind FROM x)
SELECT * FROM y WHERE kind IS NOT NULL
"""


# ---------------------------------------------------------- ad_item_performance

def ad_item_performance(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2026, 3, 31),
                        end: dt.date = dt.date(2026, 4, 29)) -> DataFrame:
    """Ad totals per live product and market, zero where no ad row maps."""
    t = Tables(spark, data_dir)
    products = _live(t.products)
    keys = product_keys(products)
    per_key = ad_rows(t.ad_items, start, end).groupBy("match_key", "market").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.sum("cost").alias("micros"),
        F.sum("conversions").alias("conversions"), F.sum("conversion_value").alias("conversion_value"))
    per_product = per_key.join(keys, "match_key").groupBy("id", "market").agg(
        *[F.sum(c).alias(c) for c in ("impressions", "clicks", "micros", "conversions", "conversion_value")])
    # Each product once per market: a fixed fan-out of five, not a pairing of two tables.
    grid = products.select("id", "sku", F.explode(F.array(*[F.lit(m) for m in codes.MARKETS])).alias("market"))
    out = grid.join(per_product, ["id", "market"], "left")
    zero4 = F.lit(0).cast("decimal(18,4)")
    return out.select(
        "id", "sku", "market", F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"), cost_units("micros").alias("cost"),
        F.coalesce("conversions", zero4).cast("decimal(18,4)").alias("conversions"),
        F.coalesce("conversion_value", zero4).cast("decimal(18,4)").alias("conversion_value"))


AD_ITEM_PERFORMANCE_SQL = f"""
WITH pk AS (SELECT DISTINCT mk, id FROM {_PRODUCT_KEYS_SQL} WHERE NOT is_deleted),
a AS (SELECT pk.id, a.market, sum(impressions) AS i, sum(clicks) AS c, sum(cost_micros) AS m, sum(conversions) AS cv,
        sum(conversion_value) AS v FROM {_ads_sql('2026-03-31', '2026-04-29')} a JOIN pk ON pk.mk = a.mk GROUP BY 1, 2),
g AS (SELECT p.id, p.sku, m.market FROM products p CROSS JOIN (VALUES ('IT'), ('DE'), ('FR'), ('ES'), ('AT')) m(market)
      WHERE NOT p.is_deleted)
SELECT g.id, g.sku, g.market, coalesce(a.i, 0)::BIGINT AS impressions, coalesce(a.c, 0)::BIGINT AS clicks,
  coalesce(a.m, 0)::DOUBLE / 1e6 AS cost, coalesce(a.cv, 0)::DECIMAL(18,4) AS conversions,
  coalesce(a.v, 0)::DECIMAL(18,4) AS conversion_value
FROM g LEFT JOIN a ON a.id = g.id AND a.market = g.market
"""


# --------------------------------------------------------- country_ad_incidence

def country_ad_incidence(spark: SparkSession, data_dir: str, as_of: dt.date = DAY) -> DataFrame:
    """The day's ad cost per market over gross site revenue from the market's country."""
    t = Tables(spark, data_dir)
    cost = ad_rows(t.ad_items, as_of, as_of).groupBy("market").agg(F.sum("cost").alias("micros"))
    site = _live(t.sales_orders).filter((F.col("channel_id") == codes.SITE_CHANNEL_ID)
                                        & (F.col("order_date") == F.lit(as_of)))
    markets = spark.createDataFrame(list(codes.MARKET_COUNTRIES.items()), "market string, country string")
    by_country = site.groupBy(E.normalize_country("delivery_country").alias("country")).agg(
        F.sum("total").alias("site_gross"))
    per_market = markets.join(cost, "market", "left").join(by_country, "country", "left").select(
        "market", "micros", "site_gross")
    total = with_scalars(per_market.agg(F.sum("micros").alias("micros")),
                         site.agg(F.sum("total").alias("site_gross"))).select(
        F.lit("TOTAL").alias("market"), "micros", "site_gross")
    out = per_market.unionByName(total)
    gross = F.coalesce("site_gross", F.lit(0))
    return out.select("market", cost_units("micros").alias("cost"), E.money(gross).alias("site_gross"),
                      F.when(gross > 0, F.lit(100.0) * cost_units("micros") / gross.cast("double")).alias("incidence_pct"))


COUNTRY_AD_INCIDENCE_SQL = f"""
WITH c AS (SELECT market, sum(cost_micros) AS m FROM {_ads_sql('2026-04-30', '2026-04-30')} GROUP BY 1),
s AS (SELECT *, {S.country('delivery_country')} AS country FROM sales_orders
      WHERE NOT is_deleted AND channel_id = 2 AND order_date = DATE '2026-04-30'),
mk AS (SELECT * FROM (VALUES ('IT', 'Italy'), ('DE', 'Germany'), ('FR', 'France'), ('ES', 'Spain'), ('AT', 'Austria')) v(market, country)),
pm AS (SELECT mk.market, c.m, (SELECT sum(total) FROM s WHERE s.country = mk.country) AS g FROM mk LEFT JOIN c ON c.market = mk.market),
u AS (SELECT * FROM pm UNION ALL SELECT 'TOTAL', (SELECT sum(m) FROM c), (SELECT sum(total) FROM s))
SELECT market, coalesce(m, 0)::DOUBLE / 1e6 AS cost, coalesce(g, 0)::DECIMAL(18,2) AS site_gross,
  CASE WHEN coalesce(g, 0) > 0 THEN 100.0 * (coalesce(m, 0)::DOUBLE / 1e6) / g::DOUBLE END AS incidence_pct FROM u
"""


# ------------------------------------------------------ campaign and item views

def campaign_item_breakdown(spark: SparkSession, data_dir: str, market: str = "IT",
                            start: dt.date = dt.date(2026, 4, 1), end: dt.date = dt.date(2026, 4, 29)) -> DataFrame:
    """Impressions, clicks and conversions per campaign and item in one market."""
    rows = ad_rows(Tables(spark, data_dir).ad_items, start, end).filter(F.col("market") == market)
    sums = rows.groupBy("campaign_id", "item_key").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"))
    names = latest_per_key(rows, ["campaign_id", "item_key"], ["report_date"], ["campaign_name"])
    return sums.join(names, ["campaign_id", "item_key"]).select(
        "campaign_id", "campaign_name", "item_key", F.col("impressions").cast("bigint"),
        F.col("clicks").cast("bigint"), F.col("conversions").cast("decimal(18,4)"))


CAMPAIGN_ITEM_BREAKDOWN_SQL = f"""
SELECT campaign_id, arg_max(campaign_name, report_date) AS campaign_name, item_key, sum(impressions)::BIGINT AS impressions,
  sum(clicks)::BIGINT AS clicks, sum(conversions)::DECIMAL(18,4) AS conversions
FROM {_ads_sql('2026-04-01', '2026-04-29')} WHERE market = 'IT' GROUP BY campaign_id, item_key
"""


def top_campaign_per_market(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2026, 4, 1),
                            end: dt.date = dt.date(2026, 4, 29)) -> DataFrame:
    """The campaign with most impressions in each market."""
    rows = ad_rows(Tables(spark, data_dir).ad_items, start, end)
    sums = rows.groupBy("market", "campaign_id").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.sum("cost").alias("micros"))
    best = top_n_per_group(sums, ["market"], [F.col("impressions").desc(), F.col("campaign_id")], 1)
    names = latest_per_key(rows, ["market", "campaign_id"], ["report_date", "item_key"], ["campaign_name"])
    return best.join(names, ["market", "campaign_id"]).select(
        "market", "campaign_id", "campaign_name", F.col("impressions").cast("bigint"),
        F.col("clicks").cast("bigint"), cost_units("micros").alias("cost"))


TOP_CAMPAIGN_PER_MARKET_SQL = f"""
WITH a AS {_ads_sql('2026-04-01', '2026-04-29')},
g AS (SELECT market, campaign_id, sum(impressions) AS i, sum(clicks) AS c, sum(cost_micros) AS m,
        arg_max(campaign_name, (report_date, item_key)) AS campaign_name FROM a GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY market ORDER BY i DESC, campaign_id) AS rk FROM g)
SELECT market, campaign_id, campaign_name, i::BIGINT AS impressions, c::BIGINT AS clicks, m::DOUBLE / 1e6 AS cost
FROM r WHERE rk = 1
"""


def top_ad_items(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2026, 4, 1),
                 end: dt.date = dt.date(2026, 4, 29), k: int = 5) -> DataFrame:
    """The most shown advertised items, with the title of their most shown row."""
    rows = ad_rows(Tables(spark, data_dir).ad_items, start, end).withColumn("item", F.lower(F.trim("item_key")))
    per = rows.groupBy("item").agg(
        F.sum("impressions").alias("impressions"),
        F.max_by("title", F.struct("impressions", F.col("report_date"), (-F.col("campaign_id")).alias("c")))
        .alias("title"))
    return top_k(per, [F.col("impressions").desc(), F.col("item")], k).select(
        "rank", "item", F.col("impressions").cast("bigint"), "title")


TOP_AD_ITEMS_SQL = f"""
WITH g AS (SELECT lower(trim(item_key)) AS item, sum(impressions) AS impressions,
             arg_max(title, (impressions, report_date, -campaign_id)) AS title
           FROM {_ads_sql('2026-04-01', '2026-04-29')} GROUP BY 1)
SELECT (row_number() OVER (ORDER BY impressions DESC, item))::INT AS rank, item, impressions::BIGINT AS impressions, title
FROM g ORDER BY impressions DESC, item LIMIT 5
"""


# -------------------------------------------------------------- spend monitors

def spend_by_currency(spark: SparkSession, data_dir: str, as_of: dt.date = DAY) -> DataFrame:
    """The day's spend per account and per currency, never mixing currencies."""
    rows = ad_rows(Tables(spark, data_dir).ad_items, as_of, as_of)
    exact = (F.sum("cost").cast("decimal(24,0)") / F.lit(1000000)).cast("decimal(18,6)")
    account = rows.groupBy("account_name", "currency").agg(exact.alias("spend")).select(
        F.lit("account").alias("level"), "account_name", "currency", "spend")
    currency = rows.groupBy("currency").agg(exact.alias("spend")).select(
        F.lit("currency").alias("level"), F.lit(None).cast("string").alias("account_name"), "currency", "spend")
    return account.unionByName(currency)


SPEND_BY_CURRENCY_SQL = f"""
WITH a AS {_ads_sql('2026-04-30', '2026-04-30')}
SELECT 'account' AS level, account_name, currency, (sum(cost_micros)::DECIMAL(24,0) / 1000000)::DECIMAL(18,6) AS spend
FROM a GROUP BY account_name, currency
UNION ALL
SELECT 'currency', NULL, currency, (sum(cost_micros)::DECIMAL(24,0) / 1000000)::DECIMAL(18,6) FROM a GROUP BY currency
"""


def spend_week_over_week(spark: SparkSession, data_dir: str, as_of: dt.date = DAY) -> DataFrame:
    """Today's spend against the same weekday last week, per market, in total and on sold-out products."""
    t = Tables(spark, data_dir)
    week_ago = _days(as_of, 7)
    rows = distinct_ad_rows(t.ad_items.filter(F.col("report_date").isin(as_of, week_ago))).withColumn(
        "match_key", ad_key())
    today = F.when(F.col("report_date") == F.lit(as_of), F.col("cost_micros"))
    before = F.when(F.col("report_date") == F.lit(week_ago), F.col("cost_micros"))
    sums = [F.sum(today).alias("t"), F.sum(before).alias("w")]
    per_market = rows.groupBy("market").agg(*sums)
    total = rows.agg(*sums).select(F.lit("TOTAL").alias("market"), "t", "w")
    soldout = product_keys(_live(t.products).filter(F.col("shop_stock") == 0)).select("match_key").distinct()
    oos = rows.join(soldout, "match_key", "left_semi").agg(*sums).select(F.lit("OUT_OF_STOCK").alias("market"), "t", "w")
    out = per_market.unionByName(total).unionByName(oos)
    out = out.select("market", cost_units("t").alias("today"), cost_units("w").alias("week_ago"))
    return out.withColumn("change_pct", F.when(F.col("week_ago") != 0, F.lit(100.0) * (F.col("today") - F.col("week_ago"))
                                               / F.col("week_ago")))


SPEND_WEEK_OVER_WEEK_SQL = f"""
WITH a AS (SELECT *, {_AD_KEY_SQL} AS mk FROM (SELECT DISTINCT * FROM ad_items)
           WHERE report_date IN (DATE '2026-04-30', DATE '2026-04-23')),
oos AS (SELECT DISTINCT mk FROM {_PRODUCT_KEYS_SQL} WHERE NOT is_deleted AND shop_stock = 0),
u AS (SELECT market, sum(cost_micros) FILTER (WHERE report_date = DATE '2026-04-30') AS t,
        sum(cost_micros) FILTER (WHERE report_date = DATE '2026-04-23') AS w FROM a GROUP BY market
      UNION ALL SELECT 'TOTAL', sum(cost_micros) FILTER (WHERE report_date = DATE '2026-04-30'),
        sum(cost_micros) FILTER (WHERE report_date = DATE '2026-04-23') FROM a
      UNION ALL SELECT 'OUT_OF_STOCK', sum(cost_micros) FILTER (WHERE report_date = DATE '2026-04-30'),
        sum(cost_micros) FILTER (WHERE report_date = DATE '2026-04-23') FROM a WHERE mk IN (SELECT mk FROM oos)),
v AS (SELECT market, coalesce(t, 0)::DOUBLE / 1e6 AS today, coalesce(w, 0)::DOUBLE / 1e6 AS week_ago FROM u)
SELECT *, CASE WHEN week_ago <> 0 THEN 100.0 * (today - week_ago) / week_ago END AS change_pct FROM v
"""


def campaign_spend_change(spark: SparkSession, data_dir: str, as_of: dt.date = DAY) -> DataFrame:
    """Campaigns that spent a week ago, with today's spend and status."""
    t = Tables(spark, data_dir)
    week_ago = _days(as_of, 7)
    rows = distinct_ad_rows(t.ad_items.filter(F.col("report_date").isin(as_of, week_ago)))
    is_today = F.col("report_date") == F.lit(as_of)
    is_before = F.col("report_date") == F.lit(week_ago)
    per = rows.groupBy("campaign_id").agg(
        F.sum(F.when(is_before, F.col("cost_micros"))).alias("w"), F.sum(F.when(is_today, F.col("cost_micros"))).alias("t"),
        F.max(F.when(is_today, F.col("campaign_status"))).alias("status"),
        F.min(F.when(is_before, F.col("market"))).alias("market"),
        F.min(F.when(is_before, F.col("campaign_name"))).alias("campaign_name"))
    per = per.withColumn("week_ago_cost", cost_units("w")).filter(F.col("week_ago_cost") > 0)
    return per.select("campaign_id", "market", "campaign_name", "week_ago_cost",
                      F.when(F.col("status").isNull(), F.lit(0.0)).otherwise(cost_units("t")).alias("today_cost"),
                      F.coalesce("status", F.lit("NOT_FOUND")).alias("status"))


CAMPAIGN_SPEND_CHANGE_SQL = """
WITH a AS (SELECT DISTINCT * FROM ad_items WHERE report_date IN (DATE '2026-04-30', DATE '2026-04-23')),
g AS (SELECT campaign_id, sum(cost_micros) FILTER (WHERE report_date = DATE '2026-04-23') AS w,
        sum(cost_micros) FILTER (WHERE report_date = DATE '2026-04-30') AS t,
        max(campaign_status) FILTER (WHERE report_date = DATE '2026-04-30') AS status,
        min(market) FILTER (WHERE report_date = DATE '2026-04-23') AS market,
        min(campaign_name) FILTER (WHERE report_date = DATE '2026-04-23') AS campaign_name FROM a GROUP BY 1)
SELECT campaign_id, market, campaign_name, coalesce(w, 0)::DOUBLE / 1e6 AS week_ago_cost,
  CASE WHEN status IS NULL THEN 0.0 ELSE coalesce(t, 0)::DOUBLE / 1e6 END AS today_cost,
  coalesce(status, 'NOT_FOUND') AS status
FROM g WHERE coalesce(w, 0)::DOUBLE / 1e6 > 0
"""


# ------------------------------------------------------------------- feed_health

FEED_STATUSES = ["ELIGIBLE", "ELIGIBLE_LIMITED", "NOT_ELIGIBLE", "DISAPPROVED"]
BLOCKED_FEED_STATUSES = ["NOT_ELIGIBLE", "DISAPPROVED"]


def feed_health(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Merchant-feed items per market and status, with the issues that block most items.

    ``top_issues`` lists up to ``top`` issue descriptions of disapproved or
    ineligible items with the number of items that have them, most frequent
    first, ties by description. An item counts once per description.
    """
    items = Tables(spark, data_dir).feed_items.dropDuplicates(["id"])
    counts = items.groupBy("market").agg(
        F.count(F.lit(1)).alias("items"), *[F.count_if(F.col("status") == s).alias(s.lower()) for s in FEED_STATUSES])
    described = F.array_distinct(F.transform("issues", lambda i: i["description"]))
    issues = (items.filter(F.col("status").isin(BLOCKED_FEED_STATUSES))
              .select("market", F.explode(described).alias("issue")).filter(F.col("issue").isNotNull())
              .groupBy("market", "issue").agg(F.count(F.lit(1)).alias("blocked")))
    best = (top_n_per_group(issues, ["market"], [F.col("blocked").desc(), F.col("issue")], top)
            .groupBy("market").agg(F.array_sort(F.collect_list(F.struct("rank", "issue", F.col("blocked").alias("items")))).alias("top_issues")))
    return counts.join(best, "market", "left").withColumn(
        "top_issues", F.transform(F.coalesce("top_issues", F.array()), lambda i: F.struct(i["issue"].alias("issue"), i["items"].alias("items"))))


FEED_HEALTH_SQL = """
WITH f AS (SELECT DISTINCT ON (id) * FROM feed_items),
c AS (SELECT market, count(*) AS items, count(*) FILTER (status = 'ELIGIBLE') AS eligible,
        count(*) FILTER (status = 'ELIGIBLE_LIMITED') AS eligible_limited,
        count(*) FILTER (status = 'NOT_ELIGIBLE') AS not_eligible, count(*) FILTER (status = 'DISAPPROVED') AS disapproved
      FROM f GROUP BY 1),
e AS (SELECT id, market, unnest(issues).description AS issue FROM f WHERE status IN ('NOT_ELIGIBLE', 'DISAPPROVED')),
i AS (SELECT market, issue, count(DISTINCT id) AS items FROM e WHERE issue IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY market ORDER BY count(DISTINCT id) DESC, issue) <= 5),
t AS (SELECT market, list({'issue': issue, 'items': items} ORDER BY items DESC, issue) AS top_issues FROM i GROUP BY 1)
SELECT c.*, coalesce(top_issues, []) AS top_issues FROM c LEFT JOIN t USING (market)
"""
