"""Catalog, stock and purchasing: product profiles, prices, stock positions and buying plans.

Stock always comes from the daily snapshot table through one max_by
aggregate per (product, warehouse), so the "latest row" is found with a
partial aggregate per map task and one shuffle on the pair key. Demand is
summed per product before it meets the product table; list-valued columns
are built only from rows already cut to a few per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import codes
from ..functions import expressions as E
from ..functions import sql as S
from ..operators.relational import latest_per_key, pareto_flag, top_k
from ..operators.stock import current_stock, current_stock_by_warehouse
from ..session import delivers
from ..sources.tables import Tables

DAY = codes.DEFAULT_DAY
PROFILE_SINCE = dt.date(2026, 1, 1)
DEFAULT_PACK = 20
MIN_PACK = 10


def _live(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_deleted"))


def shop_price(base="shop_base_price", impact="variant_price_impact",
               reduction="reduction", kind="reduction_type") -> F.Column:
    """Storefront net price: base plus variant impact, less the discount (exact decimal)."""
    before = F.col(base) + F.col(impact)
    return (F.when(F.col(kind) == "amount", before - F.col(reduction))
            .when(F.col(kind) == "percentage", before * (F.lit(1) - F.col(reduction)))
            .otherwise(before))


_SHOP_PRICE_SQL = """(CASE WHEN reduction_type = 'amount' THEN shop_base_price + variant_price_impact - reduction
  WHEN reduction_type = 'percentage' THEN (shop_base_price + variant_price_impact) * (1 - reduction)
  ELSE shop_base_price + variant_price_impact END)"""


# -------------------------------------------------------------- storefront_stock

def storefront_stock_of(products: DataFrame) -> DataFrame:
    """Per SKU, total_stock over all its products and on_sale_stock, that of the product that the shop sells under it.

    A base product and its variants may share a SKU. Forecasts need everything in stock; what is on sale is the active variant's
    stock, else the active base product's.
    """
    listed = _live(products).filter(F.col("shop_stock").isNotNull()).withColumn("sku", F.upper("sku")).filter(F.trim("sku") != "")
    # An active row goes before any other, a variant before a base product, then the latest id.
    rank = F.struct("is_active", (F.col("shop_variant_id") != 0).alias("variant"), "id")
    best = listed.groupBy("sku").agg(F.sum("shop_stock").cast("long").alias("total_stock"), F.max_by(F.struct("is_active", "shop_stock"), rank).alias("best"))
    return best.select("sku", "total_stock", F.when(F.col("best.is_active"), F.col("best.shop_stock")).cast("long").alias("on_sale_stock"))


def storefront_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """The storefront's stock of every SKU."""
    return storefront_stock_of(Tables(spark, data_dir).products)


STOREFRONT_STOCK_SQL = """
WITH p AS (SELECT upper(sku) AS sku, id, shop_stock, is_active, shop_variant_id <> 0 AS variant
           FROM products WHERE NOT is_deleted AND shop_stock IS NOT NULL AND trim(sku) <> '')
SELECT sku, sum(shop_stock)::BIGINT AS total_stock, arg_max(shop_stock, (variant, id)) FILTER (is_active)::BIGINT AS on_sale_stock FROM p GROUP BY sku
"""


# ------------------------------------------------------------------ sku_profile

def sku_profile(spark: SparkSession, data_dir: str, since: dt.date = PROFILE_SINCE) -> DataFrame:
    """Storefront stock, units sold since a date, net shop price and latest purchase price."""
    t = Tables(spark, data_dir)
    orders = t.sales_orders.filter(F.col("order_date") >= F.lit(since)).select(F.col("id").alias("order_id"))
    sold = (t.order_lines.filter(F.col("product_id").isNotNull()).join(orders, "order_id")
            .groupBy(F.col("product_id").alias("id")).agg(F.sum("qty").alias("units_sold")))
    last_po = latest_per_key(t.purchase_lines, ["product_id"], ["po_date", "id"], ["price_fob", "currency"]) \
        .withColumnRenamed("product_id", "id")
    p = t.products.join(sold, "id", "left").join(last_po, "id", "left")
    return p.select(
        "id", "sku", "shop_stock", F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        E.money(shop_price()).alias("price"), E.money("price_fob").alias("last_purchase_price"),
        F.col("currency").alias("last_currency"))


SKU_PROFILE_SQL = f"""
WITH sold AS (SELECT l.product_id, sum(l.qty) AS u FROM order_lines l JOIN sales_orders o ON l.order_id = o.id
              WHERE o.order_date >= DATE '2026-01-01' AND l.product_id IS NOT NULL GROUP BY l.product_id),
po AS (SELECT product_id, arg_max(price_fob, (po_date, id)) AS pf, arg_max(currency, (po_date, id)) AS cur
       FROM purchase_lines GROUP BY product_id)
SELECT p.id, p.sku, p.shop_stock, coalesce(s.u, 0)::BIGINT AS units_sold, {_SHOP_PRICE_SQL}::DECIMAL(18,2) AS price,
  po.pf::DECIMAL(18,2) AS last_purchase_price, po.cur AS last_currency
FROM products p LEFT JOIN sold s ON p.id = s.product_id LEFT JOIN po ON p.id = po.product_id
"""


# ------------------------------------------------------------- sku_cost_profile

def sku_cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last positive domestic selling price beside the recorded costs, volume and weight."""
    t = Tables(spark, data_dir)
    domestic = t.sales_orders.filter(
        ~F.col("state").isin("00", "01") & (E.normalize_country("delivery_country") == "Italy")
    ).select(F.col("id").alias("order_id"), "ordered_at")
    lines = t.order_lines.filter((F.col("price") > 0) & F.col("product_id").isNotNull()).join(domestic, "order_id")
    last = latest_per_key(lines, ["product_id"], ["ordered_at", "id"], ["price"]).select(
        F.col("product_id").alias("id"), F.col("price").alias("last_domestic_price"))
    p = t.products.join(last, "id", "left")
    return p.select(
        "id", "sku", E.money("last_domestic_price").alias("last_domestic_price"),
        E.money("sale_price").alias("sale_price"), E.money("avg_cost").alias("avg_cost"),
        E.money("purchase_price").alias("purchase_price"), "purchase_currency",
        E.money("transport_cost").alias("transport_cost"),
        (F.col("long_side") * F.col("short_side") * F.col("height")).alias("volume_m3"), "unit_weight_g")


SKU_COST_PROFILE_SQL = f"""
WITH l AS (SELECT l.product_id, arg_max(l.price, (o.ordered_at, l.id)) AS price
           FROM order_lines l JOIN sales_orders o ON l.order_id = o.id
           WHERE l.price > 0 AND o.state NOT IN ('00', '01') AND {S.country('o.delivery_country')} = 'Italy'
             AND l.product_id IS NOT NULL GROUP BY l.product_id)
SELECT p.id, p.sku, l.price::DECIMAL(18,2) AS last_domestic_price, p.sale_price::DECIMAL(18,2) AS sale_price,
  p.avg_cost::DECIMAL(18,2) AS avg_cost, p.purchase_price::DECIMAL(18,2) AS purchase_price, p.purchase_currency,
  p.transport_cost::DECIMAL(18,2) AS transport_cost, p.long_side * p.short_side * p.height AS volume_m3,
  p.unit_weight_g
FROM products p LEFT JOIN l ON p.id = l.product_id
"""


# ------------------------------------------------------------ storefront_prices

def storefront_prices(spark: SparkSession, data_dir: str, vat: float = 1.22) -> DataFrame:
    """Final storefront price with VAT of every live product."""
    p = _live(Tables(spark, data_dir).products)
    before = F.col("shop_base_price") + F.col("variant_price_impact")
    final = F.when(F.col("shop_base_price").isNotNull(),
                   E.money(shop_price() * F.lit(str(vat)).cast("decimal(10,6)")))
    return p.select("id", "sku", "shop_product_id", "shop_variant_id", E.money(before).alias("before"),
                    final.alias("final_price"))


STOREFRONT_PRICES_SQL = f"""
SELECT id, sku, shop_product_id, shop_variant_id, (shop_base_price + variant_price_impact)::DECIMAL(18,2) AS before,
  ({_SHOP_PRICE_SQL} * 1.22)::DECIMAL(18,2) AS final_price
FROM products WHERE NOT is_deleted
"""


# --------------------------------------------------------- catalog_price_lookup

def price_lookup(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Answer requested SKUs (column ``sku``) from ``prices`` (id, sku, final_price), cheapest first.

    SKUs are compared trimmed and in upper case; null and blank requests are
    left out, repeated ones answered once. A SKU without a product is
    ``unknown_sku``, a product without a price ``no_price``.
    """
    key = F.upper(F.trim("sku"))
    asked = requests.select(key.alias("sku")).filter(F.col("sku") != "").distinct()
    known = prices.groupBy(key.alias("sku")).agg(F.min_by(F.struct("id", "final_price"), "id").alias("p"))
    status = (F.when(F.col("p").isNull(), "unknown_sku").when(F.col("p.final_price").isNull(), "no_price")
              .otherwise("priced"))
    return asked.join(known, "sku", "left").select(
        "sku", F.col("p.id").alias("id"), F.col("p.final_price").alias("price"), status.alias("status")
    ).orderBy(F.col("price").asc_nulls_last(), "sku")


def write_price_answers(answers: DataFrame, path: str) -> None:
    """The answers as one CSV file set with header, cheapest first and those without a price last."""
    answers.orderBy(F.col("price").asc_nulls_last(), "sku").write.option("header", True).csv(path)


@delivers(write_price_answers)
def catalog_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop price and status of every SKU that stands on an order line."""
    return price_lookup(Tables(spark, data_dir).order_lines, storefront_prices(spark, data_dir))


CATALOG_PRICE_LOOKUP_SQL = f"""
WITH r AS (SELECT DISTINCT upper(trim(sku)) AS sku FROM order_lines WHERE trim(sku) <> ''),
p AS (SELECT * FROM ({STOREFRONT_PRICES_SQL}) QUALIFY row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY id) = 1)
SELECT r.sku, p.id, p.final_price AS price,
  CASE WHEN p.id IS NULL THEN 'unknown_sku' WHEN p.final_price IS NULL THEN 'no_price' ELSE 'priced' END AS status
FROM r LEFT JOIN p ON upper(trim(p.sku)) = r.sku
"""


# ------------------------------------------------------------ stockout_forecast

def write_stockout_forecast(df: DataFrame, path: str) -> None:
    """The forecast list for pricing review, one CSV file set with header, soonest first."""
    df.orderBy("stockout_date", "id").write.mode("overwrite").option("header", True).csv(path)


@delivers(write_stockout_forecast)
def stockout_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = DAY, horizon: int = 14,
                      window_days: int = 30) -> DataFrame:
    """Active products whose shop stock lasts at most ``horizon`` days at the recent sales pace."""
    t = Tables(spark, data_dir)
    orders = t.sales_orders.filter(
        F.col("order_date").between(F.lit(as_of - dt.timedelta(days=window_days)), F.lit(as_of))
        & ~F.col("state").isin("CA", "AN")).select(F.col("id").alias("order_id"))
    units = (t.order_lines.join(orders, "order_id")
             .groupBy(F.upper(F.trim("sku")).alias("sku")).agg(F.sum("qty").alias("units")))
    p = t.products.filter(F.col("is_active") & (F.col("shop_stock") > 0)).join(units, "sku")
    p = p.filter(F.col("units") > 0).withColumn(
        "days", F.col("shop_stock").cast("double") / (F.col("units").cast("double") / F.lit(float(window_days))))
    return p.filter(F.col("days") <= horizon).select(
        "id", "sku", "shop_stock", F.col("units").cast("bigint").alias("units"), "days",
        F.date_add(F.lit(as_of), F.floor("days").cast("int")).alias("stockout_date"),
        E.money("sale_price").alias("price"))


STOCKOUT_FORECAST_SQL = """
WITH u AS (SELECT upper(trim(l.sku)) AS sku, sum(l.qty) AS units FROM order_lines l JOIN sales_orders o ON l.order_id = o.id
           WHERE o.order_date BETWEEN DATE '2026-03-31' AND DATE '2026-04-30' AND o.state NOT IN ('CA', 'AN')
           GROUP BY 1),
p AS (SELECT p.*, u.units, p.shop_stock / (u.units / 30.0) AS days FROM products p JOIN u ON p.sku = u.sku
      WHERE p.is_active AND u.units > 0 AND p.shop_stock > 0)
SELECT id, sku, shop_stock, units::BIGINT AS units, days, DATE '2026-04-30' + floor(days)::INT AS stockout_date,
  sale_price::DECIMAL(18,2) AS price FROM p WHERE days <= 14
"""


# ---------------------------------------------------------- transport_incidence

def write_transport_incidence(df: DataFrame, path: str) -> None:
    """One output folder per warehouse (partitioned by warehouse_id)."""
    df.write.mode("overwrite").partitionBy("warehouse_id").parquet(path)


@delivers(write_transport_incidence)
def transport_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transport cost over price for items in stock per warehouse, with lifetime units."""
    t = Tables(spark, data_dir)
    stock = current_stock_by_warehouse(t.stock_daily).filter(F.col("stock") > 0).withColumnRenamed("product_id", "id")
    units = (_live(t.order_lines).filter(F.col("product_id").isNotNull())
             .groupBy(F.col("product_id").alias("id")).agg(F.sum("qty").alias("lifetime_units")))
    p = stock.join(t.products.select("id", "sku", "transport_cost", "sale_price"), "id").join(units, "id", "left")
    incidence = F.when(F.col("sale_price").isNull() | (F.col("sale_price") == 0) | F.col("transport_cost").isNull(),
                       F.lit(0.0)).otherwise(F.col("transport_cost").cast("double") / F.col("sale_price").cast("double"))
    return p.select("warehouse_id", "warehouse_name", "id", "sku", F.col("stock").cast("bigint").alias("stock"),
                    incidence.alias("incidence"),
                    F.coalesce("lifetime_units", F.lit(0)).cast("bigint").alias("lifetime_units"))


TRANSPORT_INCIDENCE_SQL = """
WITH s AS (SELECT product_id, warehouse_id, arg_max(final_qty, snapshot_date) AS stock,
             arg_max(warehouse_name, snapshot_date) AS warehouse_name
           FROM stock_daily WHERE NOT is_deleted GROUP BY product_id, warehouse_id),
u AS (SELECT product_id, sum(qty) AS u FROM order_lines WHERE NOT is_deleted AND product_id IS NOT NULL GROUP BY product_id)
SELECT s.warehouse_id, s.warehouse_name, p.id, p.sku, s.stock::BIGINT AS stock,
  CASE WHEN p.sale_price IS NULL OR p.sale_price = 0 OR p.transport_cost IS NULL THEN 0.0
       ELSE p.transport_cost::DOUBLE / p.sale_price::DOUBLE END AS incidence,
  coalesce(u.u, 0)::BIGINT AS lifetime_units
FROM s JOIN products p ON s.product_id = p.id LEFT JOIN u ON p.id = u.product_id WHERE s.stock > 0
"""


# ----------------------------------------------------------- container_arrivals

ARRIVAL_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_day_first(text) -> F.Column:
    """d/m/yyyy or dd/mm/yyyy text to a date; anything else, or an impossible date, to null."""
    t = F.trim(E.col_(text))
    return F.when(t.rlike(ARRIVAL_PATTERN), F.to_date(F.try_to_timestamp(t, F.lit("d/M/yyyy"))))


def _first_three(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key, the three smallest distinct values joined by ', ' (cut before any list is built)."""
    d = df.filter(F.col(value).isNotNull()).select(key, value).distinct()
    ranked = d.withColumn("_r", F.row_number().over(Window.partitionBy(key).orderBy(value))).filter("_r <= 3")
    return ranked.groupBy(key).agg(F.array_join(F.array_sort(F.collect_list(value)), ", ").alias(value))


def container_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected arrival, contents and purchase orders per supplier proforma."""
    pl = Tables(spark, data_dir).purchase_lines
    lines = pl.filter(~F.col("is_deleted") & ~F.col("po_is_deleted") & F.col("proforma").isNotNull()
                      & (F.trim("proforma") != "")).withColumn("proforma", F.upper(F.trim("proforma")))
    head = lines.groupBy("proforma").agg(
        F.min(parse_day_first("arrival_text")).alias("arrival_date"),
        F.count(F.lit(1)).alias("lines"))
    pos = lines.select("proforma", "po_number").distinct().groupBy("proforma").agg(
        F.array_join(F.array_sort(F.collect_list("po_number")), ", ").alias("po_numbers"))
    descs = _first_three(lines, "proforma", "description")
    skus = _first_three(lines, "proforma", "sku")
    out = head.join(pos, "proforma", "left").join(descs, "proforma", "left").join(skus, "proforma", "left")
    return out.select("proforma", "arrival_date", F.coalesce("description", "sku").alias("items"),
                      F.when(F.col("po_numbers") != "", F.col("po_numbers")).alias("po_numbers"),
                      F.col("lines").cast("bigint").alias("lines"))


CONTAINER_ARRIVALS_SQL = r"""
WITH l AS (SELECT *, upper(trim(proforma)) AS pk FROM purchase_lines
           WHERE NOT is_deleted AND NOT po_is_deleted AND proforma IS NOT NULL AND trim(proforma) <> ''),
d AS (SELECT pk, string_agg(description, ', ' ORDER BY description) AS items FROM
       (SELECT pk, description, row_number() OVER (PARTITION BY pk ORDER BY description) AS r
        FROM (SELECT DISTINCT pk, description FROM l WHERE description IS NOT NULL)) WHERE r <= 3 GROUP BY pk),
s AS (SELECT pk, string_agg(sku, ', ' ORDER BY sku) AS items FROM
       (SELECT pk, sku, row_number() OVER (PARTITION BY pk ORDER BY sku) AS r
        FROM (SELECT DISTINCT pk, sku FROM l WHERE sku IS NOT NULL)) WHERE r <= 3 GROUP BY pk),
h AS (SELECT pk, min(CASE WHEN regexp_full_match(trim(arrival_text), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                      THEN try_strptime(trim(arrival_text), '%d/%m/%Y')::DATE END) AS arrival_date,
        count(*) AS lines FROM l GROUP BY pk),
p AS (SELECT pk, string_agg(po_number, ', ' ORDER BY po_number) AS po_numbers FROM (SELECT DISTINCT pk, po_number FROM l) GROUP BY pk)
SELECT h.pk AS proforma, h.arrival_date, coalesce(d.items, s.items) AS items, p.po_numbers, h.lines
FROM h LEFT JOIN d ON h.pk = d.pk LEFT JOIN s ON h.pk = s.pk LEFT JOIN p ON h.pk = p.pk
"""


# ------------------------------------------------------------------ stock_by_sku

def stock_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock over all warehouses for every SKU seen on order lines."""
    t = Tables(spark, data_dir)
    skus = t.order_lines.select(E.normalize_sku("sku").alias("sku")).filter(F.col("sku").isNotNull()).distinct()
    prods = t.products.select(F.col("id").alias("product_id"), "sku")
    stock = current_stock(t.stock_daily)
    out = skus.join(prods, "sku", "left").join(stock, "product_id", "left")
    return out.select("sku", "product_id", F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock"))


_CURRENT_STOCK_SQL = """(SELECT product_id, sum(q) AS stock FROM (
    SELECT product_id, warehouse_id, arg_max(final_qty, snapshot_date) AS q FROM stock_daily WHERE NOT is_deleted
    GROUP BY product_id, warehouse_id) GROUP BY product_id)"""

STOCK_BY_SKU_SQL = f"""
WITH s AS (SELECT DISTINCT upper(trim(sku)) AS sku FROM order_lines
           WHERE sku IS NOT NULL AND upper(trim(sku)) NOT IN ('', '0'))
SELECT s.sku, p.id AS product_id, coalesce(c.stock, 0)::BIGINT AS stock
FROM s LEFT JOIN products p ON p.sku = s.sku LEFT JOIN {_CURRENT_STOCK_SQL} c ON c.product_id = p.id
"""


# ---------------------------------------------------------------- sku_lead_times

def lead_times(products: DataFrame) -> DataFrame:
    """(id, sku, prep_days, source): own days, else the base product's, else 0."""
    base = products.filter(F.col("prep_days").isNotNull()).select(
        F.col("sku").alias("parent_sku"), F.col("prep_days").alias("base_days"))
    p = products.join(base, "parent_sku", "left")
    return p.select(
        "id", "sku", F.coalesce("prep_days", "base_days", F.lit(0)).cast("bigint").alias("prep_days"),
        F.when(F.col("prep_days").isNotNull(), "own").when(F.col("base_days").isNotNull(), "base")
        .otherwise("default").alias("source"))


def sku_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preparation days per product with where the value came from."""
    return lead_times(Tables(spark, data_dir).products)


SKU_LEAD_TIMES_SQL = """
SELECT p.id, p.sku, coalesce(p.prep_days, b.prep_days, 0)::BIGINT AS prep_days,
  CASE WHEN p.prep_days IS NOT NULL THEN 'own' WHEN b.prep_days IS NOT NULL THEN 'base' ELSE 'default' END AS source
FROM products p LEFT JOIN products b ON b.sku = p.parent_sku
"""


# -------------------------------------------------------- top_sellers_with_stock

def top_sellers_with_stock(spark: SparkSession, data_dir: str, as_of: dt.date = DAY, days: int = 15,
                           k: int = 20) -> DataFrame:
    """Site best sellers of recent days by units, with revenue and current stock."""
    t = Tables(spark, data_dir)
    orders = _live(t.sales_orders).filter(
        (F.col("channel_id") == codes.SITE_CHANNEL_ID)
        & F.col("order_date").between(F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of))
    ).select(F.col("id").alias("order_id"))
    lines = (_live(t.order_lines).join(orders, "order_id")
             .withColumn("sku", E.normalize_sku("sku")).filter(F.col("sku").isNotNull()))
    per = lines.groupBy("sku").agg(F.sum("qty").alias("units"), F.sum("total_price").alias("revenue"))
    top = top_k(per, [F.col("units").desc(), F.col("revenue").desc(), F.col("sku")], k)
    # Stock of the products seen on the top skus' lines only: the pairs are cut to k skus first.
    pairs = (lines.filter(F.col("product_id").isNotNull()).select("sku", "product_id").distinct()
             .join(top.select("sku"), "sku"))
    stock = pairs.join(current_stock(t.stock_daily), "product_id").groupBy("sku").agg(F.sum("stock").alias("stock"))
    out = top.join(stock, "sku", "left")
    return out.select("rank", "sku", F.col("units").cast("bigint").alias("units"), E.money("revenue").alias("revenue"),
                      F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock"))


TOP_SELLERS_WITH_STOCK_SQL = f"""
WITH l AS (SELECT upper(trim(l.sku)) AS sku, l.product_id, l.qty, l.total_price FROM order_lines l
           JOIN sales_orders o ON l.order_id = o.id
           WHERE NOT l.is_deleted AND NOT o.is_deleted AND o.channel_id = 2
             AND o.order_date BETWEEN DATE '2026-04-15' AND DATE '2026-04-30'
             AND l.sku IS NOT NULL AND upper(trim(l.sku)) NOT IN ('', '0')),
g AS (SELECT sku, sum(qty) AS units, sum(total_price) AS revenue FROM l GROUP BY sku),
r AS (SELECT *, row_number() OVER (ORDER BY units DESC, revenue DESC, sku) AS rank FROM g),
st AS (SELECT p.sku, sum(c.stock) AS stock FROM (SELECT DISTINCT sku, product_id FROM l WHERE product_id IS NOT NULL) p
       JOIN {_CURRENT_STOCK_SQL} c ON c.product_id = p.product_id GROUP BY p.sku)
SELECT rank::INT AS rank, r.sku, units::BIGINT AS units, revenue::DECIMAL(18,2) AS revenue,
  coalesce(st.stock, 0)::BIGINT AS stock
FROM r LEFT JOIN st ON r.sku = st.sku WHERE rank <= 20
"""


# ------------------------------------------------------------ inventory_position

def inventory_position_of(t: Tables, as_of: dt.date = DAY) -> DataFrame:
    """(id, sku, supplier_id, physical, incoming, reserved, virtual) for live products."""
    physical = current_stock(t.stock_daily, as_of).select(F.col("product_id").alias("id"),
                                                          F.col("stock").alias("physical"))
    incoming = (t.purchase_lines.filter(~F.col("is_deleted") & ~F.col("po_is_deleted")
                                        & ~F.col("po_state").isin("00", "99"))
                .groupBy(F.col("product_id").alias("id"))
                .agg(F.sum(F.col("qty") - F.coalesce("received_qty", F.lit(0))).alias("incoming")))
    open_orders = _live(t.sales_orders).filter(~F.col("state").isin("00", "10", "90", "99")).select(
        F.col("id").alias("order_id"))
    reserved = (_live(t.order_lines).filter(F.col("product_id").isNotNull()).join(open_orders, "order_id")
                .groupBy(F.col("product_id").alias("id")).agg(F.sum("qty").alias("reserved")))
    p = _live(t.products).select("id", "sku", "supplier_id", "pack_qty", "is_composite")
    p = p.join(physical, "id", "left").join(incoming, "id", "left").join(reserved, "id", "left")
    p = p.select("id", "sku", "supplier_id", "pack_qty", "is_composite",
                 *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("physical", "incoming", "reserved")])
    return p.withColumn("virtual", (F.col("physical") + F.col("incoming") - F.col("reserved")).cast("bigint"))


def inventory_position(spark: SparkSession, data_dir: str, as_of: dt.date = DAY) -> DataFrame:
    """Physical, incoming, reserved and virtual stock of every live product."""
    return inventory_position_of(Tables(spark, data_dir), as_of).select(
        "id", "sku", "supplier_id", "physical", "incoming", "reserved", "virtual")


_POSITION_SQL = """
ph AS (SELECT product_id, sum(q) AS v FROM (SELECT product_id, warehouse_id, arg_max(final_qty, snapshot_date) AS q
       FROM stock_daily WHERE NOT is_deleted AND snapshot_date <= DATE '2026-04-30' GROUP BY 1, 2) GROUP BY 1),
inc AS (SELECT product_id, sum(qty - coalesce(received_qty, 0)) AS v FROM purchase_lines
        WHERE NOT is_deleted AND NOT po_is_deleted AND po_state NOT IN ('00', '99') GROUP BY 1),
res AS (SELECT l.product_id, sum(l.qty) AS v FROM order_lines l JOIN sales_orders o ON l.order_id = o.id
        WHERE NOT l.is_deleted AND NOT o.is_deleted AND o.state NOT IN ('00', '10', '90', '99') GROUP BY 1),
pos AS (SELECT p.id, p.sku, p.supplier_id, p.pack_qty, p.is_composite, coalesce(ph.v, 0)::BIGINT AS physical,
          coalesce(inc.v, 0)::BIGINT AS incoming, coalesce(res.v, 0)::BIGINT AS reserved,
          (coalesce(ph.v, 0) + coalesce(inc.v, 0) - coalesce(res.v, 0))::BIGINT AS virtual
        FROM products p LEFT JOIN ph ON p.id = ph.product_id LEFT JOIN inc ON p.id = inc.product_id
        LEFT JOIN res ON p.id = res.product_id WHERE NOT p.is_deleted)"""

INVENTORY_POSITION_SQL = f"WITH {_POSITION_SQL} SELECT id, sku, supplier_id, physical, incoming, reserved, virtual FROM pos"


# ------------------------------------------------------------ replenishment_plan

def write_import_list(plan: DataFrame, path: str) -> None:
    """The import list: products to order, one folder per supplier."""
    plan.filter(F.col("order_qty") > 0).write.mode("overwrite").partitionBy("supplier_id").parquet(path)


@delivers(write_import_list)
def replenishment_plan(spark: SparkSession, data_dir: str, as_of: dt.date = DAY, demand_days: int = 30,
                       cover_days: int = 30, safety_days: int = 10, buffer_share: float = 0.15,
                       pareto_share: float = 0.8) -> DataFrame:
    """Purchase quantity per supplier and product, rounded up to packs."""
    t = Tables(spark, data_dir)
    orders = _live(t.sales_orders).filter(
        F.col("state").isin("90", "99")
        & F.col("order_date").between(F.lit(as_of - dt.timedelta(days=demand_days)), F.lit(as_of))
    ).select(F.col("id").alias("order_id"))
    direct = (_live(t.order_lines).filter(F.col("product_id").isNotNull()).join(orders, "order_id")
              .groupBy("product_id").agg(F.sum("qty").alias("sold")))
    products = t.products
    # A bundle's sales count for its components of the same supplier, times the component quantity.
    bundles = (_live(products).filter(F.col("is_composite") & F.col("components").isNotNull())
               .select(F.col("id").alias("product_id"), F.col("supplier_id").alias("b_supplier"),
                       F.explode("components").alias("c")))
    comp_supplier = products.select(F.col("id").alias("component_id"), F.col("supplier_id").alias("c_supplier"))
    via_bundles = (bundles.join(direct, "product_id")
                   .select(F.col("c.component_id").alias("component_id"), "b_supplier",
                           (F.col("sold") * F.col("c.qty")).alias("sold"))
                   .join(comp_supplier, "component_id").filter(F.col("b_supplier") == F.col("c_supplier"))
                   .select(F.col("component_id").alias("product_id"), "sold"))
    sold = direct.unionByName(via_bundles).groupBy(F.col("product_id").alias("id")).agg(F.sum("sold").alias("sold"))
    pos = inventory_position_of(t, as_of).filter(~F.col("is_composite")).join(sold, "id", "left")
    pos = pos.withColumn("sold", F.coalesce("sold", F.lit(0)).cast("bigint"))
    pos = pareto_flag(pos, ["supplier_id"], "sold", [F.col("id")], pareto_share)
    daily = F.col("sold").cast("double") / F.lit(float(demand_days))
    need = daily * F.lit(float(cover_days))
    buffer = F.when(F.col("pareto"), F.lit(buffer_share) * need).otherwise(F.lit(0.0))
    raw = F.greatest(F.lit(0.0), need + buffer + daily * F.lit(float(safety_days)) - F.col("virtual").cast("double"))
    pack = F.when(F.col("pack_qty").isNull() | (F.col("pack_qty") < MIN_PACK), F.lit(DEFAULT_PACK)).otherwise(
        F.col("pack_qty"))
    order_qty = F.when(F.col("raw_qty") <= 0, F.lit(0)).otherwise(F.ceil(F.col("raw_qty") / pack) * pack)
    return (pos.withColumn("raw_qty", raw)
            .select("supplier_id", "id", "sku", "sold", "pareto", "virtual", "raw_qty",
                    order_qty.cast("bigint").alias("order_qty")))


REPLENISHMENT_PLAN_SQL = f"""
WITH {_POSITION_SQL},
d AS (SELECT l.product_id, sum(l.qty) AS sold FROM order_lines l JOIN sales_orders o ON l.order_id = o.id
      WHERE NOT l.is_deleted AND NOT o.is_deleted AND o.state IN ('90', '99')
        AND o.order_date BETWEEN DATE '2026-03-31' AND DATE '2026-04-30' AND l.product_id IS NOT NULL GROUP BY 1),
b AS (SELECT c.component_id AS product_id, d.sold * c.qty AS sold FROM
        (SELECT id, supplier_id, unnest(components) AS c FROM products WHERE NOT is_deleted AND is_composite
           AND components IS NOT NULL) bb(id, supplier_id, c)
      JOIN d ON d.product_id = bb.id JOIN products cp ON cp.id = c.component_id WHERE cp.supplier_id = bb.supplier_id),
s AS (SELECT product_id, sum(sold) AS sold FROM (SELECT * FROM d UNION ALL SELECT * FROM b) GROUP BY 1),
x AS (SELECT pos.*, coalesce(s.sold, 0)::BIGINT AS sold FROM pos LEFT JOIN s ON pos.id = s.product_id
      WHERE NOT pos.is_composite),
y AS (SELECT *, sum(sold) OVER (PARTITION BY supplier_id ORDER BY sold DESC, id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE <= 0.8 * (sum(sold) OVER (PARTITION BY supplier_id))::DOUBLE AS pareto
      FROM x),
z AS (SELECT *, greatest(0.0, sold / 30.0 * 30.0 + CASE WHEN pareto THEN 0.15 * (sold / 30.0 * 30.0) ELSE 0.0 END
                + sold / 30.0 * 10.0 - virtual) AS raw_qty,
        CASE WHEN pack_qty IS NULL OR pack_qty < 10 THEN 20 ELSE pack_qty END AS pk FROM y)
SELECT supplier_id, id, sku, sold, pareto, virtual, raw_qty,
  (CASE WHEN raw_qty <= 0 THEN 0 ELSE ceil(raw_qty / pk) * pk END)::BIGINT AS order_qty FROM z
"""


# --------------------------------------------------------------- bundle_stockouts

def bundle_stockouts(spark: SparkSession, data_dir: str, warehouse_id: int = 1) -> DataFrame:
    """Products with no stock in one warehouse; a bundle has its scarcest component's stock."""
    t = Tables(spark, data_dir)
    rows = t.stock_daily.filter(F.col("warehouse_id") == warehouse_id)
    stock = latest_per_key(rows, ["product_id"], ["snapshot_date"], ["final_qty"])
    products = t.products.select("id", "sku", "is_composite", "components")
    plain = products.filter(~F.col("is_composite")).join(
        stock.withColumnRenamed("product_id", "id"), "id", "left").select(
        "id", "sku", "is_composite", F.col("final_qty").alias("stock"))
    bundles = products.filter(F.col("is_composite"))
    comp = (bundles.select("id", F.explode("components.component_id").alias("product_id"))
            .join(stock, "product_id", "left")
            .groupBy("id").agg(F.min(F.coalesce("final_qty", F.lit(0))).alias("stock")))
    bundled = bundles.join(comp, "id", "left").select("id", "sku", "is_composite", "stock")
    out = plain.unionByName(bundled)
    return out.filter(F.col("stock").isNull() | (F.col("stock") <= 0)).select(
        "id", "sku", "is_composite", F.col("stock").cast("bigint").alias("stock"))


BUNDLE_STOCKOUTS_SQL = """
WITH s AS (SELECT product_id, arg_max(final_qty, snapshot_date) AS q FROM stock_daily WHERE warehouse_id = 1
           GROUP BY product_id),
c AS (SELECT b.id, min(coalesce(s.q, 0)) AS q FROM (SELECT id, unnest(components).component_id AS cid FROM products
       WHERE is_composite) b LEFT JOIN s ON s.product_id = b.cid GROUP BY b.id),
a AS (SELECT p.id, p.sku, p.is_composite, CASE WHEN p.is_composite THEN c.q ELSE s.q END AS stock
      FROM products p LEFT JOIN s ON s.product_id = p.id LEFT JOIN c ON c.id = p.id)
SELECT id, sku, is_composite, stock::BIGINT AS stock FROM a WHERE stock IS NULL OR stock <= 0
"""


# -------------------------------------------------------- supplier invoice check

INVOICE_COLUMNS = ("id", "supplier_id", "invoice_number", "invoice_date", "sku", "qty", "unit_price", "currency")


def article_key(sku) -> F.Column:
    """An article code as catalog and suppliers can be compared by it: upper case, without any spaces."""
    return E.normalize_sku(F.regexp_replace(sku, r"\s", ""))


def lists_in_force(supplier_prices: DataFrame, invoices: DataFrame) -> DataFrame:
    """The date of the price list in force for each supplier and invoice date: the latest one not withdrawn, up to that day.

    Only dates are compared here, a few lists with the days that have invoices, so neither prices nor invoice lines are multiplied.
    """
    lists = supplier_prices.filter(~F.col("list_is_deleted")).select("supplier_id", "list_date").distinct()
    days = invoices.select("supplier_id", "invoice_date").distinct()
    return (days.join(lists, "supplier_id").filter("list_date <= invoice_date")
            .groupBy("supplier_id", "invoice_date").agg(F.max("list_date").alias("list_date")))


def list_prices(supplier_prices: DataFrame) -> DataFrame:
    """One price per list and product. Where a list names a product twice, the later row counts."""
    live = supplier_prices.filter(~F.col("list_is_deleted") & ~F.col("is_deleted"))
    return latest_per_key(live, ["supplier_id", "list_date", "product_id"], ["id"], ["net_price", "currency"]).select(
        "supplier_id", "list_date", "product_id", F.col("net_price").alias("list_price"), F.col("currency").alias("list_currency"))


def _sold_in_period(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    orders = _live(t.sales_orders).filter(F.col("order_date").between(F.lit(start), F.lit(end))) \
        .select(F.col("id").alias("order_id"))
    return (_live(t.order_lines).filter(F.col("product_id").isNotNull()).join(orders, "order_id")
            .groupBy("product_id").agg(F.sum("qty").alias("sold_qty")))


def _sold_before_each_date(t: Tables, keys: DataFrame, period_days: int) -> DataFrame:
    """Units sold per (product, invoice date) over the ``period_days`` days up to that date.

    Sales are first summed per product and day (one row per pair whatever the
    volume), and each distinct (product, date) key is spread over the days of
    its own window: a fixed ``period_days + 1`` rows per key, joined on equal
    (product, day) with no range condition.
    """
    bounds = keys.agg(F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return keys.withColumn("sold_qty", F.lit(None).cast("bigint")).limit(0)
    lo, hi = bounds["lo"] - dt.timedelta(days=period_days), bounds["hi"]
    orders = _live(t.sales_orders).filter(F.col("order_date").between(F.lit(lo), F.lit(hi))) \
        .select(F.col("id").alias("order_id"), F.col("order_date").alias("day"))
    daily = (_live(t.order_lines).filter(F.col("product_id").isNotNull()).join(orders, "order_id")
             .groupBy("product_id", "day").agg(F.sum("qty").alias("units")))
    spread = keys.withColumn("day", F.explode(F.sequence(
        F.date_sub("invoice_date", period_days), F.col("invoice_date"))))
    return (spread.join(daily, ["product_id", "day"], "left")
            .groupBy("product_id", "invoice_date").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("sold_qty")))


def check_supplier_invoices(t: Tables, invoices: DataFrame, article_codes: DataFrame | None = None, period_days: int = 7,
                            start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Every supplier invoice line beside the price agreed for that day and the units sold in the check period.

    The article is found by the catalog's SKU, however the supplier typed it, or by the supplier's own code where ``article_codes``
    (supplier_id, sku, product_id) knows it. The price is that of the list in force on the invoice date; a product that this list
    lacks has none, even if an older list named it. Prices in different currencies are not compared. The period is ``start`` to
    ``end`` when given, else the ``period_days`` days up to the invoice date.
    """
    lines = invoices.select(*INVOICE_COLUMNS).withColumn("article", article_key("sku"))
    catalog = t.products.select(article_key("sku").alias("article"), "id").groupBy("article").agg(F.min("id").alias("product_id"))
    lines = lines.join(catalog, "article", "left")
    if article_codes is not None:
        own = article_codes.select("supplier_id", article_key("sku").alias("article"), F.col("product_id").alias("own_id")) \
            .groupBy("supplier_id", "article").agg(F.min("own_id").alias("own_id"))
        lines = lines.join(own, ["supplier_id", "article"], "left").withColumn("product_id", F.coalesce("product_id", "own_id")).drop("own_id")
    prices = t.supplier_prices
    lines = (lines.join(lists_in_force(prices, invoices), ["supplier_id", "invoice_date"], "left")
             .join(list_prices(prices), ["supplier_id", "list_date", "product_id"], "left"))
    if start is not None or end is not None:
        if start is None or end is None:
            raise ValueError("give both start and end, or neither")
        lines = (lines.join(_sold_in_period(t, start, end), "product_id", "left")
                 .withColumn("period_start", F.lit(start)).withColumn("period_end", F.lit(end)))
    else:
        keys = lines.filter(F.col("product_id").isNotNull()).select("product_id", "invoice_date").distinct()
        lines = (lines.join(_sold_before_each_date(t, keys, period_days), ["product_id", "invoice_date"], "left")
                 .withColumn("period_start", F.date_sub("invoice_date", period_days))
                 .withColumn("period_end", F.col("invoice_date")))
    difference = F.when(F.col("currency") == F.col("list_currency"), F.col("unit_price") - F.col("list_price")).cast("decimal(18,4)")
    finding = (F.when(F.col("article").isNull(), "no article").when(F.col("product_id").isNull(), "unknown article")
               .when(F.col("list_price").isNull(), "not on the list").when(difference.isNull(), "other currency")
               .when(difference > 0, "above the list").when(difference < 0, "below the list").otherwise("as listed"))
    return lines.select(
        "id", "supplier_id", "invoice_number", "invoice_date", "sku", "product_id", "qty", "unit_price", "currency",
        "list_date", "list_price", "list_currency", difference.alias("price_diff"), (difference * F.col("qty")).cast("decimal(18,4)").alias("total_diff"),
        finding.alias("finding"), F.coalesce("sold_qty", F.lit(0)).cast("bigint").alias("sold_qty"), "period_start", "period_end")


def supplier_invoice_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored supplier invoices against the price lists in force and the week's sales."""
    t = Tables(spark, data_dir)
    return check_supplier_invoices(t, t.supplier_invoices)


SUPPLIER_INVOICE_CHECK_SQL = """
WITH inv AS (SELECT *, nullif(nullif(upper(regexp_replace(sku, '\\s', '', 'g')), ''), '0') AS article FROM supplier_invoices),
p AS (SELECT upper(regexp_replace(sku, '\\s', '', 'g')) AS article, min(id) AS product_id FROM products GROUP BY 1),
k AS (SELECT inv.*, p.product_id, (SELECT max(list_date) FROM supplier_prices sp WHERE sp.supplier_id = inv.supplier_id
        AND NOT list_is_deleted AND list_date <= inv.invoice_date) AS list_date FROM inv LEFT JOIN p USING (article)),
pl AS (SELECT supplier_id, list_date, product_id, arg_max(net_price, id) AS list_price, arg_max(currency, id) AS list_currency
       FROM supplier_prices WHERE NOT list_is_deleted AND NOT is_deleted GROUP BY ALL),
s AS (SELECT k.id, sum(l.qty) AS sold FROM k JOIN order_lines l ON l.product_id = k.product_id JOIN sales_orders o ON o.id = l.order_id
      WHERE NOT l.is_deleted AND NOT o.is_deleted AND o.order_date BETWEEN k.invoice_date - 7 AND k.invoice_date GROUP BY 1),
d AS (SELECT k.*, pl.list_price, pl.list_currency, CASE WHEN k.currency = pl.list_currency THEN k.unit_price - pl.list_price END AS diff,
             coalesce(s.sold, 0)::BIGINT AS sold_qty
      FROM k LEFT JOIN pl ON pl.supplier_id = k.supplier_id AND pl.list_date = k.list_date AND pl.product_id = k.product_id
      LEFT JOIN s ON s.id = k.id)
SELECT id, supplier_id, invoice_number, invoice_date, sku, product_id, qty, unit_price, currency, list_date, list_price, list_currency,
  diff AS price_diff, diff * qty AS total_diff,
  CASE WHEN article IS NULL THEN 'no article' WHEN product_id IS NULL THEN 'unknown article' WHEN list_price IS NULL THEN 'not on the list'
       WHEN diff IS NULL THEN 'other currency' WHEN diff > 0 THEN 'above the list' WHEN diff < 0 THEN 'below the list' ELSE 'as listed' END AS finding,
  sold_qty, invoice_date - 7 AS period_start, invoice_date AS period_end
FROM d
"""
