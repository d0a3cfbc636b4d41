"""Carrier rate cards: copies for a new contract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.relational import with_scalars
from ..session import written
from ..sources.tables import Tables

SOURCE_CARRIER = "Corriere Sud"
NEW_CARRIER = "Corriere Sud 2026"
VALID_FROM = dt.date(2026, 5, 1)


def cloned_rate_cards(rate_cards: DataFrame, carrier: str, new_carrier: str, valid_from: dt.date) -> DataFrame:
    """A carrier's cards, weight bands and countries as new rows for ``new_carrier``.

    New ids are the old ones moved past the greatest id in the table, so bands
    and countries keep pointing at their card and no numbering pass is needed.
    The new carrier's name is put before each card's name, and each row gets a
    stamp made from its old stamp and the new contract, so a repeated run
    gives the same rows. A carrier without cards gives no rows.
    """
    last = rate_cards.agg(F.greatest(F.max("id"), F.max("rate_id")).alias("last_id"))
    stamp = F.substring(F.sha2(F.concat_ws("|", "stamp", F.lit(new_carrier), F.lit(valid_from)), 256), 1, 16)
    changed = {
        "id": F.col("id") + F.col("last_id"), "rate_id": F.col("rate_id") + F.col("last_id"),
        "carrier": F.lit(new_carrier), "name": F.concat(F.lit(f"{new_carrier} - "), "name"),
        "valid_from": F.lit(valid_from), "stamp": stamp,
    }
    rows = with_scalars(rate_cards.filter(F.col("carrier") == carrier), last)
    return rows.select(*[changed.get(c, F.col(c)).alias(c) for c in rate_cards.columns])


def clone_rate_cards(spark: SparkSession, data_dir: str, carrier: str = SOURCE_CARRIER,
                     new_carrier: str = NEW_CARRIER, valid_from: dt.date = VALID_FROM) -> DataFrame:
    """The rows to add to the rate cards when a carrier gets a new contract on its old terms."""
    return cloned_rate_cards(Tables(spark, data_dir).rate_cards, carrier, new_carrier, valid_from)


CLONE_RATE_CARDS_SQL = """
SELECT id + m AS id, kind, rate_id + m AS rate_id, 'Corriere Sud 2026' AS carrier, 'Corriere Sud 2026 - ' || name AS name,
  DATE '2026-05-01' AS valid_from, description, up_to_kg, price, country_id, country,
  sha256(stamp || '|Corriere Sud 2026|2026-05-01')[1:16] AS stamp
FROM rate_cards, (SELECT greatest(max(id), max(rate_id)) AS m FROM rate_cards) WHERE carrier = 'Corriere Sud'
"""


# ------------------------------------------------------- shipping_cost_coverage

def _sku(column: str = "sku") -> F.Column:
    return F.upper(F.trim(column))


def parcel_weights(t: Tables) -> DataFrame:
    """Every live parcel of an order with carrier, ship date and weight in grams: what the order has of the parcel's SKUs."""
    shipped = t.shipments.filter("NOT is_deleted").select("id", "order_id", "number", "carrier", "ship_date", _sku().alias("sku"))
    parcels = shipped.groupBy("order_id", "number").agg(F.min_by(F.struct("carrier", "ship_date"), "id").alias("first"))
    ordered = t.order_lines.filter("NOT is_deleted AND line_type = 'V'").groupBy("order_id", _sku().alias("sku")).agg(F.sum("qty").alias("qty"))
    unit = t.products.groupBy(_sku().alias("sku")).agg(F.min_by(F.struct("unit_weight_g"), "id").alias("unit"))
    grams = F.coalesce(F.sum(F.col("qty") * F.col("unit.unit_weight_g")), F.lit(0)).cast("long")
    weights = (shipped.select("order_id", "number", "sku").distinct().join(ordered, ["order_id", "sku"]).join(unit, "sku")
               .groupBy("order_id", "number").agg(grams.alias("grams")))
    return parcels.join(weights, ["order_id", "number"], "left").select(
        "order_id", "number", "first.*", F.coalesce("grams", F.lit(0)).alias("grams"))


def _blocks(start: F.Column, end: F.Column, sizes: int) -> F.Column:
    """The whole kilograms from ``start`` up to, without, ``end`` as aligned blocks of 1, 2, 4... kilograms: at most two of each size."""
    blocks = []
    for size in range(sizes):
        first, last = F.ceil(start / 2**size), F.floor(end / 2**size) - 1
        blocks += [F.when((first <= last) & edge, F.struct(F.lit(size).alias("size"), place.alias("place")))
                   for place, edge in ((first, first % 2 == 1), (last, last % 2 == 0))]
    return F.array_compact(F.array(*blocks))


def with_cheapest_offers(rate_cards: DataFrame, parcels: DataFrame) -> DataFrame:
    """The parcels with the lowest price that the cards offer for their carrier, delivery_country_id, ship_date and grams; null without an offer.

    On every card that applies, the smallest band that is enough counts. Each band is cut into blocks of kilograms, and a weight lies in one
    block of each size. So a parcel meets the lowest price that each of its blocks had by that day, and not every card of its carrier.
    """
    route = ["carrier", "delivery_country_id"]
    bands = rate_cards.filter("kind = 'price'").groupBy("rate_id", "up_to_kg").agg(F.min("price").alias("price"))
    beyond = max(bands.agg(F.max("up_to_kg")).first()[0] or 0, 0) + 1  # stands for all weights that only endless bands take
    sizes = (beyond + 1).bit_length()
    lighter = F.lag("up_to_kg").over(Window.partitionBy("rate_id").orderBy(F.col("up_to_kg").asc_nulls_last()))
    spans = _blocks(F.greatest(lighter + 1, F.lit(0)), F.coalesce("up_to_kg", F.lit(beyond)) + 1, sizes)
    prices = bands.select("rate_id", "price", spans.alias("blocks")).filter("price IS NOT NULL")
    covered = (rate_cards.filter("kind = 'country' AND valid_from IS NOT NULL").groupBy("carrier", F.col("country_id").alias("delivery_country_id"), "rate_id")
               .agg(F.min("valid_from").alias("day")))
    offers = (covered.join(prices, "rate_id").select(*route, "day", "price", F.inline("blocks"))
              .groupBy(*route, "size", "place", "day").agg(F.min("price").alias("price")))

    weighed = parcels.withColumn("kg", F.least(F.greatest(F.ceil(F.col("grams") / 1000), F.lit(0)), F.lit(beyond)))
    key = [*route, "ship_date", "kg"]
    around = F.array(*[F.struct(F.lit(size).alias("size"), F.floor(F.col("kg") / 2**size).alias("place")) for size in range(sizes)])
    asked = weighed.select(*key).distinct().select("*", F.col("ship_date").alias("day"), F.inline(around))
    so_far = F.min("price").over(Window.partitionBy(*route, "size", "place").orderBy("day"))
    found = (asked.unionByName(offers, allowMissingColumns=True).withColumn("price", so_far)
             .filter("kg IS NOT NULL").groupBy(*key).agg(F.min("price").alias("price")))
    return weighed.join(found, key, "left").drop("kg")


def shipping_cost_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shipped order, the shipping that the customer paid against what the carriers' rate cards charge for its parcels."""
    t = Tables(spark, data_dir)
    orders = t.sales_orders.select(F.col("id").alias("order_id"), "delivery_country_id")
    parcels = written(parcel_weights(t).join(orders, "order_id"), "parcels")
    priced = with_cheapest_offers(t.rate_cards, parcels)
    cost = F.when(F.count("price") == F.count("*"), F.sum("price"))
    paid = t.order_lines.filter("NOT is_deleted AND line_type = 'C'").groupBy("order_id").agg(F.sum("total_price").alias("paid"))
    out = priced.groupBy("order_id", "delivery_country_id").agg(F.count("*").alias("parcels"), cost.alias("cost")).join(paid, "order_id", "left")
    paid = F.coalesce("paid", F.lit(0)).cast("decimal(18,4)")
    return out.select("order_id", "delivery_country_id", "parcels", paid.alias("paid"), F.col("cost").cast("decimal(18,4)").alias("cost"),
                      (paid - F.col("cost")).cast("decimal(18,4)").alias("margin"))


SHIPPING_COST_COVERAGE_SQL = """
WITH s AS (SELECT *, upper(trim(sku)) AS k FROM shipments WHERE NOT is_deleted),
q AS (SELECT order_id, upper(trim(sku)) AS k, sum(qty) AS qty FROM order_lines WHERE NOT is_deleted AND line_type = 'V' GROUP BY 1, 2),
w AS (SELECT upper(trim(sku)) AS k, unit_weight_g AS g FROM products QUALIFY row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY id) = 1),
p AS (SELECT order_id, number, arg_min(carrier, id) AS carrier, arg_min(ship_date, id) AS ship_date FROM s GROUP BY 1, 2),
x AS (SELECT d.order_id, d.number, sum(q.qty * w.g) AS grams FROM (SELECT DISTINCT order_id, number, k FROM s) d
      JOIN q ON q.order_id = d.order_id AND q.k = d.k JOIN w ON w.k = d.k GROUP BY 1, 2),
y AS (SELECT p.*, coalesce(x.grams, 0) AS grams, o.delivery_country_id AS country FROM p JOIN sales_orders o ON o.id = p.order_id
      LEFT JOIN x ON x.order_id = p.order_id AND x.number = p.number),
b AS (SELECT y.order_id, y.number, r.price FROM y JOIN rate_cards c ON c.kind = 'country' AND c.carrier = y.carrier AND c.country_id = y.country AND c.valid_from <= y.ship_date
      JOIN rate_cards r ON r.kind = 'price' AND r.rate_id = c.rate_id AND (r.up_to_kg IS NULL OR r.up_to_kg >= y.grams / 1000)
      QUALIFY rank() OVER (PARTITION BY y.order_id, y.number, c.rate_id ORDER BY r.up_to_kg NULLS LAST) = 1),
z AS (SELECT y.order_id, y.country, y.number, min(b.price) AS price FROM y LEFT JOIN b USING (order_id, number) GROUP BY ALL),
f AS (SELECT order_id, sum(total_price) AS paid FROM order_lines WHERE NOT is_deleted AND line_type = 'C' GROUP BY 1)
SELECT z.order_id, z.country AS delivery_country_id, count(*) AS parcels, coalesce(any_value(f.paid), 0)::DECIMAL(18,4) AS paid,
  (CASE WHEN count(price) = count(*) THEN sum(price) END)::DECIMAL(18,4) AS cost,
  (coalesce(any_value(f.paid), 0) - CASE WHEN count(price) = count(*) THEN sum(price) END)::DECIMAL(18,4) AS margin
FROM z LEFT JOIN f ON f.order_id = z.order_id GROUP BY 1, 2
"""
