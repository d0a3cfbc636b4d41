"""Logistics and after-sales: parcels, tracking, handover to carriers, blocked and returned orders.

Per-parcel and per-order lists are built from groups bounded by one order's
shipments; list columns (post-sales states, state history) are read with
higher-order functions inside the row, never exploded into extra shuffles.
Business-day deadlines are computed per row from a bounded date sequence
filtered by weekday and holiday list, so no calendar table or UDF is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codes
from ..functions import expressions as E
from ..functions import sql as S
from ..operators.relational import earliest_per_key, sorted_list
from ..sources.tables import Tables
from .catalog import lead_times

DAY = codes.DEFAULT_DAY
REGISTER_SINCE = dt.date(2026, 4, 1)
AFTERNOON_HOUR = 13


def _live(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_deleted"))


def nth_business_day(start, n, holidays: list[dt.date]) -> F.Column:
    """The n-th weekday after ``start`` that is not a holiday (n >= 1).

    n business days always fall within 2n + holidays + 7 calendar days, so the
    candidate sequence is bounded by n.
    """
    start, n = E.col_(start), E.col_(n)
    span = (n * 2 + F.lit(len(holidays) + 7)).cast("int")
    days = F.sequence(F.date_add(start, 1), F.date_add(start, span))
    hol = F.array(*[F.lit(h) for h in holidays]) if holidays else F.array().cast("array<date>")
    workdays = F.filter(days, lambda d: ~F.dayofweek(d).isin(1, 7) & ~F.array_contains(hol, d))
    return F.element_at(workdays, n.cast("int"))


# -------------------------------------------------------------- tracking_delays

def tracking_delays(spark: SparkSession, data_dir: str, as_of: dt.date = DAY, shop_days: int = 0,
                    holidays: list[dt.date] | None = None) -> DataFrame:
    """Untracked parcels with their business-day deadline and calendar days late."""
    holidays = codes.DEFAULT_HOLIDAYS if holidays is None else holidays
    t = Tables(spark, data_dir)
    orders = t.sales_orders.filter(F.col("state") != "00").select(F.col("id").alias("order_id"))
    s = _live(t.shipments).filter(
        (F.col("state") != "99") & F.col("tracking_id").isNull() & F.col("waybill_number").isNull()
        & ((F.size("post_sales_states") == 0)
           | F.exists("post_sales_states", lambda x: ~x.isin(codes.OPEN_POST_SALES_STATES))))
    s = s.join(orders, "order_id")
    prep = lead_times(t.products).select(F.col("sku").alias("nsku"), F.col("prep_days"))
    s = s.withColumn("nsku", F.upper(F.trim("sku"))).join(prep, "nsku", "left")
    late_send = F.when(F.hour("transmitted_at") >= AFTERNOON_HOUR, 1).otherwise(0)
    s = s.withColumn("n", F.coalesce("prep_days", F.lit(0)) + F.lit(shop_days + 1) + late_send)
    per = s.groupBy("number").agg(F.max("n").alias("n"), F.min("order_number").alias("order_number"),
                                  F.min("ship_date").alias("ship_date"))
    per = per.withColumn("deadline", nth_business_day("ship_date", "n", holidays))
    late = F.lit(as_of) > F.col("deadline")
    return per.select("number", "order_number", "ship_date", "deadline", late.alias("late"),
                      F.when(late, F.datediff(F.lit(as_of), F.col("deadline"))).otherwise(0).cast("int")
                      .alias("delay_days"))


def _holidays_sql() -> str:
    return ", ".join(f"DATE '{h.isoformat()}'" for h in codes.DEFAULT_HOLIDAYS)


TRACKING_DELAYS_SQL = f"""
WITH lt AS (SELECT p.sku, coalesce(p.prep_days, b.prep_days, 0) AS prep FROM products p
            LEFT JOIN products b ON b.sku = p.parent_sku),
s AS (SELECT s.number, s.order_number, s.ship_date,
        coalesce(lt.prep, 0) + 1 + CASE WHEN hour(s.transmitted_at) >= 13 THEN 1 ELSE 0 END AS n
      FROM shipments s JOIN sales_orders o ON s.order_id = o.id LEFT JOIN lt ON lt.sku = upper(trim(s.sku))
      WHERE NOT s.is_deleted AND s.state <> '99' AND s.tracking_id IS NULL AND s.waybill_number IS NULL
        AND o.state <> '00'
        AND (len(s.post_sales_states) = 0 OR len(list_filter(s.post_sales_states,
             lambda x: x NOT IN ('02', '03', '05', '06', '07', '08', '09', '10', '11'))) > 0)),
g AS (SELECT number, min(order_number) AS order_number, min(ship_date) AS ship_date, max(n) AS n FROM s GROUP BY number),
d AS (SELECT g.*, (SELECT max(x) FROM (SELECT x, row_number() OVER (ORDER BY x) AS k FROM
        (SELECT (g.ship_date + i::INT)::DATE AS x FROM range(1, 400) t(i)) WHERE dayofweek(x) NOT IN (0, 6)
        AND x NOT IN ({_holidays_sql()})) WHERE k = g.n) AS deadline FROM g)
SELECT number, order_number, ship_date, deadline, DATE '2026-04-30' > deadline AS late,
  (CASE WHEN DATE '2026-04-30' > deadline THEN DATE '2026-04-30' - deadline ELSE 0 END)::INT AS delay_days FROM d
"""


# ---------------------------------------------------- shipped_without_tracking

def shipped_without_tracking(spark: SparkSession, data_dir: str, as_of: dt.date = DAY) -> DataFrame:
    """Recent orders with a shipped parcel row that has no tracking id."""
    t = Tables(spark, data_dir)
    orders = _live(t.sales_orders).filter(F.col("order_date").between(
        F.lit(as_of - dt.timedelta(days=14)), F.lit(as_of - dt.timedelta(days=2))))
    ships = (_live(t.shipments).filter((F.col("state") == "19") & F.col("tracking_id").isNull())
             .groupBy(F.col("order_id").alias("id")).agg(F.count(F.lit(1)).alias("shipments")))
    return orders.join(ships, "id").select(F.col("id").alias("order_id"), "number", "order_date",
                                           F.col("shipments").cast("bigint").alias("shipments"))


SHIPPED_WITHOUT_TRACKING_SQL = """
SELECT o.id AS order_id, o.number, o.order_date, count(*)::BIGINT AS shipments
FROM sales_orders o JOIN shipments s ON s.order_id = o.id
WHERE NOT o.is_deleted AND o.order_date BETWEEN DATE '2026-04-16' AND DATE '2026-04-28'
  AND NOT s.is_deleted AND s.state = '19' AND s.tracking_id IS NULL
GROUP BY o.id, o.number, o.order_date
"""


# ------------------------------------------------------------- waybill_register

def waybill_register_of(t: Tables, since: dt.date = REGISTER_SINCE) -> DataFrame:
    s = _live(t.shipments).filter(F.col("waybill_number").isNotNull() & (F.col("ship_date") >= F.lit(since)))
    orders = t.sales_orders.select(F.col("id").alias("order_id"), F.col("state").alias("order_state"))
    return s.join(orders, "order_id", "left")


def waybill_register(spark: SparkSession, data_dir: str, since: dt.date = REGISTER_SINCE) -> DataFrame:
    """Shipments with a waybill since a date, with the order's state."""
    return waybill_register_of(Tables(spark, data_dir), since).select(
        "id", "waybill_number", "number", "carrier", "tracking_id", "order_number", "order_state", "state",
        "warehouse_id", "ship_date")


WAYBILL_REGISTER_SQL = """
SELECT s.id, s.waybill_number, s.number, s.carrier, s.tracking_id, s.order_number, o.state AS order_state, s.state,
  s.warehouse_id, s.ship_date
FROM shipments s LEFT JOIN sales_orders o ON s.order_id = o.id
WHERE NOT s.is_deleted AND s.waybill_number IS NOT NULL AND s.ship_date >= DATE '2026-04-01'
"""


# ------------------------------------------------------ carrier_handover_status

def carrier_handover_status(spark: SparkSession, data_dir: str, since: dt.date = REGISTER_SINCE) -> DataFrame:
    """Waybilled parcels the carrier never registered or never took over."""
    reg = waybill_register_of(Tables(spark, data_dir), since)
    per = reg.groupBy("waybill_number").agg(
        F.min("carrier").alias("carrier"), F.min("order_number").alias("order_number"),
        F.count("tracking_id").alias("tracked"), F.count("delivered_at").alias("delivered"),
        F.max(F.coalesce("delivery_manual", F.lit(False))).alias("manual"),
        F.count(F.lit(1)).alias("rows"))
    status = (F.when(F.col("tracked") == 0, "not registered")
              .when((F.col("delivered") == 0) & ~F.col("manual"), "not handed over"))
    return (per.withColumn("status", status).filter(F.col("status").isNotNull())
            .select("waybill_number", "carrier", "order_number", "status", F.col("rows").cast("bigint")))


CARRIER_HANDOVER_STATUS_SQL = """
WITH g AS (SELECT waybill_number, min(carrier) AS carrier, min(order_number) AS order_number, count(tracking_id) AS tr,
             count(delivered_at) AS dl, bool_or(coalesce(delivery_manual, false)) AS man, count(*) AS rows
           FROM shipments WHERE NOT is_deleted AND waybill_number IS NOT NULL AND ship_date >= DATE '2026-04-01'
           GROUP BY waybill_number),
x AS (SELECT *, CASE WHEN tr = 0 THEN 'not registered' WHEN dl = 0 AND NOT man THEN 'not handed over' END AS status FROM g)
SELECT waybill_number, carrier, order_number, status, rows::BIGINT AS rows FROM x WHERE status IS NOT NULL
"""


# --------------------------------------------------------------- unsynced_orders

def unsynced_orders(spark: SparkSession, data_dir: str, as_of: dt.date = DAY) -> DataFrame:
    """Purchase hits of the last month whose order number never reached the ERP."""
    t = Tables(spark, data_dir)
    start = F.add_months(F.lit(as_of), -1)
    # Copies of a hit are equal in every column: filter first, then drop the copies.
    hits = (t.web_hits
            .filter((F.col("event_name") == "purchase") & F.col("transaction_id").isNotNull()
                    & (F.trim("transaction_id") != "")
                    & F.to_date("hit_at").between(start, F.lit(as_of)))
            .dropDuplicates(["id"])
            .withColumn("transaction_id", F.trim("transaction_id")))
    known = t.sales_orders.filter(F.col("order_date").between(start, F.lit(as_of))).select(
        F.col("number").alias("transaction_id"))
    missing = hits.join(known, "transaction_id", "left_anti")
    first = earliest_per_key(missing, ["transaction_id"], ["hit_at", "id"], ["hit_at", "purchase_revenue"])
    return first.select("transaction_id", F.col("hit_at").alias("first_hit_at"),
                        E.money("purchase_revenue").alias("revenue"))


UNSYNCED_ORDERS_SQL = """
WITH h AS (SELECT DISTINCT * FROM web_hits),
p AS (SELECT trim(transaction_id) AS tid, hit_at, id, purchase_revenue FROM h
      WHERE event_name = 'purchase' AND transaction_id IS NOT NULL AND trim(transaction_id) <> ''
        AND hit_at::DATE BETWEEN DATE '2026-03-30' AND DATE '2026-04-30'),
m AS (SELECT * FROM p WHERE tid NOT IN (SELECT number FROM sales_orders
      WHERE order_date BETWEEN DATE '2026-03-30' AND DATE '2026-04-30'))
SELECT tid AS transaction_id, min(hit_at) AS first_hit_at, arg_min(purchase_revenue, (hit_at, id))::DECIMAL(18,2) AS revenue
FROM m GROUP BY tid
"""


# ---------------------------------------------------------------- blocked_orders

def blocked_orders(spark: SparkSession, data_dir: str, as_of: dt.date = DAY) -> DataFrame:
    """Orders aged two to fifteen days, not shipped, with warehouses, SKUs and suppliers."""
    t = Tables(spark, data_dir)
    o = t.sales_orders.filter(
        F.col("order_date").between(F.lit(as_of - dt.timedelta(days=15)), F.lit(as_of - dt.timedelta(days=2)))
        & (F.col("state") < "99") & (F.col("state") != "00") & (F.col("shipping_state") < "25")
        & ~F.coalesce(E.is_bank_transfer("payment_method") & F.col("payment_state").isin("00", "1"), F.lit(False)))
    ids = o.select(F.col("id").alias("order_id"))
    wh = (t.shipments.join(ids, "order_id").groupBy("order_id")
          .agg(F.array_join(F.array_sort(F.collect_set("warehouse_id")).cast("array<string>"), ", ")
               .alias("warehouses")))
    goods = t.order_lines.filter(F.col("line_type") == "V").join(ids, "order_id")
    names = t.products.select(F.col("id").alias("product_id"), "supplier_name")
    goods = goods.join(names, "product_id", "left")
    lists = goods.groupBy("order_id").agg(sorted_list(F.trim("sku"), ", ").alias("skus"),
                                          sorted_list(F.col("supplier_name"), ", ").alias("suppliers"))
    out = (o.join(wh, o["id"] == wh["order_id"], "left").drop("order_id")
           .join(lists, o["id"] == lists["order_id"], "left"))
    return out.select("id", "number", "order_date", "state", "shipping_state",
                      F.coalesce(F.when(F.col("warehouses") != "", F.col("warehouses")), F.lit("?")).alias("warehouses"),
                      "skus", "suppliers")


BLOCKED_ORDERS_SQL = f"""
WITH o AS (SELECT * FROM sales_orders WHERE order_date BETWEEN DATE '2026-04-15' AND DATE '2026-04-28'
             AND state < '99' AND state <> '00' AND shipping_state < '25'
             AND NOT coalesce({S.bank('payment_method')} AND payment_state IN ('00', '1'), false)),
w2 AS (SELECT order_id, string_agg(warehouse_id::VARCHAR, ', ' ORDER BY warehouse_id) AS wh
       FROM (SELECT DISTINCT order_id, warehouse_id FROM shipments) GROUP BY order_id),
g AS (SELECT l.order_id, string_agg(DISTINCT trim(l.sku), ', ' ORDER BY trim(l.sku)) AS skus,
        string_agg(DISTINCT p.supplier_name, ', ' ORDER BY p.supplier_name) AS suppliers
      FROM order_lines l LEFT JOIN products p ON l.product_id = p.id WHERE l.line_type = 'V' GROUP BY l.order_id)
SELECT o.id, o.number, o.order_date, o.state, o.shipping_state, coalesce(w2.wh, '?') AS warehouses, g.skus, g.suppliers
FROM o LEFT JOIN w2 ON w2.order_id = o.id LEFT JOIN g ON g.order_id = o.id
"""


# --------------------------------------------------------- unpaid_bank_transfers

def unpaid_bank_transfers(spark: SparkSession, data_dir: str, as_of: dt.date = DAY, min_total: float = 500,
                          days: int = 7) -> DataFrame:
    """Large bank-transfer orders still unpaid after more than a week."""
    o = _live(Tables(spark, data_dir).sales_orders).filter(
        E.is_bank_transfer("payment_method") & (F.col("state") == "10")
        & (F.col("order_date") < F.lit(as_of - dt.timedelta(days=days))) & (F.col("total") > min_total))
    return o.select("id", "number", "order_date",
                    F.datediff(F.lit(as_of), F.col("order_date")).cast("int").alias("age_days"),
                    E.money("total").alias("total"), "customer_name", "customer_email")


UNPAID_BANK_TRANSFERS_SQL = f"""
SELECT id, number, order_date, (DATE '2026-04-30' - order_date)::INT AS age_days, total::DECIMAL(18,2) AS total,
  customer_name, customer_email
FROM sales_orders WHERE NOT is_deleted AND {S.bank('payment_method')} AND state = '10'
  AND order_date < DATE '2026-04-23' AND total > 500
"""


# --------------------------------------------------- marketplace_order_evidence

def marketplace_order_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per marketplace order reference and shipment row: tracking, states, times and refund kind."""
    t = Tables(spark, data_dir)
    orders = t.sales_orders.filter(F.col("external_reference").isNotNull()).select(
        F.trim("external_reference").alias("external_reference"), F.col("id").alias("order_id"),
        F.col("number").alias("o_number"), "total", "total_refunded")
    ships = _live(t.shipments).select(
        "order_id", F.col("id").alias("shipment_id"), "order_number", "tracking_id", "warehouse_id", "sku",
        F.array_join(F.array_sort("post_sales_states"), ",").alias("post_sales"),
        F.array_min(F.transform(F.filter("state_changes", lambda c: c["new_value"] == "19"),
                                lambda c: c["changed_at"])).alias("first_shipped_at"),
        F.array_max(F.transform(F.filter("state_changes", lambda c: c["new_value"] == "99"),
                                lambda c: c["changed_at"])).alias("last_delivered_at"))
    with_ships = orders.join(ships, "order_id")
    shipped_refs = with_ships.select("external_reference").distinct()
    bare = earliest_per_key(orders.join(shipped_refs, "external_reference", "left_anti"),
                            ["external_reference"], ["order_id"], ["o_number", "total", "total_refunded"])
    null = F.lit(None)
    bare_rows = bare.select(
        "external_reference", F.col("o_number").alias("order_number"), null.cast("bigint").alias("shipment_id"),
        null.cast("string").alias("tracking_id"), null.cast("bigint").alias("warehouse_id"),
        null.cast("string").alias("sku"), null.cast("string").alias("post_sales"),
        null.cast("timestamp_ntz").alias("first_shipped_at"), null.cast("timestamp_ntz").alias("last_delivered_at"),
        "total", "total_refunded")
    rows = with_ships.select(*bare_rows.columns).unionByName(bare_rows)
    refund = (F.when(F.col("total_refunded") <= 0, "none")
              .when(F.abs(F.col("total") - F.col("total_refunded")) <= F.lit(0.01), "full").otherwise("partial"))
    pct = F.when(F.col("total") != 0, F.lit(100.0) * F.col("total_refunded").cast("double")
                 / F.col("total").cast("double"))
    return rows.select(*bare_rows.columns[:-2], refund.alias("refund"), pct.alias("refund_pct"))


MARKETPLACE_ORDER_EVIDENCE_SQL = """
WITH o AS (SELECT trim(external_reference) AS er, id, number, total, total_refunded FROM sales_orders
           WHERE external_reference IS NOT NULL),
s AS (SELECT o.er, s.order_number, s.id AS shipment_id, s.tracking_id, s.warehouse_id, s.sku,
        array_to_string(list_sort(s.post_sales_states), ',') AS post_sales,
        list_min([c.changed_at FOR c IN s.state_changes IF c.new_value = '19']) AS first_shipped_at,
        list_max([c.changed_at FOR c IN s.state_changes IF c.new_value = '99']) AS last_delivered_at,
        o.total, o.total_refunded
      FROM o JOIN shipments s ON s.order_id = o.id WHERE NOT s.is_deleted),
b AS (SELECT er, arg_min(number, id) AS order_number, arg_min(total, id) AS total, arg_min(total_refunded, id) AS total_refunded
      FROM o WHERE er NOT IN (SELECT er FROM s) GROUP BY er),
u AS (SELECT * FROM s UNION ALL
      SELECT er, order_number, NULL, NULL, NULL, NULL, NULL, NULL, NULL, total, total_refunded FROM b)
SELECT er AS external_reference, order_number, shipment_id, tracking_id, warehouse_id, sku, post_sales,
  first_shipped_at, last_delivered_at,
  CASE WHEN total_refunded <= 0 THEN 'none' WHEN abs(total - total_refunded) <= 0.01 THEN 'full' ELSE 'partial' END AS refund,
  CASE WHEN total <> 0 THEN 100.0 * total_refunded::DOUBLE / total::DOUBLE END AS refund_pct
FROM u
"""


# ------------------------------------------------------- returns_without_credit

def returns_without_credit(spark: SparkSession, data_dir: str, since: dt.date = dt.date(2025, 11, 1)) -> DataFrame:
    """Confirmed returns whose order has no live credit document."""
    t = Tables(spark, data_dir)
    o = _live(t.sales_orders).filter(F.col("return_state").isin("80", "90")
                                     & (F.col("return_created_at") >= F.lit(dt.datetime.combine(since, dt.time()))))
    credits = _live(t.billing_docs).filter(E.is_credit_doc()).select(F.col("order_id").alias("id"))
    return o.join(credits, "id", "left_anti").select(
        "id", "number", "return_state", "return_created_at", E.money("total").alias("total"),
        E.money("total_refunded").alias("total_refunded"))


RETURNS_WITHOUT_CREDIT_SQL = """
SELECT id, number, return_state, return_created_at, total::DECIMAL(18,2) AS total,
  total_refunded::DECIMAL(18,2) AS total_refunded
FROM sales_orders o WHERE NOT is_deleted AND return_state IN ('80', '90') AND return_created_at >= TIMESTAMP '2025-11-01'
  AND NOT EXISTS (SELECT 1 FROM billing_docs d WHERE d.order_id = o.id AND d.type_id IN (2, 4) AND NOT d.is_deleted)
"""


# -------------------------------------------------------------- post_sales_gaps

def post_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunded orders with a reasoned credit document but no open after-sales case."""
    t = Tables(spark, data_dir)
    reasons = (_live(t.billing_docs).filter(E.is_credit_doc() & F.col("reason").isNotNull()
                                            & (F.trim("reason") != ""))
               .groupBy(F.col("order_id").alias("id")).agg(sorted_list(F.trim("reason"), "; ").alias("reasons")))
    o = _live(t.sales_orders).filter(F.col("total_refunded") > 0).join(reasons, "id")
    ships = (_live(t.shipments).join(o.select(F.col("id").alias("order_id")), "order_id")
             .groupBy(F.col("order_id").alias("id")).agg(
                 F.max(F.exists("post_sales_states", lambda s: s != "99")).alias("other_state"),
                 sorted_list(F.col("number"), ", ").alias("numbers"),
                 F.array_join(F.array_sort(F.collect_set("warehouse_id")).cast("array<string>"), ", ")
                 .alias("warehouses")))
    out = o.join(ships, "id", "left").filter(F.col("other_state").isNull() | ~F.col("other_state"))
    return out.select("id", "number", E.money("total_refunded").alias("total_refunded"), "reasons", "numbers",
                      F.when(F.col("warehouses") != "", F.col("warehouses")).alias("warehouses"))


POST_SALES_GAPS_SQL = """
WITH r AS (SELECT order_id, string_agg(DISTINCT trim(reason), '; ' ORDER BY trim(reason)) AS reasons FROM billing_docs
           WHERE NOT is_deleted AND type_id IN (2, 4) AND reason IS NOT NULL AND trim(reason) <> '' GROUP BY order_id),
s AS (SELECT order_id, bool_or(len(list_filter(post_sales_states, lambda x: x <> '99')) > 0) AS other,
        string_agg(DISTINCT number, ', ' ORDER BY number) AS numbers FROM shipments WHERE NOT is_deleted GROUP BY order_id),
w AS (SELECT order_id, string_agg(warehouse_id::VARCHAR, ', ' ORDER BY warehouse_id) AS wh
      FROM (SELECT DISTINCT order_id, warehouse_id FROM shipments WHERE NOT is_deleted) GROUP BY order_id)
SELECT o.id, o.number, o.total_refunded::DECIMAL(18,2) AS total_refunded, r.reasons, s.numbers, w.wh AS warehouses
FROM sales_orders o JOIN r ON r.order_id = o.id LEFT JOIN s ON s.order_id = o.id LEFT JOIN w ON w.order_id = o.id
WHERE NOT o.is_deleted AND o.total_refunded > 0 AND (s.other IS NULL OR NOT s.other)
"""


# ------------------------------------------------------------ delivery_promises

def delivery_promises(spark: SparkSession, data_dir: str, as_of: dt.date = DAY) -> DataFrame:
    """How many order lines reached the customer by the promised day, per carrier and month of the promise."""
    t = Tables(spark, data_dir)
    lines = (_live(t.order_lines).filter((F.col("line_type") == "V") & (F.col("promised_date") <= F.lit(as_of)))
             .select(F.col("id").alias("line_id"), "order_id", F.upper(F.trim("sku")).alias("sku"), "promised_date"))
    arrived = F.when(F.to_date("delivered_at") <= F.lit(as_of), F.col("delivered_at"))
    shipped = _live(t.shipments).select("order_id", F.upper(F.trim("sku")).alias("sku"), "carrier", F.col("id").alias("shipment_id"), arrived.alias("arrived"))
    # A line is there once its last part is; what has not arrived comes after everything else.
    last = F.struct(F.col("arrived").isNull().alias("open"), "arrived", "shipment_id")
    found = (lines.join(shipped, ["order_id", "sku"]).groupBy("line_id", "promised_date")
             .agg(F.max_by(F.struct("carrier", "arrived"), last).alias("s")).select("promised_date", "s.carrier", F.to_date("s.arrived").alias("day")))
    late = F.when(F.col("day") > F.col("promised_date"), F.date_diff("day", "promised_date"))
    return (found.groupBy("carrier", F.trunc("promised_date", "month").alias("month"))
            .agg(F.count("*").alias("lines"), F.count_if(F.col("day") <= F.col("promised_date")).alias("on_time"), F.count(late).alias("late"),
                 F.count_if(F.col("day").isNull()).alias("undelivered"), F.median(late).alias("median_days_late"))
            .select("carrier", "month", "lines", "on_time", "late", "undelivered", (F.lit(100.0) * F.col("on_time") / F.col("lines")).alias("on_time_pct"), "median_days_late"))


DELIVERY_PROMISES_SQL = """
WITH m AS (SELECT l.id, l.promised_date, s.carrier, s.id AS sid, CASE WHEN s.delivered_at::DATE <= DATE '2026-04-30' THEN s.delivered_at END AS arrived
           FROM order_lines l JOIN shipments s ON s.order_id = l.order_id AND upper(trim(s.sku)) = upper(trim(l.sku))
           WHERE NOT l.is_deleted AND NOT s.is_deleted AND l.line_type = 'V' AND l.promised_date <= DATE '2026-04-30'),
b AS (SELECT *, arrived::DATE AS d FROM m QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived DESC NULLS FIRST, sid DESC) = 1)
SELECT carrier, date_trunc('month', promised_date)::DATE AS month, count(*) AS lines, count(*) FILTER (d <= promised_date) AS on_time,
  count(*) FILTER (d > promised_date) AS late, count(*) FILTER (d IS NULL) AS undelivered,
  100.0 * count(*) FILTER (d <= promised_date) / count(*) AS on_time_pct, median(d - promised_date) FILTER (d > promised_date) AS median_days_late
FROM b GROUP BY 1, 2
"""
