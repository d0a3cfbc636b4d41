"""Billing exports and audits over documents, document lines and orders.

Per-order facts about documents (totals, numbers, the latest debit
document) are aggregated per order before joining back, so one order with
many documents never multiplies rows, and anti joins with a "later than"
condition become an equi join against a per-order maximum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codes
from ..functions import expressions as E
from ..functions import sql as S
from ..operators.relational import ordered_list, top_n_per_group
from ..session import delivers, new_run_dir
from ..sources.tables import Tables

DAY = codes.DEFAULT_DAY
MONTH_START = dt.date(2026, 4, 1)
MONTH_END = dt.date(2026, 4, 30)


def _live(df):
    return df.filter(~F.col("is_deleted"))


def _in_range(c, start, end):
    return F.col(c).between(F.lit(start), F.lit(end))


def _order_attrs(orders: DataFrame, *cols) -> DataFrame:
    return orders.select(F.col("id").alias("order_id"), *cols)


# ---------------------------------------------------------------- invoice_lines

def write_invoice_lines(df: DataFrame, path: str) -> None:
    """One semicolon-separated file set with header."""
    df.write.mode("overwrite").option("header", True).option("sep", ";").csv(path)


@delivers(write_invoice_lines)
def invoice_lines(spark: SparkSession, data_dir: str, start: dt.date = MONTH_START,
                  end: dt.date = MONTH_END) -> DataFrame:
    """Billed lines of a period with document, channel and country, amounts as stored."""
    t = Tables(spark, data_dir)
    docs = _live(t.billing_docs).filter(_in_range("doc_date", start, end)).select(
        F.col("id").alias("document_id"), "order_id", "full_number", "doc_date", "type_id",
        F.trim("payment_method").alias("payment_method"), "customer_name",
        E.normalize_country("destination_country").alias("country"))
    lines = _live(t.billing_lines).join(docs, "document_id")
    lines = lines.join(_order_attrs(t.sales_orders, "channel_name"), "order_id", "left")
    return lines.select(
        F.col("id").alias("line_id"), "document_id", "full_number", "doc_date", "type_id", "channel_name",
        "country", "payment_method", "customer_name", "sku", "qty", E.money("net").alias("net"),
        E.money("tax").alias("tax"), E.money("tax_rate").alias("tax_rate"), E.money("gross").alias("gross"))


INVOICE_LINES_SQL = f"""
SELECT bl.id AS line_id, bl.document_id, d.full_number, d.doc_date, d.type_id, o.channel_name,
  {S.country('d.destination_country')} AS country, trim(d.payment_method) AS payment_method, d.customer_name,
  bl.sku, bl.qty, bl.net::DECIMAL(18,2) AS net, bl.tax::DECIMAL(18,2) AS tax,
  bl.tax_rate::DECIMAL(18,2) AS tax_rate, bl.gross::DECIMAL(18,2) AS gross
FROM billing_lines bl JOIN billing_docs d ON bl.document_id = d.id
LEFT JOIN sales_orders o ON d.order_id = o.id
WHERE NOT bl.is_deleted AND NOT d.is_deleted AND d.doc_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
"""


# ---------------------------------------------------------- revenue_mtd_vs_week

def revenue_mtd_vs_week(spark: SparkSession, data_dir: str, as_of: dt.date = DAY, k: int = 5) -> DataFrame:
    """Billed net month to date against the last seven days: total, top countries and channels."""
    t = Tables(spark, data_dir)
    m_start = as_of.replace(day=1)
    m_end = as_of - dt.timedelta(days=1)
    w_start = max(as_of - dt.timedelta(days=7), m_start)
    docs = (_live(t.billing_docs).filter(E.is_valid_doc() & _in_range("doc_date", m_start, m_end))
            .select("order_id", "doc_date", "subtotal",
                    E.normalize_country("destination_country").alias("country")))
    docs = docs.join(_order_attrs(t.sales_orders, "channel_name"), "order_id", "left").withColumn(
        "channel", F.coalesce("channel_name", F.lit("unknown")))
    in_week = F.col("doc_date") >= F.lit(w_start)
    measures = [F.sum("subtotal").alias("month_value"),
                F.coalesce(F.sum(F.when(in_week, F.col("subtotal"))), F.lit(0)).alias("week_value")]
    total = docs.agg(*measures).select(F.lit("total").alias("level"), F.lit("all").alias("label"),
                                       F.coalesce("month_value", F.lit(0)).alias("month_value"), "week_value")
    by_country = docs.groupBy(F.col("country").alias("label")).agg(*measures).withColumn("level", F.lit("country"))
    by_channel = docs.groupBy(F.col("channel").alias("label")).agg(*measures).withColumn("level", F.lit("channel"))
    tops = top_n_per_group(by_country.unionByName(by_channel), ["level"],
                           [F.col("month_value").desc(), F.col("label").asc()], k).drop("rank")
    rows = total.unionByName(tops)
    return rows.select(
        "level", "label", E.money("month_value").alias("month_value"), E.money("week_value").alias("week_value"),
        F.when(F.col("month_value") > 0, 100.0 * F.col("week_value").cast("double")
               / F.col("month_value").cast("double")).alias("week_share_pct"))


REVENUE_MTD_VS_WEEK_SQL = f"""
WITH d AS (
  SELECT d.doc_date, d.subtotal, {S.country('d.destination_country')} AS country,
         coalesce(o.channel_name, 'unknown') AS channel
  FROM billing_docs d LEFT JOIN sales_orders o ON d.order_id = o.id
  WHERE NOT d.is_deleted AND d.state NOT IN ('00', '80') AND d.doc_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-29'
), g AS (
  SELECT 'country' AS level, country AS label, sum(subtotal) AS mv,
         coalesce(sum(subtotal) FILTER (WHERE doc_date >= DATE '2026-04-23'), 0) AS wv FROM d GROUP BY country
  UNION ALL
  SELECT 'channel', channel, sum(subtotal), coalesce(sum(subtotal) FILTER (WHERE doc_date >= DATE '2026-04-23'), 0)
  FROM d GROUP BY channel
), r AS (
  SELECT 'total' AS level, 'all' AS label, coalesce(sum(subtotal), 0) AS mv,
         coalesce(sum(subtotal) FILTER (WHERE doc_date >= DATE '2026-04-23'), 0) AS wv FROM d
  UNION ALL
  SELECT level, label, mv, wv FROM (
    SELECT *, row_number() OVER (PARTITION BY level ORDER BY mv DESC, label) AS rn FROM g) WHERE rn <= 5
)
SELECT level, label, mv::DECIMAL(18,2) AS month_value, wv::DECIMAL(18,2) AS week_value,
  CASE WHEN mv > 0 THEN 100.0 * wv::DOUBLE / mv::DOUBLE END AS week_share_pct FROM r
"""


# --------------------------------------------------------------- revenue_ledger

def revenue_ledger_of(docs: DataFrame, orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    d = _live(docs).filter(_in_range("doc_date", start, end))
    d = d.join(_order_attrs(orders, "channel_name", F.trim("payment_method").alias("order_payment_method")),
               "order_id", "left")
    return d.select(
        "id", "full_number", "order_number", "doc_date", E.first_of_month("doc_date").alias("month"),
        "type_id", "related_id", "reason", "tax_name", E.money("tax_rate").alias("tax_rate"), "channel_name",
        F.col("order_payment_method").alias("payment_method"), "customer_name",
        E.normalize_country("destination_country").alias("country"),
        E.money(E.signed_amount("subtotal")).alias("net"), E.money(E.signed_amount("total_tax")).alias("vat"),
        E.money(E.signed_amount("total")).alias("gross"))


def write_revenue_ledger(df: DataFrame, path: str) -> None:
    """One semicolon-separated CSV folder per month, with header."""
    df.write.mode("overwrite").partitionBy("month").option("header", True).option("sep", ";").csv(path)


@delivers(write_revenue_ledger)
def revenue_ledger(spark: SparkSession, data_dir: str, start: dt.date = MONTH_START,
                   end: dt.date = MONTH_END) -> DataFrame:
    """One signed row per live billing document of the period."""
    t = Tables(spark, data_dir)
    return revenue_ledger_of(t.billing_docs, t.sales_orders, start, end)


def _signed_sql(c: str) -> str:
    return f"(CASE WHEN d.type_id IN (2, 4) THEN -abs({c}) ELSE {c} END)::DECIMAL(18,2)"


REVENUE_LEDGER_SQL = f"""
SELECT d.id, d.full_number, d.order_number, d.doc_date, date_trunc('month', d.doc_date)::DATE AS month,
  d.type_id, d.related_id, d.reason, d.tax_name, d.tax_rate::DECIMAL(18,2) AS tax_rate, o.channel_name,
  trim(o.payment_method) AS payment_method, d.customer_name, {S.country('d.destination_country')} AS country,
  {_signed_sql('d.subtotal')} AS net, {_signed_sql('d.total_tax')} AS vat, {_signed_sql('d.total')} AS gross
FROM billing_docs d LEFT JOIN sales_orders o ON d.order_id = o.id
WHERE NOT d.is_deleted AND d.doc_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
"""


# ----------------------------------------------------------- credit_note_ledger

def credit_note_ledger(spark: SparkSession, data_dir: str, start: dt.date = MONTH_START,
                       end: dt.date = MONTH_END) -> DataFrame:
    """Credit documents of a period beside the original they reverse, with its residual."""
    t = Tables(spark, data_dir)
    credits = _live(t.billing_docs).filter(E.is_credit_doc() & _in_range("doc_date", start, end))
    originals = t.billing_docs.select(
        F.col("id").alias("original_id"), F.col("full_number").alias("original_number"),
        F.col("doc_date").alias("original_date"), F.col("total").alias("o_total"),
        F.col("total_refunded").alias("o_refunded"))
    joined = credits.join(originals, credits["related_id"] == originals["original_id"], "left")
    return joined.select(
        F.col("id").alias("credit_id"), F.col("full_number").alias("credit_number"),
        F.col("doc_date").alias("credit_date"), "reason", E.money("total").alias("credit_gross"),
        "original_id", "original_number", "original_date", E.money("o_total").alias("original_gross"),
        E.money("o_refunded").alias("original_refunded"),
        E.money(F.col("o_total") - F.col("o_refunded")).alias("residual"))


CREDIT_NOTE_LEDGER_SQL = """
SELECT c.id AS credit_id, c.full_number AS credit_number, c.doc_date AS credit_date, c.reason,
  c.total::DECIMAL(18,2) AS credit_gross, o.id AS original_id, o.full_number AS original_number,
  o.doc_date AS original_date, o.total::DECIMAL(18,2) AS original_gross,
  o.total_refunded::DECIMAL(18,2) AS original_refunded, (o.total - o.total_refunded)::DECIMAL(18,2) AS residual
FROM billing_docs c LEFT JOIN billing_docs o ON c.related_id = o.id
WHERE NOT c.is_deleted AND c.type_id IN (2, 4) AND c.doc_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
"""


# ------------------------------------------------------------- unbilled orders

SINCE = dt.date(2025, 11, 1)


def _to_invoice(orders: DataFrame, since: dt.date) -> DataFrame:
    return _live(orders).filter((F.col("billing_state") == "10") & (F.col("order_date") >= F.lit(since)))


def write_unbilled_orders(df: DataFrame, path: str) -> None:
    """Cancelled and active orders as separate outputs (status=cancelled, status=active)."""
    df.write.mode("overwrite").partitionBy("status").parquet(path)


@delivers(write_unbilled_orders)
def unbilled_orders(spark: SparkSession, data_dir: str, since: dt.date = SINCE) -> DataFrame:
    """Orders waiting to be invoiced, split into cancelled and active."""
    o = _to_invoice(Tables(spark, data_dir).sales_orders, since)
    return o.select("id", "number", "order_date", E.money("total").alias("total"), "state", "payment_state",
                    "channel_name", F.trim("payment_method").alias("payment_method"), "customer_name",
                    E.normalize_country("delivery_country").alias("country"),
                    F.when(F.col("state") == "00", "cancelled").otherwise("active").alias("status"))


UNBILLED_ORDERS_SQL = f"""
SELECT id, number, order_date, total::DECIMAL(18,2) AS total, state, payment_state, channel_name,
  trim(payment_method) AS payment_method, customer_name, {S.country('delivery_country')} AS country,
  CASE WHEN state = '00' THEN 'cancelled' ELSE 'active' END AS status
FROM sales_orders WHERE NOT is_deleted AND billing_state = '10' AND order_date >= DATE '2025-11-01'
"""


def unbilled_aging(spark: SparkSession, data_dir: str, as_of: dt.date = DAY, days: int = 3) -> DataFrame:
    """Active orders waiting at least ``days`` days for an invoice, with their age."""
    o = _to_invoice(Tables(spark, data_dir).sales_orders, SINCE).filter(
        (F.col("state") != "00") & (F.col("order_date") <= F.lit(as_of)))
    o = o.withColumn("age_days", F.datediff(F.lit(as_of), F.col("order_date")).cast("int"))
    return o.filter(F.col("age_days") >= days).select(
        "id", "number", "order_date", "age_days", E.money("total").alias("total"), "channel_name", "customer_name")


UNBILLED_AGING_SQL = """
SELECT id, number, order_date, (DATE '2026-04-30' - order_date)::INT AS age_days, total::DECIMAL(18,2) AS total,
  channel_name, customer_name
FROM sales_orders WHERE NOT is_deleted AND billing_state = '10' AND order_date >= DATE '2025-11-01'
  AND state <> '00' AND order_date <= DATE '2026-04-30' AND DATE '2026-04-30' - order_date >= 3
"""


def unbilled_backlog(spark: SparkSession, data_dir: str, as_of: dt.date = DAY) -> DataFrame:
    """Count and value of active uninvoiced orders per month before the current one."""
    o = _to_invoice(Tables(spark, data_dir).sales_orders, SINCE).filter(
        (F.col("state") != "00") & (F.col("order_date") < F.lit(as_of.replace(day=1))))
    return o.groupBy(E.first_of_month("order_date").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), E.money(F.sum("total")).alias("total"))


UNBILLED_BACKLOG_SQL = """
SELECT date_trunc('month', order_date)::DATE AS month, count(*)::BIGINT AS orders, sum(total)::DECIMAL(18,2) AS total
FROM sales_orders WHERE NOT is_deleted AND billing_state = '10' AND order_date >= DATE '2025-11-01'
  AND state <> '00' AND order_date < DATE '2026-04-01' GROUP BY 1
"""


# ---------------------------------------------------------- order_billing_status

def order_billing_status(spark: SparkSession, data_dir: str, since: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    """Each recent order's valid invoices and receipts, billed total, billed and paid flags."""
    t = Tables(spark, data_dir)
    orders = t.sales_orders.filter((F.col("order_date") >= F.lit(since)) & ~F.col("state").isin("00", "01"))
    debit = (t.billing_docs.filter(E.is_debit_doc() & E.is_valid_doc())
             .join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi"))
    numbered = F.col("number").isNotNull()
    per_order = (debit.withColumn("numbered_full", F.when(numbered, F.col("full_number")))
                 .groupBy("order_id").agg(ordered_list("numbered_full", "id", " + ").alias("doc_numbers"),
                                          F.sum("total").alias("doc_total"), F.bool_or(numbered).alias("billed")))
    out = orders.join(per_order, orders["id"] == per_order["order_id"], "left")
    return out.select(
        "id", "number", "order_date", E.money("total").alias("total"), "doc_numbers",
        E.money(F.coalesce("doc_total", F.lit(0))).alias("doc_total"),
        F.coalesce("billed", F.lit(False)).alias("billed"),
        ((F.col("payment_state") == "99") | (F.col("total_paid") >= F.col("total"))).alias("paid"))


ORDER_BILLING_STATUS_SQL = """
WITH d AS (
  SELECT order_id, string_agg(CASE WHEN number IS NOT NULL THEN full_number END, ' + ' ORDER BY id) AS doc_numbers,
         sum(total) AS doc_total, bool_or(number IS NOT NULL) AS billed
  FROM billing_docs WHERE type_id IN (1, 3) AND state NOT IN ('00', '80') GROUP BY order_id
)
SELECT o.id, o.number, o.order_date, o.total::DECIMAL(18,2) AS total, d.doc_numbers,
  coalesce(d.doc_total, 0)::DECIMAL(18,2) AS doc_total, coalesce(d.billed, false) AS billed,
  (o.payment_state = '99' OR o.total_paid >= o.total) AS paid
FROM sales_orders o LEFT JOIN d ON d.order_id = o.id
WHERE o.order_date >= DATE '2026-03-01' AND o.state NOT IN ('00', '01')
"""


# ---------------------------------------------------------- missing_credit_notes

def missing_credit_notes(spark: SparkSession, data_dir: str, since: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Cancelled or refunded invoiced orders: credit document issued or missing."""
    t = Tables(spark, data_dir)
    orders = t.sales_orders.filter(
        (F.col("order_date") >= F.lit(since))
        & ((F.col("state") == "00") | (F.col("total_refunded") >= 0.01)
           | F.col("billing_state").isin("11", "28", "29")))
    valid = t.billing_docs.filter(E.is_valid_doc()).join(
        orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    per_order = valid.groupBy("order_id").agg(
        F.bool_or(E.is_debit_doc() & F.col("number").isNotNull()).alias("has_numbered_debit"),
        F.sum(F.when(E.is_debit_doc(), F.col("total"))).alias("debit_total"),
        F.coalesce(F.sum(F.when(E.is_credit_doc(), F.col("total"))), F.lit(0)).alias("credit_total"),
    ).filter("has_numbered_debit")
    out = orders.join(per_order, orders["id"] == per_order["order_id"])
    return out.select(
        "id", "number", "state", "billing_state", E.money("total").alias("total"),
        E.money("total_refunded").alias("total_refunded"), E.money("debit_total").alias("debit_total"),
        E.money("credit_total").alias("credit_total"),
        F.when(F.col("credit_total") > 0, "issued").otherwise("missing").alias("status"))


MISSING_CREDIT_NOTES_SQL = """
WITH d AS (
  SELECT order_id, bool_or(type_id IN (1, 3) AND number IS NOT NULL) AS nd,
    sum(total) FILTER (WHERE type_id IN (1, 3)) AS debit_total,
    coalesce(sum(total) FILTER (WHERE type_id IN (2, 4)), 0) AS credit_total
  FROM billing_docs WHERE state NOT IN ('00', '80') GROUP BY order_id
)
SELECT o.id, o.number, o.state, o.billing_state, o.total::DECIMAL(18,2) AS total,
  o.total_refunded::DECIMAL(18,2) AS total_refunded, d.debit_total::DECIMAL(18,2) AS debit_total,
  d.credit_total::DECIMAL(18,2) AS credit_total, CASE WHEN d.credit_total > 0 THEN 'issued' ELSE 'missing' END AS status
FROM sales_orders o JOIN d ON d.order_id = o.id AND d.nd
WHERE o.order_date >= DATE '2026-01-01'
  AND (o.state = '00' OR o.total_refunded >= 0.01 OR o.billing_state IN ('11', '28', '29'))
"""


# --------------------------------------------------------------- vat_check_queue

def write_vat_check_queue(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").option("header", True).option("sep", ";").csv(path)


@delivers(write_vat_check_queue)
def vat_check_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents held for a VAT-number check, with the tax id to verify."""
    d = _live(Tables(spark, data_dir).billing_docs).filter(F.col("state") == codes.VAT_CHECK_STATE)
    vat = E.blank_to_null("vat_number")
    fiscal = E.blank_to_null("fiscal_code")
    return d.select(
        "id", "full_number", "doc_date", "customer_name", F.coalesce(vat, fiscal).alias("tax_id"),
        F.when(vat.isNotNull(), "vat").when(fiscal.isNotNull(), "fiscal").alias("id_kind"),
        E.money("total").alias("total"))


VAT_CHECK_QUEUE_SQL = """
SELECT id, full_number, doc_date, customer_name,
  coalesce(nullif(trim(vat_number), ''), nullif(trim(fiscal_code), '')) AS tax_id,
  CASE WHEN nullif(trim(vat_number), '') IS NOT NULL THEN 'vat'
       WHEN nullif(trim(fiscal_code), '') IS NOT NULL THEN 'fiscal' END AS id_kind,
  total::DECIMAL(18,2) AS total
FROM billing_docs WHERE NOT is_deleted AND state = '20'
"""


# --------------------------------------------------------- reverse_charge_refunds

def write_reverse_charge_refunds(df: DataFrame, path: str) -> None:
    """Site and marketplace rows as separate outputs."""
    df.write.mode("overwrite").partitionBy("segment").parquet(path)


@delivers(write_reverse_charge_refunds)
def reverse_charge_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-rated invoices of orders charged VAT: amount still due back, open or settled."""
    t = Tables(spark, data_dir)
    inv = _live(t.billing_docs).filter(
        (F.col("type_id") == 1) & ((F.col("tax_class_id") == codes.REVERSE_CHARGE_TAX_CLASS) | (F.col("tax_rate") == 0)))
    o = _order_attrs(t.sales_orders, F.col("total").alias("order_total"),
                     F.col("total_refunded").alias("refunded"), "source_srv")
    j = inv.join(o, "order_id").filter(F.col("order_total") - F.col("total") > 0.01)
    j = j.withColumn("due", E.money(F.col("order_total") - F.col("total") - F.col("refunded")))
    j = j.withColumn("status", F.when(F.col("due") > 0.01, "open").when(F.col("refunded") > 0.01, "settled"))
    return j.filter(F.col("status").isNotNull()).select(
        "id", "full_number", "order_number",
        F.when(F.col("source_srv") == "PS", "site").when(F.col("source_srv") == "MK", "marketplace")
        .otherwise("other").alias("segment"),
        E.money("order_total").alias("order_total"), E.money("total").alias("invoice_total"),
        E.money("refunded").alias("refunded"), "due", "status")


REVERSE_CHARGE_REFUNDS_SQL = """
WITH j AS (
  SELECT d.id, d.full_number, d.order_number, o.source_srv, o.total AS ot, d.total AS it, o.total_refunded AS rf,
    round(o.total - d.total - o.total_refunded, 2)::DECIMAL(18,2) AS due
  FROM billing_docs d JOIN sales_orders o ON d.order_id = o.id
  WHERE NOT d.is_deleted AND d.type_id = 1 AND (d.tax_class_id = 7 OR d.tax_rate = 0) AND o.total - d.total > 0.01
)
SELECT id, full_number, order_number,
  CASE WHEN source_srv = 'PS' THEN 'site' WHEN source_srv = 'MK' THEN 'marketplace' ELSE 'other' END AS segment,
  ot::DECIMAL(18,2) AS order_total, it::DECIMAL(18,2) AS invoice_total, rf::DECIMAL(18,2) AS refunded, due,
  CASE WHEN due > 0.01 THEN 'open' ELSE 'settled' END AS status
FROM j WHERE due > 0.01 OR rf > 0.01
"""


# ---------------------------------------------------------- unreissued_reversals

def unreissued_reversals(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2026, 1, 1),
                         end: dt.date = MONTH_END) -> DataFrame:
    """Credit documents of unrefunded orders never followed by a new debit document."""
    t = Tables(spark, data_dir)
    credits = t.billing_docs.filter(E.is_credit_doc() & _in_range("doc_date", start, end))
    unrefunded = t.sales_orders.filter(F.col("total_refunded") < 0.01).select(F.col("id").alias("order_id"))
    # The latest debit document per order replaces a theta anti join.
    last_debit = (t.billing_docs.filter(E.is_debit_doc()).groupBy("order_id")
                  .agg(F.max(F.struct("doc_date", "id")).alias("last_debit")))
    c = credits.join(unrefunded, "order_id").join(last_debit, "order_id", "left")
    c = c.filter(F.col("last_debit").isNull() | (F.col("last_debit") <= F.struct("doc_date", "id")))
    return c.select("id", "full_number", "doc_date", "order_id", "order_number", E.money("total").alias("total"))


# --------------------------------------------------------------- vat_only_refunds

def vat_only_refunds(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2026, 1, 1),
                     end: dt.date = MONTH_END) -> DataFrame:
    """Refunded orders without credit document whose refund closes the invoicing gap."""
    t = Tables(spark, data_dir)
    o = t.sales_orders.filter(_in_range("order_date", start, end) & (F.col("total_refunded") > 0.01))
    credited = t.billing_docs.filter(E.is_credit_doc()).select(F.col("order_id").alias("id"))
    o = o.join(credited, "id", "left_anti")
    gap = F.col("total") - F.col("total_invoiced") - F.col("total_refunded")
    return o.filter(F.abs(gap) < 0.1).select(
        "id", "number", "order_date", E.money("total").alias("total"),
        E.money("total_invoiced").alias("total_invoiced"), E.money("total_refunded").alias("total_refunded"),
        E.money(gap).alias("gap"))


# --------------------------------------------------------------- vat_oss_return

#: The other EU countries that consumer sales go to.
OSS_COUNTRIES = ("Austria", "Belgium", "Denmark", "France", "Germany", "Netherlands", "Portugal", "Spain")


def consumer_documents(docs: DataFrame) -> DataFrame:
    """Valid documents of private customers, of any date, with their normalized country."""
    valid = _live(docs).filter(~F.col("state").isin("00", "80") & (F.col("customer_type") == "privato"))
    return valid.withColumn("country", E.normalize_country("destination_country", None))


def vat_oss_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarterly one-stop-shop VAT return per country and rate; credit documents count against their own quarter.

    Documents without a country that the aliases know are written aside for review.
    """
    docs = consumer_documents(Tables(spark, data_dir).billing_docs)
    unknown = F.col("country").isNull() | ~F.col("country").isin(*codes.COUNTRY_ALIASES)
    docs.filter(unknown).write.parquet(new_run_dir(spark, "deliveries/vat_oss_review"))
    return (docs.filter(F.col("country").isin(*OSS_COUNTRIES))
            .groupBy(F.trunc("doc_date", "quarter").alias("quarter"), "country", "tax_rate")
            .agg(F.count("*").alias("documents"), F.sum(E.signed_amount("subtotal")).cast("decimal(18,4)").alias("taxable"),
                 F.sum(E.signed_amount("total_tax")).cast("decimal(18,4)").alias("vat")))


VAT_OSS_RETURN_SQL = f"""
SELECT date_trunc('quarter', doc_date)::DATE AS quarter, {S.country('destination_country', None)} AS country, tax_rate, count(*) AS documents,
  sum(CASE WHEN type_id IN (2, 4) THEN -abs(subtotal) ELSE subtotal END)::DECIMAL(18,4) AS taxable,
  sum(CASE WHEN type_id IN (2, 4) THEN -abs(total_tax) ELSE total_tax END)::DECIMAL(18,4) AS vat
FROM billing_docs WHERE NOT is_deleted AND state NOT IN ('00', '80') AND customer_type = 'privato'
  AND {S.country('destination_country', None)} IN {OSS_COUNTRIES} GROUP BY 1, 2, 3
"""
