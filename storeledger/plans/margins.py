"""Contribution margin per product: billed revenue less goods, transport and advertising."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codes
from ..functions import expressions as E
from ..sources.tables import Tables
from .ads import _PRODUCT_KEYS_SQL, _ads_sql, ad_rows, product_keys

START, END = dt.date(2026, 4, 1), codes.DEFAULT_DAY


def product_margin(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Margin of every product billed or advertised in a period; null when one of its costs is unknown.

    Billed lines are summed per product and ad rows per advertised item
    before they meet the products, so a best seller is one row in each join.
    """
    t = Tables(spark, data_dir)
    docs = t.billing_docs.filter(~F.col("is_deleted") & E.is_valid_doc() & F.col("doc_date").between(F.lit(start), F.lit(end)))
    lines = t.billing_lines.filter(~F.col("is_deleted") & F.col("product_id").isNotNull())
    billed = (lines.join(docs.select(F.col("id").alias("document_id"), "type_id"), "document_id")
              .groupBy(F.col("product_id").alias("id"))
              .agg(F.sum(E.signed_amount("qty")).alias("units"), F.sum(E.signed_amount("net")).alias("revenue")))
    advertised = (ad_rows(t.ad_items, start, end).groupBy("match_key").agg(F.sum("cost").alias("micros"))
                  .join(product_keys(t.products), "match_key").groupBy("id").agg(F.sum("micros").alias("micros")))
    sums = billed.join(advertised, "id", "full").select(
        "id", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,4)").alias("revenue"),
        E.micros_to_units(F.coalesce("micros", F.lit(0))).cast("decimal(18,6)").alias("ad_spend"))
    costed = sums.join(t.products.select("id", "sku", "avg_cost", "transport_cost"), "id").select(
        "id", "sku", "units", "revenue", (F.col("units") * F.col("avg_cost")).cast("decimal(18,4)").alias("goods_cost"),
        (F.col("units") * F.col("transport_cost")).cast("decimal(18,4)").alias("transport"), "ad_spend")
    margin = F.col("revenue") - F.col("goods_cost") - F.col("transport") - F.col("ad_spend")
    return (costed.withColumn("margin", margin.cast("decimal(18,6)"))
            .withColumn("margin_pct", F.lit(100.0) * E.safe_ratio("margin", "revenue")))


PRODUCT_MARGIN_SQL = f"""
WITH b AS (SELECT l.product_id AS id, sum(CASE WHEN d.type_id IN (2, 4) THEN -abs(l.qty) ELSE l.qty END) AS u,
             sum(CASE WHEN d.type_id IN (2, 4) THEN -abs(l.net) ELSE l.net END) AS r
           FROM billing_lines l JOIN billing_docs d ON d.id = l.document_id
           WHERE NOT l.is_deleted AND NOT d.is_deleted AND d.state NOT IN ('00', '80') AND l.product_id IS NOT NULL
             AND d.doc_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-30' GROUP BY 1),
a AS (SELECT k.id, sum(cost_micros) AS m FROM {_ads_sql('2026-04-01', '2026-04-30')} x JOIN {_PRODUCT_KEYS_SQL} k ON k.mk = x.mk GROUP BY 1),
c AS (SELECT p.id, p.sku, coalesce(b.u, 0)::BIGINT AS units, coalesce(b.r, 0)::DECIMAL(18,4) AS revenue,
        (coalesce(b.u, 0)::BIGINT * p.avg_cost)::DECIMAL(18,4) AS goods_cost,
        (coalesce(b.u, 0)::BIGINT * p.transport_cost)::DECIMAL(18,4) AS transport,
        (coalesce(a.m, 0) / 1000000.0)::DECIMAL(18,6) AS ad_spend
      FROM products p LEFT JOIN b ON b.id = p.id LEFT JOIN a ON a.id = p.id WHERE b.id IS NOT NULL OR a.id IS NOT NULL),
m AS (SELECT *, (revenue - goods_cost - transport - ad_spend)::DECIMAL(18,6) AS margin FROM c)
SELECT *, CASE WHEN revenue > 0 THEN 100.0 * margin::DOUBLE / revenue::DOUBLE END AS margin_pct FROM m
"""
