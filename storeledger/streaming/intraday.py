"""Structured Streaming versions of the intraday reports.

Each job streams the ERP order export (and the ad export) with a declared
schema and lands every record once, under its own month, however late it
arrives. Each micro-batch adds the sums of its new records: one small row per
day and channel or market, whatever the order volume. The report is built from
the sums of all batches and published as a new version, so readers always find a
whole one. All of a job's state lies in one folder; started again with that
folder it continues where it stopped and neither loses nor double counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codes
from ..functions import expressions as E
from ..functions import sql as S
from ..operators.versioned import VersionedTable
from ..session import new_run_dir
from ..sources.streams import AD_ITEM_SCHEMA, ORDER_SCHEMA, read_stream
from .landing import AD_KEY, land_once

ORDER_COLUMNS = ["id", "order_date", "channel_id", "channel_name", "channel_is_internal", "delivery_country", "total",
                 "is_deleted"]


def keep_daily_sums(stream: DataFrame, day: str, key: list[str], sums: Callable[[DataFrame], DataFrame],
                    root: str) -> DataFrame:
    """Take in all rows the stream has now, each key once, and return the sums of every batch so far.

    ``sums`` must give values that can be added up over batches.
    """
    def take_in(batch: DataFrame, batch_id: int) -> None:
        # By month, not by day: a backlog of many days would land as many small files.
        land_once(batch.withColumn("month", E.first_of_month(day)), batch_id, f"{root}/rows", "month", key)
        landed = batch.sparkSession.read.schema(batch.schema).parquet(f"{root}/rows")
        new = landed.filter(F.col("batch") == batch_id)
        sums(new).write.mode("overwrite").parquet(f"{root}/sums/batch={batch_id}")

    (stream.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    spark = stream.sparkSession
    layout = sums(spark.createDataFrame([], stream.schema)).schema
    return spark.read.schema(layout).parquet(f"{root}/sums").select(*layout.names)


def order_sums(spark: SparkSession, data_dir: str, sums: Callable[[DataFrame], DataFrame], root: str) -> DataFrame:
    orders = read_stream(spark, data_dir, "sales_orders", ORDER_SCHEMA).select(*ORDER_COLUMNS)
    return keep_daily_sums(orders, "order_date", ["id"], sums, f"{root}/orders")


def publish(report: DataFrame, root: str) -> DataFrame:
    """Store the report as the folder's next version and return it as stored."""
    table = VersionedTable(report.sparkSession, f"{root}/report")
    table.commit(report)
    return table.current()


# --------------------------------------------------------------- daily revenue

def _revenue_parts(orders: DataFrame) -> DataFrame:
    """Per (day, channel group, VAT factor): orders and exact gross; net is divided once per factor."""
    live = orders.filter(~F.col("is_deleted")).withColumn(
        "vat_factor", E.vat_factor(E.normalize_country("delivery_country")))
    return live.groupBy("order_date", E.macro_channel().alias("macro_channel"), "vat_factor").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("gross"))


def _revenue_report(parts: DataFrame) -> DataFrame:
    return parts.groupBy("order_date", "macro_channel").agg(
        F.sum("orders").cast("bigint").alias("orders"), E.money(F.sum("gross")).alias("gross"),
        F.sum(F.col("gross").cast("double") / F.col("vat_factor")).alias("net"))


def daily_revenue_batch(orders: DataFrame) -> DataFrame:
    """The same report from a batch read (to check or rebuild it): one row per id, then the aggregate."""
    return _revenue_report(_revenue_parts(orders.dropDuplicates(["id"])))


def stream_daily_revenue(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily gross and net revenue per macro channel, kept current from the order stream.

    ``root`` holds the job's state and report; without it the job starts afresh.
    """
    root = root or new_run_dir(spark, "stream_daily_revenue")
    return publish(_revenue_report(order_sums(spark, data_dir, _revenue_parts, root)), root)


STREAM_DAILY_REVENUE_SQL = f"""
WITH o AS (SELECT * FROM (SELECT DISTINCT ON (id) * FROM sales_orders ORDER BY id, imported_at) WHERE NOT is_deleted),
v AS (SELECT *, CASE WHEN channel_id = 2 THEN 'site' WHEN channel_is_internal THEN 'internal' ELSE 'marketplace' END AS macro_channel,
        CASE {S.country('delivery_country')} WHEN 'Italy' THEN 1.22 WHEN 'France' THEN 1.20 WHEN 'Austria' THEN 1.20 WHEN 'Germany' THEN 1.19
          WHEN 'Spain' THEN 1.21 WHEN 'Belgium' THEN 1.21 WHEN 'Netherlands' THEN 1.21 WHEN 'Switzerland' THEN 1.081
          WHEN 'Denmark' THEN 1.25 ELSE 1.21 END AS f FROM o)
SELECT order_date, macro_channel, count(*)::BIGINT AS orders, sum(total)::DECIMAL(18,2) AS gross,
  sum(total::DOUBLE / f) AS net FROM v GROUP BY 1, 2
"""


# ---------------------------------------------------------------- ad incidence

_COUNTRY_MARKET = {country: market for market, country in codes.MARKET_COUNTRIES.items()}


def _site_gross(orders: DataFrame) -> DataFrame:
    """Gross site revenue per day and market: each order counts for its market and for TOTAL."""
    site = orders.filter(~F.col("is_deleted") & (F.col("channel_id") == codes.SITE_CHANNEL_ID))
    country = E.normalize_country("delivery_country")
    market = F.coalesce(*[F.when(country == c, F.lit(m)) for c, m in _COUNTRY_MARKET.items()])
    return (site.select("order_date", F.explode(F.array_compact(F.array(market, F.lit("TOTAL")))).alias("market"), "total")
            .groupBy("order_date", "market").agg(F.sum("total").alias("gross")))


def _ad_cost(ads: DataFrame) -> DataFrame:
    """Ad cost per day and market, and for TOTAL."""
    return (ads.select("report_date", F.explode(F.array("market", F.lit("TOTAL"))).alias("market"), "cost_micros")
            .groupBy("report_date", "market").agg(F.sum("cost_micros").alias("micros")))


def _incidence_report(gross_sums: DataFrame, cost_sums: DataFrame) -> DataFrame:
    parts = (gross_sums.withColumnRenamed("order_date", "day")
             .unionByName(cost_sums.withColumnRenamed("report_date", "day"), allowMissingColumns=True)
             .groupBy("day", "market").agg(F.sum("micros").alias("micros"), F.sum("gross").alias("gross")))
    days = parts.select("day").distinct()
    # Every day with cost or revenue gets all six market rows: a fixed fan-out of six.
    grid = days.select("day", F.explode(F.array(*[F.lit(m) for m in codes.MARKETS + ["TOTAL"]])).alias("market"))
    r = grid.join(parts, ["day", "market"], "left")
    cost = (F.coalesce(F.col("micros"), F.lit(0)).cast("decimal(24,0)") / F.lit(1000000)).cast("decimal(18,6)")
    gross = E.money(F.coalesce(F.col("gross"), F.lit(0)))
    return r.select("day", "market", cost.alias("cost"), gross.alias("site_gross"),
                    F.when(gross > 0, F.lit(100.0) * cost.cast("double") / gross.cast("double")).alias("incidence_pct"))


def stream_ad_incidence(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each day's ad cost over gross site revenue per ad market and in total, from two streams.

    ``root`` holds the job's state and report; without it the job starts afresh.
    """
    root = root or new_run_dir(spark, "stream_ad_incidence")
    ads = read_stream(spark, data_dir, "ad_items", AD_ITEM_SCHEMA).select(*AD_KEY, "cost_micros")
    cost = keep_daily_sums(ads, "report_date", AD_KEY, _ad_cost, f"{root}/ads")
    return publish(_incidence_report(order_sums(spark, data_dir, _site_gross, root), cost), root)


def _stream_ad_incidence_sql() -> str:
    market = " ".join(f"WHEN '{c}' THEN '{m}'" for c, m in _COUNTRY_MARKET.items())
    return f"""
WITH o AS (SELECT * FROM (SELECT DISTINCT ON (id) * FROM sales_orders ORDER BY id, imported_at)
           WHERE NOT is_deleted AND channel_id = 2),
om AS (SELECT order_date AS day, CASE {S.country('delivery_country')} {market} END AS market, total FROM o),
a AS (SELECT DISTINCT * FROM ad_items),
p AS (SELECT day, market, 0 AS m, total AS g FROM om WHERE market IS NOT NULL
      UNION ALL SELECT day, 'TOTAL', 0, total FROM om
      UNION ALL SELECT report_date, market, cost_micros, NULL FROM a
      UNION ALL SELECT report_date, 'TOTAL', cost_micros, NULL FROM a),
g AS (SELECT day, market, sum(m) AS m, sum(g) AS g FROM p GROUP BY 1, 2),
grid AS (SELECT d.day, mk.market FROM (SELECT DISTINCT day FROM p) d
         CROSS JOIN (VALUES ('IT'), ('DE'), ('FR'), ('ES'), ('AT'), ('TOTAL')) mk(market))
SELECT grid.day, grid.market, (coalesce(g.m, 0)::DECIMAL(24,0) / 1000000)::DECIMAL(18,6) AS cost,
  coalesce(g.g, 0)::DECIMAL(18,2) AS site_gross,
  CASE WHEN coalesce(g.g, 0)::DECIMAL(18,2) > 0 THEN 100.0 * ((coalesce(g.m, 0)::DECIMAL(24,0) / 1000000)::DECIMAL(18,6))::DOUBLE
       / (coalesce(g.g, 0)::DECIMAL(18,2))::DOUBLE END AS incidence_pct
FROM grid LEFT JOIN g ON g.day = grid.day AND g.market = grid.market
"""


STREAM_AD_INCIDENCE_SQL = _stream_ad_incidence_sql()


# ------------------------------------------------------------- silent channels

def _channel_days(orders: DataFrame) -> DataFrame:
    live = orders.filter(~F.col("is_deleted"))
    return live.groupBy("order_date", "channel_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("total"),
        F.max("channel_name").alias("channel_name"), F.max("channel_is_internal").alias("internal"))


def silent_channels_from(days: DataFrame, lookback: int = 3) -> DataFrame:
    """Silent marketplace days from per-(day, channel) order counts and totals.

    Every calendar day from the first order day + lookback to the last is
    checked, so a channel with no order at all on a day is still reported.
    """
    days = days.groupBy("order_date", "channel_id").agg(
        F.sum("orders").alias("orders"), F.sum("total").alias("total"),
        F.max("channel_name").alias("channel_name"), F.max("internal").alias("internal"))
    bounds = days.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence(F.date_add("lo", lookback), F.col("hi"))).alias("day"))
    markets = days.filter(~F.col("internal"))
    # Each (day, channel) count feeds the next `lookback` days: a fixed fan-out.
    prev = (markets.select("channel_id", "orders",
                           F.explode(F.sequence(F.date_add("order_date", 1), F.date_add("order_date", lookback)))
                           .alias("day"))
            .groupBy("day", "channel_id").agg(F.sum("orders").alias("orders_prev_3_days")))
    today = markets.select(F.col("order_date").alias("day"), "channel_id", "total")
    names = markets.groupBy("channel_id").agg(F.max("channel_name").alias("channel_name"))
    r = (prev.join(calendar, "day").join(today, ["day", "channel_id"], "left")
         .filter(F.coalesce(F.col("total"), F.lit(0)) <= 0).join(names, "channel_id"))
    return r.select("day", "channel_id", "channel_name", F.col("orders_prev_3_days").cast("bigint"))


def stream_silent_channels(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per day, marketplaces that sold in the previous three days but have no positive revenue.

    ``root`` holds the job's state and report; without it the job starts afresh.
    """
    root = root or new_run_dir(spark, "stream_silent_channels")
    return publish(silent_channels_from(order_sums(spark, data_dir, _channel_days, root)), root)


STREAM_SILENT_CHANNELS_SQL = """
WITH o AS (SELECT * FROM (SELECT DISTINCT ON (id) * FROM sales_orders ORDER BY id, imported_at) WHERE NOT is_deleted),
cd AS (SELECT order_date, channel_id, count(*) AS n, sum(total) AS t, max(channel_name) AS channel_name,
         bool_or(channel_is_internal) AS internal FROM o GROUP BY 1, 2),
cal AS (SELECT (lo + i::INT)::DATE AS day FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM cd),
          range(3, 100000) r(i) WHERE lo + i::INT <= hi),
m AS (SELECT * FROM cd WHERE NOT internal),
pr AS (SELECT cal.day, m.channel_id, sum(m.n) AS prev FROM cal JOIN m ON m.order_date BETWEEN cal.day - 3 AND cal.day - 1
       GROUP BY 1, 2)
SELECT pr.day, pr.channel_id, (SELECT max(channel_name) FROM m WHERE m.channel_id = pr.channel_id) AS channel_name,
  pr.prev::BIGINT AS orders_prev_3_days
FROM pr LEFT JOIN m ON m.channel_id = pr.channel_id AND m.order_date = pr.day
WHERE coalesce(m.t, 0) <= 0
"""
