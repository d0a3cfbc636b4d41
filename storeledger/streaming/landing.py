"""Landing jobs: web hits from a stream, ad exports by day, and the ERP order import upsert.

* Web hits stream in with a declared schema and land under their own hit
  date, however late they arrive. Each batch drops ids that its days already
  hold, and writes files of its own, which a repeated batch replaces, so a
  restart resumes with no lost or doubled hits.
* Ad exports land partitioned by report date with dynamic partition
  overwrite: landing a day again replaces exactly that day.
* Order imports are applied in import-time batches to a keyed table kept in
  id ranges. A batch rewrites only the ranges it touches and then records the
  latest import time that it read. A restart continues from there, so imports
  that arrive later in the same batch window are not missed, and a batch that
  is run again produces the same rows (latest import wins).
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranges import IDS_PER_RANGE, RANGE, in_ranges, read_ranges, replace_ranges
from ..session import new_run_dir, written
from ..sources.streams import AD_ITEM_SCHEMA, ORDER_SCHEMA, WEB_HIT_SCHEMA, read_stream
from ..sources.tables import Tables

# ---------------------------------------------------------------- web hits

WEB_HIT_COLUMNS = ["id", "hit_date", "hit_at", "received_at", "user_id", "session_id", "country", "host", "page_path",
                   "page_title", "event_name", "transaction_id", "cart_id", "purchase_revenue"]


def land_once(rows: DataFrame, batch_id: int, table: str, day: str, key: list[str]) -> None:
    """Write one batch's rows into ``table`` by day, without keys that other batches have landed.

    Copies of a row share its day, so only the batch's own days are read, and
    rows may arrive any time later. A batch that runs again replaces its files.
    """
    match = [day, *[k for k in key if k != day]]
    columns = rows.columns
    rows = rows.dropDuplicates(match)
    try:
        landed = rows.sparkSession.read.parquet(table).filter(F.col("batch") != batch_id)
    except AnalysisException:  # nothing has landed yet
        landed = None
    if landed is not None:
        landed = landed.join(rows.select(day).distinct(), day, "left_semi").select(*match)
        rows = rows.join(landed, match, "left_anti").select(*columns)
    # Range-partition on (day, key): each task writes a run of whole days, so a backlog of many
    # days lands as about one file per day and task instead of one per day in every task, while a
    # very large day is still split over several tasks by key.
    (rows.withColumn("batch", F.lit(batch_id).cast("long")).repartitionByRange(*match)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day, "batch").parquet(table))


def land_hit_batch(hits: DataFrame, batch_id: int, table: str) -> None:
    """Write one batch's hits into ``table`` by hit date, each id once."""
    rows = hits.withColumn("hit_date", F.to_date("hit_at")).select(*WEB_HIT_COLUMNS)
    land_once(rows, batch_id, table, "hit_date", ["id"])


def land_web_hits(spark: SparkSession, data_dir: str, table: str, checkpoint: str) -> None:
    """Stream hits into ``table`` partitioned by hit_date, each id once."""
    hits = read_stream(spark, data_dir, "web_hits", WEB_HIT_SCHEMA)
    (hits.writeStream.foreachBatch(lambda rows, batch_id: land_hit_batch(rows, batch_id, table))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def read_web_hits_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*WEB_HIT_COLUMNS)


def web_hits_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits landed from the stream into a daily table, double-sent hits once."""
    run = new_run_dir(spark, "web_hits_landing")
    land_web_hits(spark, data_dir, f"{run}/table", f"{run}/checkpoint")
    return read_web_hits_table(spark, f"{run}/table")


WEB_HITS_LANDING_SQL = """
SELECT id, hit_at::DATE AS hit_date, hit_at, received_at, user_id, session_id, country, host, page_path, page_title,
  event_name, transaction_id, cart_id, purchase_revenue FROM (SELECT DISTINCT * FROM web_hits)
"""


# ------------------------------------------------------------ ad metrics

AD_KEY = ["report_date", "market", "campaign_id", "item_key"]
AD_COLUMNS = ["report_date", "market", "account_name", "currency", "campaign_id", "campaign_name", "campaign_status",
              "item_key", "title", "impressions", "clicks", "cost_micros", "cost", "conversions", "conversion_value"]


def prepare_ad_export(export: DataFrame) -> DataFrame:
    """Validate an export and shape it as fact rows; raises instead of landing a broken export."""
    missing = [f.name for f in AD_ITEM_SCHEMA.fields if f.name not in export.columns]
    if missing:
        raise ValueError(f"ad export lacks columns {missing}")
    if export.isEmpty():
        raise ValueError("ad export has no rows")
    rows = export.select(*[F.col(f.name).cast(f.dataType) for f in AD_ITEM_SCHEMA.fields]).dropDuplicates(AD_KEY)
    cost = (F.col("cost_micros").cast("decimal(24,0)") / F.lit(1000000)).cast("decimal(18,6)")
    return rows.withColumn("cost", cost).select(*AD_COLUMNS)


def land_ad_export(export: DataFrame, table: str) -> None:
    """Write the export's days into ``table``; days already landed are replaced, other days kept."""
    # Range-partitioned by (day, key) so each task writes a run of whole days: about one file per day.
    (prepare_ad_export(export).repartitionByRange("report_date", "market", "campaign_id", "item_key")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_date").parquet(table))


def ad_metrics_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad item exports landed as a daily fact table, one row per day, market, campaign and item."""
    run = new_run_dir(spark, "ad_metrics_landing")
    table = f"{run}/table"
    land_ad_export(Tables(spark, data_dir).ad_items, table)
    return spark.read.parquet(table).select(*AD_COLUMNS)


AD_METRICS_LANDING_SQL = """
SELECT report_date, market, account_name, currency, campaign_id, campaign_name, campaign_status, item_key, title,
  impressions, clicks, cost_micros, (cost_micros::DECIMAL(24,0) / 1000000)::DECIMAL(18,6) AS cost, conversions,
  conversion_value FROM (SELECT DISTINCT * FROM ad_items)
"""


# ------------------------------------------------------- order import upsert

ORDER_COLUMNS = ["id", "number", "channel_id", "order_date", "ordered_at", "imported_at", "state", "billing_state",
                 "payment_state", "shipping_state", "total", "total_refunded", "is_deleted"]
BATCH_EPOCH = dt.datetime(2025, 1, 1)


class OrderTable:
    """An order table keyed by id and kept in id ranges, updated by import batches.

    ``root`` holds the orders and, beside them, one record for each batch put in place: the latest import time that it read.
    """

    def __init__(self, spark: SparkSession, root: str, ids_per_range: int = IDS_PER_RANGE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ids_per_range = ids_per_range
        self._like = spark.createDataFrame([], ORDER_SCHEMA).select(*ORDER_COLUMNS)

    def read(self) -> DataFrame:
        return read_ranges(self.spark, f"{self.root}/orders", self._like).drop(RANGE)

    def last_import(self) -> dt.datetime | None:
        """The latest import time that any batch put in place has read."""
        try:
            return self.spark.read.schema("upto timestamp_ntz").parquet(f"{self.root}/imports").agg(F.max("upto")).first()[0]
        except AnalysisException:
            return None

    def apply(self, rows: DataFrame) -> bool:
        """Upsert one import batch: the latest imported_at of each id wins; False if the batch has no rows."""
        rows = in_ranges(rows.select(*ORDER_COLUMNS), self.ids_per_range)
        found = rows.groupBy(RANGE).agg(F.max("imported_at").alias("upto")).collect()  # one row for each range of ids
        if not found:
            return False
        held = read_ranges(self.spark, f"{self.root}/orders", self._like).filter(F.col(RANGE).isin([r[RANGE] for r in found]))
        latest = held.unionByName(rows).groupBy(RANGE, "id").agg(F.max_by(F.struct(*ORDER_COLUMNS), "imported_at").alias("r")).select("r.*", RANGE)
        replace_ranges(written(latest, "order-imports"), f"{self.root}/orders")
        upto = self.spark.createDataFrame([(max(r["upto"] for r in found),)], "upto timestamp_ntz")
        upto.coalesce(1).write.mode("append").parquet(f"{self.root}/imports")
        return True


def import_batches(orders: DataFrame, span: dt.timedelta, epoch: dt.datetime = BATCH_EPOCH) -> DataFrame:
    """Orders tagged with their import batch number (fixed windows of ``span`` from ``epoch``)."""
    width = int(span.total_seconds() * 1_000_000)
    since = F.unix_micros(F.col("imported_at").cast("timestamp")) - F.lit(
        int((epoch - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000))
    return orders.withColumn("batch", F.floor(since / F.lit(width)))


def upsert_imports(spark: SparkSession, orders: DataFrame, table: OrderTable, span: dt.timedelta = dt.timedelta(days=30),
                   epoch: dt.datetime = BATCH_EPOCH, max_batches: int | None = None) -> int:
    """Apply what was imported since the last committed import time, batch by batch; returns how many batches had rows."""
    last = table.last_import()
    kind = orders.schema["imported_at"].dataType.simpleString()
    if last is not None:
        # Imports of the very last time read may have come in parts: those the table lacks are still due.
        since = F.lit(last).cast(kind)
        known = table.read().filter(F.col("imported_at") == since).select("id", "imported_at")
        orders = orders.filter(F.col("imported_at") >= since).join(known, ["id", "imported_at"], "left_anti")
    bounds = import_batches(orders, span, epoch).agg(F.min("batch"), F.max("batch")).first()
    if bounds[0] is None:
        return 0
    done = 0
    for n in range(int(bounds[0]), int(bounds[1]) + 1):
        if max_batches is not None and done >= max_batches:
            break
        since, upto = epoch + span * n, epoch + span * (n + 1)
        # The batch as an import-time range, so the filter reaches the scan (row-group statistics).
        done += table.apply(orders.filter((F.col("imported_at") >= F.lit(since).cast(kind))
                                          & (F.col("imported_at") < F.lit(upto).cast(kind))))
    return done


def order_import_upsert(spark: SparkSession, data_dir: str, span_days: int = 30) -> DataFrame:
    """ERP order imports merged batch by batch into an order table keyed by id."""
    run = new_run_dir(spark, "order_import_upsert")
    table = OrderTable(spark, f"{run}/orders")
    upsert_imports(spark, Tables(spark, data_dir).sales_orders, table, dt.timedelta(days=span_days))
    return table.read()


ORDER_IMPORT_UPSERT_SQL = """
SELECT id, number, channel_id, order_date, ordered_at, imported_at, state, billing_state, payment_state, shipping_state,
  total, total_refunded, is_deleted
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY imported_at DESC) AS r FROM sales_orders) WHERE r = 1
"""
