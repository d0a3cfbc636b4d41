"""Helpdesk: ticket summaries, thread flattening, search, creation gaps and delivery promises.

Thread lists are read inside the row with higher-order functions (count,
first and last, direction of the latest), so a ticket with a very long
history is still one row of work and content is never cut. The gap finder
never orders the whole table in one task: tickets are bucketed by the gap
threshold, only bucket edges can start or end a gap, and the ordered window
runs over one row per non-empty bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from ..operators.relational import top_k
from ..session import delivers
from ..sources.tables import Tables

# Declared layout of landed helpdesk tickets (nested thread list).
THREAD_SCHEMA = StructType([
    StructField("thread_id", LongType()),
    StructField("created_at", TimestampNTZType()),
    StructField("direction", StringType()),
    StructField("content", StringType()),
])
TICKET_SCHEMA = StructType([
    StructField("id", LongType(), False),
    StructField("ticket_number", StringType()),
    StructField("created_at", TimestampNTZType()),
    StructField("modified_at", TimestampNTZType()),
    StructField("subject", StringType()),
    StructField("email", StringType()),
    StructField("department", StringType()),
    StructField("status", StringType()),
    StructField("channel", StringType()),
    StructField("order_number", StringType()),
    StructField("threads", ArrayType(THREAD_SCHEMA)),
])

ORDER_ID_MAX_LEN = 9


def read_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Landed tickets read with the declared nested schema."""
    return spark.read.schema(TICKET_SCHEMA).parquet(path)


def _clean_order_number(c="order_number") -> Column:
    t = F.trim(F.col(c))
    return F.when(t != "", t)


def _threads(c="threads") -> Column:
    """Thread list, an empty list when null."""
    return F.coalesce(F.col(c), F.array().cast(ArrayType(THREAD_SCHEMA)))


# ------------------------------------------------------------ ticket_thread_flatten

def flatten_threads(tickets: DataFrame) -> DataFrame:
    """One row per thread with ticket fields repeated; ticket without threads: one row of nulls."""
    t = tickets.select(
        F.col("id").alias("ticket_id"), "ticket_number", F.col("created_at").alias("ticket_created_at"),
        "department", "status", "subject", _clean_order_number().alias("order_number"),
        F.explode_outer("threads").alias("th"))
    return t.select(
        "ticket_id", "ticket_number", "ticket_created_at", "department", "status", "subject", "order_number",
        F.col("th.thread_id").alias("thread_id"), F.col("th.created_at").alias("thread_created_at"),
        F.col("th.direction").alias("direction"), F.col("th.content").alias("content"),
        F.length("th.content").cast("int").alias("content_chars"))


def write_threads(threads: DataFrame, path: str) -> None:
    """The thread table, partitioned by the ticket's creation month."""
    (threads.withColumn("ticket_month", F.date_format("ticket_created_at", "yyyy-MM"))
     .write.mode("overwrite").partitionBy("ticket_month").parquet(path))


@delivers(write_threads)
def ticket_thread_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed tickets as one row per thread, for search and timelines."""
    return flatten_threads(read_tickets(spark, Tables(spark, data_dir).path("tickets")))


TICKET_THREAD_FLATTEN_SQL = """
WITH t AS (SELECT id, ticket_number, created_at, department, status, subject,
             CASE WHEN trim(order_number) <> '' THEN trim(order_number) END AS order_number, threads FROM tickets),
e AS (SELECT t.*, unnest(threads) AS th FROM t WHERE len(threads) > 0)
SELECT id AS ticket_id, ticket_number, created_at AS ticket_created_at, department, status, subject, order_number,
  th.thread_id, th.created_at AS thread_created_at, th.direction, th.content, length(th.content)::INT AS content_chars
FROM e
UNION ALL
SELECT id, ticket_number, created_at, department, status, subject, order_number, NULL, NULL, NULL, NULL, NULL
FROM t WHERE threads IS NULL OR len(threads) = 0
"""


# ------------------------------------------------------------------ ticket_details

def ticket_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per ticket with its order and thread history."""
    t = Tables(spark, data_dir)
    orders = t.sales_orders.groupBy(F.col("number").alias("order_number")).agg(F.min("id").alias("order_id"))
    th = _threads()
    latest = F.array_max(F.transform(th, lambda x: F.struct(x["created_at"].alias("c"), x["thread_id"].alias("i"),
                                                            x["direction"].alias("d"))))
    tickets = t.tickets.select(
        "id", "ticket_number", "created_at", "subject", "department", "status",
        _clean_order_number().alias("order_number"),
        F.size(th).cast("int").alias("threads"),
        F.size(F.filter(th, lambda x: x["direction"] == "in")).cast("int").alias("inbound"),
        F.array_min(F.transform(th, lambda x: x["created_at"])).alias("first_thread_at"),
        F.array_max(F.transform(th, lambda x: x["created_at"])).alias("last_thread_at"),
        latest["d"].alias("last_direction"))
    out = tickets.join(orders, "order_number", "left")
    return out.select("id", "ticket_number", "created_at", "subject", "department", "status", "order_number",
                      "order_id", "threads", "inbound", "first_thread_at", "last_thread_at", "last_direction")


TICKET_DETAILS_SQL = """
WITH t AS (SELECT *, CASE WHEN trim(order_number) <> '' THEN trim(order_number) END AS onum, coalesce(threads, []) AS th
           FROM tickets),
o AS (SELECT number, min(id) AS order_id FROM sales_orders GROUP BY number)
SELECT t.id, t.ticket_number, t.created_at, t.subject, t.department, t.status, t.onum AS order_number, o.order_id,
  len(t.th)::INT AS threads, len(list_filter(t.th, lambda x: x.direction = 'in'))::INT AS inbound,
  list_min([x.created_at FOR x IN t.th]) AS first_thread_at, list_max([x.created_at FOR x IN t.th]) AS last_thread_at,
  list_max([{'c': x.created_at, 'i': x.thread_id, 'd': x.direction} FOR x IN t.th]).d AS last_direction
FROM t LEFT JOIN o ON o.number = t.onum
"""


# ------------------------------------------------------------------ search_tickets

def search_tickets(spark: SparkSession, data_dir: str, text: str = "consegna", department: str | None = None,
                   limit: int = 50, offset: int = 0) -> DataFrame:
    """Tickets whose subject or thread contents contain the text, newest first, one page."""
    needle = F.lit(text.lower())
    t = Tables(spark, data_dir).tickets
    if department is not None:
        t = t.filter(F.col("department") == department)
    th = _threads()
    hits = F.size(F.filter(th, lambda x: F.coalesce(F.lower(x["content"]).contains(needle), F.lit(False))))
    m = t.select("id", "ticket_number", "created_at", "subject", "department", hits.cast("int").alias("hits"))
    m = m.filter(F.coalesce(F.lower("subject").contains(needle), F.lit(False)) | (F.col("hits") > 0))
    page = top_k(m, [F.col("created_at").desc(), F.col("id").desc()], offset + limit)
    return page.filter(F.col("rank") > offset).select(
        "rank", "id", "ticket_number", "created_at", "subject", "department", "hits")


SEARCH_TICKETS_SQL = """
WITH m AS (SELECT id, ticket_number, created_at, subject, department,
             len(list_filter(coalesce(threads, []), lambda x: coalesce(contains(lower(x.content), 'consegna'), false)))::INT AS hits
           FROM tickets),
f AS (SELECT * FROM m WHERE coalesce(contains(lower(subject), 'consegna'), false) OR hits > 0)
SELECT (row_number() OVER (ORDER BY created_at DESC, id DESC))::INT AS rank, id, ticket_number, created_at, subject,
  department, hits FROM f ORDER BY created_at DESC, id DESC LIMIT 50
"""


# ------------------------------------------------------------- ticket_timeline_gaps

def timeline_gaps(events: DataFrame, ts: str, key: str, min_gap_hours: float) -> DataFrame:
    """Consecutive events (ordered by ts, then key) at least ``min_gap_hours`` apart.

    Two events in the same bucket of width ``min_gap_hours`` are closer than
    the threshold, so a gap can only join the last event of one non-empty
    bucket to the first event of the next. Per bucket, the first and last
    events come from min_by/max_by aggregates; the ordered window then runs
    over one row per bucket.
    """
    width_us = int(min_gap_hours * 3600 * 1_000_000)
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    e = events.select(F.col(key).alias("k"), F.col(ts).alias("t"), micros.alias("us"))
    e = e.withColumn("bucket", F.floor(F.col("us") / F.lit(max(width_us, 1))))
    edges = e.groupBy("bucket").agg(
        F.min_by(F.struct("k", "t", "us"), F.struct("t", "k")).alias("first"),
        F.max_by(F.struct("k", "t", "us"), F.struct("t", "k")).alias("last"))
    w = Window.orderBy("bucket")
    pairs = edges.select(F.col("last").alias("before"), F.lead("first").over(w).alias("after"))
    gap = (F.col("after.us") - F.col("before.us")).cast("double") / F.lit(3600.0 * 1_000_000)
    return (pairs.filter(F.col("after").isNotNull()).withColumn("gap_hours", gap)
            .filter(F.col("gap_hours") >= F.lit(float(min_gap_hours)))
            .select(F.col("before.k").alias("before_id"), F.col("before.t").alias("before_at"),
                    F.col("after.k").alias("after_id"), F.col("after.t").alias("after_at"), "gap_hours"))


def ticket_timeline_gaps(spark: SparkSession, data_dir: str, min_gap_hours: float = 48) -> DataFrame:
    """Holes in ticket creation times of at least ``min_gap_hours``, with the tickets on either side."""
    return timeline_gaps(Tables(spark, data_dir).tickets, "created_at", "id", min_gap_hours)


TICKET_TIMELINE_GAPS_SQL = """
WITH o AS (SELECT id, created_at, lead(id) OVER (ORDER BY created_at, id) AS nid,
             lead(created_at) OVER (ORDER BY created_at, id) AS nat FROM tickets)
SELECT id AS before_id, created_at AS before_at, nid AS after_id, nat AS after_at,
  (epoch_us(nat) - epoch_us(created_at))::DOUBLE / 3600000000.0 AS gap_hours
FROM o WHERE nat IS NOT NULL AND (epoch_us(nat) - epoch_us(created_at))::DOUBLE / 3600000000.0 >= 48
"""


# ------------------------------------------------------------- delivery_estimates

def delivery_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promised delivery date and type of every goods line of the orders asked about in tickets."""
    t = Tables(spark, data_dir)
    requests = (t.tickets.select(F.trim("order_number").alias("request"))
                .filter(F.col("request").isNotNull() & (F.col("request") != "")).distinct())
    is_id = (F.length("request") < ORDER_ID_MAX_LEN) & F.col("request").rlike("^[0-9]+$")
    requests = requests.withColumn("by_id", is_id)
    orders = t.sales_orders.select(F.col("id").alias("order_id"), "number")
    by_id = (requests.filter("by_id").withColumn("oid", F.col("request").cast("bigint"))
             .join(orders, F.col("oid") == F.col("order_id")).select("request", "order_id"))
    by_number = (requests.filter(~F.col("by_id"))
                 .join(orders, F.col("request") == F.col("number")).select("request", "order_id"))
    found = by_id.unionByName(by_number)
    lines = t.order_lines.filter((F.col("line_type") == "V") & ~F.col("is_deleted")).select(
        "order_id", F.col("id").alias("line_id"), "sku", "promised_date", "delivery_type")
    matched = found.join(lines, "order_id").withColumn(
        "status", F.when(F.col("promised_date").isNull(), "no stamp").otherwise("ok"))
    unknown = requests.join(found.select("request"), "request", "left_anti").select(
        "request", F.lit(None).cast("bigint").alias("order_id"), F.lit(None).cast("bigint").alias("line_id"),
        F.lit(None).cast("string").alias("sku"), F.lit(None).cast("date").alias("promised_date"),
        F.lit(None).cast("string").alias("delivery_type"), F.lit("unknown order").alias("status"))
    cols = ["request", "order_id", "line_id", "sku", "promised_date", "delivery_type", "status"]
    return matched.select(*cols).unionByName(unknown)


DELIVERY_ESTIMATES_SQL = """
WITH r AS (SELECT DISTINCT trim(order_number) AS request FROM tickets WHERE order_number IS NOT NULL AND trim(order_number) <> ''),
f AS (SELECT r.request, o.id AS order_id FROM r JOIN sales_orders o
        ON (CASE WHEN length(r.request) < 9 AND regexp_full_match(r.request, '[0-9]+') THEN o.id = TRY_CAST(r.request AS BIGINT)
                 ELSE o.number = r.request END))
SELECT f.request, f.order_id, l.id AS line_id, l.sku, l.promised_date, l.delivery_type,
  CASE WHEN l.promised_date IS NULL THEN 'no stamp' ELSE 'ok' END AS status
FROM f JOIN order_lines l ON l.order_id = f.order_id WHERE l.line_type = 'V' AND NOT l.is_deleted
UNION ALL
SELECT request, NULL, NULL, NULL, NULL, NULL, 'unknown order' FROM r WHERE request NOT IN (SELECT request FROM f)
"""


# ----------------------------------------------------------------- support_volume

def exact_median(rows: DataFrame, group: list[str], value: str, width: int, name: str) -> DataFrame:
    """Exact median of a non-negative whole-number column per group, with no group held in one task.

    Rows are counted per distinct value, then per bucket of ``width`` values.
    Running counts over the buckets show which ones hold the middle rows, and
    only the distinct values inside those are put in order.
    """
    bucket = F.floor(F.col(value) / F.lit(width)).alias("bucket")
    values = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("n")).withColumn("bucket", bucket)
    buckets = values.groupBy(*group, "bucket").agg(F.sum("n").alias("in_bucket"))
    up_to = Window.partitionBy(*group).orderBy("bucket")
    ranked = buckets.withColumn("upto", F.sum("in_bucket").over(up_to)).withColumn(
        "total", F.sum("in_bucket").over(Window.partitionBy(*group)))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    before = F.col("upto") - F.col("in_bucket")
    middle = ranked.filter((before < high) & (F.col("upto") >= low)).select(
        *group, "bucket", "total", before.alias("before"))
    inside = Window.partitionBy(*group, "bucket").orderBy(value)
    placed = values.join(middle, [*group, "bucket"]).withColumn("last", F.col("before") + F.sum("n").over(inside))
    holds = [(F.col("last") >= place) & (F.col("last") - F.col("n") < place) for place in (low, high)]
    return placed.groupBy(*group).agg(
        ((F.max(F.when(holds[0], F.col(value))) + F.max(F.when(holds[1], F.col(value)))) / 2).alias(name))


def support_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per month, department and reported problem, with the median wait for a first answer."""
    tickets = read_tickets(spark, Tables(spark, data_dir).path("tickets"))
    answers = F.transform(F.filter("threads", lambda x: x["direction"] == "out"),
                          lambda x: F.unix_micros(x["created_at"].cast("timestamp")))
    group = ["month", "department", "problem"]
    t = tickets.select(
        F.trunc("created_at", "month").alias("month"), "department", F.lower(F.trim("subject")).alias("problem"), "status",
        (F.array_min(answers) - F.unix_micros(F.col("created_at").cast("timestamp"))).alias("wait_us"))
    counts = t.groupBy(*group).agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(~F.col("status").eqNullSafe("Closed")).alias("open_tickets"),
        F.count("wait_us").alias("answered"))
    minute = 60_000_000
    median = exact_median(t.filter(F.col("wait_us").isNotNull()), group, "wait_us", minute, "median_us")
    return counts.join(median, group, "left").select(
        *group, "tickets", "open_tickets", "answered", (F.col("median_us") / F.lit(3_600_000_000.0)).alias("median_wait_h"))


SUPPORT_VOLUME_SQL = """
WITH t AS (SELECT date_trunc('month', created_at)::DATE AS month, department, lower(trim(subject)) AS problem, status,
             (epoch_us(list_min([x.created_at FOR x IN threads IF x.direction = 'out'])) - epoch_us(created_at)) / 3600000000.0 AS w
           FROM tickets)
SELECT month, department, problem, count(*) AS tickets, count(*) FILTER (status IS DISTINCT FROM 'Closed') AS open_tickets,
  count(w) AS answered, median(w)::DOUBLE AS median_wait_h FROM t GROUP BY 1, 2, 3
"""
