"""Recurring revenue reports: which report is due on which day, and weekly sales by ISO week.

Amounts are summed once per day or week; periods then meet these small sums
by equal dates, so no range join and no second pass over the documents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import expressions as E
from ..operators.relational import with_scalars
from ..session import new_run_dir
from ..sources.tables import Tables

FIRST_RUN = dt.date(2025, 12, 1)
LAST_RUN = dt.date(2026, 4, 30)
MONTHLY_WORKDAY = 3  # the monthly report is due on this weekday of the month
THURSDAY, FRIDAY, SATURDAY = 3, 4, 5  # F.weekday numbers, Monday is 0


# ------------------------------------------------------ scheduled_revenue_reports

def report_periods(day="run_date") -> Column:
    """The reports due on a day: array of struct(report, period_start, period_end)."""
    d = E.col_(day)
    month, yesterday, weekday = E.first_of_month(d), F.date_sub(d, 1), F.weekday(d)
    workdays = F.size(F.filter(F.sequence(month, d), lambda x: F.weekday(x) < SATURDAY))
    # next_day looks past its date, so eight days back gives the latest Saturday before the day.
    last_saturday = F.next_day(F.date_sub(d, 8), "SAT")
    due = [
        ("monthly", (workdays == MONTHLY_WORKDAY) & (weekday < SATURDAY), F.add_months(month, -1), F.date_sub(month, 1)),
        ("thursday", weekday == THURSDAY, month, yesterday),
        ("friday", weekday == FRIDAY, month, d),
        ("weekly", weekday.isin(THURSDAY, SATURDAY), last_saturday, yesterday),
    ]
    return F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("report"), start.alias("period_start"), end.alias("period_end")))
        for name, cond, start, end in due]))


def report_runs(spark: SparkSession, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """One row per day in the range and report due on it, with the report's period."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("run_date"))
    return days.select("run_date", F.inline(report_periods()))


def write_report_documents(docs: DataFrame, runs: DataFrame, path: str) -> None:
    """The documents of each run as a report of its own, under run_date and report.

    A period has at most 31 days, so a run meets the documents by equal dates.
    """
    filled = runs.filter(F.col("period_start") <= F.col("period_end"))
    days = filled.select("run_date", "report", F.explode(F.sequence("period_start", "period_end")).alias("doc_date"))
    (docs.join(F.broadcast(days), "doc_date")  # at most four reports a day of the range
     .repartitionByRange("run_date", "report", "id")
     .write.partitionBy("run_date", "report").parquet(path))


def scheduled_revenue_reports(spark: SparkSession, data_dir: str, first_day: dt.date = FIRST_RUN,
                              last_day: dt.date = LAST_RUN, output: str | None = None) -> DataFrame:
    """Period and billed totals of every revenue report due in a date range.

    Each run's documents are written under ``output`` (by default a new folder
    in the shared work folder); the totals are those of the written reports.
    """
    docs = Tables(spark, data_dir).billing_docs.filter(~F.col("is_deleted")).select(
        "id", "full_number", "type_id", "doc_date",
        *[E.signed_amount(c).alias(name) for c, name in (("subtotal", "net"), ("total_tax", "vat"), ("total", "gross"))])
    runs = report_runs(spark, first_day, last_day)
    path = output or new_run_dir(spark, "revenue-reports")
    write_report_documents(docs, runs, path)
    layout = "id long, net decimal(18,4), vat decimal(18,4), gross decimal(18,4), run_date date, report string"
    sums = ["net", "vat", "gross"]
    totals = spark.read.schema(layout).parquet(path).groupBy("run_date", "report").agg(
        F.count(F.lit(1)).alias("documents"), *[F.sum(c).alias(c) for c in sums])
    return runs.join(totals, ["run_date", "report"], "left").select(
        "run_date", "report", "period_start", "period_end", F.coalesce("documents", F.lit(0)).alias("documents"),
        *[E.money(F.coalesce(c, F.lit(0))).alias(c) for c in sums])


SCHEDULED_REVENUE_REPORTS_SQL = """
WITH d AS (SELECT (DATE '2025-12-01' + i::INT)::DATE AS d FROM range(0, 151) r(i)),
w AS (SELECT d, isodow(d) AS wd, date_trunc('month', d)::DATE AS m,
        (SELECT count(*) FROM range(0, 31) r(i) WHERE date_trunc('month', d)::DATE + i::INT <= d
           AND isodow(date_trunc('month', d)::DATE + i::INT) <= 5) AS n FROM d),
r AS (SELECT d, 'monthly' AS report, (m - INTERVAL 1 MONTH)::DATE AS a, m - 1 AS b FROM w WHERE n = 3 AND wd <= 5
      UNION ALL SELECT d, 'thursday', m, d - 1 FROM w WHERE wd = 4
      UNION ALL SELECT d, 'friday', m, d FROM w WHERE wd = 5
      UNION ALL SELECT d, 'weekly', CASE wd WHEN 4 THEN d - 5 ELSE d - 7 END, d - 1 FROM w WHERE wd IN (4, 6)),
b AS (SELECT doc_date, CASE WHEN type_id IN (2, 4) THEN -1 ELSE 1 END AS s, subtotal, total_tax, total
      FROM billing_docs WHERE NOT is_deleted)
SELECT r.d AS run_date, r.report, r.a AS period_start, r.b AS period_end, count(b.doc_date) AS documents,
  coalesce(sum(s * subtotal), 0)::DECIMAL(18,2) AS net, coalesce(sum(s * total_tax), 0)::DECIMAL(18,2) AS vat,
  coalesce(sum(s * total), 0)::DECIMAL(18,2) AS gross
FROM r LEFT JOIN b ON b.doc_date BETWEEN r.a AND r.b GROUP BY ALL
"""


# ---------------------------------------------------------- weekly_sales_bulletin

def weekly_sales_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and sales per channel and ISO week beside the week before; weeks without sales show 0."""
    orders = Tables(spark, data_dir).sales_orders.filter(~F.col("is_deleted"))
    sold = orders.groupBy("channel_name", F.trunc("order_date", "week").alias("monday")).agg(
        F.count(F.lit(1)).alias("orders"), E.money(F.sum("total")).alias("gross"))
    # All later steps work on these sums: one row per channel and week.
    span = sold.agg(F.min("monday").alias("first"), F.max("monday").alias("last"))
    weeks = with_scalars(sold.select("channel_name").distinct(), span).select(
        "channel_name", F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("monday"))
    by_week = Window.partitionBy("channel_name").orderBy("monday")
    full = weeks.join(sold, ["channel_name", "monday"], "left").select(
        "channel_name", "monday", F.coalesce("orders", F.lit(0)).alias("orders"),
        E.money(F.coalesce("gross", F.lit(0))).alias("gross")
    ).withColumn("previous_gross", F.lag("gross").over(by_week))
    return full.select(
        "channel_name", E.iso_year_week("monday").alias("year_week"),
        F.date_format("monday", "dd/MM/yyyy").alias("week_start"), "orders", "gross", "previous_gross",
        (F.lit(100.0) * E.safe_ratio(F.col("gross") - F.col("previous_gross"), "previous_gross")).alias("change_pct"),
        E.euro_text("gross").alias("gross_text"))


WEEKLY_SALES_BULLETIN_SQL = """
WITH o AS (SELECT channel_name, date_trunc('week', order_date)::DATE AS m, total FROM sales_orders WHERE NOT is_deleted),
w AS (SELECT c.channel_name, (b.a + 7 * i::INT)::DATE AS m FROM (SELECT DISTINCT channel_name FROM o) c,
        (SELECT min(m) AS a, max(m) AS z FROM o) b, range(0, 60) r(i) WHERE b.a + 7 * i::INT <= b.z),
s AS (SELECT w.channel_name, w.m, count(o.m) AS orders, coalesce(sum(o.total), 0)::DECIMAL(18,2) AS gross
      FROM w LEFT JOIN o ON o.channel_name = w.channel_name AND o.m = w.m GROUP BY 1, 2),
p AS (SELECT s.*, q.gross AS pg FROM s LEFT JOIN s q ON q.channel_name = s.channel_name AND q.m = s.m - 7)
SELECT channel_name, (isoyear(m) * 100 + week(m))::INT AS year_week, strftime(m, '%d/%m/%Y') AS week_start, orders, gross,
  pg AS previous_gross, CASE WHEN pg > 0 THEN 100.0 * (gross - pg)::DOUBLE / pg::DOUBLE END AS change_pct,
  translate(format('{:,.2f}', gross::DOUBLE), ',.', '.,') || ' €' AS gross_text FROM p
"""
