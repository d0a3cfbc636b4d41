"""Restart and re-run guarantees of the streaming and landing jobs, on rows built by the tests."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeledger.sources.streams import ORDER_SCHEMA
from storeledger.sources.streams import WEB_HIT_SCHEMA
from storeledger.streaming.intraday import daily_revenue_batch, stream_ad_incidence, stream_daily_revenue, stream_silent_channels
from storeledger.streaming.landing import ORDER_COLUMNS, OrderTable, land_web_hits, read_web_hits_table, upsert_imports


def _order(i, imported, state="10", total="100.00", deleted=False, country="Italia", channel=2):
    ts = dt.datetime(2026, 1, 1) + dt.timedelta(days=imported)
    return (i, f"7{i:011d}", channel, f"ch{channel}", channel != 4 and channel <= 3, dt.date(2026, 1, 1) + dt.timedelta(days=i % 5),
            ts, ts, state, "10", "1", "00", country, Decimal(total), Decimal("0.00"), deleted)


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*ORDER_COLUMNS).collect())


def test_upsert_resume_and_rerun_match_one_shot(spark):
    # Made-up imports: id 1 re-imported twice, id 2 deleted later, id 3 imported twice at the same time.
    rows = [_order(1, 0), _order(2, 3), _order(3, 5), _order(3, 5), _order(1, 40, state="99"),
            _order(2, 70, deleted=True), _order(4, 71, total="5.50"), _order(1, 95, state="90", total="120.00")]
    orders = _orders(spark, rows)
    want = _rows(orders.groupBy("id").agg(F.max_by(F.struct(*ORDER_COLUMNS), "imported_at").alias("r")).select("r.*"))

    one = OrderTable(spark, tempfile.mkdtemp(prefix="upsert-one-"), ids_per_range=2)
    upsert_imports(spark, orders, one, dt.timedelta(days=30))
    assert _rows(one.read()) == want

    stopped = OrderTable(spark, tempfile.mkdtemp(prefix="upsert-stop-"), ids_per_range=2)
    assert upsert_imports(spark, orders, stopped, dt.timedelta(days=30), max_batches=2) == 2
    assert _rows(stopped.read()) != want
    assert upsert_imports(spark, orders, stopped, dt.timedelta(days=30)) > 0
    assert _rows(stopped.read()) == want
    # Running again after everything is committed applies nothing and changes nothing.
    assert upsert_imports(spark, orders, stopped, dt.timedelta(days=30)) == 0
    assert _rows(stopped.read()) == want

    short = OrderTable(spark, tempfile.mkdtemp(prefix="upsert-short-"), ids_per_range=1000)
    upsert_imports(spark, orders, short, dt.timedelta(days=10))
    assert _rows(short.read()) == want


def test_revenue_stream_restart_does_not_double_count(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    folder = os.path.join(root, "sales_orders.parquet")
    first = [_order(i, i, country=c) for i, c in zip(range(1, 41), ["Italia", "germany ", None, "Spagna"] * 10)]
    second = [_order(i, 50 + i, channel=4, total="9.99") for i in range(41, 61)] + first[:5]
    _orders(spark, first).coalesce(1).write.mode("append").parquet(folder)
    stream_daily_revenue(spark, root, f"{root}/job")
    _orders(spark, second).coalesce(1).write.mode("append").parquet(folder)
    got = sorted(tuple(r) for r in stream_daily_revenue(spark, root, f"{root}/job").collect())
    want = sorted(tuple(r) for r in daily_revenue_batch(_orders(spark, first + second)).collect())
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert all(abs(g[4] - w[4]) < 1e-6 for g, w in zip(got, want))


def test_imports_that_split_a_batch_window_are_all_kept(spark):
    rows = [_order(i, i // 3) for i in range(1, 60)] + [_order(5, 12, state="99")]
    orders = _orders(spark, rows)
    whole, parts = (OrderTable(spark, tempfile.mkdtemp(prefix="upsert-"), ids_per_range=10) for _ in range(2))
    upsert_imports(spark, orders, whole)
    for seen in (rows[:20], rows[:31], rows):
        upsert_imports(spark, _orders(spark, seen), parts)
    assert _rows(parts.read()) == _rows(whole.read()) and parts.read().count() == 59


def test_hits_that_arrive_a_month_late_land_once(spark, sf_small):
    hits = spark.read.schema(WEB_HIT_SCHEMA).parquet(f"{sf_small}/web_hits.parquet")
    root = tempfile.mkdtemp(prefix="hits-")
    table, checkpoint = f"{root}/table", f"{root}/checkpoint"
    late = F.col("received_at") < F.lit("2026-03-01").cast("timestamp_ntz")
    for part in (hits.filter(~late), hits.filter(late), hits.filter(late).limit(50)):
        part.coalesce(1).write.mode("append").parquet(f"{root}/web_hits.parquet")
        land_web_hits(spark, root, table, checkpoint)
    landed = read_web_hits_table(spark, table)
    assert landed.count() == landed.select("id").distinct().count() == hits.select("id").distinct().count()


@pytest.mark.parametrize("job", [stream_daily_revenue, stream_ad_incidence, stream_silent_channels])
def test_rows_that_arrive_a_month_late_count_once_after_a_restart(spark, sf_small, job):
    root = tempfile.mkdtemp(prefix="late-")
    cut = dt.date(2026, 3, 1)
    for late in (False, True, True):  # recent days first, then the older ones, twice
        for table, day in (("sales_orders", "order_date"), ("ad_items", "report_date")):
            rows = spark.read.parquet(f"{sf_small}/{table}.parquet")
            rows.filter((F.col(day) < cut) == late).coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")
        report = job(spark, root, f"{root}/job")
    columns = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in report.dtypes]
    got, want = (sorted(map(str, df.select(*columns).collect())) for df in (report, job(spark, sf_small)))
    assert got == want
