"""Exports in the form in which other systems deliver them. All records are made up, broken ones included."""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest

from storeledger.sources import exports

ODD = 'É "x"\\n \\ \t\r\n {"a": 1} 🙂 '


def folder_with(**files):
    folder = tempfile.mkdtemp(prefix="exports-")
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return folder


def ad_record(**changes):
    record = {"customer": {"name": " Shop ", "market": "IT", "currency": "EUR"}, "campaign": {"id": 9007199254740993, "name": ODD, "status": ""},
              "segments": {"date": "2026-04-01", "item_key": "0012"}, "metrics": {"clicks": "7", "impressions": 80, "cost_micros": 1, "conversions": 0.1, "conversion_value": 12345678901234.5678}}
    return record | changes


def test_nested_records(spark):
    whole, later = json.dumps(ad_record()), json.dumps(dict(reversed(ad_record(unknown=[1]).items())), ensure_ascii=False)
    whole = whole.replace("12345678901234.568", "12345678901234.5678")
    unread = json.dumps(ad_record(metrics={"clicks": "many"}))
    folder, aside = folder_with(a=f"{whole}\n{whole[:90]}\n\n{later}\n", b=f"{unread}\n[1]"), tempfile.mkdtemp(prefix="aside-")
    rows = exports.import_export(exports.read_records(spark, folder, exports.AD_ITEMS), aside).collect()
    assert len(rows) == 2
    assert {(r["campaign_id"], r["campaign_name"], r["campaign_status"], r["item_key"], r["title"], r["clicks"], r["account_name"]) for r in rows} == {(9007199254740993, ODD, "", "0012", None, 7, " Shop ")}
    assert Decimal("12345678901234.5678") in {r["conversion_value"] for r in rows} and {r["report_date"] for r in rows} == {dt.date(2026, 4, 1)}
    assert {r[0] for r in spark.read.parquet(aside).collect()} == {whole[:90], unread, "[1]"}


def test_pages_of_tickets(spark):
    thread = {"thread_id": 5, "created_at": "2026-03-29T02:30:00.123456", "direction": "in", "content": ODD * 1000}
    ticket = {"id": 1, "order_number": " 007 ", "created_at": "2026-03-29T02:30:00.123456", "subject": "", "threads": [thread, thread]}
    pages = {"a": [ticket, {"id": 2, "threads": []}], "b": [], "c": [{"id": "none"}, {"id": 3, "email": None}]}
    files = {name: json.dumps({"data": data, "more": False}, indent=2) for name, data in pages.items()}
    folder, aside = folder_with(**files, d=files["a"][:300]), tempfile.mkdtemp(prefix="aside-")
    rows = {r["id"]: r for r in exports.import_export(exports.read_records(spark, folder, exports.TICKETS, pages="data"), aside).collect()}
    assert sorted(rows) == [1, 2, 3] and rows[2]["threads"] == [] and rows[3]["threads"] is None and rows[3]["email"] is None
    moment = dt.datetime(2026, 3, 29, 2, 30, 0, 123456)
    assert (rows[1]["order_number"], rows[1]["created_at"], rows[1]["subject"], rows[1]["modified_at"]) == (" 007 ", moment, "", None)
    assert [tuple(t) for t in rows[1]["threads"]] == [(5, moment, "in", ODD * 1000)] * 2
    assert spark.read.parquet(aside).count() == 2


@pytest.mark.parametrize("turned", [False, True])
def test_reports_of_bare_lists(spark, turned):
    lists = [(["20260401", " Italy"], ["12", "15", "99.5000"]), (["20260401", ""], ["1", "1", "0"]), (["2026", "x"], ["1", "1", "0"]), (["20260402", "x"], ["1", "0"]),
             (["20260402", None], ["1", "1", "0"]), (["20260402", "x"], ["1", "one", "0"])]
    step = -1 if turned else 1
    text = "\n".join(json.dumps({"dimension_values": d[::step], "metric_values": m[::step]}) for d, m in lists) + '\n{"metric_values": ["1"]}\nnot a record'
    aside = tempfile.mkdtemp(prefix="aside-")
    found = exports.read_report(spark, folder_with(report=text), exports.TRAFFIC_DIMENSIONS[::step], exports.TRAFFIC_METRICS[::step])
    rows = exports.import_export(found, aside).select("date", "country", "users", "sessions", "revenue").collect()
    assert sorted(tuple(r) for r in rows) == [(dt.date(2026, 4, 1), "", 1, 1, Decimal(0)), (dt.date(2026, 4, 1), " Italy", 12, 15, Decimal("99.5"))]
    assert spark.read.parquet(aside).count() == 6


def test_dump_is_read_by_several_tasks(spark):
    columns = (("id", "long"), ("note", "string"), ("price", "decimal(18,4)"))
    notes = ["plain", "", ' "quoted', "NULL", "a\\tb\\nc\\r", "\\\\t \\\\\\\\n \\\\\\t", "É "]
    wanted = ["plain", "", ' "quoted', None, "a\tb\nc\r", "\\t \\\\n \\\t", "É "]
    lines = [f"{i}.5000\textra\t{i}\t{notes[i % 7]}" for i in range(50_000)]
    broken = ["1.0\tshort\t7", "1\tx\t8\ttoo\tlong", "x\tx\t9\tno price"]
    folder, aside = folder_with(dump="\n".join(["price\tother\tid\tnote", *lines, *broken]) + "\n"), tempfile.mkdtemp(prefix="aside-")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        found = exports.read_dump(spark, folder, columns)
        assert found.rdd.getNumPartitions() > 3
        rows = {r["id"]: (r["note"], r["price"]) for r in exports.import_export(found, aside).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == {i: (wanted[i % 7], Decimal(f"{i}.5")) for i in range(50_000)}
    assert {r[0] for r in spark.read.parquet(aside).collect()} == set(broken)


def test_dump_without_a_declared_column(spark):
    with pytest.raises(ValueError, match="price"):
        exports.read_dump(spark, folder_with(dump="id\tnote\n1\tx\n"), (("id", "long"), ("price", "long")))
