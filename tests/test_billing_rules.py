"""Billing audits, statement landing and blocked orders on small made-up tables."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from storeledger.plans.billing import unreissued_reversals, vat_only_refunds
from storeledger.plans.logistics import blocked_orders
from storeledger.sources.statements import read_quarantine, read_typed_statements, write_statements


def _table(spark, folder, name, source, rows):
    """Rows with the stored table's layout; columns that a row does not name are null."""
    schema = spark.read.parquet(f"{source}/{name}.parquet").schema
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")


def test_reversals_followed_by_a_new_document_are_left_out(spark, sf_small):
    day, folder = dt.date(2026, 2, 3), tempfile.mkdtemp(prefix="billing-")
    documents = [(5, 1, 2, day), (4, 1, 1, day), (15, 2, 4, day), (16, 2, 3, day), (25, 3, 2, day), (26, 3, 1, day + dt.timedelta(days=1)), (35, 4, 2, day), (45, 5, 2, dt.date(2025, 12, 31))]
    _table(spark, folder, "billing_docs", sf_small, [{"id": i, "order_id": o, "type_id": t, "doc_date": d, "total": Decimal(9)} for i, o, t, d in documents])
    _table(spark, folder, "sales_orders", sf_small, [{"id": o, "total_refunded": Decimal(7 if o == 4 else 0)} for o in range(1, 6)])
    assert [r["id"] for r in unreissued_reversals(spark, folder).collect()] == [5]


def test_refunds_that_close_the_invoicing_gap(spark, sf_small):
    day, folder = dt.date(2026, 2, 3), tempfile.mkdtemp(prefix="refunds-")
    amounts = {1: (122, 100, 22), 2: (122, 100, 21), 3: (122, 100, 22), 4: (100, 100, 0)}
    _table(spark, folder, "sales_orders", sf_small, [{"id": i, "order_date": day, "total": Decimal(a), "total_invoiced": Decimal(b), "total_refunded": Decimal(c)} for i, (a, b, c) in amounts.items()])
    _table(spark, folder, "billing_docs", sf_small, [{"id": 1, "order_id": 3, "type_id": 4}, {"id": 2, "order_id": 1, "type_id": 1}])
    assert [(r["id"], r["gap"]) for r in vat_only_refunds(spark, folder).collect()] == [(1, Decimal("0.00"))]


def test_unpaid_orders_without_payment_method_are_blocked(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="blocked-")
    methods = {1: None, 2: "bonifico", 3: "carta"}
    _table(spark, folder, "sales_orders", sf_small, [{"id": i, "order_date": dt.date(2026, 4, 20), "state": "20", "shipping_state": "10", "payment_state": "00", "payment_method": m} for i, m in methods.items()])
    for name in ("shipments", "order_lines", "products"):
        _table(spark, folder, name, sf_small, [])
    assert sorted(r["id"] for r in blocked_orders(spark, folder).collect()) == [1, 3]


def test_statement_files_of_one_month_survive_each_other(spark, sf_small):
    lines = spark.read.parquet(os.path.join(sf_small, "payment_statements.parquet")).filter("source = 'card'").limit(20)
    columns = lines.columns
    one, other = (lines.selectExpr(f"'{name}' AS file_name", *columns[1:]) for name in ("a b.csv", "0012"))
    root = tempfile.mkdtemp(prefix="statements-")
    for part in (one, other, one):
        write_statements(part, f"{root}/typed", f"{root}/quarantine")
    landed = read_typed_statements(spark, f"{root}/typed")
    assert {r["file_name"] for r in landed.collect()} == {"a b.csv", "0012"}
    assert landed.count() == 2 * lines.select("row_no").distinct().count()


def test_a_corrected_statement_file_replaces_all_its_rows(spark, sf_small):
    # Made-up lines: one moves to the next month, one becomes readable, one becomes unreadable, one is gone.
    line = "file_name string, row_no long, source string, txn_code string, row_type string, order_ref string, amount_text string, fee_text string, " \
           "booked_text string, payer_name string, payer_email string, description string"
    def lines(*rows):
        return spark.createDataFrame([("a.csv", n, "paylater", None, "SALE", None, amount, None, day, None, None, None) for n, amount, day in rows], line)

    root = tempfile.mkdtemp(prefix="corrected-")
    write_statements(lines((1, "5.00", "2026-03-31"), (2, "?", "2026-03-31"), (3, "7.00", "2026-03-30"), (4, "8.00", "2026-03-30")), f"{root}/typed", f"{root}/aside")
    write_statements(lines((1, "5.00", "2026-04-01"), (2, "6.00", "2026-04-01"), (3, "x", "2026-03-30")), f"{root}/typed", f"{root}/aside")
    assert {(r["row_no"], str(r["booked_date"])) for r in read_typed_statements(spark, f"{root}/typed").collect()} == {(1, "2026-04-01"), (2, "2026-04-01")}
    assert [r["row_no"] for r in read_quarantine(spark, f"{root}/aside").collect()] == [3]
    write_statements(lines((1, "?", "?")), f"{root}/typed", f"{root}/aside")
    assert read_typed_statements(spark, f"{root}/typed").count() == 0
