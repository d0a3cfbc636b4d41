"""Supplier invoices against price lists that replace each other. All invoices, codes and prices are made up."""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest

from storeledger.plans.catalog import check_supplier_invoices, storefront_stock_of

JAN, FEB, MAR, APR = (dt.date(2026, month, 1) for month in range(1, 5))


@pytest.fixture(scope="module")
def tables(spark):
    frame = spark.createDataFrame
    prices = [(1, 1, JAN, False, 10, "5.00", "EUR", False), (2, 1, JAN, False, 11, "7.00", "EUR", False),
              (3, 1, MAR, False, 10, "6.00", "EUR", False), (4, 1, MAR, False, 10, "6.50", "EUR", False), (5, 1, MAR, False, 11, "1.00", "EUR", True),
              (6, 1, APR, True, 10, "9.00", "EUR", False), (7, 2, JAN, False, 10, "4.00", "USD", False)]
    return SimpleNamespace(
        products=frame([(10, "TV0001"), (11, "MT0002")], "id long, sku string"),
        supplier_prices=frame([(*p[:5], Decimal(p[5]), *p[6:]) for p in prices], "id long, supplier_id long, list_date date, list_is_deleted boolean, "
                              "product_id long, net_price decimal(18,4), currency string, is_deleted boolean"),
        sales_orders=frame([(1, dt.date(2026, 4, 14), False), (2, dt.date(2026, 4, 1), False), (3, dt.date(2026, 4, 15), True)], "id long, order_date date, is_deleted boolean"),
        order_lines=frame([(1, 10, 3, False), (1, 10, 4, False), (2, 10, 50, False), (3, 10, 9, False), (1, 10, 1, True)], "order_id long, product_id long, qty long, is_deleted boolean"))


def invoices(spark, rows):
    full = [(i, s, "INV", day, sku, 2, Decimal(price), currency) for i, (s, day, sku, price, currency) in enumerate(rows)]
    return spark.createDataFrame(full, "id long, supplier_id long, invoice_number string, invoice_date date, sku string, qty long, unit_price decimal(18,4), currency string")


def test_price_lists_in_force(spark, tables):
    april = dt.date(2026, 4, 15)
    rows = [(1, FEB, "TV0001", "5.50", "EUR"), (1, MAR, " tv 0001 ", "6.50", "EUR"), (1, april, "TV0001", "6.00", "EUR"), (1, april, "mt0002", "7.00", "EUR"),
            (1, dt.date(2025, 12, 1), "TV0001", "5.00", "EUR"), (2, april, "TV0001", "4.00", "EUR"), (1, april, "ART-7", "8.00", "EUR"), (1, april, None, "1.00", "EUR"),
            (3, april, "TV0001", "1.00", "EUR")]
    found = {r["id"]: r for r in check_supplier_invoices(tables, invoices(spark, rows)).collect()}
    assert [found[i]["finding"] for i in range(len(rows))] == ["above the list", "as listed", "below the list", "not on the list", "not on the list", "other currency",
                                                              "unknown article", "no article", "not on the list"]
    assert (found[0]["price_diff"], found[0]["total_diff"], found[2]["price_diff"]) == (Decimal("0.5"), Decimal("1"), Decimal("-0.5"))
    assert (found[2]["sold_qty"], found[3]["sold_qty"], found[0]["sold_qty"]) == (7, 0, 0)
    codes = spark.createDataFrame([(1, "art-7", 11), (2, "ART-7", 10)], "supplier_id long, sku string, product_id long")
    assert {r["id"]: r["product_id"] for r in check_supplier_invoices(tables, invoices(spark, rows), codes).collect()}[6] == 11


def test_fixed_period(spark, tables):
    rows = [(1, FEB, "TV0001", "5.50", "EUR")] * 2
    found = check_supplier_invoices(tables, invoices(spark, rows), start=APR, end=dt.date(2026, 4, 30)).collect()
    assert [r["sold_qty"] for r in found] == [57, 57]


def test_stock_of_skus_that_products_share(spark):
    rows = [("A", 1, 0, 9, True, False), ("a", 2, 5, 2, True, False), ("a", 3, 6, 4, False, False), ("B", 4, 0, -3, True, False), ("b", 5, 7, 8, False, False),
            ("C", 6, 0, 1, False, False), ("D", 7, 0, None, True, False), (" ", 8, 0, 1, True, False), ("A", 9, 9, 99, True, True)]
    products = spark.createDataFrame(rows, "sku string, id long, shop_variant_id long, shop_stock long, is_active boolean, is_deleted boolean")
    assert {tuple(r) for r in storefront_stock_of(products).collect()} == {("A", 15, 2), ("B", 5, -3), ("C", 1, None)}
