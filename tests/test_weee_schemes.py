"""National e-waste schemes on small products."""

import datetime as dt
from types import SimpleNamespace

import pytest

from storeledger.plans.compliance import declaration_of, declaration_sql, national_category, weee_declaration, weee_screened
from tests.oracle import compare, duck

# name, longest side in metres, weight in grams -> in_scope, powered, large, DE, IT, ES
PRODUCTS = [
    ("Climatizzatore portatile", 0.4, None, True, False, False, 1, 1, 1),
    ("Monitor 24 pollici", 0.6, None, True, False, True, 2, None, None),
    ("Lampada da terra", 1.5, None, True, False, True, 3, 2, 3),
    ("Lampada da tavola", 0.3, None, True, False, False, 3, 5, 5),
    ("Power bank al litio", 0.1, None, True, False, False, 6, 6, 6),
    ("Power bank", 0.1, None, True, False, False, None, None, None),
    ("Rasoio", 0.2, None, True, False, False, 5, 4, 5),
    ("Rasoio", 0.7, None, True, False, True, 4, 3, 4),
    ("Stufa", 0.0, 12000, True, False, True, 4, 3, 4),
    ("Stufa", 0.0, None, True, False, False, 5, 5, 5),
    ("Copertura per stufa", 1.0, None, False, False, True, None, None, None),
    ("Sedia in legno", 0.9, None, False, False, True, None, None, None),
    ("Poltrona relax elettrica", 0.9, None, True, True, True, 4, 3, 4),
    ("Elettrica poltrona", 0.9, None, True, False, True, None, None, None),
    ("Valigetta trucco con led", 0.4, None, True, True, False, 5, 5, 5),
]


@pytest.fixture(scope="module")
def screened(spark):
    rows = [(i, f"S{i}", p[0], p[1], None, 0.0, p[2]) for i, p in enumerate(PRODUCTS)]
    schema = "id long, sku string, name string, long_side double, short_side double, height double, unit_weight_g int"
    out = weee_screened(spark.createDataFrame(rows, schema)).select(
        "id", "in_scope", "powered", "large", *[national_category(c).alias(c) for c in ("DE", "IT", "ES")])
    return {r.id: tuple(r)[1:] for r in out.collect()}


@pytest.mark.parametrize("i", range(len(PRODUCTS)), ids=lambda i: f"{i}-{PRODUCTS[i][0]}")
def test_scope_and_categories(screened, i):
    assert screened[i] == PRODUCTS[i][3:]


@pytest.mark.parametrize("country", ["Germany", "Italy", "Spain"])
def test_declaration_matches_sql(spark, sf_mid, country):
    rows, problems = compare(weee_declaration(spark, sf_mid, country), duck(sf_mid), declaration_sql(country))
    assert not problems, "\n".join(problems)


def test_declarations_follow_their_national_scheme(spark):
    products = spark.createDataFrame(
        [(1, "A", "Valigetta trucco con led", None, True, False), (2, "B", "Copertura per stufa", "X", True, False),
         (3, "C", "Lampada da terra", "X", False, False), (4, "D", "Rasoio", "X", False, True)],
        "id long, sku string, name string, brand string, is_active boolean, is_deleted boolean").selectExpr(
        "*", "1.0D long_side", "0.0D short_side", "0.0D height", "2000 unit_weight_g")
    day = dt.date(2026, 2, 1)
    orders = spark.createDataFrame([(1, "PS", "Deutschland", day, "05", False), (2, "PS", "Italia", day, "05", False)],
                                   "id long, source_srv string, delivery_country string, order_date date, state string, is_deleted boolean")
    lines = spark.createDataFrame([(o, p, 3, 10.0, False) for o in (1, 2) for p in (1, 2, 3, 4)],
                                  "order_id long, product_id long, qty int, total_price double, is_deleted boolean")
    docs = spark.createDataFrame([], "id long, order_id long, type_id int, doc_date date, is_deleted boolean")
    credited = spark.createDataFrame([], "document_id long, product_id long, qty int, gross double, is_deleted boolean")
    tables = SimpleNamespace(products=products, sales_orders=orders, order_lines=lines, billing_docs=docs, billing_lines=credited)
    found = {c: sorted((r.id, r.category, r.brand) for r in declaration_of(tables, c).collect()) for c in ("Germany", "Italy")}
    assert found == {"Germany": [(1, 4, None), (3, 3, "X"), (4, 4, "X")], "Italy": [(1, 3, None)]}
    named = declaration_of(tables, "Germany", translations={"Rasoio": "Razor"}, default_brand="House brand").collect()
    assert {r.id: (r.name, r.brand) for r in named} == {1: ("Valigetta trucco con led", "House brand"), 3: ("Lampada da terra", "X"), 4: ("Razor", "X")}
