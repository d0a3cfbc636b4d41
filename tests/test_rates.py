"""Shipping costs by rate cards. All cards, orders and parcels are made up."""

import duckdb

from storeledger.plans.rates import SHIPPING_COST_COVERAGE_SQL, shipping_cost_coverage
from tests.oracle import compare, duck

CARDS, PARCELS = 400, 3000

# Every card and parcel is of one carrier and, but for a few, of one country. Cards have bands of their own widths, some of them endless, repeated
# at another price or without a price. Some parcels are weightless, on the border of a band, too heavy, or older than all cards.
TABLES = {
    "rate_cards": f"""
        SELECT i AS id, 'country' AS kind, i AS rate_id, 'Carrier' AS carrier, DATE '2026-01-10' + (i * 37 % 90)::INT AS valid_from, NULL::BIGINT AS up_to_kg,
          NULL::DECIMAL(18,4) AS price, if(i % 50 = 0, 2, 1)::BIGINT AS country_id FROM range({CARDS}) t(i)
        UNION ALL SELECT {CARDS} + i * 10 + b, 'price', i, 'Carrier', DATE '2026-01-10' + (i * 37 % 90)::INT,
          CASE WHEN b < 6 THEN (b // 2 * 2 + 1) * (i % 7 + 1) WHEN i % 100 = 3 THEN NULL ELSE 50 + i % 9 END,
          CASE WHEN (i + b) % 11 > 0 THEN (1000 - i + i * b * 7919 % 997) / 10 END, NULL FROM range({CARDS}) t(i), range(7) u(b)""",
    "shipments": f"""
        SELECT i AS id, i // 2 AS order_id, 'P' || i AS number, 'sku' || i AS sku, 'Carrier' AS carrier, DATE '2026-01-05' + (i * 13 % 100)::INT AS ship_date,
          false AS is_deleted FROM range({PARCELS}) t(i)""",
    "order_lines": f"""
        SELECT i // 2 AS order_id, 'SKU' || i AS sku, 1::BIGINT AS qty, if(i % 10 = 9, 'C', 'V') AS line_type, 5::DECIMAL(18,4) AS total_price,
          false AS is_deleted FROM range({PARCELS}) t(i)""",
    "products": f"SELECT i AS id, 'Sku' || i AS sku, if(i % 3 = 0, i % 70 * 1000, i * 7919 % 70000)::DOUBLE AS unit_weight_g FROM range({PARCELS}) t(i)",
    "sales_orders": f"SELECT i AS id, if(i % 40 = 0, NULL, if(i % 40 = 1, 2, 1))::BIGINT AS delivery_country_id FROM range({PARCELS} // 2) t(i)",
}


def most_rows(step) -> int:
    """The most rows that any step of an executed plan handed on."""
    kind, children, rows = step.getClass().getSimpleName(), step.children(), step.metrics().get("numOutputRows")
    inner = [step.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [step.plan()] if kind.endswith("QueryStageExec") else []
    return max([rows.get().value() if rows.isDefined() else 0, *map(most_rows, [*inner, *(children.apply(i) for i in range(children.size()))])])


def test_parcels_do_not_meet_every_card_of_their_carrier(spark, tmp_path):
    for name, rows in TABLES.items():
        duckdb.sql(f"COPY ({rows}) TO '{tmp_path}/{name}.parquet' (FORMAT parquet)")
    found = shipping_cost_coverage(spark, str(tmp_path))
    count, problems = compare(found, duck(str(tmp_path)), SHIPPING_COST_COVERAGE_SQL)
    assert not problems, "\n".join(problems)
    assert count == PARCELS // 2 and 0 < found.filter("cost IS NULL").count() < count / 2
    assert PARCELS <= most_rows(found._jdf.queryExecution().executedPlan()) < CARDS * PARCELS / 10
