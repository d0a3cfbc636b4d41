"""Business rules checked on small rows built by the tests, odd cases included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storeledger.functions import codes
from storeledger.plans.catalog import parse_day_first, shop_price
from storeledger.plans.logistics import nth_business_day


def test_business_day_deadline_skips_weekend_and_holiday(spark):
    df = spark.createDataFrame([(dt.date(2026, 4, 2), 3), (dt.date(2026, 4, 3), 1), (dt.date(2026, 4, 4), 1)],
                               "ship date, n int")
    got = [r[0] for r in df.select(nth_business_day("ship", "n", codes.DEFAULT_HOLIDAYS)).collect()]
    # Thursday + 3 skips the weekend and Easter Monday; Friday + 1 and Saturday + 1 land on Tuesday.
    assert got == [dt.date(2026, 4, 8), dt.date(2026, 4, 7), dt.date(2026, 4, 7)]


def test_shop_price_examples(spark):
    rows = [(Decimal("100"), Decimal("10"), Decimal("0.1"), "percentage"),
            (Decimal("100"), Decimal("10"), Decimal("10"), "amount"),
            (Decimal("100"), Decimal("10"), None, None),
            (None, Decimal("10"), None, None)]
    df = spark.createDataFrame(rows, "shop_base_price decimal(18,4), variant_price_impact decimal(18,4), "
                                     "reduction decimal(18,4), reduction_type string")
    got = [r[0] for r in df.select((shop_price() * F.lit(Decimal("1.22"))).cast("decimal(18,2)")).collect()]
    assert got == [Decimal("120.78"), Decimal("122.00"), Decimal("134.20"), None]


def test_day_first_dates(spark):
    df = spark.createDataFrame([("3/4/2026",), (" 03/04/2026 ",), ("31/02/2026",), ("da definire",), (None,),
                                ("2026-04-03",)], "t string")
    got = [r[0] for r in df.select(parse_day_first("t")).collect()]
    assert got == [dt.date(2026, 4, 3), dt.date(2026, 4, 3), None, None, None, None]


def test_timeline_gaps_match_brute_force(spark):
    import random

    from storeledger.plans.helpdesk import timeline_gaps

    rnd = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(400):
        # Made-up event times with clustered bursts, quiet spells and exact ties.
        hours = rnd.choice([rnd.uniform(0, 2000), rnd.uniform(500, 520), 1000.0])
        rows.append((i, base + dt.timedelta(hours=hours)))
    df = spark.createDataFrame(rows, "id long, created_at timestamp_ntz")
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    for gap in (0.5, 6, 48):
        want = {(a[0], b[0]) for a, b in zip(ordered, ordered[1:])
                if (b[1] - a[1]).total_seconds() / 3600 >= gap}
        got = {(r["before_id"], r["after_id"]) for r in timeline_gaps(df, "created_at", "id", gap).collect()}
        assert got == want, gap


def test_customs_rules_first_hit_wins(spark):
    from storeledger.plans.compliance import customs_rule, customs_text

    rows = [("Base ombrellone 25 kg", None), ("Tavolo in legno di acacia", None), ("Base marmo", "<p>Quadrata</p>"),
            ("Sedia", "<p>Struttura in <br />teak</p>"), ("Vaso", None), ("Fioriera in legno grande", None)]
    df = spark.createDataFrame(rows, "name string, description_html string")
    got = [(r[0], r[1]) for r in df.select(customs_rule(customs_text()).alias("r")).select("r.code", "r.unit").collect()]
    assert got == [("66011000", 1), ("94036010", 0), ("68029990", 0), ("94036010", 0), ("94032080", 0),
                   ("44219999", 0)]


def test_one_large_group_is_numbered_by_several_tasks(spark):
    from storeledger.operators.relational import numbered

    rows = [("large", i % 7, i) for i in range(5000)] + [("small", 1, 1), ("small", 0, 2), (None, 3, 3)]
    df = spark.createDataFrame(rows, "kind string, brand long, id long").repartition(5)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = numbered(df, "kind", ["brand", "id"], "entry")
        assert out.groupBy("kind").agg({"entry": "max"}).count() == 3
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    want = {}
    for kind in ("large", "small", None):
        for n, row in enumerate(sorted((r for r in rows if r[0] == kind), key=lambda r: r[1:]), 1):
            want[row] = n
    assert {tuple(r[:3]): r[3] for r in out.collect()} == want
