"""Compliance: customs tariff codes and e-waste classification, register and declaration.

Keyword rules are data (``codes.CUSTOMS_RULES``, ``codes.WEEE_RULES``) turned
into one CASE expression, so classification is a projection over the product
table. Sales and credited lines are summed per product before they meet the
classified products; a declaration never pairs lines with each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codes
from ..functions import expressions as E
from ..functions import sql as S
from ..operators.relational import numbered
from ..session import delivers, written
from ..sources.tables import Tables

YEAR_START = dt.date(2026, 1, 1)
DECLARATION_COUNTRY = "Italy"
DECLARATION_PERIOD = (dt.date(2026, 1, 1), dt.date(2026, 3, 31))


def _live(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_deleted"))


def _any(text: Column, words: list[str]) -> Column:
    return E.any_of([text.contains(w) for w in words])


# ------------------------------------------------------------------ customs_codes

def customs_text(name="name", description="description_html") -> Column:
    """Upper-cased name; short names are completed with the description's plain text."""
    desc = F.coalesce(E.col_(description), F.lit(""))
    desc = F.replace(desc, F.lit("<p>"), F.lit(""))
    desc = F.replace(F.replace(desc, F.lit("</p>"), F.lit(" ")), F.lit("<br />"), F.lit(" "))
    n = E.col_(name)
    text = F.when(F.length(n) < codes.SHORT_NAME_CHARS, F.trim(F.concat(n, F.lit(" "), desc))).otherwise(n)
    return F.upper(text)


def customs_rule(text: Column) -> Column:
    """struct(code, unit) of the first matching customs rule."""
    expr = None
    for code, unit, groups in codes.CUSTOMS_RULES:
        cond = _all(text, groups)
        value = F.struct(F.lit(code).alias("code"), F.lit(unit).alias("unit"))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.struct(F.lit(codes.DEFAULT_CUSTOMS_CODE).alias("code"), F.lit(0).alias("unit")))


def _all(text: Column, groups: list[list[str]]) -> Column:
    cond = None
    for g in groups:
        c = _any(text, g)
        cond = c if cond is None else cond & c
    return cond


def write_customs_items(df: DataFrame, path: str) -> None:
    """The item list enriched with customs code and unit flag, one CSV file set with header."""
    df.orderBy("id").write.mode("overwrite").option("header", True).csv(path)


@delivers(write_customs_items)
def customs_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customs tariff code and additional-unit flag of every live product."""
    p = _live(Tables(spark, data_dir).products).withColumn("rule", customs_rule(customs_text()))
    return p.select("id", "sku", "name", F.col("rule.code").alias("customs_code"),
                    F.col("rule.unit").cast("int").alias("unit_flag"))


def _customs_sql() -> str:
    text = ("upper(CASE WHEN length(name) < 15 THEN trim(name || ' ' || replace(replace(replace(coalesce("
            "description_html, ''), '<p>', ''), '</p>', ' '), '<br />', ' ')) ELSE name END)")
    whens = []
    for code, unit, groups in codes.CUSTOMS_RULES:
        cond = " AND ".join("(" + " OR ".join(f"contains(x, '{w}')" for w in g) + ")" for g in groups)
        whens.append(f"WHEN {cond} THEN '{code}'")
    first = codes.CUSTOMS_RULES[0]
    unit_cond = " OR ".join(f"contains(x, '{w}')" for w in first[2][0])
    return (f"SELECT id, sku, name, CASE {' '.join(whens)} ELSE '{codes.DEFAULT_CUSTOMS_CODE}' END AS customs_code, "
            f"(CASE WHEN {unit_cond} THEN 1 ELSE 0 END)::INT AS unit_flag "
            f"FROM (SELECT *, {text} AS x FROM products WHERE NOT is_deleted)")


CUSTOMS_CODES_SQL = _customs_sql()


# ------------------------------------------------------------------ weee_classify

def max_side(long="long_side", short="short_side", height="height") -> Column:
    return F.greatest(*[F.coalesce(E.col_(c), F.lit(0.0)) for c in (long, short, height)])


def weee_category(name="name", side="max_side_m") -> Column:
    """Generic e-waste category of a product name and longest side (null when none applies)."""
    text = F.lower(E.col_(name))
    large = E.col_(side) > F.lit(codes.LARGE_SIDE_M)
    expr = None
    for category, size, words in codes.WEEE_RULES:
        cond = _any(text, words)
        if size is True:
            cond = large & cond
        elif size is False:
            cond = ~large & cond
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr


def classified_products(products: DataFrame) -> DataFrame:
    p = _live(products).filter(F.col("is_active")).withColumn("max_side_m", max_side())
    return p.select("id", "sku", "name", "brand", "max_side_m",
                    weee_category().cast("int").alias("category"),
                    (F.col("unit_weight_g") / F.lit(1000.0)).alias("unit_kg"))


def weee_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic e-waste category of every active product."""
    return classified_products(Tables(spark, data_dir).products).drop("brand")


def _weee_sql() -> str:
    whens = []
    for category, size, words in codes.WEEE_RULES:
        cond = "(" + " OR ".join(f"contains(lower(name), '{w}')" for w in words) + ")"
        if size is True:
            cond = f"s > 0.5 AND {cond}"
        elif size is False:
            cond = f"NOT s > 0.5 AND {cond}"
        whens.append(f"WHEN {cond} THEN {category}")
    return (f"SELECT id, sku, name, s AS max_side_m, (CASE {' '.join(whens)} END)::INT AS category, "
            "unit_weight_g / 1000.0 AS unit_kg FROM (SELECT *, greatest(coalesce(long_side, 0), "
            "coalesce(short_side, 0), coalesce(height, 0)) AS s FROM products WHERE is_active AND NOT is_deleted)")


WEEE_CLASSIFY_SQL = _weee_sql()


# ------------------------------------------------- weee_scope, weee_national_classify

def weee_screened(products: DataFrame, *more: str | Column) -> DataFrame:
    """(id, sku, text, in_scope, powered, large) and more columns of every product, deleted and inactive ones too."""
    text, side = F.lower("name"), max_side()
    bare_furniture = _any(text, codes.WEEE_FURNITURE) & ~_any(text, codes.WEEE_POWERED_PARTS)
    feature_follows = text.rlike(f"(?s)({'|'.join(codes.WEEE_DEVICE_FURNITURE)}).*({'|'.join(codes.WEEE_DEVICE_FEATURES)})")
    heavy = F.coalesce(F.col("unit_weight_g") > codes.LARGE_WEIGHT_G, F.lit(False))
    return products.select(
        "id", "sku", *more, text.alias("text"),
        (~_any(text, codes.WEEE_ACCESSORIES) & ~bare_furniture).alias("in_scope"),
        ((_any(text, codes.WEEE_LED_CARRIERS) & text.contains("led")) | feature_follows).alias("powered"),
        F.when(side == 0, heavy).otherwise(side > codes.LARGE_SIDE_M).alias("large"))


def weee_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each product falls under national e-waste duty, has a powered part and is large."""
    return weee_screened(Tables(spark, data_dir).products).drop("text")


def _is_kind(kind: str) -> Column:
    text = F.col("text")
    if kind == "lithium":
        return _any(text, codes.WEEE_BATTERIES) & _any(text, codes.WEEE_LITHIUM)
    words, without = codes.WEEE_KINDS[kind]
    hit = _any(text, words) & ~_any(text, without) if without else _any(text, words)
    return hit | F.col("powered") if kind == "device" else hit


def national_category(country: str) -> Column:
    """Category of a screened product under one country's scheme; null when out of scope or unlisted."""
    rules = []
    for kind, large, small in codes.WEEE_NATIONAL_SCHEMES[country]:
        category = F.when(F.col("large"), F.lit(large)).otherwise(F.lit(small))
        rules.append(F.when(_is_kind(kind), category))
    return F.when(F.col("in_scope"), F.coalesce(*rules)).cast("int")


def weee_national_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-waste category of every product under the German, Italian and Spanish schemes."""
    per_country = F.array(*[F.struct(F.lit(c).alias("country"), national_category(c).alias("category"))
                            for c in codes.WEEE_NATIONAL_SCHEMES])
    rows = weee_screened(Tables(spark, data_dir).products).select("id", "sku", F.explode(per_country).alias("c"))
    return rows.select("c.country", "id", "sku", "c.category")


# ------------------------------------------------------------------ weee_net_sales

def _sold(t: Tables, start: dt.date, end: dt.date | None, orders_filter: Column | None = None) -> DataFrame:
    o = _live(t.sales_orders).filter((F.col("order_date") >= F.lit(start))
                                     & ~F.col("state").isin(codes.WEEE_EXCLUDED_ORDER_STATES))
    if end is not None:
        o = o.filter(F.col("order_date") <= F.lit(end))
    if orders_filter is not None:
        o = o.filter(orders_filter)
    return (_live(t.order_lines).filter(F.col("product_id").isNotNull())
            .join(o.select(F.col("id").alias("order_id")), "order_id")
            .groupBy(F.col("product_id").alias("id"))
            .agg(F.sum("qty").alias("sold_qty"), F.sum("total_price").alias("sold_value")))


def _credited(t: Tables, start: dt.date, end: dt.date | None, orders_filter: Column | None = None) -> DataFrame:
    d = _live(t.billing_docs).filter(E.is_credit_doc() & (F.col("doc_date") >= F.lit(start)))
    if end is not None:
        d = d.filter(F.col("doc_date") <= F.lit(end))
    if orders_filter is not None:
        d = d.join(t.sales_orders.filter(orders_filter).select(F.col("id").alias("order_id")), "order_id")
    return (_live(t.billing_lines).filter(F.col("product_id").isNotNull())
            .join(d.select(F.col("id").alias("document_id")), "document_id")
            .groupBy(F.col("product_id").alias("id"))
            .agg(F.sum("qty").alias("credited_qty"), F.sum("gross").alias("credited_value")))


def _net(products: DataFrame, sold: DataFrame, credited: DataFrame) -> DataFrame:
    p = products.join(sold, "id", "left").join(credited, "id", "left")
    z = F.lit(0)
    p = p.select("*", *[F.coalesce(c, z).alias(f"_{c}") for c in ("sold_qty", "credited_qty", "sold_value",
                                                                   "credited_value")])
    return (p.withColumn("net_qty", (F.col("_sold_qty") - F.col("_credited_qty")).cast("bigint"))
            .withColumn("net_value", E.money(F.col("_sold_value") - F.col("_credited_value")))
            .withColumn("total_kg", F.col("net_qty").cast("double") * F.col("unit_kg")))


def write_weee_register(df: DataFrame, path: str) -> None:
    """The e-waste register of the period, one folder per category."""
    df.write.mode("overwrite").partitionBy("category").parquet(path)


@delivers(write_weee_register)
def weee_net_sales(spark: SparkSession, data_dir: str, since: dt.date = YEAR_START) -> DataFrame:
    """Net units, value and weight sold since a date per e-waste-classified product."""
    t = Tables(spark, data_dir)
    products = classified_products(t.products).filter(F.col("category").isNotNull())
    net = _net(products, _sold(t, since, None), _credited(t, since, None))
    return net.select("id", "sku", "category", F.col("_sold_qty").cast("bigint").alias("sold_qty"),
                      F.col("_credited_qty").cast("bigint").alias("credited_qty"), "net_qty", "net_value",
                      "unit_kg", "total_kg")


WEEE_NET_SALES_SQL = f"""
WITH p AS ({WEEE_CLASSIFY_SQL}),
s AS (SELECT l.product_id, sum(l.qty) AS q, sum(l.total_price) AS v FROM order_lines l JOIN sales_orders o ON l.order_id = o.id
      WHERE NOT l.is_deleted AND NOT o.is_deleted AND o.order_date >= DATE '2026-01-01' AND o.state NOT IN ('09') GROUP BY 1),
c AS (SELECT bl.product_id, sum(bl.qty) AS q, sum(bl.gross) AS v FROM billing_lines bl JOIN billing_docs d ON bl.document_id = d.id
      WHERE NOT bl.is_deleted AND NOT d.is_deleted AND d.type_id IN (2, 4) AND d.doc_date >= DATE '2026-01-01' GROUP BY 1)
SELECT p.id, p.sku, p.category, coalesce(s.q, 0)::BIGINT AS sold_qty, coalesce(c.q, 0)::BIGINT AS credited_qty,
  (coalesce(s.q, 0) - coalesce(c.q, 0))::BIGINT AS net_qty, (coalesce(s.v, 0) - coalesce(c.v, 0))::DECIMAL(18,2) AS net_value,
  p.unit_kg, (coalesce(s.q, 0) - coalesce(c.q, 0))::DOUBLE * p.unit_kg AS total_kg
FROM p LEFT JOIN s ON s.product_id = p.id LEFT JOIN c ON c.product_id = p.id WHERE p.category IS NOT NULL
"""


# --------------------------------------------------------------- weee_declaration

def declared_products(products: DataFrame, country: str, translations: dict[str, str] | None = None, default_brand: str | None = None) -> DataFrame:
    """Products with a category under the country's scheme; for Germany also inactive and deleted ones.

    Some registers want other product names or a brand on every entry: ``translations`` maps names, ``default_brand`` fills empty brands.
    """
    if country not in codes.WEEE_SCHEME_OF:
        raise ValueError(f"no e-waste scheme for {country}")
    scheme = codes.WEEE_SCHEME_OF[country]
    name = F.col("name")
    if translations:
        name = F.coalesce(F.create_map(*[F.lit(x) for pair in translations.items() for x in pair])[name], name)
    if scheme != "DE":
        products = _live(products).filter("is_active")
    brand = F.coalesce("brand", F.lit(default_brand).cast("string"))
    p = weee_screened(products, name.alias("name"), brand.alias("brand"), (F.col("unit_weight_g") / F.lit(1000.0)).alias("unit_kg"))
    return (p.select("id", "sku", "name", "brand", "unit_kg", national_category(scheme).alias("category"))
            .filter(F.col("category").isNotNull()))


def declaration_of(t: Tables, country: str = DECLARATION_COUNTRY, period=DECLARATION_PERIOD, translations: dict[str, str] | None = None,
                   default_brand: str | None = None) -> DataFrame:
    """Per product in the country's scheme: site sales to the country in the period, credited lines, net units and kg.

    Sales are the storefront's orders (source_srv 'PS') delivered to the
    country; credits are the credit documents of such orders dated in the
    period. Products with no positive net units are left out, as they add
    nothing to the declaration.
    """
    to_country = (F.col("source_srv") == "PS") & (E.normalize_country("delivery_country") == country)
    products = declared_products(t.products, country, translations, default_brand)
    net = _net(products, _sold(t, period[0], period[1], to_country), _credited(t, period[0], period[1], to_country))
    names = F.create_map(*[x for k, v in codes.WEEE_CATEGORY_NAMES[codes.WEEE_SCHEME_OF[country]].items() for x in (F.lit(k), F.lit(v))])
    return (net.filter(F.col("net_qty") > 0)
            .select(F.lit(country).alias("country"), "category", names[F.col("category")].alias("category_name"),
                    "id", "sku", "name", "brand", F.col("_sold_qty").cast("bigint").alias("sold_qty"),
                    F.col("_credited_qty").cast("bigint").alias("credited_qty"), "net_qty",
                    F.coalesce("unit_kg", F.lit(0.0)).alias("unit_kg"),
                    (F.col("net_qty") * F.coalesce("unit_kg", F.lit(0.0))).alias("total_kg")))


def weee_declaration(spark: SparkSession, data_dir: str, country: str = DECLARATION_COUNTRY,
                     period=DECLARATION_PERIOD) -> DataFrame:
    """National e-waste declaration: site sales less credits of classified products, by category."""
    return declaration_of(Tables(spark, data_dir), country, period)


def _declared_sql(scheme: str) -> str:
    def has(words):
        return "(" + " OR ".join(f"contains(x, '{w}')" for w in words) + ")"

    carriers, features = "|".join(codes.WEEE_DEVICE_FURNITURE), "|".join(codes.WEEE_DEVICE_FEATURES)
    kinds = {k: has(words) + (f" AND NOT {has(without)}" if without else "") for k, (words, without) in codes.WEEE_KINDS.items()}
    kinds["lithium"] = f"{has(codes.WEEE_BATTERIES)} AND {has(codes.WEEE_LITHIUM)}"
    kinds["device"] += (f" OR ({has(codes.WEEE_LED_CARRIERS)} AND contains(x, 'led'))"
                        f" OR regexp_matches(x, '(?s)({carriers}).*({features})')")
    rules = ", ".join(f"CASE WHEN {kinds[kind]} THEN CASE WHEN large THEN {large} ELSE {small or 'NULL'} END END"
                      for kind, large, small in codes.WEEE_NATIONAL_SCHEMES[scheme])
    kept = "true" if scheme == "DE" else "is_active AND NOT is_deleted"
    return ("SELECT id, sku, name, brand, unit_weight_g / 1000.0 AS unit_kg, "
            f"(CASE WHEN NOT {has(codes.WEEE_ACCESSORIES)} AND NOT ({has(codes.WEEE_FURNITURE)} AND NOT "
            f"{has(codes.WEEE_POWERED_PARTS)}) THEN coalesce({rules}) END)::INT AS category "
            "FROM (SELECT *, CASE WHEN s = 0 THEN coalesce(unit_weight_g > 10000, false) ELSE s > 0.5 END AS large "
            "FROM (SELECT *, lower(name) AS x, greatest(coalesce(long_side, 0), coalesce(short_side, 0), coalesce(height, 0)) AS s "
            f"FROM products WHERE {kept}))")


def declaration_sql(country: str) -> str:
    """The declaration of a country for the default period, in SQL."""
    scheme = codes.WEEE_SCHEME_OF[country]
    names = " ".join(f"WHEN {k} THEN '{v}'" for k, v in codes.WEEE_CATEGORY_NAMES[scheme].items())
    return f"""
WITH p AS ({_declared_sql(scheme)}),
o AS (SELECT id FROM sales_orders WHERE source_srv = 'PS' AND {S.country('delivery_country')} = '{country}'),
s AS (SELECT l.product_id, sum(l.qty) AS q FROM order_lines l JOIN sales_orders so ON l.order_id = so.id
      WHERE so.id IN (SELECT id FROM o) AND NOT l.is_deleted AND NOT so.is_deleted
        AND so.order_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' AND so.state NOT IN ('09') GROUP BY 1),
c AS (SELECT bl.product_id, sum(bl.qty) AS q FROM billing_lines bl JOIN billing_docs d ON bl.document_id = d.id
      WHERE d.order_id IN (SELECT id FROM o) AND NOT bl.is_deleted AND NOT d.is_deleted AND d.type_id IN (2, 4)
        AND d.doc_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' GROUP BY 1),
n AS (SELECT p.*, coalesce(s.q, 0) AS sq, coalesce(c.q, 0) AS cq, coalesce(s.q, 0) - coalesce(c.q, 0) AS nq
      FROM p LEFT JOIN s ON s.product_id = p.id LEFT JOIN c ON c.product_id = p.id WHERE p.category IS NOT NULL)
SELECT '{country}' AS country, category, CASE category {names} END AS category_name,
  id, sku, name, brand, sq::BIGINT AS sold_qty, cq::BIGINT AS credited_qty, nq::BIGINT AS net_qty,
  coalesce(unit_kg, 0.0) AS unit_kg, nq * coalesce(unit_kg, 0.0) AS total_kg
FROM n WHERE nq > 0
"""


WEEE_DECLARATION_SQL = declaration_sql(DECLARATION_COUNTRY)


# ---------------------------------------------------------- weee_category_summary

def weee_category_summary(spark: SparkSession, data_dir: str, country: str = DECLARATION_COUNTRY,
                          period=DECLARATION_PERIOD) -> DataFrame:
    """The declaration per category: product entries numbered by brand, then SKU, with totals per brand and category.

    A category's entries are sorted and numbered by several tasks, however many there are; totals are summed before they are joined.
    """
    d = written(declaration_of(Tables(spark, data_dir), country, period).withColumn(
        "brand", F.coalesce(F.when(F.trim("brand") != "", F.trim("brand")), F.lit("(no brand)"))), "declaration")
    by_brand = d.groupBy("category", "brand").agg(F.sum("net_qty").alias("brand_units"), F.sum("total_kg").alias("brand_kg"))
    by_category = d.groupBy("category").agg(F.count("*").alias("category_products"), F.sum("net_qty").alias("category_units"),
                                            F.sum("total_kg").alias("category_kg"))
    entries = numbered(d, "category", ["brand", "sku", "id"], "entry")
    return entries.join(by_brand, ["category", "brand"]).join(by_category, "category").select(
        "country", "category", "category_name", F.col("entry").cast("int").alias("entry"), "brand", "sku", "name", "net_qty", "total_kg",
        "brand_units", "brand_kg", "category_products", "category_units", "category_kg")


WEEE_CATEGORY_SUMMARY_SQL = f"""
WITH d AS (SELECT * REPLACE (coalesce(nullif(trim(brand), ''), '(no brand)') AS brand) FROM ({WEEE_DECLARATION_SQL}))
SELECT country, category, category_name, row_number() OVER (PARTITION BY category ORDER BY brand, sku, id)::INT AS entry, brand, sku, name, net_qty, total_kg,
  sum(net_qty) OVER b::BIGINT AS brand_units, sum(total_kg) OVER b AS brand_kg, count(*) OVER c AS category_products,
  sum(net_qty) OVER c::BIGINT AS category_units, sum(total_kg) OVER c AS category_kg
FROM d WINDOW b AS (PARTITION BY category, brand), c AS (PARTITION BY category)
"""
