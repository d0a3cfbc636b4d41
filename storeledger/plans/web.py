"""Web analytics: shop sessions, conversion, cart abandonment, daily funnel and traffic trend.

Hits are de-duplicated by id (double-sent hits are identical rows). Distinct
counts per group run as Spark's distinct aggregation (one shuffle on the
group plus the counted column); a hit that belongs to several report windows
is repeated once per window, a fan-out bounded by the number of windows.
Baselines compare a day with the same weekday of earlier weeks through a
join on (date - k weeks), again a fixed fan-out of four.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import codes
from ..functions import expressions as E
from ..functions import sql as S
from ..sources.tables import Tables

DAY = codes.DEFAULT_DAY
PRESALES_DAY = dt.date(2026, 4, 29)
BASE_WEEKS = [7, 14, 21, 28]


def _live(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_deleted"))


def distinct_hits(web_hits: DataFrame) -> DataFrame:
    """Double-sent hits (same id) counted once.

    The copies of a hit are equal in every column, so any row filter keeps
    all copies or none: callers filter first and dedupe after, which lets the
    filters reach the Parquet scan and shuffles only the rows that are kept.
    """
    return web_hits.dropDuplicates(["id"])


def segment_hits(web_hits: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Shop hits of the five main markets, help site and customer-care pages left out."""
    h = web_hits.withColumn("hit_date", F.to_date("hit_at"))
    if start is not None:
        h = h.filter(F.col("hit_date") >= F.lit(start))
    if end is not None:
        h = h.filter(F.col("hit_date") <= F.lit(end))
    care = F.coalesce(F.lower("page_title").contains(codes.CUSTOMER_CARE_TITLE), F.lit(False))
    return distinct_hits(h.filter(F.col("country").isin(codes.MAIN_COUNTRIES)
                                  & ~F.col("host").contains(codes.SUPPORT_HOST_MARKER) & ~care))


def _segment_sql(where: str) -> str:
    return (f"(SELECT *, hit_at::DATE AS hit_date FROM (SELECT DISTINCT * FROM web_hits) WHERE {where} AND "
            "country IN ('Italy', 'Germany', 'France', 'Spain', 'Austria') AND NOT contains(host, 'support') "
            "AND NOT coalesce(contains(lower(page_title), 'customer care'), false))")


def _pct(num, den) -> Column:
    den = E.col_(den)
    return F.when(den != 0, F.lit(100.0) * E.col_(num).cast("double") / den.cast("double"))


# ----------------------------------------------------------- presales_by_country

def presales_by_country(spark: SparkSession, data_dir: str, day: dt.date = PRESALES_DAY) -> DataFrame:
    """One day's shop sessions and purchase revenue per main market and in total."""
    seg = segment_hits(Tables(spark, data_dir).web_hits, day, day)
    purchase = F.when(F.col("event_name") == "purchase", F.col("purchase_revenue"))
    # rollup gives the per-country rows and a grand total with distinct sessions over all countries.
    agg = seg.rollup("country").agg(F.countDistinct("session_id").alias("sessions"),
                                    F.sum(purchase).alias("revenue"))
    return agg.select(F.coalesce("country", F.lit("TOTAL")).alias("country"),
                      F.col("sessions").cast("bigint"),
                      E.money(F.coalesce("revenue", F.lit(0))).alias("revenue"))


PRESALES_BY_COUNTRY_SQL = f"""
WITH s AS {_segment_sql("hit_at::DATE = DATE '2026-04-29'")}
SELECT country, count(DISTINCT session_id)::BIGINT AS sessions,
  coalesce(sum(purchase_revenue) FILTER (WHERE event_name = 'purchase'), 0)::DECIMAL(18,2) AS revenue
FROM s GROUP BY country
UNION ALL
SELECT 'TOTAL', count(DISTINCT session_id), coalesce(sum(purchase_revenue) FILTER (WHERE event_name = 'purchase'), 0)::DECIMAL(18,2)
FROM s HAVING count(*) > 0
"""


# -------------------------------------------------------------- conversion_rates

def conversion_rates(spark: SparkSession, data_dir: str, as_of: dt.date = DAY,
                     windows: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Site orders per shop session by country over windows ending yesterday."""
    t = Tables(spark, data_dir)
    widest = max(windows)
    yesterday = as_of - dt.timedelta(days=1)

    def in_windows(date_col: str) -> Column:
        # The windows a date falls in: [as_of - n, as_of - 1] for each n.
        return F.explode(F.filter(F.array(*[F.lit(n) for n in windows]),
                                  lambda n: F.col(date_col) >= F.date_sub(F.lit(as_of), n)))

    seg = segment_hits(t.web_hits, as_of - dt.timedelta(days=widest), yesterday)
    sessions = (seg.select("country", "session_id", in_windows("hit_date").alias("window_days"))
                .groupBy("window_days", "country").agg(F.countDistinct("session_id").alias("sessions")))
    orders = (_live(t.sales_orders).filter(
        (F.col("channel_id") == codes.SITE_CHANNEL_ID)
        & F.col("order_date").between(F.lit(as_of - dt.timedelta(days=widest)), F.lit(yesterday)))
        .select(E.normalize_country("delivery_country").alias("country"), in_windows("order_date").alias("window_days"))
        .groupBy("window_days", "country").agg(F.count(F.lit(1)).alias("orders")))
    grid = spark.createDataFrame([(n, c) for n in windows for c in codes.MAIN_COUNTRIES],
                                 "window_days int, country string")
    out = grid.join(orders, ["window_days", "country"], "left").join(sessions, ["window_days", "country"], "left")
    out = out.select("window_days", "country", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                     F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"))
    return out.withColumn("rate_pct", _pct("orders", "sessions"))


CONVERSION_RATES_SQL = f"""
WITH w AS (SELECT * FROM (VALUES (1), (7), (30)) v(n)),
c AS (SELECT * FROM (VALUES ('Italy'), ('Germany'), ('France'), ('Spain'), ('Austria')) v(country)),
s AS {_segment_sql("TRUE")},
o AS (SELECT *, {S.country('delivery_country')} AS country FROM sales_orders WHERE NOT is_deleted AND channel_id = 2),
x AS (SELECT w.n::INT AS window_days, c.country,
  (SELECT count(*) FROM o WHERE o.country = c.country AND o.order_date BETWEEN DATE '2026-04-30' - w.n::INT AND DATE '2026-04-29')::BIGINT AS orders,
  (SELECT count(DISTINCT session_id) FROM s WHERE s.country = c.country
     AND s.hit_date BETWEEN DATE '2026-04-30' - w.n::INT AND DATE '2026-04-29')::BIGINT AS sessions
FROM w CROSS JOIN c)
SELECT *, CASE WHEN sessions <> 0 THEN 100.0 * orders / sessions END AS rate_pct FROM x
"""


# --------------------------------------------------------------- cart_abandonment

def cart_abandonment(spark: SparkSession, data_dir: str, as_of: dt.date = DAY) -> DataFrame:
    """Share of yesterday's carts that never became an order, per country and overall."""
    t = Tables(spark, data_dir)
    day = as_of - dt.timedelta(days=1)
    adds = distinct_hits(t.web_hits.filter((F.col("event_name") == "add_to_cart") & F.col("cart_id").isNotNull()
                                           & (F.to_date("hit_at") == F.lit(day))))
    carts = adds.groupBy("cart_id").agg(F.min_by("country", F.struct("hit_at", "id")).alias("country"))
    ordered = t.sales_orders.filter(F.col("cart_id").isNotNull()).select("cart_id").distinct()
    carts = carts.join(ordered.withColumn("ordered", F.lit(True)), "cart_id", "left")
    agg = carts.rollup("country").agg(F.count(F.lit(1)).alias("carts"),
                                      F.count(F.when(F.col("ordered").isNull(), 1)).alias("abandoned"),
                                      F.grouping("country").alias("g"))
    return agg.select(F.when(F.col("g") == 1, F.lit("TOTAL")).otherwise(F.col("country")).alias("country"),
                      F.col("carts").cast("bigint"), F.col("abandoned").cast("bigint"),
                      _pct("abandoned", "carts").alias("abandonment_pct"))


CART_ABANDONMENT_SQL = """
WITH a AS (SELECT cart_id, arg_min(country, (hit_at, id)) AS country FROM (SELECT DISTINCT * FROM web_hits)
           WHERE event_name = 'add_to_cart' AND cart_id IS NOT NULL AND hit_at::DATE = DATE '2026-04-29' GROUP BY cart_id),
x AS (SELECT a.*, a.cart_id IN (SELECT cart_id FROM sales_orders WHERE cart_id IS NOT NULL) AS ordered FROM a),
u AS (SELECT country, count(*) AS carts, count(*) FILTER (WHERE NOT ordered) AS ab FROM x GROUP BY country
      UNION ALL SELECT 'TOTAL', count(*), count(*) FILTER (WHERE NOT ordered) FROM x HAVING count(*) > 0)
SELECT country, carts::BIGINT AS carts, ab::BIGINT AS abandoned, 100.0 * ab / carts AS abandonment_pct FROM u
"""


# ------------------------------------------------------------------ daily_funnel

def daily_funnel(spark: SparkSession, data_dir: str, as_of: dt.date = DAY, days: int = 8) -> DataFrame:
    """Users, orders, revenue and conversion per day and market, against last week and a baseline."""
    t = Tables(spark, data_dir)
    first = as_of - dt.timedelta(days=days)
    seg = segment_hits(t.web_hits, first - dt.timedelta(days=max(BASE_WEEKS)), as_of - dt.timedelta(days=1))
    users = seg.groupBy("hit_date", "country").agg(F.countDistinct("user_id").alias("users"))
    tx = (seg.filter((F.col("event_name") == "purchase") & F.col("transaction_id").isNotNull())
          .groupBy("hit_date", "country", "transaction_id").agg(F.max("purchase_revenue").alias("rev"))
          .groupBy("hit_date", "country").agg(F.count(F.lit(1)).alias("orders"), F.sum("rev").alias("revenue")))
    per = users.join(tx, ["hit_date", "country"], "left").select(
        "hit_date", "country", "users", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("revenue", F.lit(0)).alias("revenue"))
    # Each country row also counts towards its day's TOTAL row: one aggregate, ``per`` read once.
    per = (per.withColumn("country", F.explode(F.array("country", F.lit("TOTAL"))))
           .groupBy("hit_date", "country").agg(F.sum("users").alias("users"), F.sum("orders").alias("orders"),
                                               F.sum("revenue").alias("revenue")))
    return _with_baselines(per.withColumnRenamed("hit_date", "date"), ["country"], first, as_of - dt.timedelta(days=1))


def _with_baselines(per: DataFrame, keys: list[str], first: dt.date, last: dt.date) -> DataFrame:
    """Attach last week's users and the same-weekday baseline to each day from ``first`` to ``last``.

    The baseline days of a date are the same weekday 7 to 28 days back, so a
    window over (keys, weekday) ordered by day number with a range of -28 to
    -7 holds exactly them: ``per`` is computed once and read in one pass,
    with no self-join. Missing days are simply absent from the range.
    """
    if BASE_WEEKS != list(range(7, max(BASE_WEEKS) + 1, 7)):
        raise ValueError("baseline lags must be consecutive whole weeks")
    day_no = F.datediff(F.col("date"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy(*keys, F.dayofweek("date")).orderBy(day_no)
    base = w.rangeBetween(-max(BASE_WEEKS), -min(BASE_WEEKS))
    week = w.rangeBetween(-7, -7)
    out = per.select(
        "*", F.max("users").over(week).alias("week_users"), F.avg("users").over(base).alias("users_base"),
        F.sum("orders").over(base).alias("b_orders"), F.sum("users").over(base).alias("b_users"),
    ).filter(F.col("date").between(F.lit(first), F.lit(last)))
    return out.select(
        "date", *keys, F.col("users").cast("bigint"), F.col("orders").cast("bigint"), E.money("revenue").alias("revenue"),
        F.when(F.col("users") != 0, F.col("orders").cast("double") / F.col("users").cast("double")).alias("conv"),
        F.when(F.col("week_users") != 0, F.lit(100.0) * (F.col("users") - F.col("week_users")).cast("double")
               / F.col("week_users").cast("double")).alias("users_wow_pct"),
        F.col("users_base").cast("double"),
        F.when(F.col("b_users") != 0, F.col("b_orders").cast("double") / F.col("b_users").cast("double")).alias("conv_base"))


DAILY_FUNNEL_SQL = f"""
WITH s AS {_segment_sql("hit_at::DATE BETWEEN DATE '2026-03-25' AND DATE '2026-04-29'")},
u AS (SELECT hit_date, country, count(DISTINCT user_id) AS users FROM s GROUP BY 1, 2),
t AS (SELECT hit_date, country, count(*) AS orders, sum(rev) AS revenue FROM
        (SELECT hit_date, country, transaction_id, max(purchase_revenue) AS rev FROM s
         WHERE event_name = 'purchase' AND transaction_id IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1, 2),
p AS (SELECT u.hit_date AS d, u.country, u.users, coalesce(t.orders, 0) AS orders, coalesce(t.revenue, 0) AS revenue
      FROM u LEFT JOIN t ON t.hit_date = u.hit_date AND t.country = u.country),
pp AS (SELECT * FROM p UNION ALL SELECT d, 'TOTAL', sum(users), sum(orders), sum(revenue) FROM p GROUP BY d)
SELECT a.d AS date, a.country, a.users::BIGINT AS users, a.orders::BIGINT AS orders, a.revenue::DECIMAL(18,2) AS revenue,
  CASE WHEN a.users <> 0 THEN a.orders / a.users END AS conv,
  (SELECT CASE WHEN b.users <> 0 THEN 100.0 * (a.users - b.users) / b.users END FROM pp b
     WHERE b.country = a.country AND b.d = a.d - 7) AS users_wow_pct,
  (SELECT avg(b.users) FROM pp b WHERE b.country = a.country AND b.d IN (a.d - 7, a.d - 14, a.d - 21, a.d - 28))::DOUBLE AS users_base,
  (SELECT CASE WHEN sum(b.users) <> 0 THEN sum(b.orders) / sum(b.users) END FROM pp b
     WHERE b.country = a.country AND b.d IN (a.d - 7, a.d - 14, a.d - 21, a.d - 28)) AS conv_base
FROM pp a WHERE a.d BETWEEN DATE '2026-04-22' AND DATE '2026-04-29'
"""


# ----------------------------------------------------------------- traffic_trend

def traffic_trend(spark: SparkSession, data_dir: str, as_of: dt.date = DAY, days: int = 8) -> DataFrame:
    """Daily shop users, gaps as zero, against last week and the four-week same-weekday mean."""
    t = Tables(spark, data_dir)
    first = as_of - dt.timedelta(days=days)
    last = as_of - dt.timedelta(days=1)
    seg = segment_hits(t.web_hits, first - dt.timedelta(days=max(BASE_WEEKS)), last)
    users = seg.groupBy(F.col("hit_date").alias("date")).agg(F.countDistinct("user_id").alias("users"))
    calendar = spark.createDataFrame([(first + dt.timedelta(days=i),) for i in range(days)], "date date")
    target = calendar.join(users, "date", "left").withColumn("users", F.coalesce("users", F.lit(0)))
    lags = (calendar.select("date", F.explode(F.array(*[F.lit(k) for k in BASE_WEEKS])).alias("lag"))
            .withColumn("past", F.date_sub("date", F.col("lag"))))
    past = users.select(F.col("date").alias("past"), F.col("users").alias("p_users"))
    base = lags.join(past, "past").groupBy("date").agg(
        F.max(F.when(F.col("lag") == 7, F.col("p_users"))).alias("week_ago"), F.avg("p_users").alias("base"))
    out = target.join(base, "date", "left").withColumn("week_ago", F.coalesce("week_ago", F.lit(0)))
    return out.select(
        "date", F.col("users").cast("bigint"), F.col("week_ago").cast("bigint"),
        F.when(F.col("week_ago") != 0, F.lit(100.0) * (F.col("users") - F.col("week_ago")).cast("double")
               / F.col("week_ago").cast("double")).alias("wow_pct"),
        F.col("base").cast("double"),
        F.when(F.col("base") != 0, F.lit(100.0) * (F.col("users") - F.col("base")) / F.col("base")).alias("base_pct"))


TRAFFIC_TREND_SQL = f"""
WITH s AS {_segment_sql("hit_at::DATE BETWEEN DATE '2026-03-25' AND DATE '2026-04-29'")},
u AS (SELECT hit_date AS d, count(DISTINCT user_id) AS users FROM s GROUP BY 1),
c AS (SELECT (DATE '2026-04-22' + i::INT)::DATE AS d FROM range(0, 8) r(i)),
x AS (SELECT c.d, coalesce(u.users, 0) AS users, coalesce((SELECT users FROM u b WHERE b.d = c.d - 7), 0) AS week_ago,
        (SELECT avg(users) FROM u b WHERE b.d IN (c.d - 7, c.d - 14, c.d - 21, c.d - 28))::DOUBLE AS base
      FROM c LEFT JOIN u ON u.d = c.d)
SELECT d AS date, users::BIGINT AS users, week_ago::BIGINT AS week_ago,
  CASE WHEN week_ago <> 0 THEN 100.0 * (users - week_ago) / week_ago END AS wow_pct, base,
  CASE WHEN base <> 0 THEN 100.0 * (users - base) / base END AS base_pct FROM x
"""


# ------------------------------------------------------------- approx_daily_users

def approx_daily_users(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct shop users per day and country, estimated with HLL sketches.

    Each task keeps one fixed-size sketch per group and sketches merge, so
    user ids are never shuffled and a very active user or a huge day costs no
    more than any other. Small groups are kept as exact coupon lists inside
    the sketch; large ones have a relative standard error of about
    1.04 / sqrt(2^lg_k) (0.8% at 14), far inside 5%. Hits are counted exactly
    (distinct ids).
    """
    h = Tables(spark, data_dir).web_hits.filter(F.col("host") == codes.SHOP_HOST)
    group = [F.to_date("hit_at").alias("hit_date"), F.col("country")]
    # Distinct ids in the same aggregate would make Spark build and shuffle one sketch per hit.
    users = h.groupBy(*group).agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("users"))
    hits = h.groupBy(*group).agg(F.countDistinct("id").alias("hits"))
    return users.join(hits, ["hit_date", "country"])
