"""Estimated results checked against exact brute-force counts over the same tables."""

from pyspark.sql import functions as F

from storeledger.plans.web import approx_daily_users


def _exact_users(spark, folder):
    hits = spark.read.parquet(f"{folder}/web_hits.parquet").filter(F.col("host") == "www.shop.example")
    return hits.groupBy(F.to_date("hit_at").alias("hit_date"), "country").agg(
        F.countDistinct("user_id").alias("exact"), F.countDistinct("id").alias("exact_hits"))


def _check(spark, folder):
    got = approx_daily_users(spark, folder)
    both = got.join(_exact_users(spark, folder), ["hit_date", "country"], "full").collect()
    assert both, "no rows"
    for r in both:
        assert r["users"] is not None and r["exact"] is not None, r
        assert abs(r["users"] - r["exact"]) <= 0.05 * r["exact"], r
        assert r["hits"] == r["exact_hits"], r


def test_approx_daily_users_within_five_percent(spark, sf_mid):
    _check(spark, sf_mid)


def test_approx_daily_users_on_odd_rows(spark, odd_dir):
    _check(spark, odd_dir)
