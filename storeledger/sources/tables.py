"""Lazy access to the back-office tables stored as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "sales_orders", "order_lines", "billing_docs", "billing_lines", "products",
    "stock_daily", "purchase_lines", "shipments", "ad_items", "web_hits",
    "payment_statements", "tickets", "feed_items", "rate_cards",
    "supplier_prices", "supplier_invoices",
)


class Tables:
    """The table set of one data folder; each table is read once, lazily.

    Reads are plain Parquet scans, so filters and column selections made by
    the queries reach the scan as pushed filters and a pruned read schema.
    A missing table raises instead of looking like an empty one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            path = self.path(name)
            if "://" not in path and not os.path.exists(path):
                raise FileNotFoundError(f"table {name!r} not found at {path}")
            self._cache[name] = self.spark.read.parquet(path)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
