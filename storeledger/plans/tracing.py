"""Tracing a figure back to the money columns that hold it.

Candidate columns are chosen from the table schemas (numeric columns whose
name looks like money); each table is then scanned once, counting matches
for all its candidates together as conditional counts, and the per-column
counts are unpivoted into rows. Work grows with the tables' size, one pass
each, and nothing but the counts reaches the driver.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..sources.tables import Tables

# Tables searched and the name fragments that mark a money column.
SEARCHED_TABLES = ["sales_orders", "order_lines", "billing_docs", "billing_lines", "products", "purchase_lines",
                   "payment_statements"]
MONEY_NAME_PARTS = ["price", "cost", "amount", "fob", "net", "gross", "total"]


def money_columns(df: DataFrame) -> list[str]:
    """Top-level numeric columns whose name contains a money word (case-insensitive)."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and any(p in f.name.lower() for p in MONEY_NAME_PARTS)]


def value_matches(table_name: str, df: DataFrame, value: Decimal) -> DataFrame | None:
    cols = money_columns(df)
    if not cols:
        return None
    target = F.lit(value).cast("decimal(20,2)")
    counts = df.agg(*[F.count(F.when(F.round(F.col(c).cast("decimal(38,6)"), 2) == target, 1)).alias(c)
                      for c in cols])
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = counts.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, matches)")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("matches").cast("bigint")).filter(F.col("matches") > 0)


def find_value(spark: SparkSession, data_dir: str, value: str | float | Decimal = "149.90",
               tables: list[str] | None = None) -> DataFrame:
    """Which money columns hold ``value`` (rounded half up to cents), with the number of rows."""
    t = Tables(spark, data_dir)
    v = Decimal(str(value))
    parts = [value_matches(name, t.table(name), v) for name in (tables or SEARCHED_TABLES)]
    parts = [p for p in parts if p is not None]
    return reduce(DataFrame.unionByName, parts)


def _find_value_sql() -> str:
    # Candidate columns of the stored tables, as the schema rule picks them.
    candidates = {
        "sales_orders": ["total", "total_paid", "total_invoiced", "total_refunded"],
        "order_lines": ["price", "total_price"],
        "billing_docs": ["subtotal", "total_tax", "total", "total_refunded"],
        "billing_lines": ["net", "gross"],
        "products": ["sale_price", "shop_base_price", "variant_price_impact", "avg_cost", "transport_cost",
                     "purchase_price"],
        "purchase_lines": ["price_fob"],
    }
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS matches FROM {t} "
             f"WHERE round({c}::DECIMAL(38,6), 2) = 149.90"
             for t, cols in candidates.items() for c in cols]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE matches > 0"


FIND_VALUE_SQL = _find_value_sql()
