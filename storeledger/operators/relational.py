"""Generic relational operators over DataFrames.

Each is a short composition of DataFrame calls chosen for how it scales:
per-key "latest" lookups use max_by aggregates (partial aggregation on the
map side, no sort), top-k uses an ordered limit (per-partition top-k, then a
merge of k rows) before numbering, and per-group lists are built only per
small group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import written


def _cols(cs):
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def latest_per_key(df: DataFrame, keys: list[str], order: list, values: list[str]) -> DataFrame:
    """For each key, the value columns of the row with the greatest ``order``.

    ``order`` is a list of columns compared left to right (a struct), so a
    trailing unique id breaks ties deterministically.
    """
    best = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*_cols(order)))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best.*")


def earliest_per_key(df: DataFrame, keys: list[str], order: list, values: list[str]) -> DataFrame:
    best = F.min_by(F.struct(*[F.col(v) for v in values]), F.struct(*_cols(order)))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best.*")


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank",
          offset: int = 0) -> DataFrame:
    """The first k rows by ``order`` (after ``offset``), numbered 1..k.

    The ordered limit runs as a distributed top-k; numbering then happens on
    at most offset + k rows only.
    """
    limited = df.orderBy(*order).limit(offset + k)
    w = Window.orderBy(*order)
    ranked = limited.withColumn(rank_col, F.row_number().over(w))
    if offset:
        ranked = ranked.filter(F.col(rank_col) > offset).withColumn(rank_col, F.col(rank_col) - offset)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The best n rows of each group (the limit is pushed into the window)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) <= n)
              .withColumn(rank_col, F.col(rank_col).cast("int")))


def sorted_list(c, sep: str) -> Column:
    """Aggregate: distinct non-null values sorted and joined; null when none."""
    joined = F.array_join(F.array_sort(F.collect_set(c)), sep)
    return F.when(joined == "", F.lit(None)).otherwise(joined)


def ordered_list(value, order, sep: str) -> Column:
    """Aggregate: values ordered by ``order`` (ascending) and joined; null when none."""
    pairs = F.array_sort(F.collect_list(F.when(F.col(value).isNotNull(),
                                                F.struct(F.col(order).alias("o"), F.col(value).alias("v")))))
    joined = F.array_join(F.transform(pairs, lambda p: p["v"]), sep)
    return F.when(joined == "", F.lit(None)).otherwise(joined)


def pareto_flag(df: DataFrame, group: list[str], value: str, tiebreak: list[Column],
                share: float = 0.8, out: str = "pareto") -> DataFrame:
    """Flag rows while the descending running sum, own row included, is within share of the group total."""
    order = [F.col(value).desc()] + tiebreak
    running = F.sum(value).over(Window.partitionBy(*group).orderBy(*order)
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum(value).over(Window.partitionBy(*group))
    return df.withColumn(out, running.cast("double") <= F.lit(share) * total.cast("double"))


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the columns of a one-row aggregate beside every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row), so broadcasting
    it has a fixed size bound whatever the data volume.
    """
    key = "_scalar_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key).drop(key))


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """The rows of each group numbered from 1 in their order, with one group's rows spread over many tasks.

    Rows are sorted into ranges of (group, order) and each counts on from its range's first row of the group; what is added is the
    group's number of rows in earlier ranges, from a table of one row per range and group. The order must tell all rows apart.
    """
    part, place = "_part", "_place"
    spread = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    spread = written(spread.withColumn(part, F.spark_partition_id()).withColumn(place, F.monotonically_increasing_id()), "numbered")
    counts = spread.groupBy(group, part).agg(F.count("*").alias("_rows"), F.min(place).alias("_first"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col(group).alias("_group"), F.col(part).alias("_range"), "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    same = spread[group].eqNullSafe(offsets["_group"]) & (spread[part] == offsets["_range"])
    number = F.col("_before") + F.col(place) - F.col("_first") + 1
    return spread.join(offsets, same).select(*rows.columns, number.alias(name))
