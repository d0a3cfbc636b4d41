"""Large tables kept as Parquet in ranges of ids, so that a change of few rows rewrites only the ranges that hold them.

A change is written aside first and then put in place by Spark's dynamic partition overwrite, range by range. A job that stops in between
is run again: the ranges already in place then hold nothing left to change.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

RANGE = "id_range"
IDS_PER_RANGE = 1_000_000


def in_ranges(rows: DataFrame, size: int = IDS_PER_RANGE, key: str = "id") -> DataFrame:
    """The rows with the number of the range that their id belongs to."""
    return rows.withColumn(RANGE, F.floor(F.col(key) / size).cast("long"))


def read_ranges(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at path with the columns of ``like`` and the range of each row; no rows if it was never written."""
    schema = in_ranges(like, key=like.columns[0]).schema
    try:
        return spark.read.schema(schema).parquet(path).select(*like.columns, RANGE)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def replace_ranges(rows: DataFrame, path: str) -> None:
    """Put whole ranges in place of those that the table has; all other ranges stay as they are. rows must not be read from the table itself."""
    keys = [c for c in rows.columns if c != RANGE][:1]
    (rows.repartitionByRange(RANGE, *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RANGE).parquet(path))
