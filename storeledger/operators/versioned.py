"""A table kept as successive full snapshots with a small commit log.

Bulk fixes (delivery days, parcel states) produce the next snapshot of a
table rather than updating rows in place: each version is written to its
own folder, then a one-row JSON commit names it. Readers take the latest
committed version, so a job stopped mid-write leaves the table as it was,
and older versions stay readable for audits. Works on any file system Spark
writes to; no file is renamed or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version long, folder string"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[tuple[int, str]]:
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", True).json(
                f"{self.root}/_versions")
        except AnalysisException:
            return []
        # One row per committed version.
        return sorted((r["version"], r["folder"]) for r in log.collect())

    def current(self) -> DataFrame | None:
        v = self.versions()
        return self.spark.read.parquet(f"{self.root}/{v[-1][1]}") if v else None

    def changes(self) -> DataFrame | None:
        """The logged changes of all committed versions."""
        folders = [f"{self.root}/changes/{folder}" for _, folder in self.versions()]
        return self.spark.read.parquet(*folders) if folders else None

    def commit(self, df: DataFrame, changes: DataFrame | None = None) -> int:
        """Write ``df`` as the next version, with the log rows of its changes, and commit both at once; returns the version number."""
        v = self.versions()
        version = v[-1][0] + 1 if v else 1
        folder = f"data/{version:09d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(f"{self.root}/{folder}")
        if changes is not None:
            changes.write.parquet(f"{self.root}/changes/{folder}")
        (self.spark.createDataFrame([(version, folder)], COMMIT_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/_versions/{version:09d}"))
        return version


def changed(new, old) -> F.Column:
    """Null-safe 'differs' between two columns."""
    return ~F.col(new).eqNullSafe(F.col(old)) if isinstance(new, str) else ~new.eqNullSafe(old)
