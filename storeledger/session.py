"""Spark session settings and the shared work folder used for checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# Settings that keep plans adaptive at any scale: AQE re-plans joins and
# coalesces or splits shuffle partitions at run time, and skew-join handling
# splits hot keys (one product sits on a tenth of all order lines).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "storeledger", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with the library's defaults; an existing session is reused."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for checkpoints and landed tables, under spark.checkpoint.dir.

    On a cluster the setting names a shared file system; it is read from the
    session and never overridden. Only a local session without the setting gets
    a fresh folder of its own, which is then registered as the checkpoint dir.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="storeledger-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    base = base.rstrip("/")
    return f"{base}/{name}"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder name unique to this run, also among drivers that share the checkpoint folder."""
    return work_dir(spark, f"{name}/run-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new run folder and return a frame that reads it.

    Like :func:`materialize`, but later steps read only the columns and rows they need.
    """
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def delivers(write: Callable[[DataFrame, str], None]) -> Callable:
    """Marks a report that is also delivered: its rows are computed once, handed to ``write(rows, path)`` with a new folder
    under deliveries/<report's name>, and returned.
    """
    def marked(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(report)
        def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
            rows = written(report(spark, *args, **kwargs), f"reports/{report.__name__}")
            write(rows, new_run_dir(spark, f"deliveries/{report.__name__}"))
            return rows

        return run

    return marked


def materialize(df):
    """Write ``df`` once under the checkpoint folder and return a frame that reads it back.

    Used where one intermediate result feeds many branches of a plan: each
    branch then scans the written copy instead of recomputing it, and the
    lineage is cut, so a lost executor re-reads files instead of replaying
    the whole plan. The folder is the cluster's spark.checkpoint.dir.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_dir(df.sparkSession, "checkpoints"))
    return df.checkpoint(eager=True)
