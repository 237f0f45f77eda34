"""Session settings and the shared work folder.

Jobs that write files, tables or stream checkpoints put them under one shared
root: the folder the cluster names in ``spark.checkpoint.dir``. Only when that
setting is missing (a laptop or a test) does the library pick its own root,
below the catalog's warehouse folder, and register it as the checkpoint dir. On
a cluster that folder may be local to one machine, so there it is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str = "local[*]", app_name: str = "eventide", **conf: str) -> SparkSession:
    """A session with the settings the jobs rely on (UTC, adaptive execution, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone: every time in the data is UTC, and window bounds,
    date parts and formatted times all follow the session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    # INT96 timestamps carry no usable min/max statistics; micros do.
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def shared_root(spark: SparkSession) -> str:
    """Root of the shared work folder; sets the checkpoint dir only when unset."""
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir", None)
    if root and not context.getCheckpointDir():
        # The cluster's folder, registered for DataFrame.checkpoint().
        context.setCheckpointDir(root)
    if not root:
        root = context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_eventide_work"
        context.setCheckpointDir(root + "/rdd")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/eventide/{job}/{uuid.uuid4().hex}"


def run_suffix() -> str:
    """Short unique token for names of per-run databases and tables."""
    return uuid.uuid4().hex[:12]
