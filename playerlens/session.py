"""Session settings and working folders for jobs.

Jobs write their outputs (and streams their checkpoints) under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local session can
do without that setting; it uses a folder under the warehouse directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All event times are epoch milliseconds; days and hours are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing in it is reused."""
    return f"{shared_root(spark)}/playerlens/{job}-{uuid.uuid4().hex[:12]}"


def prepare(spark: SparkSession, job: str, root: str | None = None) -> str:
    """The folder a job works in: ``root`` if it is to continue from one, else a fresh one."""
    use_utc(spark)
    return root.rstrip("/") if root else new_run_dir(spark, job)
