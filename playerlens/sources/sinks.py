"""Writing job outputs.

Batch jobs write each output once to a fresh folder and hand back a
DataFrame read from it, which also cuts the lineage for later stages.
Streaming sinks written from ``foreachBatch`` go to one ``batch_id=N``
folder per micro-batch, which appears in one step when it is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from playerlens.sources.files import child_dirs, exists, publish


def save(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def save_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Publish one micro-batch once.

    The batch is written to a hidden folder and then renamed, so a stage that
    streams from ``root`` sees all of its files or none. A batch replayed
    after a restart carries the same input; if it was published before it is
    left as it is, and files of an interrupted write stay hidden."""
    target = f"{root}/batch_id={batch_id}"
    if exists(df.sparkSession, target):
        return
    hidden = f"{root}/_writing-{batch_id}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*partition_by or []).parquet(hidden)
    publish(df.sparkSession, hidden, target)


def published_batches(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the micro-batches of a ``save_batch`` sink."""
    return [int(name.split("=", 1)[1]) for name in child_dirs(spark, root) if name.startswith("batch_id=")]


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All micro-batch folders of a ``save_batch`` sink (empty if none yet)."""
    try:
        df = spark.read.schema(schema).parquet(root)
    except Exception as exc:  # no batch written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[f.name for f in schema.fields])


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Fold an update-mode sink: the row from the latest batch of each key."""
    cols = [c for c in batches.columns if c not in keys and c != "batch_id"]
    # One max_by per column can be hashed; a maximum of whole rows would sort them all, twice.
    return batches.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in cols])


def append_new(df: DataFrame, path: str, *key: str) -> None:
    """Append the rows whose ``key`` is not in the table at ``path`` yet (the
    table is created on first use), so reruns of a job add nothing."""
    spark = df.sparkSession
    fresh = df
    if exists(spark, path):
        fresh = df.join(spark.read.parquet(path).select(*key), list(key), "left_anti")
    fresh.write.mode("append").parquet(path)


def write_text(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
