"""Exactly-once streaming sinks.

* Append sinks use Spark's file sink, whose metadata log makes every
  micro-batch land once even after a restart.
* ``foreachBatch`` sinks publish one ``batch_id=N`` folder per micro-batch,
  whole and once.
* Update-mode aggregations emit each changed key's current value; reading
  the sink folds it to the latest value per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from playerlens.schema import with_batch_id
from playerlens.sources.sinks import latest_per_key, published_batches, save_batch


def start_append(df: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                 name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_batches(df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.foreachBatch(handle).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def finish(*started: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to end; if one fails, stop the rest.

    A query whose watermark dropped events has an incomplete result, which counts as failure."""
    dropped = {}

    def look(query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            dropped[query.id, progress.batchId] = sum(s.numRowsDroppedByWatermark for s in progress.stateOperators)

    try:
        for query in started:
            while not query.awaitTermination(5):
                for q in started:  # only the latest reports are kept
                    look(q)
        for query in started:
            look(query)
    finally:
        for query in started:
            if query.isActive:
                query.stop()
    if any(dropped.values()):
        raise RuntimeError(f"{sum(dropped.values())} rows came later than the watermark delay allows")


def open_windows(spark: SparkSession, checkpoint: str, columns: list[str], count: str) -> DataFrame:
    """The counts of windows that an append-mode count per window still holds open."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"),
                        *[F.col(f"key.{c}").alias(c) for c in columns], F.col("value.count").alias(count))


COMPACT_EVERY = 100


def start_update_sink(df: DataFrame, root: str, checkpoint: str, keys: list[str], trigger: dict | None = None,
                      name: str | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Write each micro-batch's changed keys of an update-mode aggregation;
    every ``compact_every`` batches are folded, so readers never scan a long history."""
    schema = df.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        save_batch(batch, root, batch_id)
        if batch_id and batch_id % compact_every == 0:
            compact_update_sink(batch.sparkSession, root, keys, schema)

    return start_batches(df, handle, checkpoint, "update", trigger, name)


def _updates(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest folded snapshot and the micro-batches after it, which alone are read."""
    last = max(published_batches(spark, f"{root}_snapshots"), default=-1)
    fresh = [f"{root}/batch_id={b}" for b in published_batches(spark, root) if b > last]
    columns = with_batch_id(schema).fieldNames()
    found = spark.createDataFrame([], with_batch_id(schema))
    if fresh:
        found = spark.read.option("basePath", root).schema(with_batch_id(schema)).parquet(*fresh).select(*columns)
    if last >= 0:
        folded = spark.read.schema(schema).parquet(f"{root}_snapshots/batch_id={last}")
        found = found.unionByName(folded.withColumn("batch_id", F.lit(last).cast("long")))
    return found


def read_update_sink(spark: SparkSession, root: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Latest value per key."""
    return latest_per_key(_updates(spark, root, schema), keys).select(*schema.fieldNames())


def compact_update_sink(spark: SparkSession, root: str, keys: list[str], schema: T.StructType) -> int | None:
    """Fold every published micro-batch into one snapshot (``<root>_snapshots/batch_id=N``,
    N the last batch folded). Batch folders are kept; returns N."""
    upto = max(published_batches(spark, root), default=None)
    if upto is not None:
        save_batch(read_update_sink(spark, root, keys, schema), f"{root}_snapshots", upto)
    return upto
