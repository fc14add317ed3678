"""Streaming sources.

Production streams read Kafka (``format("kafka")``) or a landing folder of
files; stored tables can be replayed through the same streaming code. A
table stored as a single Parquet file is streamed from its folder with a
``pathGlobFilter``, since file streams read folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from playerlens.functions.time import timestamp_of_ms
from playerlens.schema import GAME_EVENTS_SCHEMA, RAW_SCHEMA
from playerlens.sources.files import is_dir
from playerlens.streaming.queries import LATE_DELAY


def table_stream(spark: SparkSession, base: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    path = f"{base.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def folder_stream(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def reading_delay(spark: SparkSession, path: str, least: str = LATE_DELAY) -> str:
    """The watermark delay that keeps every event of a stored table, read file by file.

    Files are streamed in order of their change, which needn't be that of the
    events. A file's oldest event is late by its distance to the newest one
    in the files before it; files changed at the same time come in any order."""
    changed, file = F.col("_metadata.file_modification_time"), F.col("_metadata.file_path")
    per_file = spark.read.parquet(path).where(timestamp_of_ms("ts_ms").isNotNull()).groupBy(changed.alias("changed"), file.alias("file"))
    held = per_file.agg(F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"))
    held = held.groupBy("changed").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.count(F.lit(1)).alias("files"))
    newest, late = None, 0
    for row in held.orderBy("changed").toLocalIterator():  # no longer than the stream's own list of files
        before = max([t for t in (newest, row["last"] if row["files"] > 1 else None) if t is not None], default=row["first"])
        late = max(late, before - row["first"])
        newest = row["last"] if newest is None else max(newest, row["last"])
    least_s = spark.range(1).select(F.unix_seconds(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {least}"))).first()[0]
    return f"{max(late // 1000 + 1, least_s)} seconds"


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Raw Kafka records shaped like the ``raw_messages`` table (needs the
    Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets).load()
            .select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                    F.col("key").cast("string").alias("kafka_key"), F.col("value").cast("string").alias("value"),
                    F.col("timestamp").alias("arrival_ts")))


def event_table_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, base, "game_events", GAME_EVENTS_SCHEMA, max_files_per_trigger)


def raw_table_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, base, "raw_messages", RAW_SCHEMA, max_files_per_trigger)
