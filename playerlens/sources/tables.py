"""Reading the stored tables.

Each table is one Parquet dataset under a base folder (``<base>/<name>.parquet``).
Readers select only the declared columns, so Catalyst prunes the scan and
pushes filters down to Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playerlens.schema import GAME_EVENT_COLUMNS, LOG_COLUMNS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def game_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "game_events").select(*GAME_EVENT_COLUMNS)


def raw_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_messages").select(
        "kafka_partition", "kafka_offset", "kafka_key", "value", "arrival_ts")


def allowlist(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "allowlist").select("member", "added_at")


def blocklist(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "blocklist").select("player_id", "blocked_at")


def vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "vocabulary").select("word")


def game_target(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "game_target").select(
        "entry_id", "target_type", "online_number", "now_time", "params")


def activity_counters(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "activity_counters").select(
        "game_id", "session_id", "player_id", "total_events", "last_seen_ms", "expires_at")


def service_logs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "service_logs").select(*LOG_COLUMNS)


def loose_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "loose_records").select("record_id", "body")


def record_sets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "record_sets").select("set_id", "body")
