"""Schemas of the event record and of the tables around it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 fields of a game event as produced, plus the arrival time.
EVENT_COLUMNS = [
    "msg_key", "msg_index", "game_id", "player_id", "role_id", "session_id", "map_id", "ts_ms",
    "action_type", "item_id", "monster_type", "monster_id", "attacked_role_id", "mes_content",
]

EVENT_SCHEMA = T.StructType([
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_index", T.LongType()),
    T.StructField("game_id", T.IntegerType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("role_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("map_id", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("action_type", T.IntegerType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("monster_type", T.IntegerType()),
    T.StructField("monster_id", T.LongType()),
    T.StructField("attacked_role_id", T.LongType()),
    T.StructField("mes_content", T.StringType()),
])

GAME_EVENTS_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("ingest_ts", T.TimestampType())])
GAME_EVENT_COLUMNS = EVENT_COLUMNS + ["ingest_ts"]

RAW_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

# JSON field of the wire format -> event column, in wire order.
WIRE_FIELDS = [
    ("key", "msg_key"), ("index", "msg_index"), ("gameId", "game_id"), ("playerId", "player_id"),
    ("roleId", "role_id"), ("sessionId", "session_id"), ("mapId", "map_id"), ("timeStamp", "ts_ms"),
    ("actionType", "action_type"), ("itemId", "item_id"), ("monsterType", "monster_type"),
    ("monsterId", "monster_id"), ("attackedRoleId", "attacked_role_id"), ("mesContent", "mes_content"),
]

# Wire fields an event cannot do without.
REQUIRED_WIRE_FIELDS = ["gameId", "playerId", "roleId", "sessionId", "timeStamp", "actionType"]

METRIC_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("target_type", T.IntegerType()),
    T.StructField("online_number", T.LongType()),
    T.StructField("now_time", T.LongType()),
    T.StructField("params", T.StringType()),
])

COUNTER_COLUMNS = ["game_id", "session_id", "player_id", "total_events", "last_seen_ms", "expires_at"]

LOG_COLUMNS = ["rid", "level", "rpath", "rline", "catalog", "ts", "content"]


def with_batch_id(schema: T.StructType) -> T.StructType:
    """``schema`` as a table of micro-batches has it, with the batch's number."""
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
