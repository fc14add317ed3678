"""Offline player and game behaviour reports over the event archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from playerlens.config import (ATTACK_MONSTER, ATTACK_PLAYER, BOSS_MONSTER_TYPES, BUY_ITEM, CHAT, DEFAULTS,
                               IDLE)
from playerlens.functions.time import day_of_ms, hour_of_ms
from playerlens.operators.sequence import with_previous, with_running_max

SITTING_KEY = ["game_id", "player_id", "session_id"]


def _gaps(events: DataFrame, keys, order, carry, max_gap_ms: int | None, bucket_ms: int) -> DataFrame:
    seq = with_previous(events, keys, order, carry, bucket_ms)
    gap = F.col("ts_ms") - F.col("prev.ts_ms")
    if max_gap_ms is not None:
        gap = F.when(gap <= max_gap_ms, gap)
    return seq.withColumn("gap_ms", gap)


def role_playtime(events: DataFrame, max_gap_ms: int = DEFAULTS.max_gap_ms,
                  bucket_ms: int = DEFAULTS.order_bucket_ms) -> DataFrame:
    """Time per (game, player, role): each gap of at most ``max_gap_ms``
    between consecutive events of a (game, player, session), ordered by
    (ts_ms, msg_index), is credited to the earlier event's role."""
    cols = events.select(*SITTING_KEY, "role_id", "ts_ms", "msg_index")
    seq = _gaps(cols, SITTING_KEY, ["ts_ms", "msg_index", "role_id"], ["ts_ms", "role_id"], max_gap_ms, bucket_ms)
    credited = seq.where(F.col("gap_ms").isNotNull()).select(
        "game_id", "player_id", F.col("prev.role_id").alias("role_id"), F.col("gap_ms").alias("ms"))
    present = cols.select("game_id", "player_id", "role_id", F.lit(0).cast("bigint").alias("ms"))
    return (present.unionByName(credited).groupBy("game_id", "player_id", "role_id")
            .agg(F.sum("ms").cast("bigint").alias("playtime_ms")))


def player_playtime(events: DataFrame, max_gap_ms: int = DEFAULTS.max_gap_ms,
                    bucket_ms: int = DEFAULTS.order_bucket_ms) -> DataFrame:
    """Time per (game, player): activity in each session splits into sittings
    at gaps longer than ``max_gap_ms``; a sitting lasts from its first to its
    last event. The sum of sitting lengths is the sum of the gaps that do not
    split, which needs only each event's predecessor."""
    cols = events.select(*SITTING_KEY, "ts_ms")
    seq = _gaps(cols, SITTING_KEY, ["ts_ms"], ["ts_ms"], max_gap_ms, bucket_ms)
    return seq.groupBy("game_id", "player_id").agg(
        F.coalesce(F.sum("gap_ms"), F.lit(0)).cast("bigint").alias("playtime_ms"))


def boss_attack_intervals(events: DataFrame, bucket_ms: int = DEFAULTS.order_bucket_ms) -> DataFrame:
    """Attacks on the two bosses per (game, player, monster type), with the
    smallest, largest and mean gap between consecutive attacks."""
    attacks = events.where((F.col("action_type") == ATTACK_MONSTER)
                           & F.col("monster_type").isin(*BOSS_MONSTER_TYPES)) \
        .select("game_id", "player_id", "monster_type", "ts_ms", "msg_index")
    keys = ["game_id", "player_id", "monster_type"]
    seq = _gaps(attacks, keys, ["ts_ms", "msg_index"], ["ts_ms"], None, bucket_ms)
    return seq.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_attacks"), F.min("gap_ms").alias("min_gap_ms"),
        F.max("gap_ms").alias("max_gap_ms"), F.avg("gap_ms").alias("avg_gap_ms"))


def role_switches(events: DataFrame, bucket_ms: int = DEFAULTS.order_bucket_ms) -> DataFrame:
    """Players who changed role within a game session: distinct roles and
    the number of consecutive event pairs whose role differs."""
    keys = ["game_id", "session_id", "player_id"]
    cols = events.select(*keys, "role_id", "ts_ms", "msg_index")
    seq = with_previous(cols, keys, ["ts_ms", "msg_index", "role_id"], ["role_id"], bucket_ms)
    switched = F.when(F.col("prev.role_id") != F.col("role_id"), 1).otherwise(0)
    return (seq.groupBy(*keys)
            .agg(F.count_distinct("role_id").alias("n_roles"), F.sum(switched).cast("bigint").alias("n_switches"))
            .where(F.col("n_roles") >= 2))


def game_active_time(events: DataFrame) -> DataFrame:
    """Per game and UTC hour: events, distinct players, distinct active minutes."""
    return (events.groupBy("game_id", hour_of_ms(F.col("ts_ms")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("player_id").alias("n_players"),
                 F.count_distinct(F.floor(F.col("ts_ms") / 60_000)).alias("active_minutes")))


def player_action_profile(events: DataFrame) -> DataFrame:
    """Per game and player: monster attacks, player attacks and purchases."""
    a = F.col("action_type")
    return events.groupBy("game_id", "player_id").agg(
        F.count_if(a == ATTACK_MONSTER).alias("monster_attacks"),
        F.count_if(a == ATTACK_PLAYER).alias("player_attacks"),
        F.count_if(a == BUY_ITEM).alias("purchases"))


def pvp_attack_pairs(events: DataFrame) -> DataFrame:
    """How often each player attacked each other player, per game."""
    return (events.where((F.col("action_type") == ATTACK_PLAYER) & F.col("attacked_role_id").isNotNull())
            .groupBy("game_id", "player_id", "attacked_role_id").agg(F.count(F.lit(1)).alias("n_attacks")))


def map_activity_hourly(events: DataFrame) -> DataFrame:
    return (events.where(F.col("map_id").isNotNull())
            .groupBy("map_id", hour_of_ms(F.col("ts_ms")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("player_id").alias("n_players")))


def idle_rate_by_game(events: DataFrame) -> DataFrame:
    return (events.groupBy("game_id", day_of_ms(F.col("ts_ms")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("action_type") == IDLE).alias("n_idle_events"))
            .withColumn("idle_share", F.col("n_idle_events") / F.col("n_events")))


def player_daily_summary(events: DataFrame) -> DataFrame:
    a = F.col("action_type")
    return (events.groupBy("player_id", day_of_ms(F.col("ts_ms")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("game_id").alias("n_games"),
                 F.count_distinct("game_id", "session_id").alias("n_sessions"),
                 F.count_if(a == CHAT).alias("n_chat"), F.count_if(a == BUY_ITEM).alias("purchases"),
                 F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms")))


def session_summary(events: DataFrame) -> DataFrame:
    return (events.groupBy("game_id", "session_id")
            .agg(F.count_distinct("player_id").alias("n_players"), F.count_distinct("role_id").alias("n_roles"),
                 F.count(F.lit(1)).alias("n_events"), F.min("ts_ms").alias("start_ms"),
                 F.max("ts_ms").alias("end_ms"))
            .withColumn("length_ms", F.col("end_ms") - F.col("start_ms")))


def top_active_players(events: DataFrame, k: int = 10, spread: int = 256) -> DataFrame:
    """The ``k`` most active players per game (ties to the smaller id).

    Ranking a whole game in one window partition would sort all its players
    in one task, so ranking runs twice: first within ``spread`` hash slices
    of each game, keeping each slice's top ``k`` (which must contain the
    game's top ``k``), then over those few candidates."""
    counts = events.groupBy("game_id", "player_id").agg(F.count(F.lit(1)).alias("n_events"))
    order = [F.col("n_events").desc(), F.col("player_id").asc()]
    slice_col = F.pmod(F.xxhash64("player_id"), F.lit(spread))
    candidates = (counts.withColumn("_slice", slice_col)
                  .withColumn("_r", F.row_number().over(Window.partitionBy("game_id", "_slice").orderBy(*order)))
                  .where(F.col("_r") <= k))
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("game_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("game_id", F.col("rank").cast("int"), "player_id", "n_events")


def item_purchase_popularity(events: DataFrame) -> DataFrame:
    return (events.where((F.col("action_type") == BUY_ITEM) & F.col("item_id").isNotNull())
            .groupBy("game_id", "item_id")
            .agg(F.count(F.lit(1)).alias("n_purchases"), F.count_distinct("player_id").alias("n_buyers")))


def monster_attack_stats(events: DataFrame) -> DataFrame:
    return (events.where((F.col("action_type") == ATTACK_MONSTER) & F.col("monster_type").isNotNull())
            .groupBy("game_id", "monster_type")
            .agg(F.count(F.lit(1)).alias("n_attacks"), F.count_distinct("player_id").alias("n_players"),
                 F.count_distinct("monster_id").alias("n_monsters")))


def late_arrival_profile(events: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """How late events arrive per game and event hour (arrival minus event
    time, in whole milliseconds), to choose a watermark delay."""
    delay = F.unix_millis("ingest_ts") - F.col("ts_ms")
    return (events.withColumn("_delay", delay)
            .groupBy("game_id", hour_of_ms(F.col("ts_ms")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("_delay") > late_ms).alias("n_late"),
                 F.max("_delay").alias("max_delay_ms")))


def role_share_daily(events: DataFrame) -> DataFrame:
    """Sessions (game, session) per role and UTC day, and their share of all
    sessions active that day."""
    day = day_of_ms(F.col("ts_ms")).alias("day")
    used = events.select(day, "role_id", "game_id", "session_id").distinct()
    per_role = used.groupBy("day", "role_id").agg(F.count(F.lit(1)).alias("n_sessions"))
    per_day = used.select("day", "game_id", "session_id").distinct().groupBy("day").agg(
        F.count(F.lit(1)).alias("_day_sessions"))
    return (per_role.join(per_day, "day")
            .select("day", "role_id", "n_sessions", (F.col("n_sessions") / F.col("_day_sessions")).alias("share")))


def sitting_summary(events: DataFrame, max_gap_ms: int = DEFAULTS.max_gap_ms,
                    bucket_ms: int = DEFAULTS.order_bucket_ms) -> DataFrame:
    """One row per sitting: a run of a (game, player, session)'s events with
    no pause longer than ``max_gap_ms``. A sitting starts at an event with
    no predecessor or with a longer pause before it; each event belongs to
    the latest start at or before it."""
    cols = events.select(*SITTING_KEY, "ts_ms")
    seq = _gaps(cols, SITTING_KEY, ["ts_ms"], ["ts_ms"], None, bucket_ms)
    starts = seq.withColumn("_start", F.when(F.col("gap_ms").isNull() | (F.col("gap_ms") > max_gap_ms),
                                             F.col("ts_ms")))
    tagged = with_running_max(starts.drop("prev", "gap_ms"), SITTING_KEY, ["ts_ms"], "_start", "sitting_start_ms",
                              bucket_ms)
    return (tagged.groupBy(*SITTING_KEY, "sitting_start_ms")
            .agg(F.max("ts_ms").alias("sitting_end_ms"), F.count(F.lit(1)).alias("n_events"))
            .withColumn("length_ms", F.col("sitting_end_ms") - F.col("sitting_start_ms")))


def chat_masking_by_player(masked_chat: DataFrame) -> DataFrame:
    """Per player and UTC day: chat lines sent and lines that needed masking."""
    return (masked_chat.groupBy("player_id", day_of_ms(F.col("ts_ms")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_chat"), F.count_if(F.col("was_masked")).alias("n_masked")))
