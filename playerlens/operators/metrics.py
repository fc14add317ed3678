"""Windowed player and role metrics, and the metric table they feed.

Distinct counts are written as two aggregations (dedupe the tuple, then
count) so the same plan runs on a stream; in batch Catalyst would produce the
same Expand-free two-stage plan for count_distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from playerlens.config import DEFAULTS, TARGET_GAME, TARGET_ROLE
from playerlens.functions.time import timestamp_of_ms, window_columns, window_of
from playerlens.operators.windows import distinct_per_window, with_event_time


def online_players(events: DataFrame, length: str = DEFAULTS.window, time_col: str = "event_time") -> DataFrame:
    """Per game and window, distinct (session, player) pairs: a player in two
    sessions counts twice."""
    return distinct_per_window(events, ["game_id"], ["session_id", "player_id"], length, time_col)


def unique_players(events: DataFrame, length: str = DEFAULTS.window, time_col: str = "event_time") -> DataFrame:
    """Per game and window, distinct players regardless of session."""
    return distinct_per_window(events, ["game_id"], ["player_id"], length, time_col)


def role_popularity(events: DataFrame, length: str = DEFAULTS.window, time_col: str = "event_time") -> DataFrame:
    """Per role and window, distinct (game, session) pairs, pooled over games."""
    return distinct_per_window(events, ["role_id"], ["game_id", "session_id"], length, time_col)


def first_role_popularity(events: DataFrame, length: str = DEFAULTS.window) -> DataFrame:
    """Per game and window, sessions counted by the role of their earliest
    event in the window (by ts_ms, msg_index, then the smaller role)."""
    ev = with_event_time(events)
    firsts = (ev.groupBy(window_of(F.col("event_time"), length).alias("window"), "game_id", "session_id")
              .agg(F.min(F.struct("ts_ms", "msg_index", "role_id")).alias("_first")))
    return (firsts.groupBy("window", "game_id", F.col("_first.role_id").alias("role_id"))
            .agg(F.count(F.lit(1)).alias("online_number"))
            .select(*window_columns(), "game_id", "role_id", "online_number"))


def session_rosters(events: DataFrame, length: str = DEFAULTS.window) -> DataFrame:
    """Ascending distinct players per game session and window."""
    ev = with_event_time(events)
    return (ev.groupBy(window_of(F.col("event_time"), length).alias("window"), "game_id", "session_id")
            .agg(F.sort_array(F.collect_set("player_id")).alias("roster"))
            .select(*window_columns(), "game_id", "session_id", "roster"))


def roster_recurrence(rosters: DataFrame) -> DataFrame:
    """In how many windows each session had exactly each roster."""
    return rosters.groupBy("game_id", "session_id", "roster").agg(F.count(F.lit(1)).alias("n_windows"))


def idle_bursts(events: DataFrame, threshold: int = DEFAULTS.idle_threshold,
                length: str = DEFAULTS.window) -> DataFrame:
    """Idle events repeated within one millisecond by the same game, session,
    player and role: the earlier detector's key, with the exact time in it."""
    idle = with_event_time(events.where(F.col("action_type") == 0))
    keys = ["game_id", "session_id", "player_id", "role_id", "ts_ms"]
    return (idle.groupBy(window_of(F.col("event_time"), length).alias("window"), *keys)
            .agg(F.count(F.lit(1)).alias("n_idle"))
            .where(F.col("n_idle") >= threshold)
            .select(*window_columns(), *keys, "n_idle"))


def cumulative_players(events: DataFrame, length: str = "1 hour") -> DataFrame:
    """Newcomers per game and window, and the running total of players seen.

    A player's first time in a game is its smallest ts_ms there. The running
    sum is a window function partitioned by game over one row per active
    window, so its partitions grow with the time span, not with the events."""
    ev = with_event_time(events)
    active = ev.groupBy(window_of(F.col("event_time"), length).alias("window"), "game_id").agg(
        F.count(F.lit(1)).alias("_rows")).select("window", "game_id")
    firsts = (ev.groupBy("game_id", "player_id").agg(F.min("ts_ms").alias("_first"))
              .groupBy(window_of(timestamp_of_ms("_first"), length).alias("window"), "game_id")
              .agg(F.count(F.lit(1)).alias("new_players")))
    joined = active.join(firsts, ["window", "game_id"], "left").fillna(0, ["new_players"])
    running = Window.partitionBy("game_id").orderBy(F.col("window.start")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return joined.select(*window_columns(), "game_id", F.col("new_players").cast("bigint").alias("new_players"),
                         F.sum("new_players").over(running).cast("bigint").alias("total_players"))


def to_metric_rows(players: DataFrame, roles: DataFrame, params: str = "") -> DataFrame:
    """Game counts (target_type 1) and role counts (target_type 2) as rows of
    the metric table; ``now_time`` is the window end in epoch ms."""
    def shape(df: DataFrame, entry: str, target: int) -> DataFrame:
        return df.select(F.col(entry).cast("bigint").alias("entry_id"), F.lit(target).alias("target_type"),
                         F.col("online_number").cast("bigint").alias("online_number"),
                         F.unix_millis("window_end").alias("now_time"), F.lit(params).alias("params"))
    return shape(players, "game_id", TARGET_GAME).unionByName(shape(roles, "role_id", TARGET_ROLE))


METRIC_KEY = ["entry_id", "target_type", "now_time"]


def fold_metrics(metrics: DataFrame) -> DataFrame:
    """One row per metric key: the additive upsert's meaning of repeated
    rows is their sum. ``params`` keeps one of the stored values."""
    return (metrics.groupBy(*METRIC_KEY)
            .agg(F.sum("online_number").cast("bigint").alias("online_number"), F.max("params").alias("params"))
            .select("entry_id", "target_type", "online_number", "now_time", "params"))


def add_metrics(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Additive upsert: stored rows of a key plus its new count. ``params``
    is the empty string where a new row exists, else a stored value."""
    tagged = (stored.select("entry_id", "target_type", "online_number", "now_time", "params",
                            F.lit(False).alias("_new"))
              .unionByName(new_rows.select("entry_id", "target_type", "online_number", "now_time",
                                           "params", F.lit(True).alias("_new"))))
    return (tagged.groupBy(*METRIC_KEY)
            .agg(F.sum("online_number").cast("bigint").alias("online_number"),
                 F.max("_new").alias("_has_new"),
                 F.max(F.when(~F.col("_new"), F.col("params"))).alias("_stored_params"),
                 F.max(F.when(F.col("_new"), F.col("params"))).alias("_new_params"))
            .select("entry_id", "target_type", "online_number", "now_time",
                    F.when(F.col("_has_new"), F.col("_new_params")).otherwise(F.col("_stored_params")).alias("params")))


def metric_rollup_hourly(metrics: DataFrame) -> DataFrame:
    """Hourly peak and mean of the folded per-window metrics."""
    folded = fold_metrics(metrics)
    hour = timestamp_of_ms(F.col("now_time") - F.pmod(F.col("now_time"), F.lit(3_600_000)))
    return (folded.groupBy("entry_id", "target_type", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_windows"), F.max("online_number").alias("peak_online"),
                 F.avg("online_number").alias("avg_online")))


def peak_online_players(events: DataFrame, length: str = DEFAULTS.window) -> DataFrame:
    """Each game's daily peak of online players and the first window reaching it."""
    per_window = online_players(events, length)
    best = F.max(F.struct(F.col("online_number").alias("n"), (-F.unix_micros("window_start")).alias("neg_start")))
    return (per_window.groupBy("game_id", F.to_date("window_start").alias("day"))
            .agg(best.alias("_peak"))
            .select("game_id", "day", F.col("_peak.n").alias("peak_online"),
                    F.timestamp_micros(-F.col("_peak.neg_start")).alias("peak_window_start")))


def sliding_window_counts(events: DataFrame, length: str = "60 seconds", slide: str = "15 seconds") -> DataFrame:
    """Events per game and action in overlapping windows."""
    ev = with_event_time(events)
    return (ev.groupBy(window_of(F.col("event_time"), length, slide).alias("window"), "game_id", "action_type")
            .agg(F.count(F.lit(1)).alias("n_events"))
            .select(*window_columns(), "game_id", "action_type", "n_events"))


def metric_rows(events: DataFrame, length: str = DEFAULTS.window, params: str = "") -> DataFrame:
    """Online players per game and sessions per role as rows of the metric
    table, from one pass: each event counts towards its game and its role,
    and both distinct counts are one."""
    ev = with_event_time(events)
    counted = F.array(
        F.struct(F.lit(TARGET_GAME).alias("target_type"), F.col("game_id").cast("bigint").alias("entry_id"),
                 F.col("session_id").alias("a"), F.col("player_id").alias("b")),
        F.struct(F.lit(TARGET_ROLE).alias("target_type"), F.col("role_id").cast("bigint").alias("entry_id"),
                 F.col("game_id").cast("bigint").alias("a"), F.col("session_id").alias("b")))
    distinct = ev.select(window_of(F.col("event_time"), length).alias("window"), F.inline(counted)).distinct()
    return (distinct.groupBy("window", "target_type", "entry_id").agg(F.count(F.lit(1)).alias("online_number"))
            .select("entry_id", "target_type", "online_number", F.unix_millis("window.end").alias("now_time"),
                    F.lit(params).alias("params")))
