"""Moderation: flood detection, blocking, allowlist exemption, chat masking
and idle alerts.

Flooders are detected in, and blocked from, the same event stream. The steps
are separate DataFrame functions joined by tables:
detection produces offenders, offenders are merged into the persistent
blocklist, and cleaning drops a blocked player's events from the start of
its block (``as_of``) or entirely (``snapshot``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from playerlens.config import CHAT, DEFAULTS, IDLE
from playerlens.functions.text import contains_any, mask_literals
from playerlens.functions.time import timestamp_of_ms, utc_text
from playerlens.operators.joins import sized_broadcast
from playerlens.operators.windows import windowed_counts, with_event_time


def detect_flooding(events: DataFrame, threshold: int = DEFAULTS.flood_threshold,
                    length: str = DEFAULTS.window, time_col: str = "event_time") -> DataFrame:
    """(window, player) pairs with at least ``threshold`` events of any kind,
    across all games: ``window_start, window_end, player_id, n_events``."""
    counts = windowed_counts(events, ["player_id"], length, time_col=time_col)
    return counts.where(F.col("n_events") >= threshold)


def exempt_allowlisted(offenders: DataFrame, allowed_ids: DataFrame,
                       row_limit: int = DEFAULTS.broadcast_row_limit) -> DataFrame:
    """Drop offenders whose player is allowlisted. This never lifts a block
    that is already stored."""
    return offenders.join(sized_broadcast(allowed_ids.select("player_id"), row_limit), "player_id",
                          "left_anti").select(*offenders.columns)


def new_blocks(offenders: DataFrame) -> DataFrame:
    """A block starts at the end of the player's first offending window."""
    return offenders.groupBy("player_id").agg(F.min("window_end").alias("blocked_at"))


def merge_blocklist(current: DataFrame, blocks: DataFrame) -> DataFrame:
    """Distinct union keeping each player's earliest block start; never
    removes or delays a block, so re-running it changes nothing."""
    return (current.select("player_id", "blocked_at").unionByName(blocks.select("player_id", "blocked_at"))
            .groupBy("player_id").agg(F.min("blocked_at").alias("blocked_at")))


def drop_blocked(events: DataFrame, blocked: DataFrame, mode: str = "as_of",
                 row_limit: int = DEFAULTS.broadcast_row_limit) -> DataFrame:
    """Remove blocked players' events; columns and repeats are unchanged.

    ``as_of`` drops events at or after the block start (event time);
    ``snapshot`` drops every event of a listed player."""
    side = sized_broadcast(blocked.select("player_id", "blocked_at"), row_limit).alias("_b")
    ev = events.alias("_e")
    if mode == "snapshot":
        cond = F.col("_e.player_id") == F.col("_b.player_id")
    elif mode == "as_of":
        cond = (F.col("_e.player_id") == F.col("_b.player_id")) & \
               (timestamp_of_ms(F.col("_e.ts_ms")) >= F.col("_b.blocked_at"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return ev.join(side, cond, "left_anti").select(*[F.col(f"_e.{c}").alias(c) for c in events.columns])


def keep_listed(events: DataFrame, player_ids: DataFrame,
                row_limit: int = DEFAULTS.broadcast_row_limit) -> DataFrame:
    """Keep only the events of the listed players."""
    return events.join(sized_broadcast(player_ids.select("player_id").distinct(), row_limit),
                       "player_id", "left_semi").select(*events.columns)


def mask_chat(chat: DataFrame, pattern: str | None, mask: str = DEFAULTS.mask) -> DataFrame:
    """Replace vocabulary words in ``mes_content`` with ``mask``, left to right,
    longest word first at each position; adds ``was_masked``.

    ``pattern`` comes from ``vocabulary_pattern``; None masks nothing."""
    cols = [mask_literals(F.col("mes_content"), pattern, mask).alias("mes_content")
            if c == "mes_content" else F.col(c) for c in chat.columns]
    return chat.select(*cols, contains_any(F.col("mes_content"), pattern).alias("was_masked"))


def filter_action(events: DataFrame, *actions: int) -> DataFrame:
    """Keep the events of the given action types (pushed down to the scan)."""
    return events.where(F.col("action_type").isin(*actions))


def chat_events(events: DataFrame) -> DataFrame:
    return filter_action(events, CHAT)


def _latest(order_ts: Column, order_idx: Column, role: Column) -> Column:
    # Latest by (ts_ms, msg_index); remaining ties go to the smaller role.
    return F.max(F.struct(order_ts.alias("ts"), order_idx.alias("idx"), (-role).alias("neg_role")))


def detect_idle(events: DataFrame, threshold: int = DEFAULTS.idle_threshold,
                length: str = DEFAULTS.window, time_col: str = "event_time") -> DataFrame:
    """(window, game, session, player) with at least ``threshold`` idle
    events, with the role and time of the latest of them."""
    idle = with_event_time(filter_action(events, IDLE)).withColumn("window", F.window(time_col, length))
    keys = ["window", "game_id", "session_id", "player_id"]
    if not events.isStreaming:
        # Finding the last role sorts; counting first leaves only few rows to sort.
        busy = idle.groupBy(*keys).count().where(F.col("count") >= threshold).select(*keys)
        idle = idle.join(busy, keys, "left_semi")
    return (idle.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_idle"),
                 _latest(F.col("ts_ms"), F.col("msg_index"), F.col("role_id")).alias("_last"))
            .where(F.col("n_idle") >= threshold)
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "game_id", "session_id", "player_id", "n_idle",
                    (-F.col("_last.neg_role")).alias("last_role_id"), F.col("_last.ts").alias("last_ts_ms")))


def _fill_template(template: str, values: dict[str, Column]) -> Column:
    """Split the template once on the driver and concatenate literals and
    columns, so rendering stays a JVM-side expression."""
    parts: list[Column] = []
    rest = template
    while rest:
        positions = [(rest.find("{" + k + "}"), k) for k in values if ("{" + k + "}") in rest]
        if not positions:
            parts.append(F.lit(rest))
            break
        pos, key = min(positions)
        if pos:
            parts.append(F.lit(rest[:pos]))
        parts.append(values[key].cast("string"))
        rest = rest[pos + len(key) + 2:]
    return F.concat(*parts) if parts else F.lit("")


def alert_id(window_start: Column, *keys: Column) -> Column:
    """Stable id of a detection: equal across reruns and restarts."""
    return F.sha2(F.concat_ws("/", F.unix_millis(window_start).cast("string"),
                              *[k.cast("string") for k in keys]), 256)


def render_alerts(idle: DataFrame, subject: str = DEFAULTS.alert_subject,
                  template: str = DEFAULTS.alert_template) -> DataFrame:
    """One templated warning per idle detection. Placeholders: {player_id},
    {time} (last idle event, yyyy-MM-dd HH:mm:ss UTC), {game_id}, {role_id}."""
    body = _fill_template(template, {
        "player_id": F.col("player_id"),
        "time": utc_text(timestamp_of_ms("last_ts_ms"), "yyyy-MM-dd HH:mm:ss"),
        "game_id": F.col("game_id"),
        "role_id": F.col("last_role_id"),
    })
    return idle.select(
        alert_id(F.col("window_start"), F.col("game_id"), F.col("session_id"), F.col("player_id")).alias("alert_id"),
        "window_start", "window_end", "game_id", "session_id", "player_id", "n_idle", "last_role_id", "last_ts_ms",
        F.lit(subject).alias("subject"), body.alias("body"))
