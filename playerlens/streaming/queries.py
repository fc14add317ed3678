"""Streaming versions of the detectors, metrics and counters.

The windowed operators are the batch ones, applied after ``withWatermark``;
the watermark delay must cover the stream's largest lateness, or late rows
are dropped. Detectors run in append mode, so each closed window is emitted
exactly once. Distinct counts run in update mode as dedupe-then-count (a
stream rejects count_distinct), so current counts are visible at once and
corrected as late rows arrive; folding the sink by key gives the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playerlens.config import DEFAULTS
from playerlens.functions.time import event_time, window_columns, window_of
from playerlens.operators import approx, counters, moderation

LATE_DELAY = "4 days"


def with_watermark(events: DataFrame, delay: str = LATE_DELAY) -> DataFrame:
    if "event_time" not in events.columns:
        events = events.withColumn("event_time", event_time())
    return events.withWatermark("event_time", delay)


def flood_windows(events: DataFrame, delay: str = LATE_DELAY, threshold: int = DEFAULTS.flood_threshold,
                  length: str = DEFAULTS.window) -> DataFrame:
    """Closed (window, player) pairs with at least ``threshold`` events."""
    return moderation.detect_flooding(with_watermark(events, delay), threshold, length)


def idle_windows(events: DataFrame, delay: str = LATE_DELAY, threshold: int = DEFAULTS.idle_threshold,
                 length: str = DEFAULTS.window) -> DataFrame:
    return moderation.detect_idle(with_watermark(events, delay), threshold, length)


def distinct_updates(events: DataFrame, group: list[str], distinct: list[str], delay: str = LATE_DELAY,
                     length: str = DEFAULTS.window, out: str = "online_number") -> DataFrame:
    """Update-mode distinct counts per window and ``group``."""
    ev = with_watermark(events, delay)
    seen = (ev.select(window_of(F.col("event_time"), length).alias("window"), *group, *distinct)
            .dropDuplicates(["window", *group, *distinct]))
    return (seen.groupBy("window", *group).agg(F.count(F.lit(1)).alias(out))
            .select(*window_columns(), *group, out))


def online_player_updates(events: DataFrame, delay: str = LATE_DELAY, length: str = DEFAULTS.window) -> DataFrame:
    return distinct_updates(events, ["game_id"], ["session_id", "player_id"], delay, length)


def role_popularity_updates(events: DataFrame, delay: str = LATE_DELAY, length: str = DEFAULTS.window) -> DataFrame:
    return distinct_updates(events, ["role_id"], ["game_id", "session_id"], delay, length)


def approx_online_updates(events: DataFrame, delay: str = LATE_DELAY, length: str = DEFAULTS.window,
                          rsd: float = 0.015) -> DataFrame:
    """Update-mode estimate of online players per game and window: state is
    one HyperLogLog sketch per (window, game), however many players, and
    sketches merge order-independently, so the folded result equals the
    batch estimate."""
    return approx.approx_online_players(with_watermark(events, delay), length, rsd)


def activity_updates(events: DataFrame) -> DataFrame:
    """Running totals per (game, session, player); keys never expire, so no
    watermark and no late drop (state lives in the state store)."""
    return counters.running_activity(events)
