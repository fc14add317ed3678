"""Estimates with bounded memory per group: HyperLogLog distinct counts,
Greenwald-Khanna quantiles and heavy hitters.

Each sketch is a partial aggregate, so it merges map-side and a hot game or
day never ships its raw rows through the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from playerlens.config import DEFAULTS
from playerlens.functions.time import day_of_ms, window_columns, window_of
from playerlens.operators.behavior import session_summary
from playerlens.operators.windows import with_event_time


def approx_online_players(events: DataFrame, length: str = DEFAULTS.window, rsd: float = 0.015) -> DataFrame:
    """Estimated distinct (session, player) pairs per game and window. The
    set of (window, game) keys is exact; only the count is estimated. Most
    groups have few players, and a sketch takes some ten bytes for each until
    it reaches its full size, 8192 registers at rsd 0.015, where 5% is over
    four standard errors."""
    ev = with_event_time(events)
    # One 64-bit hash per (session, player) pair feeds the sketch; no strings are built.
    pair = F.xxhash64("session_id", "player_id")
    registers_log2 = math.ceil(2 * math.log2(1.04 / rsd))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(pair, registers_log2))
    return (ev.groupBy(window_of(F.col("event_time"), length).alias("window"), "game_id")
            .agg(estimate.alias("online_estimate"))
            .select(*window_columns(), "game_id", F.greatest(F.col("online_estimate"), F.lit(1)).alias("online_estimate")))


def approx_daily_active_players(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (events.groupBy("game_id", day_of_ms(F.col("ts_ms")).alias("day"))
            .agg(F.approx_count_distinct("player_id", rsd).alias("active_estimate")))


def session_length_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of session length per game; the rank error of
    ``percentile_approx`` is 1/accuracy."""
    lengths = session_summary(events).select("game_id", "length_ms")
    q = F.percentile_approx("length_ms", [0.5, 0.9, 0.99], accuracy)
    return (lengths.groupBy("game_id").agg(F.count(F.lit(1)).alias("n_sessions"), q.alias("_q"))
            .select("game_id", "n_sessions", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
                    F.col("_q")[2].alias("p99_ms")))


def approx_top_talkers(events: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Players producing at least ``share`` of a day's events.

    One frequent-items sketch per day tracks ``tracked`` players, however many
    there are. A count is never too low, and too high by at most a few
    ``tracked``-ths of the day's events, so no such player is missed."""
    top = F.expr(f"approx_top_k(player_id, {int(2 / share)}, {tracked})")
    days = events.groupBy(day_of_ms(F.col("ts_ms")).alias("day")).agg(F.count(F.lit(1)).alias("_total"), top.alias("_top"))
    return (days.select("day", "_total", F.inline("_top"))
            .where(F.col("count") >= F.lit(share) * F.col("_total"))
            .select("day", F.col("item").alias("player_id"), F.col("count").alias("est_events")))
