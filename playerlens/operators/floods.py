"""Floods wherever they start, and blocks that end.

Fixed windows can cut a flood in two, so that neither half reaches the
threshold. Here every span of the window's length counts, whatever its start.
A player's time is cut into buckets that overlap by one span, so a bot's events
are spread over many tasks and each bucket still sees all it needs.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window, functions as F

from playerlens.config import DEFAULTS
from playerlens.functions.time import timestamp_of_ms
from playerlens.operators.joins import sized_broadcast
from playerlens.operators.sequence import with_running_max


def flood_episodes(events: DataFrame, threshold: int = DEFAULTS.flood_threshold, length_ms: int = 3000,
                   bucket_ms: int = DEFAULTS.order_bucket_ms) -> DataFrame:
    """Per player and flood: ``flood_start``, ``flood_end`` and ``n_events``.

    A span of ``length_ms`` with at least ``threshold`` events is dense; dense
    spans that share an event belong to one flood."""
    bucket_ms = max(bucket_ms, 2 * length_ms)
    counts = events.groupBy("player_id", "ts_ms").agg(F.count(F.lit(1)).alias("n"))

    def bucket(ms: Column) -> Column:
        return ms - F.pmod(ms, F.lit(bucket_ms))

    at, reach = F.col("ts_ms"), length_ms - 1
    near = counts.withColumn("bucket", F.explode(F.array_distinct(F.array(bucket(at - reach), bucket(at), bucket(at + reach)))))
    span = Window.partitionBy("player_id", "bucket").orderBy("ts_ms")
    dense = F.when(F.sum("n").over(span.rangeBetween(0, reach)) >= threshold, at)
    # The first dense span that an event is in; a flood begins where that is the event's own.
    first = F.min("dense").over(span.rangeBetween(-reach, 0))
    held = near.withColumn("dense", dense).withColumn("first", first).where(F.col("first").isNotNull() & (F.col("bucket") == bucket(at)))
    held = held.select("player_id", "ts_ms", "n", F.when(F.col("first") == at, at).alias("begins"))
    held = with_running_max(held, ["player_id"], ["ts_ms"], "begins", "flood", bucket_ms)
    return (held.groupBy("player_id", "flood").agg(F.max("ts_ms").alias("last"), F.sum("n").alias("n_events"))
            .select("player_id", timestamp_of_ms("flood").alias("flood_start"), timestamp_of_ms("last").alias("flood_end"), "n_events"))


def temporary_blocks(stored: DataFrame, offenders: DataFrame, length: str = "24 hours") -> DataFrame:
    """Blocks of limited length: from each stored block's start and each offending
    window's end. Those of a player that overlap or touch are one."""
    starts = stored.select("player_id", F.col("blocked_at").alias("start"), F.lit(0).alias("flood")).unionByName(
        offenders.select("player_id", F.col("window_end").alias("start"), F.lit(1).alias("flood")))
    # No player has more rows here than there are windows.
    by_start, end = Window.partitionBy("player_id").orderBy("start"), F.col("start") + F.expr(f"INTERVAL {length}")
    begins = F.coalesce(F.lag(end).over(by_start) < F.col("start"), F.lit(True))
    numbered = starts.withColumn("begins", begins.cast("int")).withColumn("block", F.sum("begins").over(by_start))
    return (numbered.groupBy("player_id", "block").agg(F.min("start").alias("block_start"), F.max(end).alias("block_end"),
                                                       F.sum("flood").cast("bigint").alias("n_floods")).drop("block"))


def _in_block(event: str, block: str) -> Column:
    at = timestamp_of_ms(F.col(f"{event}.ts_ms"))
    return ((F.col(f"{event}.player_id") == F.col(f"{block}.player_id"))
            & (at >= F.col(f"{block}.block_start")) & (at < F.col(f"{block}.block_end")))


def outside_blocks(events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Events that no block of their player covers; what a player sends between blocks stays."""
    return events.alias("e").join(sized_broadcast(blocks).alias("b"), _in_block("e", "b"), "left_anti")


def with_removed(blocks: DataFrame, events: DataFrame) -> DataFrame:
    """``blocks`` with ``n_removed``, the events that each covers."""
    removed = (events.select("player_id", "ts_ms").alias("e").join(sized_broadcast(blocks).alias("b"), _in_block("e", "b"))
               .groupBy("b.player_id", "b.block_start").agg(F.count(F.lit(1)).alias("n_removed")))
    found = blocks.join(removed, ["player_id", "block_start"], "left")
    return found.withColumn("n_removed", F.coalesce("n_removed", F.lit(0).cast("bigint"))).select(*blocks.columns, "n_removed")


def compare_rules(events: DataFrame, allowed: DataFrame, lengths: list[int], thresholds: list[int]) -> DataFrame:
    """What each pair of window length (seconds) and threshold would catch.

    Events are counted once, in windows that divide all lengths; the longer
    windows add those counts up."""
    step = gcd(*lengths) * 1000
    start = lambda ms, length: ms - F.pmod(ms, F.lit(length))
    counted = events.groupBy("player_id", start(F.col("ts_ms"), step).alias("at")).agg(F.count(F.lit(1)).alias("n"))
    wider = F.explode(F.array(*[F.struct(F.lit(s).alias("window_seconds"), start(F.col("at"), s * 1000).alias("at")) for s in lengths]))
    windows = (counted.select("player_id", "n", wider.alias("w"))
               .groupBy("player_id", "w").agg(F.sum("n").alias("n")).where(F.col("n") >= min(thresholds)))
    reached = F.explode(F.filter(F.array(*[F.lit(t) for t in thresholds]), lambda t: t <= F.col("n")))
    players = (windows.select("player_id", "w.window_seconds", "n", reached.alias("threshold"))
               .groupBy("window_seconds", "threshold", "player_id").agg(F.count(F.lit(1)).alias("n_hits"), F.sum("n").alias("n_events")))
    exempt = sized_broadcast(allowed.select("player_id").distinct().withColumn("exempt", F.lit(1)))
    found = players.join(exempt, "player_id", "left").groupBy("window_seconds", "threshold").agg(
        F.sum("n_hits").alias("n_hits"), F.sum("n_events").alias("n_events"),
        F.count(F.lit(1)).alias("n_players"), F.count("exempt").alias("n_exempt"))
    rules = events.sparkSession.createDataFrame([(s, t) for s in lengths for t in thresholds], "window_seconds int, threshold int")
    return rules.join(found, ["window_seconds", "threshold"], "left").fillna(0)
