"""Running activity counters per (game, session, player).

Running totals are keyed by game, session and player and stored as a table.
A run's new totals are merged into it by a full outer join on the key, with
one of three merge modes: overwrite, add, or insert-if-absent.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, functions as F

from playerlens.operators.joins import sized_broadcast

KEY = ["game_id", "session_id", "player_id"]
COUNTER_COLUMNS = KEY + ["total_events", "last_seen_ms", "expires_at"]


def running_activity(events: DataFrame) -> DataFrame:
    """Events so far and the latest event time per key."""
    return events.groupBy(*KEY).agg(F.count(F.lit(1)).alias("total_events"), F.max("ts_ms").alias("last_seen_ms"))


def merge_counters(stored: DataFrame, new_totals: DataFrame, mode: str = "overwrite") -> DataFrame:
    """One row per key in either table.

    * ``overwrite``: new totals replace stored ones (expires_at null);
      keys without new totals keep their stored row.
    * ``add``: totals add up, last_seen_ms is the larger, expires_at stays.
    * ``if_absent``: stored keys keep their row; new keys are inserted.
    """
    s = stored.select(*KEY, F.col("total_events").alias("_s_total"), F.col("last_seen_ms").alias("_s_seen"),
                      F.col("expires_at").alias("_s_exp"), F.lit(True).alias("_s"))
    n = new_totals.select(*KEY, F.col("total_events").alias("_n_total"), F.col("last_seen_ms").alias("_n_seen"),
                          F.lit(True).alias("_n"))
    j = s.join(n, KEY, "full_outer")
    has_new, has_stored = F.col("_n").isNotNull(), F.col("_s").isNotNull()
    if mode == "overwrite":
        total = F.when(has_new, F.col("_n_total")).otherwise(F.col("_s_total"))
        seen = F.when(has_new, F.col("_n_seen")).otherwise(F.col("_s_seen"))
        expires = F.when(has_new, F.lit(None).cast("timestamp")).otherwise(F.col("_s_exp"))
    elif mode == "add":
        total = F.coalesce(F.col("_s_total"), F.lit(0)) + F.coalesce(F.col("_n_total"), F.lit(0))
        seen = F.greatest(F.col("_s_seen"), F.col("_n_seen"))
        expires = F.col("_s_exp")
    elif mode == "if_absent":
        total = F.when(has_stored, F.col("_s_total")).otherwise(F.col("_n_total"))
        seen = F.when(has_stored, F.col("_s_seen")).otherwise(F.col("_n_seen"))
        expires = F.when(has_stored, F.col("_s_exp"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return j.select(*KEY, total.cast("bigint").alias("total_events"), seen.cast("bigint").alias("last_seen_ms"),
                    expires.alias("expires_at"))


def prune_state(counters: DataFrame, as_of, removals: DataFrame | list[tuple] | None = None) -> DataFrame:
    """Retention: keep rows whose expiry is null or strictly after ``as_of``
    and whose key starts with none of ``removals``.

    A removal is a game id, a (game id, session id) pair or a whole key. Long
    lists come as a table with the key's columns, null where a prefix ends;
    each length of prefix is one anti-join, whatever the number of rows."""
    kept = counters.where(F.col("expires_at").isNull() | (F.col("expires_at") > F.lit(as_of).cast("timestamp")))
    if removals is None:
        return kept
    if not isinstance(removals, DataFrame):
        rows = [tuple(r) if isinstance(r, (tuple, list)) else (r,) for r in removals]
        schema = ", ".join(f"{c} bigint" for c in KEY)
        removals = counters.sparkSession.createDataFrame([r + (None,) * (len(KEY) - len(r)) for r in rows], schema)
    for length in range(1, len(KEY) + 1):
        ends = [F.col(c).isNotNull() if i < length else F.col(c).isNull() for i, c in enumerate(KEY)]
        kept = kept.join(sized_broadcast(removals.where(reduce(and_, ends)).select(*KEY[:length]).distinct()), KEY[:length], "left_anti")
    return kept.select(*counters.columns)


def finished_sessions(counters: DataFrame, as_of, quiet: str) -> DataFrame:
    """Totals of the sessions in which no counter has changed for ``quiet`` up to ``as_of``."""
    until = F.unix_millis(F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {quiet}"))
    totals = counters.groupBy("game_id", "session_id").agg(
        F.count(F.lit(1)).alias("n_players"), F.sum("total_events").alias("total_events"), F.max("last_seen_ms").alias("last_seen_ms"))
    return totals.where(F.col("last_seen_ms") <= until)


def silence_by_batch(events: DataFrame, last_batch_second) -> DataFrame:
    """Running totals plus the number of one-second arrival batches since a
    key's latest event, up to ``last_batch_second`` (epoch seconds of the
    latest batch)."""
    batch = F.floor(F.unix_micros("ingest_ts") / F.lit(1_000_000)).cast("bigint")
    return (events.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("total_events"), F.max("ts_ms").alias("last_seen_ms"),
                 F.max(batch).alias("_last_batch"))
            .select(*KEY, "total_events", "last_seen_ms",
                    (F.lit(last_batch_second) - F.col("_last_batch")).cast("bigint").alias("silent_batches")))
