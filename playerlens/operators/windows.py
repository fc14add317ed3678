"""Windowed counting shared by the detectors and metrics.

All windowed work groups by ``F.window`` over an event-time column, so the
same function runs as a batch backfill and, after ``withWatermark``, as a
streaming aggregation. Counts are hash aggregations with map-side partial
aggregation, so a hot player or game is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from playerlens.functions.time import event_time, window_columns, window_of


def with_event_time(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    if time_col in events.columns:
        return events
    return events.withColumn(time_col, event_time())


def windowed_counts(events: DataFrame, keys: Sequence[str], length: str = "3 seconds",
                    slide: str | None = None, time_col: str = "event_time",
                    count_name: str = "n_events") -> DataFrame:
    """Rows per key and window: ``window_start, window_end, *keys, n``."""
    events = with_event_time(events, time_col) if time_col == "event_time" else events
    return (events.groupBy(window_of(F.col(time_col), length, slide).alias("window"), *keys)
            .agg(F.count(F.lit(1)).alias(count_name))
            .select(*window_columns(), *keys, count_name))


def distinct_per_window(events: DataFrame, group: Sequence[str], distinct: Sequence[str],
                        length: str = "3 seconds", time_col: str = "event_time",
                        out: str = "online_number") -> DataFrame:
    """Distinct ``distinct`` tuples per window and ``group``, written as two
    aggregations (dedupe, then count) so that it also runs on a stream, where
    count_distinct is not supported."""
    events = with_event_time(events, time_col) if time_col == "event_time" else events
    first = events.groupBy(window_of(F.col(time_col), length).alias("window"), *group, *distinct).agg(
        F.count(F.lit(1)).alias("_rows"))
    return (first.groupBy("window", *group).agg(F.count(F.lit(1)).alias(out))
            .select(*window_columns(), *group, out))
