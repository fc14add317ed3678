"""Jobs that keep lasting tables up to date as events arrive.

Each takes a ``state`` folder. Called again, it goes on from what is there:
work done before is not repeated, and a run cut short is completed. Without a
``state`` folder a fresh one is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from playerlens.config import DEFAULTS, Settings
from playerlens.functions.time import day_of_ms, timestamp_of_ms
from playerlens.operators import counters, floods, metrics, moderation
from playerlens.operators.joins import sized_broadcast
from playerlens.plans import jobs
from playerlens.session import prepare
from playerlens.sources import tables
from playerlens.sources.lists import load_allowlist, load_blocklist
from playerlens.sources.sinks import published_batches, read_batches, save, save_batch
from playerlens.sources.versions import VersionedTable

METRIC_KEY = ["entry_id", "target_type", "now_time"]
CHANGES = "entry_id bigint, target_type int, now_time bigint, old_number bigint, new_number bigint, batch_id bigint"
BLOCKS = "player_id bigint, blocked_at timestamp, replaced_at timestamp, batch_id bigint"
EPOCH = dt.date(1970, 1, 1)


def _day(number: Column | str) -> Column:
    return F.date_from_unix_date(F.col(number).cast("int") if isinstance(number, str) else number)


def _read(spark: SparkSession, root: str, schema: str, before: int) -> DataFrame:
    return read_batches(spark, root, spark.createDataFrame([], schema).schema).where(F.col("batch_id") < before)


def refresh_metrics(spark: SparkSession, base: str, state: str, day: dt.date, settings: Settings = DEFAULTS) -> None:
    """Bring the metric table up to date with the events that arrived on ``day``.

    Only windows that these events touch, or from which a new block takes
    events, are counted again. The differences to what was counted before are
    stored under the day's number, each day once; summed up they are the table."""
    number = (day - EPOCH).days
    if number in published_batches(spark, f"{state}/changes"):
        return
    start = F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))
    arrived = tables.game_events(spark, base).where(F.col("ingest_ts") < start + F.expr("INTERVAL 1 DAY"))
    arrived = arrived.withColumn("_window", F.window(timestamp_of_ms("ts_ms"), settings.window)) \
        .withColumn("now_time", F.unix_millis("_window.end")).drop("_window")
    work = prepare(spark, "metrics_refresh")
    # There are no more windows than fit in the days that the events span.
    touched = save(arrived.where(F.col("ingest_ts") >= start).select("now_time").distinct(), f"{work}/touched")

    def bounded(windows: DataFrame) -> tuple[DataFrame, Column]:
        """``windows`` to join with, and the start of the first one. Compared with a stored
        column, it lets Parquet skip what lies before that."""
        first = windows.agg(F.min("now_time")).first()[0] or 0
        return sized_broadcast(windows), F.unix_millis(F.timestamp_millis(F.lit(first)) - F.expr(f"INTERVAL {settings.window}"))

    seed = load_blocklist(tables.blocklist(spark, base))
    known = load_blocklist(seed.unionByName(_read(spark, f"{state}/blocks", BLOCKS, number).select("player_id", "blocked_at")))
    windows, since = bounded(touched)
    current = arrived.where(F.col("ts_ms") >= since).join(windows, "now_time", "left_semi")
    found = moderation.detect_flooding(current, settings.flood_threshold, settings.window)
    found = moderation.new_blocks(moderation.exempt_allowlisted(found, load_allowlist(tables.allowlist(spark, base))))
    found = found.join(known.withColumnRenamed("blocked_at", "replaced_at"), "player_id", "left")
    save_batch(found.where("replaced_at IS NULL OR blocked_at < replaced_at").select("player_id", "blocked_at", "replaced_at"), f"{state}/blocks", number)

    blocks = _read(spark, f"{state}/blocks", BLOCKS, number + 1)
    added = blocks.where(F.col("batch_id") == number)
    earliest = added.agg(F.unix_millis(F.min("blocked_at"))).first()[0] or 0
    at = timestamp_of_ms("ts_ms")
    # What arrived on the day itself lies in touched windows.
    lost = (arrived.where((F.col("ingest_ts") < start) & (F.col("ts_ms") >= earliest)).join(sized_broadcast(added), "player_id")
            .where((at >= F.col("blocked_at")) & (F.col("replaced_at").isNull() | (at < F.col("replaced_at")))))
    again = save(touched.unionByName(lost.select("now_time")).distinct(), f"{work}/again")
    blocked = load_blocklist(seed.unionByName(blocks.select("player_id", "blocked_at")))
    windows, since = bounded(again)
    current = arrived.where(F.col("ts_ms") >= since).join(windows, "now_time", "left_semi")
    counted = metrics.metric_rows(moderation.drop_blocked(current, blocked), settings.window)
    before = _read(spark, f"{state}/changes", CHANGES, number).where(F.col("now_time") >= since).join(windows, "now_time", "left_semi")
    before = before.groupBy(*METRIC_KEY).agg(F.sum(F.col("new_number") - F.col("old_number")).alias("old_number"))
    zero = F.lit(0).cast("bigint")
    changes = counted.select(*METRIC_KEY, F.col("online_number").alias("new_number")).join(before, METRIC_KEY, "full").select(
        *METRIC_KEY, F.coalesce("old_number", zero).alias("old_number"), F.coalesce("new_number", zero).alias("new_number"))
    save_batch(changes.where("old_number != new_number"), f"{state}/changes", number)


def refreshed_metrics(spark: SparkSession, base: str, state: str) -> DataFrame:
    """The metric table with all stored differences added."""
    changes = _read(spark, f"{state}/changes", CHANGES, 1 << 40).select(
        *METRIC_KEY, (F.col("new_number") - F.col("old_number")).alias("online_number"), F.lit("").alias("params"))
    return metrics.add_metrics(tables.game_target(spark, base), changes)


def metrics_refresh_job(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Refresh the metric table once per day of arrival; returns what each run changed,
    also in the windows of earlier days."""
    state = prepare(spark, "refreshed_metrics", state)
    days = tables.game_events(spark, base).select(F.to_date("ingest_ts").alias("day")).distinct()
    for row in sorted(days.where("day IS NOT NULL").collect()):
        refresh_metrics(spark, base, state, row.day)
    return _read(spark, f"{state}/changes", CHANGES, 1 << 40).select(
        _day("batch_id").alias("run_day"), *METRIC_KEY, "old_number", "new_number")


def temporary_blocks_job(spark: SparkSession, base: str, length: str = "24 hours") -> DataFrame:
    """Block flooders for a limited time; writes the blocks, and the events outside them."""
    root = prepare(spark, "temporary_blocks")
    events = tables.game_events(spark, base)
    offenders = moderation.exempt_allowlisted(moderation.detect_flooding(events), load_allowlist(tables.allowlist(spark, base)))
    blocks = save(floods.temporary_blocks(load_blocklist(tables.blocklist(spark, base)), offenders, length), f"{root}/merged")
    save(floods.outside_blocks(events, blocks), f"{root}/clean_events")
    return save(floods.with_removed(blocks, events), f"{root}/blocks")


# Sketches of 2^14 registers are off by less than 1 % in most cases.
SKETCH_SIZE = 14


def daily_players(spark: SparkSession, events: DataFrame, state: str, run_id: str | None = None) -> DataFrame:
    """One sketch of the players per game and day, kept in ``state``.

    New events are merged into the sketches of their own day. A sketch is a
    set, so events that are merged twice change nothing."""
    new = events.groupBy("game_id", day_of_ms(F.col("ts_ms")).alias("day")).agg(F.hll_sketch_agg("player_id", SKETCH_SIZE).alias("players"))

    def merge(stored: DataFrame) -> DataFrame:
        return stored.unionByName(new).groupBy("game_id", "day").agg(F.hll_union_agg("players").alias("players"))

    return VersionedTable(spark, f"{state}/daily_players", lambda: new.limit(0)).replace(merge, run_id)


def active_players(daily: DataFrame, days: int = 7) -> DataFrame:
    """Estimated distinct players per game over the ``days`` up to each day, from the daily sketches alone."""
    present = daily.select("game_id", "day")
    covered = daily.select("game_id", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "players")
    return (covered.join(present, ["game_id", "day"], "left_semi").groupBy("game_id", "day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("players")).alias("active_estimate")))


def weekly_active_players(spark: SparkSession, base: str, state: str | None = None, days: int = 7) -> DataFrame:
    """Estimated players per game over the last seven days, for each day."""
    state = prepare(spark, "weekly_active_players", state)
    return active_players(daily_players(spark, tables.game_events(spark, base), state), days)


def session_close_job(spark: SparkSession, base: str, state: str | None = None, as_of: str = "2024-05-13 00:00:00",
                      quiet: str = "24 hours") -> DataFrame:
    """Close the sessions that have been quiet: file their totals in ``state/session_history`` and take
    their counters out of ``state/activity_counters``. Returns the sessions closed by this run.

    The history is written first and holds a session once, so a run cut short can be repeated."""
    state = prepare(spark, "session_close", state)
    stored = VersionedTable(spark, f"{state}/activity_counters", lambda: jobs.activity_counter_job(spark, base))
    current = stored.read()
    closed = save(counters.finished_sessions(current, as_of, quiet), f"{prepare(spark, 'session_close')}/closed")
    if not closed.isEmpty():
        session = ["game_id", "session_id"]
        without = lambda table: table.join(sized_broadcast(closed.select(*session)), session, "left_anti").select(*table.columns)
        history = VersionedTable(spark, f"{state}/session_history", lambda: closed.limit(0))
        history.replace(lambda before: without(before).unionByName(closed))
        stored.replace(lambda _: without(current))
    return closed


def archive_events(spark: SparkSession, arrived: DataFrame, archive: str, day: dt.date) -> None:
    """Add the events that arrived on ``day`` to the archive, each message once, as first received.

    A day's load is published in one step, once, with a folder for each event
    day; what earlier loads filed is never written again."""
    number = (day - EPOCH).days
    if number in published_batches(spark, archive):
        return
    held = _read(spark, archive, "msg_index bigint, batch_id bigint", number).select("msg_index")
    first = F.min_by(F.struct(*arrived.columns), F.struct("ingest_ts", "ts_ms")).alias("first")
    new = arrived.join(held, "msg_index", "left_anti").groupBy("msg_index").agg(first).select("first.*")
    save_batch(new.withColumn("event_day", day_of_ms(F.col("ts_ms"))), archive, number, ["event_day"])


def event_archive_job(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Load each day's arrivals into a lasting archive filed by event day, late events included.

    Returns per load and event day how many events were added and how many the archive had already."""
    archive = f"{prepare(spark, 'event_archive', state)}/events"
    events = tables.game_events(spark, base)
    per_day = events.groupBy(F.to_date("ingest_ts").alias("run_day"), day_of_ms(F.col("ts_ms")).alias("event_day"))
    received = save(per_day.agg(F.count(F.lit(1)).alias("received")), f"{prepare(spark, 'event_archive')}/received")
    for row in received.select("run_day").where("run_day IS NOT NULL").distinct().orderBy("run_day").collect():
        start = F.lit(dt.datetime.combine(row.run_day, dt.time(), dt.timezone.utc))
        on_day = (F.col("ingest_ts") >= start) & (F.col("ingest_ts") < start + F.expr("INTERVAL 1 DAY"))
        archive_events(spark, events.where(on_day), archive, row.run_day)
    added = _read(spark, archive, "event_day date, batch_id bigint", 1 << 40)
    added = added.groupBy(_day("batch_id").alias("run_day"), "event_day").agg(F.count(F.lit(1)).alias("n_added"))
    n_added = F.coalesce("n_added", F.lit(0))
    return received.join(added, ["run_day", "event_day"], "left").select(
        "run_day", "event_day", n_added.alias("n_added"), (F.col("received") - n_added).alias("n_repeated"))
