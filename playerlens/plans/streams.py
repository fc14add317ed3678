"""The streaming queries over stored tables.

Each query streams a table from where it lies, some files per micro-batch,
until everything that is there has been read. With a lasting folder as
``root``, the next call goes on with the files that have come since, and writes
nothing twice; without one, a fresh folder is used.

No row is dropped as late: the watermark delay covers the order in which the
table's files are read, and a query fails if a row was dropped all the same.

Detections are appended once their window has closed. Those of windows that are
still open when the input ends are read from the stream's state. Other counts
run in update mode and are folded to their latest value. So every result
equals the batch query's.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from playerlens.config import DEFAULTS
from playerlens.operators import counters
from playerlens.schema import GAME_EVENTS_SCHEMA
from playerlens.session import prepare
from playerlens.sources import tables
from playerlens.sources.raw import ACCEPTED_COLUMNS
from playerlens.sources.sinks import read_batches, save_batch
from playerlens.streaming import pipeline, queries, sinks, stages
from playerlens.streaming.sources import event_table_stream, raw_table_stream, reading_delay

FILES_PER_BATCH = 1000
ONCE = {"availableNow": True}


def _events(spark: SparkSession, base: str, files: int) -> DataFrame:
    return event_table_stream(spark, base, files)


def _delay(spark: SparkSession, base: str) -> str:
    return reading_delay(spark, tables.table_path(base, "game_events"))


def _updates(spark: SparkSession, base: str, job: str, build: Callable[..., DataFrame], keys: list[str],
             root: str | None, files: int) -> DataFrame:
    root = prepare(spark, job, root)
    updates = build(_events(spark, base, files), _delay(spark, base))
    sinks.finish(sinks.start_update_sink(updates, f"{root}/updates", f"{root}/ck", keys, ONCE))
    return sinks.read_update_sink(spark, f"{root}/updates", keys, updates.schema)


def _detections(spark: SparkSession, base: str, job: str, build: Callable[..., DataFrame], keys: list[str], count: str,
                threshold: int, root: str | None, files: int) -> DataFrame:
    """Windows that reach ``threshold``: those appended to the table of detections, and those still open."""
    root = prepare(spark, job, root)
    found = build(_events(spark, base, files), _delay(spark, base)).select("window_start", "window_end", *keys, count)
    sinks.finish(sinks.start_batches(found, lambda batch, i: save_batch(batch, f"{root}/detections", i), f"{root}/ck", trigger=ONCE))
    still_open = sinks.open_windows(spark, f"{root}/ck", keys, count).where(F.col(count) >= threshold)
    return read_batches(spark, f"{root}/detections", found.schema).unionByName(still_open)


def flood_detection(spark: SparkSession, base: str, root: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """Flooding players per window, found as events stream in."""
    return _detections(spark, base, "stream_flood", queries.flood_windows, ["player_id"], "n_events",
                       DEFAULTS.flood_threshold, root, files)


def idle_detection(spark: SparkSession, base: str, root: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """Idling players per window, found as events stream in."""
    return _detections(spark, base, "stream_idle", queries.idle_windows, counters.KEY, "n_idle",
                       DEFAULTS.idle_threshold, root, files)


def online_players(spark: SparkSession, base: str, root: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """Online players per game and window."""
    return _updates(spark, base, "stream_online", queries.online_player_updates, pipeline.PLAYERS_KEY, root, files)


def role_popularity(spark: SparkSession, base: str, root: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """Sessions per role and window."""
    return _updates(spark, base, "stream_roles", queries.role_popularity_updates, pipeline.ROLES_KEY, root, files)


def approx_online_players(spark: SparkSession, base: str, root: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """Estimated online players per game and window, with one sketch of state each."""
    return _updates(spark, base, "stream_estimate", queries.approx_online_updates, pipeline.PLAYERS_KEY, root, files)


def running_activity(spark: SparkSession, base: str, root: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """Running totals per game, session and player."""
    return _updates(spark, base, "stream_activity", lambda events, _: queries.activity_updates(events), counters.KEY, root, files)


def chat_masking(spark: SparkSession, base: str, root: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """Every chat message with vocabulary words masked."""
    root = prepare(spark, "stream_chat", root)
    sinks.finish(stages.start_chat_masking(_events(spark, base, files), lambda: tables.vocabulary(spark, base), f"{root}/gateway",
                                           f"{root}/ck", trigger=ONCE))
    return read_batches(spark, f"{root}/gateway", stages.MASKED_SCHEMA)


def clean_events(spark: SparkSession, base: str, root: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """Events without those of blocked players: detection first, then cleaning with the blocks it found."""
    root = prepare(spark, "stream_clean", root)
    store = stages.BlocklistStore(spark, f"{root}/blocklist", lambda: tables.blocklist(spark, base))
    sinks.finish(stages.start_detection(_events(spark, base, files), lambda: tables.allowlist(spark, base), store,
                                        f"{root}/ck_detect", _delay(spark, base), trigger=ONCE))
    sinks.finish(stages.start_clean(_events(spark, base, files), store.read, f"{root}/clean", f"{root}/ck_clean", trigger=ONCE))
    return read_batches(spark, f"{root}/clean", GAME_EVENTS_SCHEMA)


def ingest_raw_messages(spark: SparkSession, base: str, root: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """Typed events from raw records; unusable records go to a table of their own."""
    root = prepare(spark, "stream_ingest", root)
    sinks.finish(stages.start_ingest(raw_table_stream(spark, base, files), f"{root}/events", f"{root}/rejects", f"{root}/ck",
                                     trigger=ONCE))
    return read_batches(spark, f"{root}/events", pipeline.EVENT_SINK_SCHEMA).select(*ACCEPTED_COLUMNS)


def game_stats(spark: SparkSession, base: str, root: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """The whole pipeline from raw records to the metric table, stage by stage."""
    root = prepare(spark, "stream_pipeline", root)
    return pipeline.run_to_completion(spark, raw_table_stream(spark, base, files), base, f"{root}/out",
                                      max_files_per_trigger=files)
