"""The whole live job as staged streaming queries.

    raw records --ingest--> events, rejects
    events --detect--> blocklist versions
    events --clean (re-reads blocklist)--> clean events
    clean events --> masked chat | idle alerts | metric updates | counter updates

Each stage has its own checkpoint, writes exactly-once sinks, and reads the
previous stage's output folder as a stream. ``start_live`` runs every stage
at once on 1-second micro-batches; ``run_to_completion`` drives a finite
input through the stages in order (``availableNow``), which makes every
block known before cleaning, so its result equals the batch job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from playerlens.config import DEFAULTS, Settings
from playerlens.operators import counters, metrics
from playerlens.schema import GAME_EVENTS_SCHEMA, METRIC_SCHEMA, with_batch_id
from playerlens.sources import sinks as batch_sinks
from playerlens.sources import tables
from playerlens.sources.files import make_dirs
from playerlens.sources.versions import VersionedTable
from playerlens.streaming import queries, sinks, stages
from playerlens.streaming.sources import folder_stream, reading_delay

# Ingested events: source position, the 14 event fields, event and arrival time.
EVENT_SINK_SCHEMA = T.StructType(
    [T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType())]
    + list(GAME_EVENTS_SCHEMA.fields[:-1])
    + [T.StructField("event_time", T.TimestampType()), T.StructField("ingest_ts", T.TimestampType())])

_WINDOW = [T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType())]
PLAYERS_SCHEMA = T.StructType(_WINDOW + [T.StructField("game_id", T.IntegerType()),
                                         T.StructField("online_number", T.LongType())])
ROLES_SCHEMA = T.StructType(_WINDOW + [T.StructField("role_id", T.LongType()),
                                       T.StructField("online_number", T.LongType())])
ACTIVITY_SCHEMA = T.StructType([T.StructField("game_id", T.IntegerType()), T.StructField("session_id", T.LongType()),
                                T.StructField("player_id", T.LongType()), T.StructField("total_events", T.LongType()),
                                T.StructField("last_seen_ms", T.LongType())])


PLAYERS_KEY, ROLES_KEY = ["window_start", "game_id"], ["window_start", "role_id"]


@dataclass
class Layout:
    root: str

    def __getattr__(self, name: str) -> str:
        return f"{self.root}/{name}"


def _events(spark: SparkSession, out: Layout, max_files: int | None) -> DataFrame:
    events = folder_stream(spark, out.events, with_batch_id(EVENT_SINK_SCHEMA), max_files)
    return events.select(*[f.name for f in GAME_EVENTS_SCHEMA.fields])


def _clean(spark: SparkSession, out: Layout, max_files: int | None) -> DataFrame:
    return folder_stream(spark, out.clean, with_batch_id(GAME_EVENTS_SCHEMA), max_files).drop("batch_id")


def _store(spark: SparkSession, base: str, out: Layout) -> stages.BlocklistStore:
    return stages.BlocklistStore(spark, out.blocklist, lambda: tables.blocklist(spark, base))


def _start_measures(spark: SparkSession, clean: DataFrame, base: str, out: Layout, settings: Settings, delay: str,
                    trigger: dict) -> list[StreamingQuery]:
    return [
        stages.start_chat_masking(clean, lambda: tables.vocabulary(spark, base), out.gateway, out.ck_chat,
                                  settings.mask, trigger=trigger),
        stages.start_alerts(clean, out.outbox, out.ck_outbox, delay, settings, trigger),
        sinks.start_update_sink(queries.online_player_updates(clean, delay, settings.window), out.players,
                                out.ck_players, PLAYERS_KEY, trigger),
        sinks.start_update_sink(queries.role_popularity_updates(clean, delay, settings.window), out.roles,
                                out.ck_roles, ROLES_KEY, trigger),
        sinks.start_update_sink(queries.activity_updates(clean), out.activity, out.ck_activity, counters.KEY, trigger),
    ]


def start_live(spark: SparkSession, raw: DataFrame, base: str, root: str, settings: Settings = DEFAULTS,
               delay: str = queries.LATE_DELAY, every: str = "1 second", dedup_delay: str = "1 day") -> list[StreamingQuery]:
    """Start every stage on ``every``-long micro-batches; a block takes effect
    from the clean stage's first micro-batch after it is published. Records
    read twice are recognised for ``dedup_delay``."""
    out = Layout(root)
    for folder in (out.events, out.clean):
        make_dirs(spark, folder)
    trigger = {"processingTime": every}
    started = [stages.start_ingest(raw, out.events, out.rejects, out.ck_ingest, dedup_delay, trigger, out.late, delay)]
    store = _store(spark, base, out)
    started.append(stages.start_detection(_events(spark, out, None), lambda: tables.allowlist(spark, base), store,
                                          out.ck_detect, delay, settings, trigger=trigger))
    started.append(stages.start_clean(_events(spark, out, None), store.read, out.clean, out.ck_clean,
                                      trigger=trigger))
    started += _start_measures(spark, _clean(spark, out, None), base, out, settings, delay, trigger)
    return started


def current_metrics(spark: SparkSession, base: str, root: str) -> DataFrame:
    """The metric table as of now: stored rows plus this pipeline's windows,
    each window's latest count added once."""
    out = Layout(root)
    players = sinks.read_update_sink(spark, out.players, PLAYERS_KEY, PLAYERS_SCHEMA)
    roles = sinks.read_update_sink(spark, out.roles, ROLES_KEY, ROLES_SCHEMA)
    return metrics.add_metrics(tables.game_target(spark, base), metrics.to_metric_rows(players, roles)).select(
        *[f.name for f in METRIC_SCHEMA.fields])


def current_counters(spark: SparkSession, base: str, root: str) -> DataFrame:
    activity = sinks.read_update_sink(spark, Layout(root).activity, counters.KEY, ACTIVITY_SCHEMA)
    return counters.merge_counters(tables.activity_counters(spark, base), activity, "overwrite")


def run_to_completion(spark: SparkSession, raw: DataFrame, base: str, root: str, settings: Settings = DEFAULTS,
                      delay: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drive a finite raw stream through every stage in order; returns the
    final metric table (written beside the counters). Run again with the same
    ``root``, it goes on with the records that have come since.

    ``delay`` defaults to what the order of the written events needs."""
    out = Layout(root)
    once = {"availableNow": True}
    sinks.finish(stages.start_ingest(raw, out.events, out.rejects, out.ck_ingest, trigger=once, late_root=out.late,
                                     delay=delay or queries.LATE_DELAY))
    store = _store(spark, base, out)
    sinks.finish(stages.start_detection(_events(spark, out, max_files_per_trigger), lambda: tables.allowlist(spark, base),
                                        store, out.ck_detect, delay or reading_delay(spark, out.events), settings, trigger=once))
    sinks.finish(stages.start_clean(_events(spark, out, max_files_per_trigger), store.read, out.clean, out.ck_clean,
                                    trigger=once))
    sinks.finish(*_start_measures(spark, _clean(spark, out, max_files_per_trigger), base, out, settings,
                                  delay or reading_delay(spark, out.clean), once))
    stages.close_alerts(batch_sinks.read_batches(spark, out.clean, GAME_EVENTS_SCHEMA), out.outbox, settings)
    VersionedTable(spark, out.activity_counters, lambda: None).replace(lambda _: current_counters(spark, base, root))
    return VersionedTable(spark, out.game_target, lambda: None).replace(lambda _: current_metrics(spark, base, root))
