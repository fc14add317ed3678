"""Stages of the live moderation pipeline, joined by tables.

A streaming plan cannot feed its own output back in, yet blocks found by
flood detection must cut the same stream. So the job runs as stages:

* ingest: raw Kafka records -> typed events and a rejects table;
* detect: events -> flood windows -> minus allowlist -> blocklist;
* clean: events minus blocked players, re-reading the blocklist every
  micro-batch (``foreachBatch``);
* measure: clean events -> masked chat, idle alerts, metrics, counters.

Run one after another over a finite input (each to completion), the stages
reproduce the batch jobs exactly. Run concurrently, a new block applies from
the first micro-batch of the clean stage after it is published. A flooder is
blocked in the micro-batch that brings the event which reaches the threshold,
not when the window closes, so events of one or two triggers may pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from playerlens.config import DEFAULTS, Settings
from playerlens.operators import moderation
from playerlens.schema import GAME_EVENTS_SCHEMA, with_batch_id
from playerlens.sources.lists import load_allowlist, load_blocklist, vocabulary_pattern
from playerlens.sources.raw import accepted_events, parse_values, rejected_records
from playerlens.sources.sinks import published_batches, read_batches, save_batch
from playerlens.streaming.queries import LATE_DELAY, flood_windows, idle_windows
from playerlens.streaming.sinks import start_batches

Reader = Callable[[], DataFrame]
MASKED_SCHEMA = T.StructType([*GAME_EVENTS_SCHEMA.fields, T.StructField("was_masked", T.BooleanType())])


class BlocklistStore:
    """The persistent blocklist as a seed table, per-batch deltas and
    periodic snapshots.

    Each detection batch appends only its new blocks (``delta/batch_id=N``),
    so a batch costs as much as the blocks it finds, not the whole list.
    Every ``snapshot_every`` batches the deltas are folded into
    ``snapshot/batch_id=N``; a reader takes the newest snapshot, the deltas
    after it and the seed table as it stands, and keeps each player's earliest
    block start. A replayed batch finds its delta already written and adds
    nothing, so merging is idempotent and never removes or delays a block."""

    def __init__(self, spark: SparkSession, root: str, seed: Reader, snapshot_every: int = 100):
        self.spark, self.root, self.seed = spark, root.rstrip("/"), seed
        self.snapshot_every = snapshot_every

    def _parts(self) -> list[str]:
        """The newest snapshot and the deltas after it."""
        last = max(published_batches(self.spark, f"{self.root}/snapshot"), default=None)
        deltas = [b for b in published_batches(self.spark, f"{self.root}/delta") if last is None or b > last]
        return [f"{self.root}/snapshot/batch_id={last}"] * (last is not None) + [f"{self.root}/delta/batch_id={b}" for b in deltas]

    def read(self) -> DataFrame:
        current, parts = load_blocklist(self.seed()), self._parts()
        if not parts:
            return current
        return load_blocklist(current.unionByName(self.spark.read.parquet(*parts).select("player_id", "blocked_at")))

    def merge(self, blocks: DataFrame | None, batch_id: int) -> None:
        """Add a batch's blocks; None when it found none."""
        if blocks is not None:
            save_batch(blocks.select("player_id", "blocked_at"), f"{self.root}/delta", batch_id)
        if batch_id % self.snapshot_every == 0 and (parts := self._parts()):
            found = self.spark.read.parquet(*parts).select("player_id", "blocked_at")
            save_batch(load_blocklist(found), f"{self.root}/snapshot", batch_id)


def start_ingest(raw: DataFrame, events_root: str, rejects_root: str, checkpoint: str,
                 dedup_delay: str | None = None, trigger: dict | None = None, late_root: str | None = None,
                 delay: str = LATE_DELAY) -> StreamingQuery:
    """Parse raw records into typed events and rejects. A record read twice
    (same partition and offset) is written once: deduplication is stateful
    across micro-batches (bounded by ``dedup_delay`` of arrival time when
    given, else kept for the stream's life).

    Windowed stages may drop events that arrive more than ``delay`` late; with
    ``late_root`` those are written there as well, so that none goes unseen."""
    if dedup_delay:
        raw = raw.withWatermark("arrival_ts", dedup_delay).dropDuplicatesWithinWatermark(
            ["kafka_partition", "kafka_offset"])
    else:
        raw = raw.dropDuplicates(["kafka_partition", "kafka_offset"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_values(batch).persist()
        try:
            # Arrival time rides along as the events' ingest time.
            events = accepted_events(parsed.withColumnRenamed("arrival_ts", "ingest_ts"), extra=["ingest_ts"])
            save_batch(events, events_root, batch_id)
            if late_root:
                late = F.col("event_time") < F.col("ingest_ts") - F.expr(f"INTERVAL {delay}")
                save_batch(events.where(late), late_root, batch_id)
            save_batch(rejected_records(parsed), rejects_root, batch_id)
        finally:
            parsed.unpersist()

    return start_batches(raw, handle, checkpoint, trigger=trigger, name=None)


def start_detection(events: DataFrame, allowlist: Reader, store: BlocklistStore, checkpoint: str,
                    delay: str = LATE_DELAY, settings: Settings = DEFAULTS,
                    trigger: dict | None = None) -> StreamingQuery:
    """Flood windows, minus the allowlist as it stands at each micro-batch,
    merged into the blocklist store.

    Runs in update mode: a count that has reached the threshold can't fall
    again, so a block needn't wait for its window to close."""
    windows = flood_windows(events, delay, settings.flood_threshold, settings.window)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            blocks = None
            if not batch.isEmpty():
                allowed = load_allowlist(allowlist())
                blocks = moderation.new_blocks(moderation.exempt_allowlisted(batch, allowed))
            store.merge(blocks, batch_id)
        finally:
            batch.unpersist()

    return start_batches(windows, handle, checkpoint, "update", trigger)


def start_clean(events: DataFrame, blocklist: Reader, clean_root: str, checkpoint: str, mode: str = "as_of",
                trigger: dict | None = None) -> StreamingQuery:
    """Drop blocked players' events, re-reading the blocklist every batch."""
    columns = [f.name for f in GAME_EVENTS_SCHEMA.fields]

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = moderation.drop_blocked(batch.select(*columns), blocklist(), mode)
        save_batch(kept, clean_root, batch_id)

    return start_batches(events, handle, checkpoint, trigger=trigger)


def start_chat_masking(events: DataFrame, vocabulary: Reader, gateway_root: str, checkpoint: str,
                       mask: str = DEFAULTS.mask, trigger: dict | None = None) -> StreamingQuery:
    """Mask every chat message as it streams in; the vocabulary is read
    afresh for every micro-batch. Nothing waits on a window."""
    columns = [f.name for f in GAME_EVENTS_SCHEMA.fields]

    def handle(batch: DataFrame, batch_id: int) -> None:
        pattern = vocabulary_pattern(vocabulary())
        masked = moderation.mask_chat(moderation.chat_events(batch.select(*columns)), pattern, mask)
        save_batch(masked, gateway_root, batch_id)

    return start_batches(events, handle, checkpoint, trigger=trigger)


def start_alerts(events: DataFrame, outbox: str, checkpoint: str, delay: str = LATE_DELAY, settings: Settings = DEFAULTS,
                 trigger: dict | None = None) -> StreamingQuery:
    """One warning per idle detection, written when its window closes."""
    idle = idle_windows(events, delay, settings.idle_threshold, settings.window)
    alerts = moderation.render_alerts(idle, settings.alert_subject, settings.alert_template)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if any(b < 0 for b in published_batches(spark, outbox)):  # written by close_alerts
            sent = read_batches(spark, outbox, with_batch_id(alerts.schema)).where(F.col("batch_id") < 0)
            batch = batch.join(sent.select("alert_id"), "alert_id", "left_anti")
        save_batch(batch.select(*alerts.columns), outbox, batch_id)

    return start_batches(alerts, handle, checkpoint, trigger=trigger)


def close_alerts(clean: DataFrame, outbox: str, settings: Settings = DEFAULTS) -> None:
    """Write the warnings of windows that are still open when the input has ended.

    Such parts of the outbox have negative numbers, apart from the stream's own."""
    spark = clean.sparkSession
    alerts = moderation.render_alerts(moderation.detect_idle(clean, settings.idle_threshold, settings.window),
                                      settings.alert_subject, settings.alert_template)
    sent = read_batches(spark, outbox, alerts.schema).select("alert_id")
    number = min(0, *published_batches(spark, outbox), 0) - 1
    save_batch(alerts.join(sent, "alert_id", "left_anti").select(*alerts.columns), outbox, number)
