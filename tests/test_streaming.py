"""Streams equal batch: small event files are fed to the streaming queries
micro-batch by micro-batch, with a restart from the checkpoint in between,
and the final sinks must equal the batch operators' results."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from playerlens.operators import counters, metrics, moderation
from playerlens.schema import GAME_EVENTS_SCHEMA
from playerlens.sources.lists import vocabulary_pattern
from playerlens.sources.sinks import read_batches
from playerlens.streaming import queries, sinks, stages
from playerlens.streaming.sources import folder_stream
from tests.helpers import rows_of

BASE = 1714953600000  # 2024-05-06 00:00 UTC


def _events(spark):
    # Made-up events: a flooder, an idler, chat with bad words, a row that
    # arrives two days late, repeated rows and a null map.
    rows, idx = [], 0

    def add(game, session, player, role, action, ts, text=None, late_days=0, copies=1):
        nonlocal idx
        idx += 1
        for _ in range(copies):
            rows.append((f"k{idx}", idx, game, player, role, session, None if idx % 7 == 0 else 1, ts, action,
                         0, 0, 0, 0, text, dt.datetime.fromtimestamp(ts / 1000 + late_days * 86400,
                                                                    dt.timezone.utc).replace(tzinfo=None)))

    for i in range(10):
        add(1, 10, 501, 1, 2, BASE + 100 + i * 50)
    for i in range(5):
        add(2, 20, 502, 3, 0, BASE + 4000 + i * 10, copies=2 if i == 0 else 1)
    add(2, 20, 503, 4, 4, BASE + 5000, "you noob, trash")
    add(2, 21, 503, 4, 4, BASE + 5100, "clean words")
    add(3, 30, 504, 2, 1, BASE + 60_000, late_days=2)
    for i in range(6):
        add(3, 30, 505 + i % 2, i % 3, 3, BASE + 120_000 + i * 700)
    return spark.createDataFrame(rows, GAME_EVENTS_SCHEMA)


def _feed_in_two(spark, events, landing, start, close=None):
    cut = events.agg(F.expr("percentile_approx(unix_micros(ingest_ts), 0.5)")).first()[0]
    first = events.where(F.unix_micros("ingest_ts") <= cut)
    second = events.where(F.unix_micros("ingest_ts") > cut)
    first.write.parquet(landing)
    q = start()
    q.processAllAvailable()
    q.stop()
    q = start()
    second.write.mode("append").parquet(landing)
    q.processAllAvailable()
    if close is not None:
        close.write.mode("append").parquet(landing)
        q.processAllAvailable()
        q.processAllAvailable()
    q.stop()


def _closing(spark, events):
    last = events.agg(F.max("ts_ms")).first()[0]
    row = [("close", -1, 0, -1, 0, -1, None, last + 5 * 86_400_000, 0, None, None, None, None, None,
            dt.datetime(2030, 1, 1))]
    return spark.createDataFrame(row, GAME_EVENTS_SCHEMA)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="playerlens-stream-")


def test_flood_stream_equals_batch(spark, folder):
    events = _events(spark)

    def start():
        stream = folder_stream(spark, f"{folder}/in", GAME_EVENTS_SCHEMA)
        return sinks.start_append(queries.flood_windows(stream, "4 days"), f"{folder}/out", f"{folder}/ck")

    _feed_in_two(spark, events, f"{folder}/in", start, _closing(spark, events))
    got = spark.read.parquet(f"{folder}/out")
    assert rows_of(got) == rows_of(moderation.detect_flooding(events), got.columns)
    assert got.count() == 1


def test_idle_stream_equals_batch(spark, folder):
    events = _events(spark)

    def start():
        stream = folder_stream(spark, f"{folder}/in", GAME_EVENTS_SCHEMA)
        return sinks.start_append(queries.idle_windows(stream, "4 days"), f"{folder}/out", f"{folder}/ck")

    _feed_in_two(spark, events, f"{folder}/in", start, _closing(spark, events))
    got = spark.read.parquet(f"{folder}/out")
    assert rows_of(got) == rows_of(moderation.detect_idle(events), got.columns)
    assert got.count() == 1


@pytest.mark.parametrize("kind", ["players", "roles", "activity", "estimate"])
def test_update_streams_equal_batch(spark, folder, kind):
    from playerlens.operators import approx

    events = _events(spark)
    build, batch, keys = {
        "estimate": (queries.approx_online_updates, approx.approx_online_players(events),
                     ["window_start", "game_id"]),
        "players": (queries.online_player_updates, metrics.online_players(events), ["window_start", "game_id"]),
        "roles": (queries.role_popularity_updates, metrics.role_popularity(events), ["window_start", "role_id"]),
        "activity": (queries.activity_updates, counters.running_activity(events), counters.KEY),
    }[kind]

    def start():
        return sinks.start_update_sink(build(folder_stream(spark, f"{folder}/in", GAME_EVENTS_SCHEMA)),
                                       f"{folder}/out", f"{folder}/ck", keys, compact_every=1)

    _feed_in_two(spark, events, f"{folder}/in", start)
    got = sinks.read_update_sink(spark, f"{folder}/out", keys, batch.schema)
    assert rows_of(got) == rows_of(batch, got.columns)


def test_chat_stream_equals_batch(spark, folder):
    events = _events(spark)
    vocab = spark.createDataFrame([("noob",), ("trash",)], "word string")

    def start():
        return stages.start_chat_masking(folder_stream(spark, f"{folder}/in", GAME_EVENTS_SCHEMA), lambda: vocab,
                                         f"{folder}/out", f"{folder}/ck")

    _feed_in_two(spark, events, f"{folder}/in", start)
    schema = moderation.mask_chat(events, None).schema
    got = read_batches(spark, f"{folder}/out", schema)
    expected = moderation.mask_chat(moderation.chat_events(events), vocabulary_pattern(vocab))
    assert rows_of(got) == rows_of(expected, got.columns)
    assert got.where("was_masked").first().mes_content == "you ***, ***"


def test_detect_then_clean_equals_batch(spark, folder):
    events = _events(spark)
    seed = spark.createDataFrame([(503, dt.datetime(2024, 5, 6, 0, 0, 5, 50000))], "player_id bigint, blocked_at timestamp")
    allow = spark.createDataFrame([("  506\t",)], "member string")
    store = stages.BlocklistStore(spark, f"{folder}/blocklist", lambda: seed)

    def start_detect():
        return stages.start_detection(folder_stream(spark, f"{folder}/in_d", GAME_EVENTS_SCHEMA), lambda: allow,
                                      store, f"{folder}/ck_d", "4 days")

    _feed_in_two(spark, events, f"{folder}/in_d", start_detect)

    def start_clean():
        return stages.start_clean(folder_stream(spark, f"{folder}/in_c", GAME_EVENTS_SCHEMA), store.read,
                                  f"{folder}/out", f"{folder}/ck_c")

    _feed_in_two(spark, events, f"{folder}/in_c", start_clean)
    blocks = moderation.merge_blocklist(seed, moderation.new_blocks(moderation.detect_flooding(events)))
    assert sorted(store.read().collect()) == sorted(blocks.collect())
    got = read_batches(spark, f"{folder}/out", GAME_EVENTS_SCHEMA)
    assert rows_of(got) == rows_of(moderation.drop_blocked(events, blocks), got.columns)
    # Blocking takes 501's rows from its first full window's end on, and 503's
    # second chat line (after its stored block) but not its first.
    assert got.where("player_id = 503").count() == 1


def _forget_last_commit(checkpoint):
    # Simulates a crash after the sink wrote a batch but before the stream
    # recorded it: the restarted query runs that batch again.
    import os

    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return last


@pytest.mark.parametrize("sink", ["append", "batches"])
def test_replayed_batch_writes_nothing_twice(spark, folder, sink):
    events = _events(spark)
    vocab = spark.createDataFrame([("noob",)], "word string")
    events.write.parquet(f"{folder}/in")

    def start():
        stream = folder_stream(spark, f"{folder}/in", GAME_EVENTS_SCHEMA)
        if sink == "append":
            return sinks.start_append(queries.flood_windows(stream, "1 second"), f"{folder}/out", f"{folder}/ck")
        return stages.start_chat_masking(stream, lambda: vocab, f"{folder}/out", f"{folder}/ck")

    def read():
        if sink == "append":
            return rows_of(spark.read.parquet(f"{folder}/out"))
        return rows_of(read_batches(spark, f"{folder}/out", moderation.mask_chat(events, None).schema))

    q = start()
    q.processAllAvailable()
    q.stop()
    before = read()
    _forget_last_commit(f"{folder}/ck")
    q = start()
    q.processAllAvailable()
    q.stop()
    assert read() == before


def _raw(events):
    return events.select(F.lit(0).alias("kafka_partition"), F.col("msg_index").alias("kafka_offset"),
                        F.col("msg_key").alias("kafka_key"),
                        F.to_json(F.struct(F.col("msg_key").alias("key"), F.col("msg_index").alias("index"),
                                           F.col("game_id").alias("gameId"), F.col("player_id").alias("playerId"),
                                           F.col("role_id").alias("roleId"), F.col("session_id").alias("sessionId"),
                                           F.col("ts_ms").alias("timeStamp"), F.col("action_type").alias("actionType"),
                                           F.col("mes_content").alias("mesContent"))).alias("value"),
                        F.col("ingest_ts").alias("arrival_ts"))


def _empty_tables(spark, base):
    for name, df in {
        "allowlist": spark.createDataFrame([], "member string, added_at timestamp"),
        "blocklist": spark.createDataFrame([], "player_id bigint, blocked_at timestamp"),
        "vocabulary": spark.createDataFrame([("noob",)], "word string"),
        "game_target": spark.createDataFrame([], "entry_id bigint, target_type int, online_number bigint, "
                                                 "now_time bigint, params string"),
        "activity_counters": spark.createDataFrame([], "game_id int, session_id bigint, player_id bigint, "
                                                       "total_events bigint, last_seen_ms bigint, expires_at timestamp"),
    }.items():
        df.write.parquet(f"{base}/{name}.parquet")


def test_finished_pipeline_covers_the_last_windows(spark, folder):
    """A flooder and an idler at the very end of the input, in windows that no later event closes."""
    from playerlens.plans import jobs
    from playerlens.schema import RAW_SCHEMA
    from playerlens.streaming import pipeline

    base, out = f"{folder}/tables", f"{folder}/out"
    _empty_tables(spark, base)
    _raw(_events(spark)).write.parquet(f"{base}/raw_messages.parquet")
    stream = folder_stream(spark, f"{base}/raw_messages.parquet", RAW_SCHEMA)
    metrics_table = pipeline.run_to_completion(spark, stream, base, out)
    assert rows_of(metrics_table) == rows_of(jobs.game_stats_job(spark, base), metrics_table.columns)
    outbox = read_batches(spark, f"{out}/outbox", moderation.render_alerts(moderation.detect_idle(_events(spark))).schema)
    assert [r.player_id for r in outbox.collect()] == [502]
    assert [r.player_id for r in spark.read.parquet(f"{out}/blocklist/delta").collect()] == [501]
    # Closing once more adds nothing.
    stages.close_alerts(read_batches(spark, f"{out}/clean", GAME_EVENTS_SCHEMA), f"{out}/outbox")
    assert read_batches(spark, f"{out}/outbox", outbox.schema).count() == 1


def test_interrupted_write_is_published_once(spark, folder, monkeypatch):
    from playerlens.sources import sinks as batch_sinks

    rows = spark.range(10).toDF("id")
    publish = batch_sinks.publish

    def fail(*_):
        raise OSError("lost before publishing")

    monkeypatch.setattr(batch_sinks, "publish", fail)
    with pytest.raises(OSError):
        batch_sinks.save_batch(rows, f"{folder}/sink", 0)
    monkeypatch.setattr(batch_sinks, "publish", publish)

    def read():
        q = folder_stream(spark, f"{folder}/sink", rows.schema).writeStream.format("parquet") \
            .option("checkpointLocation", f"{folder}/ck").start(f"{folder}/next")
        q.processAllAvailable()
        q.stop()

    read()
    batch_sinks.save_batch(rows, f"{folder}/sink", 0)
    batch_sinks.save_batch(rows, f"{folder}/sink", 0)
    read()
    assert spark.read.schema(rows.schema).parquet(f"{folder}/next").count() == 10


def test_live_pipeline_runs_every_stage(spark, folder):
    """All stages on 1-second micro-batches at once, fed made-up raw records."""
    import os
    import time

    from playerlens.schema import RAW_SCHEMA
    from playerlens.streaming import pipeline

    events, base = _events(spark), f"{folder}/tables"
    _empty_tables(spark, base)
    _raw(events).write.parquet(f"{folder}/landing")
    running = pipeline.start_live(spark, folder_stream(spark, f"{folder}/landing", RAW_SCHEMA), base,
                                  f"{folder}/out", delay="4 days")
    try:
        deadline = time.time() + 120
        while time.time() < deadline:
            if os.path.isdir(f"{folder}/out/activity") and \
                    pipeline.current_counters(spark, base, f"{folder}/out").count() == \
                    events.select("game_id", "session_id", "player_id").distinct().count():
                break
            time.sleep(2)
    finally:
        for q in running:
            q.stop()
    assert all(q.exception() is None for q in running)
    assert pipeline.current_metrics(spark, base, f"{folder}/out").where("target_type = 1").count() > 0


def test_blocklist_store_deltas_and_snapshots(spark, folder):
    seed = spark.createDataFrame([(1, dt.datetime(2024, 5, 6, 0, 0, 9))], "player_id bigint, blocked_at timestamp")
    store = stages.BlocklistStore(spark, f"{folder}/bl", lambda: seed, snapshot_every=2)
    batches = [
        [(2, dt.datetime(2024, 5, 6, 0, 0, 3))],
        [(1, dt.datetime(2024, 5, 6, 0, 0, 6)), (3, dt.datetime(2024, 5, 6, 0, 0, 9))],
        [],
        [(2, dt.datetime(2024, 5, 6, 0, 0, 1)), (4, dt.datetime(2024, 5, 6, 0, 0, 2))],
        [(3, dt.datetime(2024, 5, 6, 0, 1, 0))],
    ]
    for batch_id, rows in enumerate(batches):
        store.merge(spark.createDataFrame(rows, "player_id bigint, blocked_at timestamp"), batch_id)
    # A replayed batch adds nothing.
    store.merge(spark.createDataFrame([(9, dt.datetime(2024, 5, 6))], "player_id bigint, blocked_at timestamp"), 3)
    got = sorted((r.player_id, r.blocked_at) for r in store.read().collect())
    assert got == [(1, dt.datetime(2024, 5, 6, 0, 0, 6)), (2, dt.datetime(2024, 5, 6, 0, 0, 1)),
                   (3, dt.datetime(2024, 5, 6, 0, 0, 9)), (4, dt.datetime(2024, 5, 6, 0, 0, 2))]


def test_store_reads_only_new_deltas_and_later_edits(spark, folder):
    at = dt.datetime(2024, 5, 6)
    schema, seed = "player_id bigint, blocked_at timestamp", []
    store = stages.BlocklistStore(spark, f"{folder}/bl", lambda: spark.createDataFrame(seed, schema), snapshot_every=10)
    for batch_id in range(1, 12):
        store.merge(spark.createDataFrame([(batch_id, at)], schema) if batch_id != 10 else None, batch_id)
    assert [p.rsplit("/", 2)[1:] for p in store._parts()] == [["snapshot", "batch_id=10"], ["delta", "batch_id=11"]]
    seed.append((99, at))
    assert {r.player_id for r in store.read().collect()} == {*range(1, 12), 99} - {10}


def test_stored_tables_stream_directly(spark):
    from playerlens.streaming.sources import event_table_stream, raw_table_stream
    from tests.conftest import sf_dir

    base = sf_dir("sf0.001")
    for name, stream in (("game_events", event_table_stream(spark, base)), ("raw_messages", raw_table_stream(spark, base))):
        q = stream.writeStream.format("memory").queryName(f"direct_{name}").start()
        q.processAllAvailable()
        q.stop()
        assert spark.table(f"direct_{name}").count() == spark.read.parquet(f"{base}/{name}.parquet").count()


def test_update_sink_compaction_keeps_latest_values(spark, folder):
    from playerlens.sources.sinks import save_batch

    schema = "k bigint, v bigint"
    root = f"{folder}/updates"
    writes = [[(1, 10), (2, 20)], [(1, 11)], [(3, 30), (2, 21)], [(1, 12)]]
    for batch_id, rows in enumerate(writes[:2]):
        save_batch(spark.createDataFrame(rows, schema), root, batch_id)
    assert sinks.compact_update_sink(spark, root, ["k"], spark.createDataFrame([], schema).schema) == 1
    for batch_id, rows in enumerate(writes[2:], start=2):
        save_batch(spark.createDataFrame(rows, schema), root, batch_id)
    assert sinks.compact_update_sink(spark, root, ["k"], spark.createDataFrame([], schema).schema) == 3
    save_batch(spark.createDataFrame([(3, 31)], schema), root, 4)
    got = sorted(tuple(r) for r in sinks.read_update_sink(spark, root, ["k"],
                                                            spark.createDataFrame([], schema).schema).collect())
    assert got == [(1, 12), (2, 21), (3, 31)]


def test_latest_values_are_found_without_sorting(spark):
    from playerlens.sources.sinks import latest_per_key

    rows = [(1, 5, 50, 0), (1, None, 51, 2), (1, 7, 52, 1), (None, 1, 10, 0), (None, 2, None, 1), (2, 9, 90, 0)]
    batches = spark.createDataFrame(rows, "k bigint, a bigint, b bigint, batch_id bigint").repartition(3)
    found = latest_per_key(batches, ["k"])
    assert set(map(tuple, found.collect())) == {(1, None, 51), (None, 2, None), (2, 9, 90)}
    assert found.count() == 3 and "Sort" not in found._jdf.queryExecution().sparkPlan().toString()


def test_estimates_of_few_players_take_little_state(spark, folder):
    _events(spark).write.parquet(f"{folder}/in")
    updates = queries.approx_online_updates(folder_stream(spark, f"{folder}/in", GAME_EVENTS_SCHEMA))
    sinks.finish(sinks.start_update_sink(updates, f"{folder}/out", f"{folder}/ck", ["window_start", "game_id"], {"availableNow": True}))
    state = spark.read.format("statestore").load(f"{folder}/ck")
    assert state.selectExpr("max(length(to_json(value)))").first()[0] < 1000
