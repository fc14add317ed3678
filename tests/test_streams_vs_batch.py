"""The registered streaming queries equal the batch queries over the same tables."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from playerlens.operators import moderation
from playerlens.plans import jobs, reports, streams
from playerlens.sources import tables
from playerlens.sources.lists import vocabulary_pattern
from tests.conftest import sf_dir
from tests.helpers import diff, rows_of

PAIRS = {
    "flood_detection": reports.detect_flooding,
    "idle_detection": reports.detect_idle,
    "online_players": reports.online_players,
    "role_popularity": reports.role_popularity,
    "running_activity": reports.running_activity,
    "clean_events": jobs.clean_events_job,
    "ingest_raw_messages": jobs.ingest_raw_messages_batch,
    "game_stats": jobs.game_stats_job,
    "approx_online_players": reports.approx_online_players,
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_stream_equals_batch(spark, name):
    base = sf_dir("sf0.001")
    got = getattr(streams, name)(spark, base)
    mine = rows_of(got)
    theirs = rows_of(PAIRS[name](spark, base), got.columns)
    assert mine == theirs, diff(mine, theirs)


def test_chat_stream_masks_every_chat_row(spark):
    base = sf_dir("sf0.001")
    got = streams.chat_masking(spark, base)
    chat = moderation.chat_events(tables.game_events(spark, base))
    expected = moderation.mask_chat(chat, vocabulary_pattern(tables.vocabulary(spark, base)))
    assert rows_of(got) == rows_of(expected, got.columns)


# Days of the events in the order in which their files are written.
SCATTERED = [5, 1, 6, 0, 3, 2, 4]


def write_part(spark, base, to, i):
    """Add one day's events and raw records as files of their own."""
    times = {"game_events": F.timestamp_millis("ts_ms"), "raw_messages": F.col("arrival_ts")}
    for name, time in times.items():
        day = F.pmod(F.dayofmonth(time) - 6, F.lit(len(SCATTERED)))
        spark.read.parquet(f"{base}/{name}.parquet").where(day == SCATTERED[i]).coalesce(1).write.mode("append").parquet(f"{to}/{name}.parquet")


def copy_lists(base, to):
    for name in ("allowlist", "blocklist", "vocabulary", "game_target", "activity_counters"):
        shutil.copy(os.path.join(base, f"{name}.parquet"), to)


@pytest.fixture(scope="module")
def scattered(spark, tmp_path_factory):
    """The tables with events in several files that aren't in order of event time."""
    base, to = sf_dir("sf0.001"), str(tmp_path_factory.mktemp("scattered"))
    copy_lists(base, to)
    for i in range(len(SCATTERED)):
        write_part(spark, base, to, i)
    return to


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_stream_of_many_files_equals_batch(spark, scattered, name):
    got = getattr(streams, name)(spark, scattered, files=1)
    mine, theirs = rows_of(got), rows_of(PAIRS[name](spark, scattered), got.columns)
    assert mine == theirs, diff(mine, theirs)


@pytest.mark.parametrize("name", ["flood_detection", "online_players", "ingest_raw_messages", "game_stats"])
def test_stream_goes_on_where_it_ended(spark, tmp_path, name):
    base, to, root = sf_dir("sf0.001"), str(tmp_path), str(tmp_path / "work")
    copy_lists(base, to)
    for parts in ((3, 4, 5), (0,), ()):
        for i in parts:
            write_part(spark, base, to, i)
        got = getattr(streams, name)(spark, to, root=root, files=1)
        mine, theirs = rows_of(got), rows_of(PAIRS[name](spark, to), got.columns)
        assert mine == theirs, diff(mine, theirs)


def test_rows_dropped_as_late_fail_the_query(spark, scattered):
    events = streams.event_table_stream(spark, scattered, 1)
    counts = streams.queries.online_player_updates(events, "1 second")
    with pytest.raises(RuntimeError, match="later than the watermark"):
        root = streams.prepare(spark, "late")
        streams.sinks.finish(streams.sinks.start_update_sink(counts, f"{root}/out", f"{root}/ck", ["window_start"], streams.ONCE))
